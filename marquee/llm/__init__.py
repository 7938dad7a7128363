"""Preparing text for language-model training: counting, packing, cleaning and encoding documents."""
