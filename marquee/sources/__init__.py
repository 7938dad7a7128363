"""Readers and writers: catalog dumps, chart files, landed pages and responses, warehouse."""
