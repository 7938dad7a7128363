"""Jobs and named queries, each a function of (spark, data_root)."""
