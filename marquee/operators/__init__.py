"""DataFrame-to-DataFrame operators: snapshots, type-2 history, keys, joins, audits."""
