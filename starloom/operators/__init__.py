"""Table-level operators that Spark lacks on plain Parquet: incremental
loading, merges, schema evolution, type-2 history, data tests and graph
closure over lineage edges.  All are compositions of DataFrame operations."""
