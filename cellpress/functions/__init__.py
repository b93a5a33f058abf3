"""Key, recoding, cell-text and SQL functions, all native Spark expressions."""
