"""The warehouse: a Spark database of Parquet tables with atomic commits, and its run log."""
