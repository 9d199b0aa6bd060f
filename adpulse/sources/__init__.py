"""Reading and writing: typed table reads, landing and snapshot tables, Parquet/CSV/catalog sinks."""
