"""Storage backends: Parquet tables in the Spark catalog, or a relational database."""
