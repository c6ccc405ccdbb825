"""Data sources: file directories, SQL queries and user-defined extractors."""
