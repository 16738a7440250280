"""Readers: parquet tables, the text history, the catalogue over JDBC and the message feed."""
