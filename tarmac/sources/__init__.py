"""Readers: Parquet tables, schema conformance, a paged REST API source and JDBC."""
