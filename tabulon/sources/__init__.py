"""Readers and writers: Parquet tables, CSV extracts, JDBC, workbooks and the catalog."""
