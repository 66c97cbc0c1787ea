"""Readers and writers: declared-schema tables, gzip log folders, JDBC databases and CSV export."""
