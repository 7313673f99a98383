"""Readers and writers: declared schemas, table folders, file tables, JDBC."""
