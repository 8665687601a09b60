"""Readers and writers: Parquet tables, delimited text, JSON documents and
the object store the mirror writes into."""
