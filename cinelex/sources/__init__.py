"""Readers and writers: Parquet tables, text files, landed feed lines, versioned tables."""
