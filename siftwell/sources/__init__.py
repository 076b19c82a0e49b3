"""Readers and writers for Parquet tables and directories of CSV or text files."""
