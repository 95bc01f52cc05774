"""Readers and writers: Parquet tables, CSV exports, xlsx workbooks and graph exports."""
