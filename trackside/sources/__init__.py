"""Readers for landed data: Parquet tables, live snapshots, JSON messages and ZIP archives."""
