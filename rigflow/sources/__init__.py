"""Readers and writers: the rig's Parquet tables, raw sensor directories, CSV feature folders."""
