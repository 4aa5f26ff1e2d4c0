"""Readers and writers: Parquet tables with declared schemas, CSV dialects,
fitted pipelines and report tables."""
