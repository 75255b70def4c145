"""Data sources for sensor readings: Parquet tables, message streams and logger files."""
