"""Data sinks: Parquet tables, reports and xlsx workbooks."""
