"""Data sources: Parquet tables, account directories and xlsx workbooks."""
