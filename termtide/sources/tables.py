"""Schemas and readers for the Parquet tables in an input folder."""

from pyspark.sql import DataFrame, SparkSession

from termtide.folder import Folder
from termtide.schema import DIMS

FEED_TABLES = ("primary_feed", "secondary_feed")
FEED_ROWS_SCHEMA = "file_id bigint, row_no bigint, cells array<string>"

SCHEMAS = {
    "feed_files": "file_id bigint, drop_id bigint, feed string, file_name string, "
    "delivered_at timestamp_ntz, sheet_names array<string>, header array<string>",
    "primary_feed": FEED_ROWS_SCHEMA,
    "secondary_feed": FEED_ROWS_SCHEMA,
    "catalog_sheets": "market string, header array<string>",
    "catalog_rows": "market string, row_no bigint, cells array<string>",
    "volume_history": f"row_no bigint, {', '.join(f'{name} string' for name in DIMS)}, "
    "month string, year bigint, date timestamp_ntz, search_volume bigint",
    "workbooks": "path string, modified_at timestamp_ntz, content binary",
}


def table_path(input_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder."""
    return f"{input_dir}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(input_dir, name))


def has_table(spark: SparkSession, input_dir: str, name: str) -> bool:
    return Folder(spark, table_path(input_dir, name)).exists()


def read_table_all_columns(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table with an inferred schema, keeping extra columns such as notes manually added to a history."""
    return spark.read.parquet(table_path(input_dir, name))
