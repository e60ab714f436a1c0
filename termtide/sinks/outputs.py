"""The layout of a job's output directory."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termtide import scratch
from termtide.sinks.history_table import HistoryTable
from termtide.sinks.table import ParquetTable

log = logging.getLogger(__name__)

HISTORY_TABLE_NAME = "history"


class Outputs:
    """The tables and reports under ``folder``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or scratch.new_scratch_dir(spark, "output")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def history(
        self, sheet: DataFrame, name: str = HISTORY_TABLE_NAME, **options: str
    ) -> HistoryTable:
        """Return the history table that extends the manually maintained ``sheet``."""
        return HistoryTable(self.path(name), sheet, **options)

    def table(
        self,
        name: str,
        template_df: DataFrame,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> ParquetTable:
        """Return the named table, using the schema of ``template_df``."""
        return ParquetTable.for_rows(template_df, self.path(name), key, partition_by)

    def create(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new table and read it back. If the table already exists, raise without modifying it."""
        df.write.parquet(self.path(name), mode="errorifexists")
        return df.sparkSession.read.schema(df.schema).parquet(self.path(name))

    def store(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        partition_by: Sequence[str],
        scope: DataFrame | None,
    ) -> DataFrame:
        """Replace the rows matching ``scope``, such as a set of accounts, with ``df`` and return the full table."""
        table = self.table(name, df, key, partition_by)
        table.replace_where(scope, df)
        return table.read()

    def report(self, name: str, findings: DataFrame) -> ParquetTable:
        """Write findings under ``reports/``, deduplicated across runs, and log a warning if any are new."""
        table = self.table(f"reports/{name}", findings, findings.columns)
        if count := table.insert_missing(findings.distinct()):
            log.warning("%d new findings in %s", count, table.path)
        return table
