"""Resumable incremental loading of drops, tracked in a ledger.

Rows are written first, tagged with their drop ID; the ledger entry is then computed from the stored rows.
A drop without an entry is reloaded, which is idempotent because only missing keys are inserted.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_first, lit, when
from pyspark.sql.types import StructType

from termtide import scratch
from termtide.executors import run_concurrently
from termtide.operators.update import count_keys_per_drop
from termtide.operators.versions import LOAD
from termtide.plans.inputs import Inputs
from termtide.plans.refresh import report_drop_faults
from termtide.sinks.history_table import HistoryTable
from termtide.sinks.outputs import Outputs
from termtide.sinks.table import ParquetTable

LEDGER_SCHEMA = "drop_id bigint, status string, offered bigint, added bigint, skipped bigint, history_rows bigint"
LEDGER_METRICS = ("files", "faults", "offered", "added", "stored")


def catch_up(inputs: Inputs, outputs: Outputs, history: HistoryTable) -> DataFrame:
    """Load all drops missing from the ledger into an initialized history in one pass, and return the ledger."""
    ledger = ParquetTable(
        outputs.spark,
        outputs.path("ledger"),
        StructType.fromDDL(LEDGER_SCHEMA),
        ["drop_id"],
    )
    pending = inputs.without(
        [*history.steps.undone(), *(entry.drop_id for entry in ledger.read().collect())]
    )
    if not pending.files.isEmpty():
        report_drop_faults(pending, outputs)
        periods = pending.periods
        drop_ids = pending.drop_ids
        delivery_metrics_df, _ = run_concurrently(
            outputs.spark,
            lambda: _delivered(pending),
            lambda: history.load(
                pending.offers, periods, drop_ids, pending.offer_sizes
            ),
        )
        ledger.append(_build_ledger_entries(delivery_metrics_df, history, periods))
    return ledger.read()


def _delivered(pending: Inputs) -> DataFrame:
    """Count the files, faults and offered keys per drop, with the metric name in ``tally`` and its value in ``count``."""
    file_metrics_df = (
        _build_metric_rows(files=pending.files, faults=pending.faults)
        .groupBy("drop_id", "tally")
        .count()
    )
    offer_metrics_df = count_keys_per_drop(
        pending.entries, pending.accepted
    ).withColumn("tally", lit("offered"))
    return scratch.as_table(file_metrics_df.unionByName(offer_metrics_df), "tallies")


def _build_metric_rows(**dfs_by_metric: DataFrame) -> DataFrame:
    tagged_dfs = [
        df.select("drop_id", lit(name).alias("tally"))
        for name, df in dfs_by_metric.items()
    ]
    return reduce(DataFrame.union, tagged_dfs).withColumn("count", lit(1))


def _build_ledger_entries(
    delivery_metrics_df: DataFrame, history: HistoryTable, periods: list[date]
) -> DataFrame:
    # Counting all stored rows doesn't require reading any columns.
    stored_df = history.read().select(lit(None).cast("long").alias("drop_id"))
    metrics_df = delivery_metrics_df.union(
        _build_metric_rows(
            added=history.read(periods).filter(col("origin") == LOAD), stored=stored_df
        )
    )
    metric_sums = [
        F.sum(when(col("tally") == name, col("count")).otherwise(0)).alias(name)
        for name in LEDGER_METRICS
    ]
    # This unpartitioned window covers only one row per drop, preceded by the row with the total stored count.
    latest_first_window = Window.orderBy(desc_nulls_first("drop_id"))
    ledger_cols = {
        "status": when(col("faults") > 0, "rejected").otherwise("loaded"),
        "skipped": col("offered") - col("added"),
        "history_rows": F.sum(col("stored") - col("added")).over(latest_first_window)
        + col("added"),
    }
    return (
        metrics_df.groupBy("drop_id")
        .agg(*metric_sums)
        .coalesce(1)
        .withColumns(ledger_cols)
        .filter(col("files") > 0)
    )
