"""Archive each drop's offers so that its files can be removed from the input and the catalog can change.

The history records only accepted offers. An undo also needs the rejected ones, since they replace the volumes it
removes. Without the archive, they could only be recomputed from the current files and catalog.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, inline
from pyspark.sql.types import StructType

from termtide.functions.periods import make_period
from termtide.operators import versions
from termtide.operators.dealing import repartition_by_month
from termtide.operators.joins import null_safe_join
from termtide.plans.inputs import Inputs
from termtide.plans.journal import STEP_OFFER, step_offers, step_sizes
from termtide.schema import DELIVERY_KEY, DIMS, HISTORY_KEY
from termtide.sinks.history_table import (
    PARTITION_COLUMNS,
    HistoryTable,
    partition_values,
    partitions_for_periods,
    collect_periods,
)
from termtide.sinks.outputs import Outputs
from termtide.sinks.table import ParquetTable

FOLDER = "archived_offers"
# Store volumes as strings so that no files need rewriting when the history migrates to fractional volumes.
ARCHIVE_SCHEMA = (
    f"{', '.join(f'{name} string' for name in DIMS)}, month string, year bigint, step int, action string, "
    "search_volume string, drop_id bigint, market string, feed string, feed_row_no bigint, market_rank int, "
    "period_year int, period_month int"
)


class OfferArchive:
    """Append-only table of accepted and rejected offers: one row per key, step and delivery, partitioned by month."""

    def __init__(self, outputs: Outputs, history: HistoryTable):
        self._history = history
        key_cols = [*HISTORY_KEY, "step", *DELIVERY_KEY]
        self._table = ParquetTable(
            outputs.spark,
            outputs.path(FOLDER),
            StructType.fromDDL(ARCHIVE_SCHEMA),
            key_cols,
            PARTITION_COLUMNS,
        )

    def add(self, inputs: Inputs) -> None:
        """Archive the input drops' offers for the logged steps, reading only the partitions of the months they report."""
        steps = self._history.steps.read()
        inputs = inputs.without(self._history.steps.undone())
        has_backfill = any(step.action == versions.BACKFILL for step in steps)
        periods = {*inputs.periods, *(inputs.earlier_periods if has_backfill else ())}
        offers_df = repartition_by_month(
            step_offers(inputs, steps, with_refused_reports=True),
            step_sizes(inputs, steps),
        ).distinct()
        offers_df = offers_df.withColumns(
            {"search_volume": col("search_volume").cast("string"), **partition_values()}
        )
        self._table.insert_missing(
            offers_df, partitions_for_periods(periods), dealt=True
        )

    def offers(self, periods: Iterable[date | None] | None = None) -> DataFrame:
        """Read archived offers with the ``step_offers`` schema, pruning partitions to ``periods`` if given."""
        offers_df = self._table.read(partitions_for_periods(periods)).select(
            *STEP_OFFER
        )
        return offers_df.withColumn(
            "search_volume", col("search_volume").cast(self._history.volume_type)
        )

    def offers_to(
        self, stored_df: DataFrame, periods: Iterable[date | None]
    ) -> DataFrame:
        """Return the ``offers`` in these periods that match a stored row, which excludes manually deleted rows.

        Backfill offers match on series and period, regardless of how the stored row spells the month.
        """
        offers_df, stored_df = (
            df.withColumn("period", make_period())
            for df in (self.offers(periods), stored_df)
        )
        is_backfill = col("action") == versions.BACKFILL
        period_matches_df = null_safe_join(
            offers_df.filter(is_backfill),
            stored_df.select(*DIMS, "period"),
            [*DIMS, "period"],
            "left_semi",
        )
        key_matches_df = null_safe_join(
            offers_df.filter(~is_backfill),
            stored_df.select(*HISTORY_KEY),
            HISTORY_KEY,
            "left_semi",
        )
        return key_matches_df.union(period_matches_df).drop("period")

    def tally(self) -> DataFrame:
        """Count the rows ``offered``, ``taken`` (stored as a version) and ``refused`` per delivery and ``action``."""
        offers_df = self.offers()
        group_cols = [*DELIVERY_KEY, "action"]
        versions_df = self._history.read(collect_periods(offers_df)).select(
            inline(versions.stored_versions())
        )
        offered_counts_df, taken_counts_df = (
            df.groupBy(*group_cols).agg(count("*").alias(name))
            for name, df in (("offered", offers_df), ("taken", versions_df))
        )
        counts_df = offered_counts_df.join(taken_counts_df, group_cols, "left").fillna(
            0, ["taken"]
        )
        return counts_df.withColumn("refused", col("offered") - col("taken"))
