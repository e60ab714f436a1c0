"""The six input tables and the derived DataFrames shared by most jobs."""

from collections.abc import Callable, Iterable
from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from termtide import scratch
from termtide.folder import Folder
from termtide.layout import FRACTIONAL, STANDARD_LAYOUT, WHOLE, Layout
from termtide.operators import catalog, drops, feeds, keywords, update
from termtide.operators.dealing import MonthCounts, count_rows_by_month
from termtide.operators.extras import prefix_extra_columns
from termtide.operators.joins import to_local_relation, materialize_lookup
from termtide.schema import FEED_ROW_KEY, with_account_key
from termtide.sinks.history_table import HistoryTable
from termtide.sinks.outputs import HISTORY_TABLE_NAME, Outputs
from termtide.sources.tables import has_table, read_table, read_table_all_columns


def read_history(
    spark: SparkSession, folder: str, extra_columns: bool = False
) -> DataFrame:
    """Read a folder's manually maintained history, falling back to the history table written there by a refresh.

    Reports use integer search counts, so fractional volumes are rounded. With ``extra_columns``, volumes are left
    unchanged and every manually added column is included under the name given by ``prefix_extra_columns``.
    """
    if not has_table(spark, folder, "volume_history") and Folder(spark, folder).exists(
        HISTORY_TABLE_NAME
    ):
        stored_df = HistoryTable.open(
            spark, f"{folder}/{HISTORY_TABLE_NAME}"
        ).as_sheet()
        return (
            stored_df
            if extra_columns
            else stored_df.withColumn(
                "search_volume", F.round("search_volume").try_cast(WHOLE)
            )
        )
    if extra_columns:
        return prefix_extra_columns(
            read_table_all_columns(spark, folder, "volume_history")
        )
    return read_table(spark, folder, "volume_history")


class Inputs:
    """Loads input tables lazily and memoizes each derived DataFrame."""

    def __init__(
        self, table_loader: Callable[[str], DataFrame], layout: Layout = STANDARD_LAYOUT
    ):
        self.table = table_loader
        self.layout = layout
        self._left_out: set[int] = set()

    @classmethod
    def read(
        cls, spark: SparkSession, input_dir: str, layout: Layout = STANDARD_LAYOUT
    ) -> "Inputs":
        """Create inputs from the tables in a folder. The history keeps any manually added columns."""

        def load_table(name: str) -> DataFrame:
            if name == "volume_history":
                return read_history(spark, input_dir, extra_columns=True)
            return read_table(spark, input_dir, name)

        return cls(load_table, layout)

    @classmethod
    def of(cls, layout: Layout = STANDARD_LAYOUT, **tables: DataFrame) -> "Inputs":
        """Create inputs from DataFrames whose names and columns match ``sources.tables.SCHEMAS``."""
        return cls(_prefix_history_extras(tables).__getitem__, layout)

    def replacing(self, **tables: DataFrame) -> "Inputs":
        """Return a copy with the given tables replaced. An already loaded catalog is reused if unchanged."""
        tables = _prefix_history_extras(tables)
        inputs = Inputs(
            lambda name: tables[name] if name in tables else self.table(name),
            self.layout,
        )
        if "entries" in vars(self) and not tables.keys() & {
            "catalog_sheets",
            "catalog_rows",
        }:
            inputs.entries, inputs.hot_keywords = self.entries, self.hot_keywords
        return inputs

    def without(self, drop_ids: Iterable[int]) -> "Inputs":
        """Return these inputs with the given drops excluded."""
        excluded_ids = self._left_out.union(drop_ids)
        if excluded_ids == self._left_out:
            return self
        inputs = self.replacing(
            feed_files=self.files.filter(~col("drop_id").isin(*excluded_ids))
        )
        inputs._left_out = excluded_ids
        return inputs

    def for_writing(self, outputs: Outputs) -> tuple["Inputs", HistoryTable]:
        """Return the inputs and the history table. If the history is fractional, all volumes are read as fractional."""
        history = outputs.history(self.history, volume_type=self.layout.volume_type)
        if history.volume_type == FRACTIONAL != self.layout.volume_type:
            return (
                Inputs(self.table, replace(self.layout, volume_type=FRACTIONAL)),
                history,
            )
        return self, history

    @cached_property
    def history(self) -> DataFrame:
        """The manually maintained history, with its extra columns prefixed."""
        return self.table("volume_history")

    @cached_property
    def files(self) -> DataFrame:
        """The delivered files. The table is opened once so that all steps of a run see the same files."""
        return self.table("feed_files")

    @cached_property
    def inspected(self) -> DataFrame:
        """The visible files with their validation faults."""
        return materialize_lookup(
            drops.inspect_files(self.files, self.table("catalog_sheets"), self.layout)
        )

    @cached_property
    def faults(self) -> DataFrame:
        """One row per delivered file and fault. Uses one partition to avoid a shuffle if the file list is local."""
        faults_df = drops.list_faults(self.inspected)
        return faults_df.coalesce(1) if self.inspected.isLocal() else faults_df

    @cached_property
    def accepted(self) -> DataFrame:
        """The files accepted for loading. Every feed row and catalog entry is joined to them."""
        accepted_df = drops.filter_accepted_files(self.inspected)
        return (
            to_local_relation(accepted_df)
            if self.inspected.isLocal()
            else materialize_lookup(accepted_df)
        )

    @cached_property
    def deliveries(self) -> DataFrame:
        """One row per valid drop and delivered market."""
        return drops.deliveries(self.accepted)

    @cached_property
    def periods(self) -> list[date]:
        """The months covered by the deliveries. A load only needs to read these history partitions."""
        return self._delivered("period")

    @cached_property
    def drop_ids(self) -> list[int]:
        """The sorted IDs of valid drops with at least one delivery."""
        return self._delivered("drop_id")

    def _delivered(self, column: str) -> list:
        values_df = self.deliveries.select(column)
        return sorted(
            {
                value
                for (value,) in (
                    values_df if self.accepted.isLocal() else values_df.distinct()
                ).collect()
            }
        )

    def rows_of(self, files_df: DataFrame) -> DataFrame:
        """Return the keywords and volumes in the given files, including duplicates."""
        return feeds.feed_rows(
            self.table("primary_feed"),
            self.table("secondary_feed"),
            files_df,
            self.layout,
        )

    @cached_property
    def delivered_rows(self) -> DataFrame:
        """The rows of all visible files, whether or not they were accepted."""
        return self.rows_of(
            materialize_lookup(
                drops.tag_market(self.files).drop("sheet_names", "header")
            )
        )

    @cached_property
    def feed_rows(self) -> DataFrame:
        """The rows of all accepted files."""
        return self.rows_of(self.accepted)

    def settle_feed_rows(self) -> None:
        """Materialize the feed rows so that a job that both validates and loads them parses them only once."""
        columns = with_account_key(
            self.feed_rows,
            *FEED_ROW_KEY,
            "keywords",
            "volume_cell",
            "search_volume",
            "period",
        )
        self.feed_rows = scratch.as_table(
            self.feed_rows.select(*columns, "paired", "volume_header"), "feed-rows"
        )

    @cached_property
    def winners(self) -> DataFrame:
        """The highest-precedence feed row for each delivery and lowercased keyword."""
        return feeds.winners(self.feed_rows)

    @cached_property
    def month_columns(self) -> DataFrame:
        """The columns of the accepted primary files whose headers name a month."""
        return feeds.month_columns(self.accepted, self.layout)

    @cached_property
    def reported_months(self) -> DataFrame:
        """The monthly values of each primary file, unpivoted from the last row for each keyword."""
        deduped_df = feeds.deduplicate_keyword_rows(
            self.table("primary_feed"), self.accepted, self.layout
        )
        return feeds.unpivot_months(deduped_df, self.accepted, self.layout)

    @cached_property
    def earlier_periods(self) -> list[date]:
        """The distinct months in the primary files that precede each file's reporting month."""
        earlier_df = self.month_columns.filter(
            col("position") != self.layout.primary_volume
        )
        return [row.period for row in earlier_df.select("period").distinct().collect()]

    @cached_property
    def earlier_cells(self) -> DataFrame:
        """The ``reported_months`` before each file's reporting month, including null volumes."""
        return self.reported_months.filter(
            col("position") != self.layout.primary_volume
        ).drop("month", "year")

    @cached_property
    def earlier_months(self) -> DataFrame:
        """The ``reported_months`` eligible for backfill: earlier months with a non-null volume."""
        return self.earlier_cells.filter(isnotnull("search_volume"))

    @cached_property
    def entries(self) -> DataFrame:
        """The catalog entries."""
        return catalog.conform_catalog(
            self.table("catalog_sheets"), self.table("catalog_rows"), self.layout
        )

    def settle_catalog(self) -> None:
        """Materialize the catalog so that a job that loads several batches reads it only once."""
        self.entries = scratch.as_table(self.entries, "entries")
        self.hot_keywords = update.hot_keywords(self.entries)

    @cached_property
    def hot_keywords(self) -> Column | None:
        """A predicate matching skewed keywords, which account for a large share of the catalog."""
        return update.hot_keywords(self.entries)

    @cached_property
    def vocabulary(self) -> DataFrame:
        """Each market's distinct keywords, from the catalog and feeds."""
        return keywords.vocabulary(self.entries, self.feed_rows)

    @cached_property
    def offers(self) -> DataFrame:
        """One candidate history row per delivery and catalog entry in its market."""
        return update.build_offers(
            self.entries, self.accepted, self.winners, self.hot_keywords
        )

    @cached_property
    def offer_sizes(self) -> MonthCounts:
        """The number of ``offers`` per month, computed without reading any feed rows."""
        return count_rows_by_month(
            update.expand_entries_by_delivery(self.entries, self.accepted)
        )

    @cached_property
    def earlier_sizes(self) -> MonthCounts:
        """The number of catalog entries that ``earlier_months`` can match, per month."""
        earlier_df = self.month_columns.filter(
            col("position") != self.layout.primary_volume
        )
        return count_rows_by_month(
            self.entries.join(
                earlier_df.select("market", "month", "year").distinct(), "market"
            )
        )


def _prefix_history_extras(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        name: prefix_extra_columns(df) if name == "volume_history" else df
        for name, df in tables.items()
    }
