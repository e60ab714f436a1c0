"""The history table: one row per key, partitioned by calendar month."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    isnotnull,
    lit,
    month,
    struct,
    when,
    year,
    zeroifnull,
)
from pyspark.sql.types import DataType, StructField, StructType

from termtide import scratch
from termtide.executors import run_concurrently
from termtide.functions.periods import make_period
from termtide.layout import WHOLE
from termtide.operators import edits, versions
from termtide.operators.dealing import (
    MonthCounts,
    beside,
    repartition_by_month,
    count_rows_by_month,
)
from termtide.operators.extras import common_type, restore_column_names
from termtide.operators.history import (
    find_new_rows,
    deduplicate_history,
    truncate_dates,
)
from termtide.operators.rows import checksum, keep_last, quoted
from termtide.schema import HISTORY_KEY, with_account_key
from termtide.sinks.step_log import StepLog
from termtide.sinks.table import WRITING, ParquetTable
from termtide.sources.tables import SCHEMAS

# ``month`` and ``year`` are stored verbatim. Partition values come from the parsed period, so Dec and DEC
# share a partition, and all rows without a valid period go to partition 0/0.
PARTITION_COLUMNS = ("period_year", "period_month")
# Loads spanning at most this many months are written without a rebalance shuffle.
FEW_MONTHS = 3

# Per-row provenance: its versions, the run that last wrote it, and whether its volume was recovered.
PROVENANCE_TYPES = {
    "origin": "string",
    "step": "int",
    "drop_id": "{drop_id}",
    "market": "string",
    "feed": "string",
    "feed_row_no": "bigint",
    "first_volume": "{volume}",
    "later_versions": versions.versions_type("{volume}"),
    "load_id": "string",
    "recovered": "boolean",
}
# Holds a NUMBER_FILES_CONTENT marker directory for each imported state of the manually maintained sheet. Once rows
# are also edited by other means, the sheet can't be rebuilt from them, so a snapshot is saved in that directory.
TAKEN_OVER, SHEET_COPY = "_taken_over", "sheet"


class HistoryTable:
    """The history table at ``path``, with its stored columns plus any new ones in the manually maintained ``sheet``.

    User-added sheet columns must be prefixed by ``prefix_extra_columns``, as they are in ``Inputs.history``.
    """

    def __init__(
        self,
        path: str,
        sheet: DataFrame,
        drop_id_type: str = "bigint",
        volume_type: str = WHOLE,
    ):
        self.spark = sheet.sparkSession
        self.key = with_account_key(sheet, *HISTORY_KEY)
        self._drop_id_type = drop_id_type
        self.steps = StepLog(self.spark, f"{path}_steps")
        self._table = ParquetTable(
            self.spark, path, StructType(), self.key, PARTITION_COLUMNS
        )
        stored_types = _cell_types(self._table.stored_schema())
        # Spark column names are case-insensitive, so keep the casing each column was first stored with.
        stored_names = {name.lower(): name for name in stored_types}
        self.sheet = sheet.toDF(
            *[stored_names.get(name.lower(), name) for name in sheet.columns]
        )
        self._wanted = _cell_types(truncate_dates(self.sheet).schema)
        self._wanted["search_volume"] = common_type(
            self._wanted["search_volume"], DataType.fromDDL(volume_type)
        )
        self._use(
            stored_types
            | {
                name: dtype
                for name, dtype in self._wanted.items()
                if name not in stored_types
            }
        )

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, volume_type: str = WHOLE
    ) -> "HistoryTable":
        """Open an existing table without a source sheet to sync from."""
        table = cls(
            path,
            spark.createDataFrame([], SCHEMAS["volume_history"]),
            volume_type=volume_type,
        )
        if table.is_new():
            raise FileNotFoundError(f"No history is stored at {path}")
        table.sheet = None
        return table

    @property
    def volume_type(self) -> str:
        return self.cell_types["search_volume"].simpleString()

    def is_new(self) -> bool:
        """Return whether the table has never been written."""
        return not self._table.folder.exists()

    def prepare(self) -> "HistoryTable":
        """Recover from any interrupted write and evolve the schema to the requested columns and volume type."""
        self._table.recover()
        self.widen(self._wanted)
        return self

    def start(
        self, initial_df: DataFrame | None = None, staged: bool = False
    ) -> "HistoryTable":
        """Initialize the table for writing: run ``prepare``, then import the sheet if it is new or has changed.

        Only changed cells and added or deleted rows are imported. If the sheet's files are unchanged, neither they nor
        the table are read. A new table can be seeded with ``initial_df``: the sheet's rows plus any others. It is
        written without a shuffle, so apply ``repartition_by_month`` first. With ``staged``, the rows are moved into
        place only once fully written, and the next run completes an interrupted move.
        """
        self.prepare()
        if self.sheet is None:
            return self
        folder = self._table.folder
        sources = [unquote(name) for name in self.sheet.inputFiles()]
        if sources and all(
            f"{urlparse(folder.uri).path}/" in source for source in sources
        ):
            return self
        hash_files = partial(self._listing_checksum, sources)
        hash_content = partial(checksum, self.sheet)
        if self.is_new():
            if initial_df is None:
                initial_df = deduplicate_history(
                    self.sheet,
                    count_rows_by_month(self.sheet),
                    sorted_by=partition_values(),
                )
            write_method = (
                self._table.replace_partitions if staged else self._table.append
            )
            write = partial(write_method, self._storable(initial_df), rebalance=False)
            _, files_hash, content_hash = run_concurrently(
                self.spark, write, hash_files, hash_content
            )
            folder.make(f"{TAKEN_OVER}/{0:06}_{files_hash}_{content_hash}")
            return self

        state_dirs = folder.subfolders(TAKEN_OVER)
        files_hash = hash_files()
        last_hashes = state_dirs[-1].split("_")[1:] if state_dirs else [None, None]
        content_hash = (
            last_hashes[1]
            if sources and files_hash == last_hashes[0]
            else hash_content()
        )
        state_dir = f"{TAKEN_OVER}/{len(state_dirs):06}_{files_hash}_{content_hash}"
        if content_hash != last_hashes[1]:
            self._take_over_edits(state_dir)
        if [files_hash, content_hash] != last_hashes:
            folder.make(state_dir)
        return self

    def widen(self, required_types: Mapping[str, DataType]) -> None:
        """Evolve the schema to fit these types. Adding a column rewrites no rows; changing a type rewrites them all."""
        old_types = self.cell_types
        new_types = {
            **old_types,
            **{
                name: common_type(old_types.get(name, dtype), dtype)
                for name, dtype in required_types.items()
            },
        }
        rewrite_df = (
            self.read()
            if any(new_types[name] != dtype for name, dtype in old_types.items())
            else None
        )
        self._use(new_types)
        if not self.is_new() and (
            rewrite_df is not None
            or self._table.stored_schema().names != self._table.schema.names
        ):
            self._table.replace_partitions(
                self._storable(self.read([]) if rewrite_df is None else rewrite_df)
            )

    def read(self, periods: Iterable[date] | None = None) -> DataFrame:
        """Read the rows with their provenance, scanning only the partitions for ``periods`` if given."""
        return self._table.read(partitions_for_periods(periods)).drop(
            *PARTITION_COLUMNS
        )

    def shown(self, df: DataFrame, *columns: str) -> DataFrame:
        """Select the data columns and ``columns`` for output, restoring the original names of user-added columns."""
        data_columns = [
            name for name in self.cell_types if name != "row_no" or name in columns
        ]
        return restore_column_names(
            df.select(*map(quoted, dict.fromkeys([*data_columns, *columns])))
        )

    def values(self, *provenance_columns: str) -> DataFrame:
        """Return all rows as projected by ``shown``, with only the given provenance columns."""
        return self.shown(self.read(), *provenance_columns)

    def as_sheet(self) -> DataFrame:
        """Return the rows in the sheet schema used by audits and reports, ranked so older rows take precedence."""
        row_no = coalesce("row_no", bitwise_not("drop_id"), lit(0))
        return self.read().withColumn("row_no", row_no).drop(*PROVENANCE_TYPES)

    def append(
        self, df: DataFrame, periods: list[date], dealt: bool = False
    ) -> DataFrame:
        """Append and return rows with new keys, all in ``periods``. Set ``dealt`` if already partitioned by month."""
        load_id = uuid.uuid4().hex
        load_df = self._storable(df.withColumn("load_id", lit(load_id)))
        self._table.append(load_df, rebalance=not dealt and len(periods) > FEW_MONTHS)
        return self.read(periods).filter(col("load_id") == load_id)

    def load(
        self,
        offers: DataFrame,
        periods: list[date],
        drop_ids: list[int],
        offer_counts: MonthCounts,
    ) -> DataFrame:
        """Insert and return the offers from these drops that have new keys. Only the given ``periods`` are read."""
        step = lit(self.steps.once(versions.LOAD, drop_ids))
        stored_df = self.read(periods)
        new_df = find_new_rows(
            stored_df,
            offers,
            count_rows_by_month(stored_df) + offer_counts,
            sorted_by=partition_values(),
        )
        return self.append(new_df.withColumn("step", step), periods, dealt=True)

    def upsert(self, df: DataFrame) -> str:
        """Upsert rows, which must be unique by key, and return their ``load_id``.

        Only affected months are rewritten. Rows where the optional ``deleted`` column is true delete their key
        instead. ``df`` is read twice, so pass a materialized table.
        """
        load_id = uuid.uuid4().hex
        deleted_expr = "deleted" if "deleted" in df.columns else "false AS deleted"
        self._table.recover()
        if month_counts := count_rows_by_month(df):
            affected_partitions = partitions_for_periods(month_counts)
            stored_df = self._table.read(affected_partitions).selectExpr(
                "*", "false AS deleted", "false AS is_new"
            )
            combined_df = stored_df.union(
                self._storable(
                    df.withColumn("load_id", lit(load_id)),
                    deleted_expr,
                    "true AS is_new",
                )
            )
            latest_df = keep_last(
                repartition_by_month(
                    combined_df, month_counts + count_rows_by_month(stored_df)
                ),
                self.key,
                ["is_new"],
            )
            self._table.replace_partitions(
                latest_df.filter("NOT deleted"),
                also_empty=affected_partitions,
                rebalance=False,
            )
        return load_id

    def replace_where(self, scope: DataFrame, df: DataFrame) -> "HistoryTable":
        """Replace all rows matching ``scope`` with ``df``, which must be unique by key and may span any months."""
        self.prepare()
        self._table.replace_where(scope, self._storable(df))
        return self

    def beside_stored(self, changes: DataFrame) -> DataFrame:
        """Join the ``stored`` row to each key's ``base`` and ``edited`` rows, reading only the affected months."""
        stored_df = self.read(collect_periods(changes)).withColumn(
            "held", versions.stored_versions()
        )
        stored_df = stored_df.select(
            *self.key, struct(stored_df.drop(*self.key)["*"]).alias("stored")
        )
        return beside(changes, stored_df, self.key)

    def take_edits(
        self, comparison_df: DataFrame, columns: Sequence[str], action: str
    ) -> None:
        """Apply the edits in the output of ``beside_stored`` to the given columns. Idempotent."""
        # Sheet rows missed by an interrupted initial write still precede every step.
        step = (
            0
            if action == versions.HISTORY and not self._copy_place()
            else self.steps.latest(action)
        )
        merged_df = edits.merge_edits(comparison_df, columns, step, action)
        self.upsert(scratch.as_table(merged_df, "edited-rows"))

    def remember_sheet(self) -> None:
        """Snapshot the sheet as last imported, before another operation edits or deletes its rows."""
        if (snapshot_path := self._copy_place()) and not self._table.folder.exists(
            snapshot_path
        ):
            self._write_copy(self._sheet_as_taken_over(), snapshot_path)

    def _take_over_edits(self, state_dir: str) -> None:
        columns = self.sheet.columns
        base, sheet = (
            self._conformed(df, columns)
            for df in (self._sheet_as_taken_over(), truncate_dates(self.sheet))
        )
        changes = edits.align_states(self.key, base=base, edited=sheet).filter(
            "NOT base <=> edited"
        )
        comparison_df = self.beside_stored(scratch.as_table(changes, "edits"))
        if not comparison_df.isEmpty():
            self.take_edits(
                comparison_df,
                [name for name in columns if name not in self.key],
                versions.HISTORY,
            )
        if (snapshot_path := self._copy_place()) and self._table.folder.exists(
            snapshot_path
        ):
            self._write_copy(sheet, state_dir, SHEET_COPY)

    def _sheet_as_taken_over(self) -> DataFrame:
        if (snapshot_path := self._copy_place()) and self._table.folder.exists(
            snapshot_path
        ):
            return self.spark.read.parquet(f"{self._table.path}/{snapshot_path}")
        sheet_versions = F.filter(
            versions.stored_versions(),
            lambda version: version["action"] == versions.HISTORY,
        )
        df = self.read().filter(isnotnull("row_no"))
        return df.withColumn(
            "search_volume", versions.last_version(sheet_versions)["search_volume"]
        ).drop(*PROVENANCE_TYPES)

    def _copy_place(self) -> str | None:
        state_dirs = self._table.folder.subfolders(TAKEN_OVER)
        return f"{TAKEN_OVER}/{state_dirs[-1]}/{SHEET_COPY}" if state_dirs else None

    def _write_copy(self, df: DataFrame, target_dir: str, subdir: str = "") -> None:
        """Stage the rows, optionally under ``subdir``, then publish them as ``target_dir`` with a single move."""
        staging_dir = f"{WRITING}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self._table.path}/{staging_dir}/{subdir}")
        self._table.folder.move(staging_dir, target_dir)

    def _listing_checksum(self, files: list[str]) -> str:
        """Checksum the files' names, sizes and modification times without opening them."""
        return (
            checksum(self.spark.read.format("binaryFile").load(files).drop("content"))
            if files
            else "none"
        )

    def _use(self, cell_types: dict[str, DataType]) -> None:
        self.cell_types = cell_types
        metadata_schema = ", ".join(
            f"{name} {dtype}"
            for name, dtype in (
                PROVENANCE_TYPES | dict.fromkeys(PARTITION_COLUMNS, "int")
            ).items()
        )
        metadata_schema = StructType.fromDDL(
            metadata_schema.format(drop_id=self._drop_id_type, volume=self.volume_type)
        )
        schema = StructType(
            [*(StructField(*field) for field in cell_types.items()), *metadata_schema]
        )
        self._table = ParquetTable(
            self.spark, self._table.path, schema, self.key, PARTITION_COLUMNS
        )

    def _conformed(
        self, df: DataFrame, columns: Sequence[str], *extra_exprs: str
    ) -> DataFrame:
        """Select ``columns`` cast to the table's types, filling missing ones with null."""
        source_types, exprs = dict(df.dtypes), []
        for name in columns:
            dtype = self._table.schema[name].dataType.simpleString()
            expr = quoted(name) if name in source_types else "NULL"
            exprs.append(
                expr
                if source_types.get(name) == dtype
                else f"CAST({expr} AS {dtype}) AS {quoted(name)}"
            )
        return df.selectExpr(*exprs, *extra_exprs)

    def _storable(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        is_from_drop = isnotnull("drop_id") if "drop_id" in df.columns else lit(False)
        origin = when(is_from_drop, versions.LOAD).otherwise(versions.HISTORY)
        # Keep existing partition columns: recomputing them would make Spark lose track of the sort order.
        defaults = {
            "first_volume": col("search_volume"),
            "origin": origin,
            **partition_values(),
        }
        missing_columns = {
            name: value for name, value in defaults.items() if name not in df.columns
        }
        # Rows from the initial load get step 0, so they precede every logged step.
        step = zeroifnull("step") if "step" in df.columns else lit(0)
        filled_df = df.withColumns({**missing_columns, "step": step})
        return self._conformed(filled_df, self._table.schema.names, *extra_exprs)


def partition_values() -> dict[str, Column]:
    """Return expressions that derive the partition columns from ``month`` and ``year``."""
    period = make_period()
    return {
        name: zeroifnull(date_part(period))
        for name, date_part in zip(PARTITION_COLUMNS, (year, month))
    }


def partitions_for_periods(
    periods: Iterable[date | None] | None,
) -> list[tuple[int, int]] | None:
    """Map periods to (year, month) partition values. ``periods=None`` means all partitions."""
    return (
        None
        if periods is None
        else [(period.year, period.month) if period else (0, 0) for period in periods]
    )


def collect_periods(df: DataFrame) -> list[date | None]:
    """Collect the distinct periods, with ``None`` for rows without one. The result is small: one entry per month."""
    return [period for (period,) in df.select(make_period()).distinct().collect()]


def _cell_types(schema: StructType) -> dict[str, DataType]:
    return {
        field.name: field.dataType
        for field in schema
        if field.name not in (*PROVENANCE_TYPES, *PARTITION_COLUMNS)
    }
