"""Convert account workbooks into the six input tables of the refresh, with an added ``account`` column."""

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from termtide import scratch
from termtide.executors import run_concurrently
from termtide.functions.cells import string_array_literal
from termtide.layout import STANDARD_LAYOUT, Layout
from termtide.operators import drops
from termtide.operators.joins import broadcast_if_local, materialize_lookup
from termtide.plans.inputs import Inputs
from termtide.plans.refresh import require_valid_inputs
from termtide.schema import PRIMARY, SECONDARY
from termtide.sinks.outputs import Outputs
from termtide.sinks.workbooks import part_path
from termtide.sources.sheets import RowSelection, is_summary, is_unreadable
from termtide.workbooks.folders import (
    CATALOG,
    CATALOG_FILE,
    FEED,
    HISTORY,
    AccountFiles,
    parse_file_paths,
    part_number,
)
from termtide.workbooks.histories import Histories, has_history_headers

SUMMARY = "summary"


def build_catalog_tables(summaries: DataFrame, rows: DataFrame) -> dict[str, DataFrame]:
    """Build ``catalog_sheets`` and ``catalog_rows`` from decoded catalogs, using the sheet name as the market."""
    market = col("sheet").alias("market")
    return {
        "catalog_sheets": summaries.filter(~is_unreadable()).select(
            "account", market, "header"
        ),
        "catalog_rows": rows.select("account", market, "row_no", "cells"),
    }


def file_fault() -> Column:
    """Return the fault code of an existing catalog or history file from its summary row, or null if it is valid."""
    bad_header = (col("role") == HISTORY) & ~has_history_headers()
    return when(is_unreadable(), "unreadable").when(bad_header, "bad_history_header")


def find_folder_faults(
    folders: DataFrame, summaries: DataFrame, *required_files: str
) -> DataFrame:
    """Validate each account's history ``folder`` and return ``account``, ``has_catalog`` and ``faults`` by path.

    Faults cover both decoded and missing files. All history parts up to the highest part number must exist, as must
    the ``required_files``.
    """
    first_sheets = summaries.filter(zeroifnull("sheet_no") == 0).withColumn(
        "fault", file_fault()
    )
    by_account = first_sheets.unionByName(
        folders.select("account", "folder"), allowMissingColumns=True
    ).groupBy("account")
    by_account = by_account.agg(
        F.max("folder").alias("folder"),
        collect_list("path").alias("paths"),
        collect_list(when(isnotnull("fault"), struct("path", "fault"))).alias("faults"),
        F.max(coalesce(part_number(substring_index("path", "/", -1)), lit(1))).alias(
            "parts"
        ),
        F.max(col("role").eqNullSafe(CATALOG) & isnull("fault")).alias("has_catalog"),
    )
    part_names = transform(
        sequence(lit(1), "parts"), lambda number: part_path(lit(HISTORY), number)
    )
    required_paths = transform(
        concat(part_names, string_array_literal(required_files)),
        lambda name: concat_ws("/", "folder", name),
    )
    missing_file_faults = transform(
        array_except(required_paths, "paths"),
        lambda path: struct(path.alias("path"), lit("absent").alias("fault")),
    )
    return by_account.select(
        "account", "has_catalog", concat("faults", missing_file_faults).alias("faults")
    )


def describe_faults(faults: DataFrame) -> DataFrame:
    """Return the rows that have a ``fault``, in the fault report schema."""
    message = drops.fault_message(col("path")).alias("message")
    return faults.filter(isnotnull("fault")).select("path", "fault", "account", message)


class Accounts:
    """All workbooks for a set of accounts, decoded once into shared scratch storage.

    An account is complete if its catalog and history exist and are readable. Only complete accounts are loaded.
    """

    def __init__(
        self,
        source: AccountFiles,
        layout: Layout = STANDARD_LAYOUT,
        rows: RowSelection = RowSelection.CELLS,
    ):
        self._names = parse_file_paths(source.files).select("account")
        self._layout = layout
        partition_col = (
            when(is_summary(), SUMMARY)
            .when(col("role") == FEED, col("feed"))
            .otherwise(col("role"))
        )
        decoded = parse_file_paths(
            source.decode(CATALOG, HISTORY, FEED, rows=rows, typed=True)
        ).withColumn("part", partition_col)
        self._decoded = scratch.as_table(decoded, "sheets", partition_by=("part",))

    @cached_property
    def faults(self) -> DataFrame:
        """The fault report for all accounts, with one row per path and fault."""
        return describe_faults(
            self._folders.select("account", inline("faults")).unionByName(
                self._feed_faults()
            )
        )

    @cached_property
    def complete(self) -> DataFrame:
        """The names of the complete accounts."""
        return (
            broadcast_if_local(self._folders)
            .filter(size("faults") == 0)
            .select("account")
        )

    @cached_property
    def histories(self) -> Histories:
        """The source histories of the complete accounts, read from their account folders."""
        summaries = (
            self._part(SUMMARY)
            .filter(col("role") == HISTORY)
            .join(self.complete, "account", "left_semi")
        )
        return Histories(summaries, self._part(HISTORY), self._layout)

    @cached_property
    def inputs(self) -> Inputs:
        """The input tables for the complete accounts."""
        feed_columns = [col("path").alias("file_id"), "row_no", "cells"]
        tables = {
            "feed_files": self._feed_files.join(self.complete, "account", "left_semi"),
            "primary_feed": self._part(PRIMARY).select(*feed_columns),
            "secondary_feed": self._part(SECONDARY).select(*feed_columns),
            **self._catalog,
        }
        inputs = Inputs(
            lambda name: (
                self.histories.rows if name == "volume_history" else tables[name]
            ),
            self._layout,
        )
        inputs.inspected = self._inspected.filter("complete")
        return inputs

    @cached_property
    def _inspected(self) -> DataFrame:
        """The feed files of all accounts, validated once for both the fault report and the load."""
        files = drops.inspect_files(
            self._feed_files, self._catalog["catalog_sheets"], self._layout
        )
        accounts = broadcast_if_local(self._folders).withColumn(
            "complete", size("faults") == 0
        )
        return scratch.checkpoint(files.join(accounts.drop("faults"), "account"))

    @cached_property
    def _catalog(self) -> dict[str, DataFrame]:
        return build_catalog_tables(
            self._part(SUMMARY).filter(col("role") == CATALOG), self._part(CATALOG)
        )

    @cached_property
    def _feed_files(self) -> DataFrame:
        files = (
            self._part(SUMMARY)
            .filter(col("role") == FEED)
            .withColumnRenamed("path", "file_id")
        )
        return files.select(
            "account",
            "file_id",
            "drop_id",
            "feed",
            "file_name",
            "sheet_names",
            "header",
        )

    @cached_property
    def _folders(self) -> DataFrame:
        non_feed_summaries = self._part(SUMMARY).filter(col("role") != FEED)
        return materialize_lookup(
            find_folder_faults(
                self._names.withColumn("folder", col("account")),
                non_feed_summaries,
                CATALOG_FILE,
            )
        )

    def _feed_faults(self) -> DataFrame:
        """Return feed file faults. Unreadable files get no other fault, and catalog sheet faults require a readable catalog."""
        faults = when(isnull("sheet_names"), lit(["unreadable"])).otherwise(
            col("faults")
        )
        return (
            self._inspected.withColumn("fault", explode(faults))
            .filter(
                col("has_catalog")
                | ~col("fault").isin("no_catalog_sheet", "bad_catalog_sheet")
            )
            .select(col("file_id").alias("path"), "account", "fault")
        )

    def _part(self, name: str) -> DataFrame:
        return self._decoded.filter(col("part") == name)


def load_and_validate_accounts(
    source: AccountFiles,
    outputs: Outputs,
    layout: Layout = STANDARD_LAYOUT,
    strict: bool = False,
    to_load: bool = False,
) -> Accounts:
    """Decode the accounts and report their faults. In strict mode, raise ``FaultyDropError`` instead.

    If ``to_load`` is set, their catalogs and histories are prefetched while the report is written.
    """
    accounts = Accounts(source, layout)
    if strict:
        drops.raise_on_faults(accounts.faults)
        require_valid_inputs(accounts.inputs)
    prefetch_tasks = (
        [lambda: accounts.inputs.offers, lambda: accounts.histories.rows]
        if to_load
        else []
    )
    run_concurrently(
        outputs.spark,
        partial(outputs.report, "workbook_faults", accounts.faults),
        *prefetch_tasks
    )
    return accounts
