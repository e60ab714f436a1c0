"""Entry points for running the workbook jobs on an input folder.

The folder contains either the account folders or a ``workbooks`` table with each file's path
and content. The table is the cheaper way to store millions of small files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide.layout import FRACTIONAL, STANDARD_LAYOUT, Layout
from termtide.plans.inputs import Inputs
from termtide.sinks.outputs import Outputs
from termtide.sources.sheets import RowSelection
from termtide.workbooks import merged_feeds, monthly, scans, undo
from termtide.workbooks.accounts import Accounts
from termtide.workbooks.folders import AccountFiles


def refresh_history_from_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
    strict: bool = False,
) -> DataFrame:
    """Run the end-to-end refresh: read feed, catalog and history workbooks and write a history workbook per account."""
    return monthly.refresh_accounts(
        AccountFiles.read(spark, input_dir), Outputs(spark, output_dir), layout, strict
    )


def roll_history_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Load each account's drops sequentially, each into the previous load's history workbook, and summarize each load."""
    return monthly.roll_forward_accounts(
        AccountFiles.read(spark, input_dir), Outputs(spark, output_dir), layout
    )


def undo_workbook_drop(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
    account: str | None = None,
    drop_name: str | None = None,
) -> DataFrame:
    """Permanently roll back an incorrectly loaded drop from the history workbooks and return the rows it supplied.

    All valid drops are loaded first. If ``drop_name`` is omitted, each account's first drop whose month was redelivered
    is rolled back, falling back to its first drop.
    """
    source = AccountFiles.read(spark, input_dir)
    return undo.undo_account_drops(
        source, Outputs(spark, output_dir), layout, account, drop_name
    )


def merge_feed_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Merge each market's two feed workbooks into a single two-column workbook named after the market."""
    return merged_feeds.merge_account_feeds(
        AccountFiles.read(spark, input_dir), Outputs(spark, output_dir), layout
    )


def validate_workbooks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate every account's workbooks before a load. Invalid files are reported without blocking the others."""
    return Accounts(AccountFiles.read(spark, input_dir), rows=RowSelection.NONE).faults


def scan_feed_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the feed workbooks in all drop folders with their market, excluding hidden, lock and unrelated files."""
    return AccountFiles.read(spark, input_dir).feed_files()


def scan_first_sheet(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the first sheet of every feed and history workbook as rows of cells. Unreadable files are reported."""
    return scans.read_first_sheets(
        AccountFiles.read(spark, input_dir), Outputs(spark, output_dir)
    )


def scan_all_sheets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read every sheet of every catalog workbook into one table of cells. Unreadable files are reported."""
    return scans.read_catalog_cells(
        AccountFiles.read(spark, input_dir), Outputs(spark, output_dir)
    )


def scan_named_sheet(spark: SparkSession, input_dir: str) -> DataFrame:
    """The sheet named Keywords of every feed workbook, wherever it stands, flagging those that lack it."""
    return scans.read_named_sheets(AccountFiles.read(spark, input_dir))


def import_feed_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Store all accounts' valid feed workbooks as one typed table, including untracked keywords."""
    return scans.import_feeds(
        AccountFiles.read(spark, input_dir), Outputs(spark, output_dir), layout
    )


def import_catalog_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store all accounts' catalog workbooks as one table with the history's eleven dimensions."""
    return scans.import_catalogs(
        AccountFiles.read(spark, input_dir), Outputs(spark, output_dir)
    )


def import_history_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Store all accounts' history workbooks as one typed table with one row per account and key."""
    return scans.import_histories(
        AccountFiles.read(spark, input_dir), Outputs(spark, output_dir), layout
    )
