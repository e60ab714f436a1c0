"""The directory layout of account folders.

    ACCOUNT/catalog.xlsx
    ACCOUNT/history.xlsx, then "history (2).xlsx" and so on once a sheet's row limit is exceeded
    ACCOUNT/drops/DROP/primary/MARKET.xlsx
    ACCOUNT/drops/DROP/secondary/MARKET.xlsx

Drops are loaded in name order, so a drop's name serves as its ``drop_id``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    length,
    lit,
    regexp_extract,
    split,
    when,
)

from termtide.operators import drops
from termtide.sources import sheets
from termtide.sources.files import FileTree, list_files
from termtide.sources.tables import has_table, read_table

CATALOG = "catalog"
HISTORY = "history"
FEED = "feed"
CATALOG_FILE = "catalog.xlsx"
HISTORY_PART_PATTERN = r"\Ahistory(?: \(([2-9]|[1-9][0-9]{1,3})\))?\.xlsx\z"
DROPS_FOLDER = "drops"


def part_number(file_name: Column) -> Column:
    """Return the 1-based part number of a history file, or null for any other file."""
    number = regexp_extract(file_name, HISTORY_PART_PATTERN, 1).try_cast("int")
    return when(file_name.rlike(HISTORY_PART_PATTERN), coalesce(number, lit(1)))


def parse_file_paths(files: DataFrame) -> DataFrame:
    """Parse ``path`` into ``account``, ``role`` (null if unrecognized), and a feed file's drop, feed and file name."""
    segments = col("_parts")
    depth = F.size("_parts")
    segment_indexes = {
        "account": 0,
        "_second": 1,
        "drop_id": 2,
        "feed": 3,
        "file_name": 4,
    }
    role = (
        when(
            (depth == 5) & (col("_second") == DROPS_FOLDER) & drops.is_feed_workbook(),
            FEED,
        )
        .when((depth == 2) & (col("_second") == CATALOG_FILE), CATALOG)
        .when((depth == 2) & part_number(col("_second")).isNotNull(), HISTORY)
    )
    return (
        files.withColumn("_parts", split("path", "/"))
        .filter(depth > 1)
        .withColumns(
            {name: get(segments, index) for name, index in segment_indexes.items()}
        )
        .withColumn("role", role)
        .drop("_parts", "_second")
    )


@dataclass(frozen=True)
class AccountFiles:
    """The files of multiple accounts: either a listing of a ``tree`` or a table that holds their ``content``."""

    files: DataFrame
    tree: FileTree | None = None

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> "AccountFiles":
        """Read the ``workbooks`` table in ``input_dir`` if it exists; otherwise list the files in its account folders."""
        if has_table(spark, input_dir, "workbooks"):
            size = length("content").cast("long")
            return cls(
                read_table(spark, input_dir, "workbooks").withColumn("size_bytes", size)
            )
        tree = FileTree(spark, input_dir)
        return cls(list_files(spark, tree), tree)

    def accounts(self) -> DataFrame:
        """Return each distinct ``account`` that has at least one file."""
        return parse_file_paths(self.files).select("account").distinct()

    def feed_files(self) -> DataFrame:
        """List the non-hidden feed files with their market, size and pairing status."""
        paired = drops.pair_feed_files(
            parse_file_paths(self.files).filter(col("role") == FEED)
        )
        return paired.select(
            "path",
            "account",
            col("drop_id").alias("drop_name"),
            "feed",
            "market",
            "size_bytes",
            "paired",
        )

    def decode(
        self,
        *roles: str,
        sheet: Column | str | None = None,
        rows: sheets.RowSelection = sheets.RowSelection.CELLS,
        typed: bool = False
    ) -> DataFrame:
        """Decode the files with the given roles: by default, all sheets of a catalog and the first sheet of other files.

        If ``typed`` is set, history rows also include their cell types.
        """
        if sheet is None:
            sheet = when(col("role") == CATALOG, sheets.ALL_SHEETS).otherwise(
                sheets.FIRST_SHEET
            )
        files = parse_file_paths(self.files).filter(col("role").isin(*roles))
        return sheets.decode(
            files, sheet, self.tree, rows, typed and col("role") == HISTORY
        )
