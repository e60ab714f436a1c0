"""Column names, keys and constants shared by the feeds, catalog and history."""

from enum import Enum

from pyspark.sql import DataFrame

PRIMARY = "primary"
SECONDARY = "secondary"
FEEDS = (PRIMARY, SECONDARY)

KEYWORDS_SHEET = "Keywords"
KEYWORDS_HEADER = "Keywords"
WORKBOOK_SUFFIX = ".xlsx"
# Hidden defined name that stores the export number in an exported workbook.
STAMP_NAME = "termtide_export"

# Placeholder for a dimension whose column is missing from the catalog sheet. Blank cells are null instead.
MISSING_COLUMN_VALUE = "-"

# History sheet headers, in sheet order, and the headers required in every catalog sheet.
DIMENSION_HEADERS = (
    "Bank",
    "Local Bank Name",
    "Segment",
    "English Full Segment Name",
    "Local Full Segment Specific Name",
    "Bank Specific Name",
    "Keywords Grouping",
    "EN Translations",
    "Keywords",
    "Country",
    "Language",
)
HISTORY_HEADERS = (*DIMENSION_HEADERS, "Month", "Year", "Date", "Search Volume")
SHEET_HEADERS = (*HISTORY_HEADERS, "Note")
REQUIRED_HEADERS = (
    "Bank",
    "Segment",
    "Keywords Grouping",
    "Keywords",
    "Country",
    "Language",
)


class CellKind(Enum):
    """Single-letter code for the data type of a workbook cell."""

    TEXT = "s"
    NUMBER = "n"
    DATE = "d"
    TRUTH = "b"


def column_name(header: str) -> str:
    """Convert a sheet header to its snake_case column name."""
    return header.lower().replace(" ", "_")


# Each combination of DIMS identifies a time series; the history has one row per HISTORY_KEY.
DIMS = tuple(map(column_name, DIMENSION_HEADERS))
HISTORY_KEY = (*DIMS, "month", "year")
HISTORY_COLUMNS = tuple(map(column_name, HISTORY_HEADERS))
SHEET_COLUMNS = tuple(map(column_name, SHEET_HEADERS))

# Dimensions that stay the same when a tracked keyword is relabeled.
IDENTITY_COLUMNS = ("bank", "segment", "country", "language", "keywords")

# A delivery is one market's files within one drop.
DELIVERY_KEY = ("drop_id", "market")
FEED_ROW_KEY = (*DELIVERY_KEY, "feed", "row_no")


def with_account_key(df: DataFrame, *columns: str) -> list[str]:
    """Prepend ``account`` to ``columns`` for multi-account data. A user-added account column is already renamed."""
    return ["account", *columns] if "account" in df.columns else list(columns)
