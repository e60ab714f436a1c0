"""Handle user-defined columns in a history.

These columns can have any name, so they are prefixed internally and in stored tables. This keeps a user-defined
``account`` or ``market`` from colliding with the library's own columns. Original names are restored on output.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from termtide.schema import SHEET_COLUMNS

EXTRA_PREFIX = "extra_"
STANDARD_COLUMNS = ("row_no", *SHEET_COLUMNS)
TEMPORAL_TYPES = (DateType(), TimestampNTZType(), TimestampType())


def prefix_extra_columns(sheet: DataFrame) -> DataFrame:
    """Prefix every non-standard column of a manually maintained history."""
    return sheet.toDF(
        *[
            name.lower() if name.lower() in STANDARD_COLUMNS else EXTRA_PREFIX + name
            for name in sheet.columns
        ]
    )


def original_column_name(column: str) -> str:
    """Return a user-defined column's name without the prefix."""
    return column.removeprefix(EXTRA_PREFIX)


def restore_column_names(df: DataFrame) -> DataFrame:
    """Remove the prefix from each column name, unless the result would collide with another column."""
    names = {name: name for name in df.columns if not name.startswith(EXTRA_PREFIX)}
    for name in sorted(set(df.columns) - names.keys(), key=len):
        names[name] = (
            name
            if original_column_name(name).lower() in map(str.lower, names.values())
            else original_column_name(name)
        )
    return df.toDF(*map(names.get, df.columns))


def common_type(left: DataType, right: DataType) -> DataType:
    """Return a common type that both types can be widened to, falling back to string."""
    if left.simpleString() == right.simpleString():
        return left
    for family, widest in ((IntegralType, LongType()), (NumericType, DoubleType())):
        if isinstance(left, family) and isinstance(right, family):
            return widest
    return (
        max(left, right, key=TEMPORAL_TYPES.index)
        if left in TEMPORAL_TYPES and right in TEMPORAL_TYPES
        else StringType()
    )
