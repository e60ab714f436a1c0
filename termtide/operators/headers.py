"""Read sheets whose columns are identified by header name and may appear in any order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, when

from termtide.functions.cells import get_cell
from termtide.layout import STANDARD_LAYOUT, Layout
from termtide.operators.joins import broadcast_if_local, materialize_lookup
from termtide.schema import column_name


def read_by_header(
    sheets: DataFrame,
    sheet_rows: DataFrame,
    join_key: Sequence[str],
    headers: Sequence[str],
    default: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Join rows to their sheet and use its ``header`` to extract one column from ``cells`` per requested header.

    Each header resolves to its first exact match and is looked up once per sheet. Missing cells are null;
    if the sheet lacks the header, the value is ``default``.
    """
    positions = {
        column_name(header): (array_position("header", header) - 1).cast("int")
        for header in headers
    }
    values = {
        name: when(col(name) < 0, default).otherwise(get_cell(col(name), layout))
        for name in positions
    }
    lookup = broadcast_if_local(
        materialize_lookup(sheets.withColumns(positions).drop("header"))
    )
    return sheet_rows.join(lookup, list(join_key)).withColumns(values).drop("cells")
