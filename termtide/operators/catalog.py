"""Conform the keyword catalog, whose sheets have different schemas, to a single table of entries."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, concat, explode, size, when

from termtide.functions.cells import (
    has_header,
    collect_matching_labels,
    find_missing_headers,
)
from termtide.layout import STANDARD_LAYOUT, Layout
from termtide.operators.headers import read_by_header
from termtide.operators.keywords import lower_keywords
from termtide.schema import (
    DIMENSION_HEADERS,
    MISSING_COLUMN_VALUE,
    REQUIRED_HEADERS,
    column_name,
    with_account_key,
)


def has_required_headers() -> Column:
    """Check whether a sheet's ``header`` has all required columns."""
    return size(find_missing_headers(REQUIRED_HEADERS)) == 0


def find_sheet_faults(
    sheets: DataFrame, guards: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per rejected sheet and missing header. A guarded column is required if its guard is present."""
    return sheets.select(
        *with_account_key(sheets, "market"),
        explode(_missing_required_headers(guards or {})).alias("lacking_header")
    )


def read_dimensions(
    sheets: DataFrame, rows: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Extract the eleven dimensions from the rows of valid sheets, resolving columns by header name.

    A missing column is read as ``-`` and a blank cell as null; the history key distinguishes the two.
    """
    market_key = with_account_key(rows, "market")
    valid_sheets = sheets.filter(has_required_headers()).select(*market_key, "header")
    return read_by_header(
        valid_sheets,
        rows.select(*market_key, "row_no", "cells"),
        market_key,
        DIMENSION_HEADERS,
        MISSING_COLUMN_VALUE,
        layout,
    )


def conform_catalog(
    sheets: DataFrame, rows: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the catalog entries as dimensions, with keywords lowercased to match the history."""
    entries = lower_keywords(read_dimensions(sheets, rows, layout))
    return (
        apply_guards(entries, sheets, layout.guards).drop("key_differs")
        if layout.guards
        else entries
    )


def apply_guards(
    entries: DataFrame, sheets: DataFrame, guards: Mapping[str, str]
) -> DataFrame:
    """Set each guarded column to ``-`` where the sheet lacks its guard header. ``key_differs`` flags changed rows."""
    market_key = with_account_key(entries, "market")
    unguarded = collect_matching_labels(
        {column_name(header): ~has_header(guard) for header, guard in guards.items()}
    )
    valid_sheets = sheets.filter(size(_missing_required_headers(guards)) == 0).select(
        *market_key, unguarded.alias("unguarded")
    )
    guarded = {
        name: when(array_contains("unguarded", name), MISSING_COLUMN_VALUE).otherwise(
            col(name)
        )
        for name in map(column_name, guards)
    }
    same_key = reduce(
        lambda a, b: a & b,
        [value.eqNullSafe(col(name)) for name, value in guarded.items()],
    )
    return (
        entries.join(valid_sheets, market_key)
        .withColumns({**guarded, "key_differs": ~same_key})
        .drop("unguarded")
    )


def _missing_required_headers(guards: Mapping[str, str]) -> Column:
    missing_guarded = {
        header: has_header(guard) & ~has_header(header)
        for header, guard in guards.items()
    }
    return concat(
        find_missing_headers(REQUIRED_HEADERS), collect_matching_labels(missing_guarded)
    )
