"""Column expressions for parsing typed values from spreadsheet cell text."""

from collections.abc import Iterable, Mapping
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    btrim,
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from termtide.layout import STANDARD_LAYOUT, WHOLE, Layout

DECIMAL_PATTERN = r"\A[+-]?([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"
PLAIN_DIGITS_PATTERN = r"\A[0-9]{1,18}\z"


def string_array_literal(texts: Iterable[str]) -> Column:
    """Build a string array that Spark constant-folds into a literal. ``lit`` would take several JVM calls per item."""
    texts = list(texts)
    return (
        split(lit("\0".join(texts)), "\0") if texts else array().cast("array<string>")
    )


def null_if_missing(cell: Column, layout: Layout = STANDARD_LAYOUT) -> Column:
    """Return the cell's text, or null if it exactly matches one of the layout's null markers."""
    return when(
        ~cell.isin(
            *_cached_literals(tuple(layout.missing_words), SparkContext.getOrCreate())
        ),
        cell,
    )


@lru_cache(maxsize=8)
def _cached_literals(
    texts: tuple[str, ...], _context: SparkContext
) -> tuple[Column, ...]:
    """Build the literals once per SparkContext, since every sheet column is checked against the same null markers."""
    return tuple(map(lit, texts))


def get_cell(position: int | Column, layout: Layout = STANDARD_LAYOUT) -> Column:
    """Return the text at ``position`` in ``cells``, or null if the value is missing or the row is too short."""
    return null_if_missing(get("cells", position), layout)


def has_header(header: str) -> Column:
    """Check whether the sheet has a column with exactly this name."""
    return array_position("header", header) > 0


def find_missing_headers(expected_headers: Iterable[str]) -> Column:
    """Return the expected headers that are missing from the sheet."""
    return array_except(string_array_literal(expected_headers), "header")


def collect_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    return array_compact(
        array(*[when(condition, label) for label, condition in conditions.items()])
    )


def parse_volume(cell: Column, volume_type: str) -> Column:
    """Parse a volume cell as a bigint or the nearest double; null if it is non-numeric or doesn't fit the type."""
    if volume_type == WHOLE:
        return parse_whole_number(cell)
    value = cell.try_cast("double")
    # Adding zero normalizes -0.0 to 0.0, consistent with how the integer -0 is stored.
    return when(
        cell.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value + 0.0
    )


def parse_whole_number(cell: Column) -> Column:
    """Parse ``120``, ``120.0``, ``1.2e+2`` and the like as a bigint; null for other text, fractions and overflows."""
    # The higher-order function keeps the rare formats out of codegen, where they would exceed the JVM's size limit.
    slow_path = transform(array(cell), _parse_exact_integer)[0]
    return when(cell.rlike(PLAIN_DIGITS_PATTERN), cell.try_cast("long")).otherwise(
        slow_path
    )


def _parse_exact_integer(cell: Column) -> Column:
    """Parse a bigint, requiring the result to have the same significant digits as the input.

    A cast alone would accept padding and drop fractions.
    """
    significant_digits = _trim_zeros(regexp_replace(cell, r"[eE].*|[+.-]", ""))
    # Guard the decimal cast against huge exponents, which it would expand digit by digit.
    in_range = F.abs(cell.try_cast("double")).between(0.5, 1e19)
    value = when(in_range, cell.try_cast("decimal(38,0)").try_cast("long"))
    is_exact = significant_digits == _trim_zeros(
        translate(value.cast("string"), "-", "")
    )
    return when(
        cell.rlike(DECIMAL_PATTERN),
        when(significant_digits == "", 0).when(is_exact, value),
    )


def get_rejection_reason(cell: Column) -> Column:
    """Return the reason ``parse_volume`` rejected a cell: ``not_a_number``, ``fraction`` or ``out_of_range``."""
    int_part, frac_part, exponent = (
        regexp_extract(cell, DECIMAL_PATTERN, group) for group in (1, 2, 3)
    )
    scale = length(
        regexp_replace(reverse(concat(int_part, frac_part)), r"\A0+", "")
    ) - length(int_part)
    return (
        when(~cell.rlike(DECIMAL_PATTERN), "not_a_number")
        .when(scale > coalesce(exponent.try_cast("double"), lit(0)), "fraction")
        .otherwise("out_of_range")
    )


def _trim_zeros(digits: Column) -> Column:
    return btrim(digits, lit("0"))
