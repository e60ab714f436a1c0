"""SQL expressions for finding regex matches and their positions in text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

MATCHES_SCHEMA = "array<struct<text: string, end: int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_sums(array_col: Column) -> Column:
    """Return an array's inclusive prefix sums. Doubling the stride is O(n log n), whereas appending is O(n^2)."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            sums, lambda partial_sum, i: partial_sum + zeroifnull(get(sums, i - stride))
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, scan_step
        )

    return let(array_col.cast("array<int>"), scan)


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Return the ``text`` and ``end`` offset, in code points, of each leftmost non-overlapping match.

    The pattern must not produce empty matches. Spark returns the matches and the gaps between them but not their
    positions, so offsets are computed from the cumulative lengths.
    """

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        end_offsets = prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        spans = zip_with(
            matches,
            end_offsets,
            lambda match, end: struct(match.alias("text"), end.alias("end")),
        )
        return when(size(matches) > 0, spans).otherwise(array().cast(MATCHES_SCHEMA))

    return let(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)
