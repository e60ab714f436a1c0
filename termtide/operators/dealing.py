"""Repartition wide history rows into partitions of bounded size.

Nearly all history keys are distinct, so map-side aggregation saves nothing, and sorting a whole input split for it
spills. Instead, rows are repartitioned first, each month into as few partitions as can hold it. Similar rows stay
colocated and compress well, and the task that aggregates a key can write it to its month without a second shuffle.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    first,
    floor,
    from_json,
    get,
    is_valid_utf8,
    isnotnull,
    lit,
    nullif,
    shiftleft,
    shiftrightunsigned,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from termtide.functions.periods import to_month_index, make_period
from termtide.schema import DIMS

# A task needs about 200 MB to sort this many history rows.
ROWS_PER_TASK = 400_000
TASK_COLUMN = "_task"
# The columns that encode a packed row's dimensions. They are equal if and only if all those dimensions are.
PACKED_COLUMNS = ("_line", "_texts")
# Sort key bits allocated to each dimension's hash, after the leading 17 bits for the month.
SORT_KEY_BITS = {"country": 10, "bank": 22, "segment": 7, "keywords_grouping": 7}
# Field delimiter and null marker for packed rows.
SEPARATOR, BLANK = "\x1f", "\x1a"
# Dimensions shared by adjacent rows come first, giving the compression codec a common prefix.
PACKED_DIMS = tuple(sorted(DIMS, key=lambda name: name not in ("country", "language")))

# Row counts per period, with ``None`` for a null period. They only balance partitions and never affect results.
MonthCounts = Counter[date | None]


def count_rows_by_month(rows: DataFrame) -> MonthCounts:
    """Count rows by ``month`` and ``year``. The collected result is bounded by the number of months."""
    return Counter(dict(rows.groupBy(make_period()).count().collect()))


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count for ``rows`` history rows that saturates the cluster and fits each task in memory."""
    return max(spark.sparkContext.defaultParallelism, ceil(rows / ROWS_PER_TASK))


def repartition_by_month(
    rows: DataFrame, month_counts: MonthCounts | None
) -> DataFrame:
    """Repartition so that rows with the same series and period share a ``TASK_COLUMN`` value. No-op without counts.

    Months form consecutive ranges that are split into equal partitions. A month with no count is spread over all of
    them. Series order is independent of the counts, so rows that were stored together are colocated again.
    """
    if month_counts is None:
        return rows
    assigned, num_partitions = assign_tasks(rows, month_counts)
    return shuffle_packed(
        assigned, lambda packed: packed.repartitionById(num_partitions, TASK_COLUMN)
    )


def assign_tasks(rows: DataFrame, month_counts: MonthCounts) -> tuple[DataFrame, int]:
    """Return the rows with their ``repartition_by_month`` partition ID in ``TASK_COLUMN``, and the partition count."""
    spans, total = {}, 0
    for period in sorted(+month_counts, key=lambda period: period or date.min):
        spans[period and period.year * 12 + period.month - 1] = {
            "start": total,
            "size": month_counts[period],
        }
        total += month_counts[period]
    months = [month for month in spans if month] or [0]
    total = max(total, 1)
    ordered_spans = [
        spans.get(month) for month in (None, *range(months[0], months[-1] + 1))
    ]
    span_lookup = from_json(
        lit(json.dumps(ordered_spans)), "array<struct<start: bigint, size: bigint>>"
    )
    span = get(span_lookup, zeroifnull(to_month_index(make_period()) - months[0] + 1))
    series_hash = xxhash64(*DIMS)
    hash_fraction = shiftrightunsigned(series_hash, 32) / 2**32
    offset = zeroifnull("_span.start") + floor(
        hash_fraction * coalesce("_span.size", lit(total))
    )
    num_partitions = estimate_num_partitions(rows.sparkSession, total)
    assigned = rows.withColumn("_span", span).withColumn(
        TASK_COLUMN, (offset * num_partitions / total).cast("int")
    )
    return assigned.drop("_span"), num_partitions


def shuffle_packed(
    rows: DataFrame,
    shuffle: Callable[[DataFrame], DataFrame],
    shuffle_keys: Sequence[str] = (),
) -> DataFrame:
    """Apply ``shuffle`` with all dimensions except ``shuffle_keys`` packed into one string, then unpack them.

    Each string column has an offset, a length and padding that vary by row and compress poorly. The rare
    row that wouldn't round-trip as a delimited string is shuffled as an array.
    """
    columns = [name for name in packable_dimensions(rows) if name not in shuffle_keys]
    if len(columns) < 2:
        return shuffle(rows)
    # Unpacking overwrites the original columns, so column pruning removes them from the shuffle.
    return unpack_dimensions(shuffle(pack_dimensions(rows, columns)), columns)


def packable_dimensions(rows: DataFrame) -> list[str]:
    """Return the dimensions that are present as plain string columns."""
    types = dict(rows.dtypes)
    return [name for name in PACKED_DIMS if types.get(name) == "string"]


def pack_dimensions(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the ``PACKED_COLUMNS`` that encode the given columns."""
    text = concat_ws(" ", *columns)
    rows = rows.withColumn(
        "_splits",
        ~text.contains(SEPARATOR) & ~text.contains(BLANK) & is_valid_utf8(text),
    )
    delimited = concat_ws(SEPARATOR, *[coalesce(name, lit(BLANK)) for name in columns])
    can_split = col("_splits")
    return rows.withColumns(
        {
            "_line": when(can_split, delimited),
            "_texts": when(~can_split, array(*columns)),
        }
    ).drop("_splits")


def unpack_dimensions(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decode the ``PACKED_COLUMNS`` back into the given columns."""
    unpacked = {
        name: coalesce(nullif(get("_line", i), lit(BLANK)), get("_texts", i))
        for i, name in enumerate(columns)
    }
    return (
        rows.withColumn("_line", split("_line", SEPARATOR))
        .withColumns(unpacked)
        .drop(*PACKED_COLUMNS)
    )


def group_by_hashed_key(rows: DataFrame, key: Sequence[Column | str]) -> GroupedData:
    """Group rows for a sort-based aggregation, with a leading hash that resolves most sort comparisons.

    Rows from ``repartition_by_month`` need no further shuffle, and each bank's rows stay adjacent for compression.
    Their key must determine the series and the period. Rows that are still packed are sorted by their key alone.
    """
    if TASK_COLUMN not in rows.columns:
        return rows.groupBy(xxhash64(*key).alias("_hash"), *key)
    if PACKED_COLUMNS[0] in rows.columns:
        return rows.groupBy(*key, TASK_COLUMN)
    return rows.groupBy(partition_sort_key().alias("_hash"), *key, TASK_COLUMN)


def partition_sort_key() -> Column:
    """Return the leading sort key for repartitioned rows. It is the same for all rows of a series and period.

    It clusters rows by month, then country, then bank, so that they compress well in
    the output file and in downstream shuffles.
    """
    sort_key = zeroifnull(to_month_index(make_period())).cast("long")
    for name, bits in SORT_KEY_BITS.items():
        sort_key = shiftleft(sort_key, bits) + shiftrightunsigned(
            xxhash64(name), 64 - bits
        )
    return sort_key


def beside(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left join two stored tables with unique history keys, using null-safe equality and one shuffle by month."""
    sides = {"_row": rows, "_other": others}
    left, right = (
        side.select(*key, struct(side.drop(*key)["*"]).alias(name))
        for name, side in sides.items()
    )
    unioned = left.unionByName(right, allowMissingColumns=True)
    joined = group_by_hashed_key(
        repartition_by_month(unioned, count_rows_by_month(unioned)), key
    ).agg(*[first(name, True).alias(name) for name in sides])
    return joined.filter(isnotnull("_row")).select(*key, "_row.*", "_other.*")
