"""Deduplicate rows by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    max_by,
    min_by,
    struct,
    xxhash64,
    zeroifnull,
)

from termtide.functions.periods import make_period
from termtide.operators.dealing import (
    PACKED_COLUMNS,
    TASK_COLUMN,
    MonthCounts,
    repartition_by_month,
    group_by_hashed_key,
    pack_dimensions,
    packable_dimensions,
    unpack_dimensions,
    assign_tasks,
)


def keep_last(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str], **totals: Column
) -> DataFrame:
    """Keep the row with the greatest ``order`` per key, computing any ``totals`` over all rows of that key.

    Uses an aggregation rather than a window, so each task shuffles one row per key regardless of duplicates.
    """
    return _keep_one_per_key(max_by, rows, key, order, totals)


def keep_first(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str], **totals: Column
) -> DataFrame:
    """Like ``keep_last``, but keep the row with the smallest ``order``. Nulls sort first."""
    return _keep_one_per_key(min_by, rows, key, order, totals)


def deduplicate_by_month(
    dedup_fn: Callable[..., DataFrame],
    rows: DataFrame,
    month_counts: MonthCounts | None,
    key: Sequence[str],
    order: Sequence[Column | str],
    sorted_by: dict[str, Column] | None = None,
) -> DataFrame:
    """Repartition history rows by month and deduplicate them with ``keep_first`` or ``keep_last``.

    Dimensions stay packed until after deduplication to reduce sort memory, so ``order`` must not reference them.
    ``sorted_by`` adds columns derived from the period. Repartitioned rows come out sorted by those columns, so a
    write partitioned by them needs no additional sort.
    """
    packed_dims = [name for name in packable_dimensions(rows) if name in key]
    derived_cols = sorted_by or {}
    if month_counts is None or not packed_dims:
        return dedup_fn(
            repartition_by_month(rows, month_counts), key, order
        ).withColumns(derived_cols)
    assigned, num_partitions = assign_tasks(rows, month_counts)
    sort_cols = derived_cols or {"_period": make_period()}
    partitioned = (
        pack_dimensions(assigned, packed_dims)
        .drop(*packed_dims)
        .repartitionById(num_partitions, TASK_COLUMN)
        .withColumns(sort_cols)
    )
    deduplicated = dedup_fn(
        partitioned,
        [
            *sort_cols,
            *PACKED_COLUMNS,
            *(name for name in key if name not in packed_dims),
        ],
        order,
    )
    return unpack_dimensions(deduplicated, packed_dims).select(
        *map(quoted, rows.drop(TASK_COLUMN, *derived_cols).columns), *derived_cols
    )


def _keep_one_per_key(
    agg_fn: Callable[[Column, Column], Column],
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    totals: dict[str, Column],
) -> DataFrame:
    columns = [name for name in rows.columns if name != TASK_COLUMN]
    non_key_cols = [name for name in columns if name not in key]
    aggregated = group_by_hashed_key(rows, key).agg(
        agg_fn(struct(*map(quoted, non_key_cols)), struct(*order)).alias("_kept"),
        *[total.alias(name) for name, total in totals.items()],
    )
    return aggregated.select(
        *[name if name in key else f"_kept.{quoted(name)}" for name in columns], *totals
    )


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return two hashes (128 bits in total) to group by in place of wide columns that the output doesn't need."""
    # xxhash64 skips nulls, so each value is followed by a null indicator.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    return [
        expr(f"xxhash64({seed}, {hash_inputs})").alias(f"_fingerprint_{seed}")
        for seed in (1, 2)
    ]


def checksum(rows: DataFrame) -> str:
    """Compute a checksum of a table's column names and contents, independent of row order."""
    row_hash = xxhash64(
        lit(rows.columns), fingerprint([quoted(name) for name in rows.columns])[0]
    )
    return str(
        rows.agg(zeroifnull(F.sum(row_hash.cast("decimal(20,0)")))).collect()[0][0]
    )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
