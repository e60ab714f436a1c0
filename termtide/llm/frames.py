"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

MIN_LONG = -(1 << 63)


def text_or_empty(name: str = "text") -> Column:
    """Return the column as a string, replacing nulls with empty strings."""
    return coalesce(col(name).cast("string"), lit(""))


def collection_literal(value, data_type: str) -> Column:
    """Build a single literal from a list or dict, avoiding the per-element JVM calls that ``lit`` makes."""
    return from_json(lit(json.dumps(value)), data_type)


def deterministic_uniform(seed: int | str, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def wrap_in_struct(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct alongside ``extra_columns`` to avoid name collisions."""
    return rows.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in extra_columns.items()],
    )


def unwrap_struct(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_columns``, which replace any fields of the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return rows.select(
        *[col("row")[name].alias(name) for name in names], *extra_columns
    )


def with_range_index(
    rows: DataFrame, key_columns: Sequence[str], starts: Sequence[Sequence[int]]
) -> DataFrame:
    """Add ``range``: the index of the last of the sorted ``starts`` at or below the row's bigint key, or 0 if none.

    Uses binary search over an array literal, so no join or shuffle is needed.
    """
    fields = ", ".join(f"{name}: bigint" for name in key_columns)
    bounds = collection_literal(
        [dict(zip(key_columns, start)) for start in starts], f"array<struct<{fields}>>"
    )
    steps = collection_literal(
        [1 << bit for bit in reversed(range(len(starts).bit_length()))], "array<int>"
    )

    def advance(position: Column, step: Column) -> Column:
        return when(
            struct(*key_columns) >= get(bounds, position + step), position + step
        ).otherwise(position)

    return rows.withColumn("range", aggregate(steps, lit(0), advance))
