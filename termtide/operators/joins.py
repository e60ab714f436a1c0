"""Null-safe joins, salted joins for skewed keys, and broadcast joins for small lookup tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from termtide import scratch
from termtide.executors import get_parallelism

SMALL_ROWS = 20_000
BROADCAST_THRESHOLD_BYTES = 8 << 20

# A key is hot if it has at least this many rows, and at least a tenth of the average rows per task.
HOT_ROWS = 10_000


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left-sided equi-join, keeping the left side's key columns."""
    right_aliases = {name: f"_right_{name}" for name in key}
    conditions = [f"{name} <=> {right_aliases[name]}" for name in key]
    string_keys = [
        name for name, dtype in left.dtypes if name in key and dtype == "string"
    ]
    if len(string_keys) > 1:
        # A sort-merge join sorts much faster on a hash than on strings with common prefixes.
        conditions.insert(
            0,
            f"xxhash64({', '.join(string_keys)}) = xxhash64({', '.join(map(right_aliases.get, string_keys))})",
        )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(" AND ".join(conditions)), how
    ).drop(*right_aliases.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a ``null_safe_join`` with salting to handle key skew on the left side.

    A first pass over the key hashes detects hot keys. Their left rows are distributed across tasks by hashing the
    ``salt_by`` column, and only their right rows are replicated per salt. Spark's built-in skew handling uses
    compressed size, which underestimates the near-identical rows of a hot key.
    """
    return salted_join_with_hot_keys(
        build_hot_key_condition(left, key), left, right, key, salt_by, how
    )


def salted_join_with_hot_keys(
    is_hot: Column | None,
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a ``salted_join`` with known hot keys, given as a condition on a subset of the key columns."""
    if is_hot is None:
        return null_safe_join(left, right, key, how)
    # Salts are hash-partitioned, so several per task are needed to balance the load.
    num_salts = when(is_hot, 4 * get_parallelism(left.sparkSession)).otherwise(1)
    salted_left = left.withColumn("_salt", pmod(F.hash(salt_by), num_salts))
    replicated_right = right.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return null_safe_join(salted_left, replicated_right, [*key, "_salt"], how).drop(
        "_salt"
    )


def build_hot_key_condition(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Build a condition matching the hot keys (at most ten per task), or return ``None`` if there are none."""
    parallelism = get_parallelism(rows.sparkSession)
    key_hash = xxhash64(
        *[col(name).cast(dtype) for name, dtype in rows.select(*key).dtypes]
    )
    # The rollup's grand total is the largest count, so it sorts first.
    key_counts = (
        rows.select(key_hash.alias("hash"))
        .rollup("hash")
        .count()
        .orderBy(desc("count"), "hash")
    )
    top_counts = key_counts.where(col("count") >= HOT_ROWS).take(1 + 10 * parallelism)
    hot_hashes = [
        hash_value
        for hash_value, count in top_counts[1:]
        if count >= top_counts[0]["count"] / parallelism / 10
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a ``null_safe_join``, broadcasting the lookup table if it is small and salting hot keys otherwise."""
    lookup = materialize_lookup(lookup)
    if lookup.isLocal():
        return null_safe_join(rows, broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, salt_by, how)


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint a lookup table for reuse, and convert it to a local relation if its observed size is small."""
    observation = Observation()
    size_bytes = zeroifnull(F.sum(octet_length(to_json(struct("*")))))
    checkpointed = scratch.checkpoint(
        rows.observe(observation, F.count("*").alias("rows"), size_bytes.alias("bytes"))
    )
    if (
        observation.get["rows"] > SMALL_ROWS
        or observation.get["bytes"] > BROADCAST_THRESHOLD_BYTES
    ):
        return checkpointed
    return rows.sparkSession.createDataFrame(
        checkpointed.toArrow(), checkpointed.schema
    )


def to_local_relation(rows: DataFrame) -> DataFrame:
    """Materialize a selection from a local relation as a new one. Spark can ``collect`` it without starting a job."""
    table = pa.Table.from_pylist(
        [row.asDict(recursive=True) for row in rows.collect()],
        to_arrow_schema(rows.schema),
    )
    return rows.sparkSession.createDataFrame(table, rows.schema)


def broadcast_if_local(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a local relation (see ``materialize_lookup``). Other tables are left to a shuffle join."""
    return broadcast(rows) if rows.isLocal() else rows
