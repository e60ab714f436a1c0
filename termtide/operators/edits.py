"""Cell-level three-way merge of a manually edited copy into a history that has since changed.

Each row has three states, held as structs: the ``base`` the copy was made from, the ``edited`` copy and the ``stored``
row. A state is null if the row is absent from it. Cells that differ from the base overwrite the stored value; all
others are left unchanged.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
    zeroifnull,
)

from termtide.operators.dealing import (
    MonthCounts,
    repartition_by_month,
    group_by_hashed_key,
)
from termtide.operators.versions import last_version, manual_version, version_columns

# A manually added row sets these columns even when blank. Its other blank cells don't overwrite stored values.
REQUIRED_CELLS = ("date", "search_volume")
MERGE_STATES = ("base", "edited", "stored")


def align_states(
    key: Sequence[str], month_counts: MonthCounts | None = None, **states: DataFrame
) -> DataFrame:
    """Return one row per key with a struct of non-key columns for each state, deduplicated by highest ``row_no``."""
    state_dfs = [
        df.select(*key, struct(df.drop(*key)["*"]).alias(name))
        for name, df in states.items()
    ]
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), state_dfs
    )
    last_row_aggs = [
        max_by(name, when(isnotnull(name), zeroifnull(f"{name}.row_no"))).alias(name)
        for name in states
    ]
    return (
        group_by_hashed_key(repartition_by_month(unioned, month_counts), key)
        .agg(*last_row_aggs)
        .select(*key, *states)
    )


def is_edited(column: str) -> Column:
    """Check whether ``column`` was manually set in the edited copy."""
    differs = ~col("edited")[column].eqNullSafe(col("base")[column])
    return isnotnull("edited") & (
        differs | isnull("base") if column in REQUIRED_CELLS else differs
    )


def merged_cell(column: str) -> Column:
    return when(isnull("stored") | is_edited(column), col("edited")[column]).otherwise(
        col("stored")[column]
    )


def has_row_to_merge() -> Column:
    """Check whether there is a row to merge. A row no longer stored is restored only if its volume was edited."""
    return isnotnull("stored") | is_edited("search_volume")


def describe_conflict(
    column: Column, base: Column, edited: Column, stored: Column
) -> Column:
    """Return the column name and the three values as strings if all differ (null-safe comparison), otherwise null."""
    values = [
        value.cast("string").alias(state)
        for state, value in zip(MERGE_STATES, (base, edited, stored))
    ]
    any_equal = (
        base.eqNullSafe(edited) | base.eqNullSafe(stored) | edited.eqNullSafe(stored)
    )
    return when(
        isnotnull("edited") & ~any_equal, struct(column.alias("column"), *values)
    )


def merge_edits(
    aligned: DataFrame, value_columns: Sequence[str], step: int, action: str
) -> DataFrame:
    """Return the rows that the edits update, insert or mark as ``deleted``. ``stored.held`` is the version history."""
    stored_versions = col("stored.held")
    new_version = manual_version(step, action, col("edited.search_volume"))
    latest = last_version(stored_versions)
    is_recorded = latest["action"].eqNullSafe(action) & latest[
        "search_volume"
    ].eqNullSafe(col("edited.search_volume"))
    is_new = is_edited("search_volume") & ~is_recorded
    versions = (
        when(stored_versions.isNull(), array(new_version))
        .when(is_new, array_append(stored_versions, new_version))
        .otherwise(stored_versions)
    )
    differences = [
        ~merged_cell(name).eqNullSafe(col("stored")[name]) for name in value_columns
    ]
    changed = aligned.filter(
        has_row_to_merge()
        & reduce(Column.__or__, differences, is_new | isnull("edited"))
    )
    updates = {
        **{name: merged_cell(name) for name in value_columns},
        **version_columns(col("versions")),
    }
    rows = changed.select(
        "*", "stored.*", versions.alias("versions"), isnull("edited").alias("deleted")
    )
    return rows.withColumns(updates).drop(*MERGE_STATES, "held", "versions")
