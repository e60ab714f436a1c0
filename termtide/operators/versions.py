"""Version history and lineage of the search volume in each history row.

A version is a volume plus the step number and action that stored it, and its source feed row. A row stores its first
version in top-level columns and any others in ``later_versions``, so data and lineage are always written together.

A claim is a candidate version that a step stores if the merge rules allow it. Those rules depend on only one series
and period, so any sequence of loads, backfills and restatements can be applied in a single shuffle, and replayed
with a drop excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_prepend,
    array_union,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    exists,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from termtide.functions.periods import make_period
from termtide.operators.dealing import (
    TASK_COLUMN,
    MonthCounts,
    repartition_by_month,
    group_by_hashed_key,
    partition_sort_key,
)
from termtide.schema import DIMS, HISTORY_KEY

# Actions: the manually maintained sheet, a workbook edit, and the three ways a drop can supply a volume.
HISTORY = "history"
EDIT = "edit"
LOAD = "load"
BACKFILL = "backfill"
RESTATE = "restate"
SOURCE_COLUMNS = ("drop_id", "market", "feed", "feed_row_no")
SOURCE_TYPES = ("bigint", "string", "string", "bigint")
# Maps each version field to the column that stores it for a row's first version.
FIRST_VERSION_COLUMNS = {
    "step": "step",
    "action": "origin",
    "search_volume": "first_volume",
    **dict(zip(SOURCE_COLUMNS, SOURCE_COLUMNS)),
}


def versions_type(volume_type: str) -> str:
    fields = map(
        "{}:{}".format,
        FIRST_VERSION_COLUMNS,
        ("int", "string", volume_type, *SOURCE_TYPES),
    )
    return f"array<struct<{','.join(fields)}>>"


def offered_version(step: Column | int, action: Column | str) -> Column:
    """Build a version struct from an offer's volume and source columns."""
    return struct(
        lit(step).alias("step"),
        lit(action).alias("action"),
        "search_volume",
        *SOURCE_COLUMNS,
    )


def manual_version(step: int, action: str, volume: Column) -> Column:
    """Build a version struct for a manually entered volume, with null source fields."""
    null_source_cols = [
        lit(None).cast(data_type).alias(name)
        for name, data_type in zip(SOURCE_COLUMNS, SOURCE_TYPES)
    ]
    return struct(
        lit(step).alias("step"),
        lit(action).alias("action"),
        volume.alias("search_volume"),
        *null_source_cols,
    )


def stored_versions() -> Column:
    """Return an array of all versions of a stored row, oldest first."""
    first_version = struct(
        *[col(column).alias(field) for field, column in FIRST_VERSION_COLUMNS.items()]
    )
    return coalesce(
        array_prepend("later_versions", first_version), array(first_version)
    )


def last_version(versions: Column | str) -> Column:
    """Return the latest version, which holds the current volume, or null if there is none."""
    return try_element_at(versions, lit(-1))


def version_columns(versions: Column) -> dict[str, Column]:
    """Convert a versions array to the columns stored in a history row."""
    first_version_cols = {
        column: get(versions, 0)[field]
        for field, column in FIRST_VERSION_COLUMNS.items()
    }
    later_versions = when(size(versions) > 1, F.slice(versions, 2, size(versions)))
    return {
        **first_version_cols,
        "later_versions": later_versions,
        "search_volume": last_version(versions)["search_volume"],
    }


def filter_claiming_offers(offers_df: DataFrame) -> DataFrame:
    """Filter offers tagged with ``step`` and ``action`` to those that make a claim. Only loads may have a null volume."""
    return offers_df.filter((col("action") == LOAD) | isnotnull("search_volume"))


def build_claims(offers_df: DataFrame) -> DataFrame:
    """Return the history key and ``claim`` struct of each offer that passes ``filter_claiming_offers``."""
    return filter_claiming_offers(offers_df).select(
        *HISTORY_KEY, _offered_claim().alias("claim")
    )


def build_initial_history(partitioned_df: DataFrame) -> DataFrame:
    """Build a new history from sheet rows and claiming offers, partitioned together by ``repartition_by_month``.

    A single sort selects the last sheet row per key and collects its claims. Claims are applied as in
    ``replay_claims``, but only where they can take effect: only a restatement can change a sheet row.
    """
    is_sheet_row = isnull("step")
    is_backfill = col("action").eqNullSafe(BACKFILL)
    partition_cols = ["_place", *DIMS, "year", "period", TASK_COLUMN]
    order_cols = ["month", "_backfills", "step", desc("row_no")]
    ordered_window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate_key = lag(TASK_COLUMN).over(ordered_window).isNotNull() & lag(
        "month"
    ).over(ordered_window).eqNullSafe(col("month"))
    # Duplicate catalog rows yield identical claims, so the set size is bounded by steps, markets and month spellings.
    window_cols = {
        "_follows": is_duplicate_key,
        "_first_step": F.min(zeroifnull("step")).over(unbounded_window),
        "_claims": collect_set("_claim").over(unbounded_window),
    }
    helper_cols = {
        "_place": partition_sort_key(),
        "period": make_period(),
        "_backfills": is_backfill,
    }
    # Build the claim structs after the sort so they don't add to the data being sorted.
    sorted_df = partitioned_df.withColumns(helper_cols).sortWithinPartitions(
        *partition_cols, *order_cols
    )
    sorted_df = sorted_df.withColumn(
        "_claim", when(~is_sheet_row, _offered_claim())
    ).withColumns(window_cols)
    deduped_df = sorted_df.filter(
        "NOT _follows AND (NOT _backfills OR step = _first_step)"
    )

    sheet_version = manual_version(0, HISTORY, col("search_volume"))
    claims = array_prepend(
        "_claims",
        when(is_sheet_row, _build_claim(sheet_version, lit(None).cast("long"), lit(0))),
    )
    key_claims = sort_array(
        F.filter(claims, lambda claim: claim["month"] == col("month"))
    )
    deduped_df = deduped_df.withColumn(
        "_claims",
        when(
            ~is_sheet_row | array_contains("_claims.version.action", RESTATE),
            key_claims,
        ),
    )
    deduped_df = deduped_df.withColumn(
        "versions",
        coalesce(
            _resolve_claims(col("_claims"), col("_first_step")), array(sheet_version)
        ),
    )
    output_cols = {
        **version_columns(col("versions")),
        "date": when(is_sheet_row, col("date")).otherwise(col("period")),
    }
    return deduped_df.withColumns(output_cols).drop(
        *helper_cols,
        *window_cols,
        TASK_COLUMN,
        "_claim",
        "versions",
        "action",
        "market_rank",
    )


def replay_claims(
    stored_df: DataFrame,
    claims_df: DataFrame,
    undone_drop_ids: Sequence[int] = (),
    month_counts: MonthCounts | None = None,
) -> DataFrame:
    """Replay claims with the stored versions, excluding versions from ``undone_drop_ids``, and return the changed rows.

    The result has the stored columns, the previous versions in ``held`` and the new ones in ``versions``. A row with
    no versions left is flagged ``deleted``. A stored version was already selected by its step, so it is retained even
    if its drop has been archived. ``month_counts`` covers both the stored rows and the claims.
    """
    key_claims = transform(
        stored_versions(),
        lambda version, index: _build_claim(version, lit(None).cast("long"), index),
    )
    key_claims = F.filter(
        key_claims,
        lambda claim: ~claim["version"]["drop_id"]
        .isin(*undone_drop_ids)
        .eqNullSafe(True),
    )
    row_struct = struct(
        stored_df.drop(*DIMS, "year", *version_columns(col("held")))["*"],
        stored_versions().alias("held"),
    )
    offered_df = claims_df.select(*HISTORY_KEY, array("claim").alias("claims"))
    combined_df = stored_df.select(
        *HISTORY_KEY, row_struct.alias("row"), key_claims.alias("claims")
    ).unionByName(offered_df, allowMissingColumns=True)
    # Duplicate catalog rows yield identical claims, so the group size is bounded by steps, markets and month spellings.
    periods_df = group_by_hashed_key(
        repartition_by_month(combined_df, month_counts).withColumn(
            "period", make_period()
        ),
        [*DIMS, "year", "period"],
    ).agg(
        collect_list("row").alias("rows"),
        sort_array(flatten(collect_set("claims"))).alias("claims"),
    )
    keys_df = periods_df.withColumn(
        "month", explode(array_union("rows.month", "claims.month"))
    )
    key_rows, key_claims = (
        F.filter(name, lambda x: x["month"] == col("month"))
        for name in ("rows", "claims")
    )
    versions = _resolve_claims(key_claims, get("claims", 0)["step"])
    # Use a generator rather than a projection so Spark doesn't resolve the claims again for the filter below.
    resolved_cols = inline(
        array(
            struct(
                get(key_rows, 0).dropFields("month").alias("row"),
                versions.alias("versions"),
            )
        )
    )
    changed_df = keys_df.select(*HISTORY_KEY, "period", resolved_cols).filter(
        "versions != coalesce(row.held, array())"
    )
    date = when(isnull("held"), col("period")).otherwise(col("date"))
    output_cols = {
        **version_columns(col("versions")),
        "date": date,
        "deleted": size("versions") == 0,
    }
    return (
        changed_df.select(*HISTORY_KEY, "period", "row.*", "versions")
        .withColumns(output_cols)
        .drop("period")
    )


def build_journal_rows(stored_df: DataFrame) -> DataFrame:
    """Return one row per key and ``version`` number, skipping manual edits that left the volume unchanged."""

    def is_volume_change(version: Column, index: Column) -> Column:
        return (index == 0) | ~version["search_volume"].eqNullSafe(
            get("held", index - 1)["search_volume"]
        )

    versions_df = stored_df.select(
        *HISTORY_KEY, stored_versions().alias("held")
    ).withColumn("versions", F.filter("held", is_volume_change))
    return versions_df.select("*", posexplode("versions").alias("place", "one")).select(
        *HISTORY_KEY,
        (col("place") + 1).alias("version"),
        *[f"one.{field}" for field in ("action", "search_volume", *SOURCE_COLUMNS)],
        get("versions", col("place") + 1)["drop_id"].alias("next_drop_id"),
    )


def history_as_of_drop(
    stored_df: DataFrame, drop_id: int | None, last_step: int
) -> DataFrame:
    """Return a snapshot with only the versions from drops up to ``drop_id`` and manual versions up to ``last_step``."""

    def is_in_snapshot(version: Column) -> Column:
        return (version["drop_id"] <= lit(drop_id)) | (
            version["drop_id"].isNull() & (version["step"] <= last_step)
        )

    # Most rows have a single version, so skip building the array for them.
    has_later_versions = isnotnull("later_versions")
    snapshot_df = stored_df.filter(
        is_in_snapshot(struct("drop_id", "step"))
        | exists("later_versions", is_in_snapshot)
    )
    snapshot_df = snapshot_df.withColumn(
        "versions",
        when(has_later_versions, F.filter(stored_versions(), is_in_snapshot)),
    )
    snapshot_cols = version_columns(col("versions"))
    output_cols = {
        name: when(has_later_versions, value).otherwise(col(name))
        for name, value in snapshot_cols.items()
    }
    return snapshot_df.withColumns(output_cols).drop("versions")


def _offered_claim() -> Column:
    precedence = when(col("action") == LOAD, col("drop_id")).otherwise(
        bitwise_not("drop_id")
    )
    return _build_claim(
        offered_version(col("step"), col("action")), precedence, col("market_rank")
    )


def _build_claim(version: Column, precedence: Column, tiebreaker: Column) -> Column:
    """Build a claim struct that sorts by step, then best first. Stored versions have null precedence and sort first."""
    fields = {
        "step": version["step"],
        "precedence": precedence,
        "tie": tiebreaker,
        "month": col("month"),
    }
    return struct(
        *[value.alias(name) for name, value in fields.items()], version.alias("version")
    )


def _resolve_claims(claims: Column, first_step: Column) -> Column:
    """Resolve one key's sorted claims into versions. ``first_step`` is the earliest step for its series and period."""

    def is_selected(claim: Column, index: Column) -> Column:
        is_first_in_step = ~claim["step"].eqNullSafe(get(claims, index - 1)["step"])
        is_eligible = (claim["version"]["action"] != BACKFILL) | (
            claim["step"] == first_step
        )
        return claim["precedence"].isNull() | (is_first_in_step & is_eligible)

    def apply_version(acc: Column, version: Column) -> Column:
        takes_effect = (
            when(version["action"].isin(LOAD, BACKFILL), size(acc) == 0)
            .when(
                version["action"] == RESTATE,
                ~version["search_volume"].eqNullSafe(last_version(acc).search_volume),
            )
            .otherwise(True)
        )
        return when(takes_effect, array_append(acc, version)).otherwise(acc)

    return aggregate(
        F.filter(claims, is_selected)["version"],
        F.slice(claims["version"], 1, 0),
        apply_version,
    )
