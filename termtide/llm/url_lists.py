"""Point-in-time matching of crawled URLs against blocklists and allowlists, as of each URL's fetch time.

A list is a log of timestamped entries. A pattern such as ``example.com`` matches that host and its subdomains, while
``example.com/ads`` matches only the paths at or below ``/ads`` on them. Schemes, user info, ports, queries, fragments,
empty path segments and host case are ignored in both patterns and URLs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    call_function,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    lag,
    lead,
    least,
    length,
    lit,
    reverse,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    substr,
    substring_index,
)

from termtide import scratch
from termtide.llm.frames import wrap_in_struct, unwrap_struct
from termtide.llm.urls import extract_host_labels, extract_path_segments
from termtide.operators.joins import lookup_join, salted_join

# In ascending order of precedence, used to break ties between otherwise equal entries.
ACTIONS = ("remove", "allow", "block")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries (``list_name``, ``pattern``, ``action``, ``listed_at``, optional ``expires_at``) to intervals.

    An entry is valid from its timestamp (inclusive) until its expiry or the next entry for the same list and pattern
    (exclusive); ``valid_to`` is null if there is neither. A ``remove`` only closes the previous entry's interval.
    Timestamp ties are broken by action (block, then allow, then remove) and then by the latest expiry. Entries without
    a host, a timestamp or a known action are dropped. So are consecutive duplicates, which reduces daily snapshots of
    a list to their changes. A null list name is treated like any other name.
    """
    labels = extract_host_labels(col("pattern"))
    segments = extract_path_segments(col("pattern"))
    expiry = (col("expires_at") if "expires_at" in entries.columns else lit(None)).cast(
        "timestamp"
    )
    valid_entries = entries.select(
        "list_name",
        _build_rule_key(labels, segments).alias("rule"),
        size(labels).alias("host_depth"),
        size(segments).alias("path_depth"),
        col("listed_at").cast("timestamp").alias("valid_from"),
        struct(
            array_position(lit(list(ACTIONS)), col("action")).alias("precedence"),
            expiry.isNull().alias("lasting"),
            expiry.alias("expires_at"),
            "action",
        ).alias("entry"),
    ).filter("host_depth > 0 AND valid_from IS NOT NULL AND entry.precedence > 0")
    # Keeping one entry per timestamp bounds each window partition by the number of list versions.
    deduplicated = valid_entries.groupBy(*valid_entries.drop("entry").columns).agg(
        F.max("entry").alias("entry")
    )
    rule_window = Window.partitionBy("list_name", "rule").orderBy("valid_from")
    changes = deduplicated.withColumn(
        "repeats", col("entry").eqNullSafe(lag("entry").over(rule_window))
    )
    valid_to = least(lead("valid_from").over(rule_window), "entry.expires_at")
    intervals = changes.filter("NOT repeats").withColumns(
        {"valid_to": valid_to, "action": col("entry.action")}
    )
    effective_intervals = intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )
    return effective_intervals.drop("entry", "repeats")


def apply_url_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the winning list entry to each capture, matching its ``url`` as of ``fetched_at``.

    The entry columns are ``action``, ``list_name``, ``rule``, ``valid_from`` and ``valid_to``. Among entries valid at
    fetch time, the longest host wins, then the longest path. Ties are broken by block over allow, then the latest
    entry, then the greatest list name. A capture with no matching entry, URL or fetch time is not blocked. All rows
    are preserved, including duplicates, and existing columns with the same names are overwritten. Either input may be
    empty.
    """
    intervals = scratch.as_table(build_validity_intervals(entries), "list-intervals")
    max_host_depth, max_path_depth = intervals.agg(
        F.max("host_depth"), F.max("path_depth")
    ).first()
    # Truncate URLs to the maximum rule depth, since deeper labels and segments cannot affect the match.
    labels = reverse(
        F.slice(reverse(extract_host_labels(col("url"))), 1, max_host_depth or 0)
    )
    segments = F.slice(extract_path_segments(col("url")), 1, max_path_depth or 0)
    wrapped = wrap_in_struct(
        captures,
        place=_build_rule_key(labels, segments),
        fetched_at=col("fetched_at").cast("timestamp"),
    )

    lookup_keys = wrapped.select("place", "fetched_at").distinct()
    candidates = _explode_candidate_rules(lookup_keys).withColumn(
        "visit", F.hash(*lookup_keys.columns)
    )
    active_matches = lookup_join(candidates, intervals, ["rule"], "visit").filter(
        "valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)"
    )
    priority = struct(
        "host_depth",
        "path_depth",
        "action",
        "valid_from",
        "list_name",
        "rule",
        "valid_to",
    )
    best_matches = active_matches.groupBy("place", "fetched_at").agg(
        F.max(priority).alias("entry")
    )

    joined = salted_join(
        wrapped.withColumn("task", spark_partition_id()),
        best_matches,
        lookup_keys.columns,
        "task",
        "left",
    )
    joined = joined.select(
        "row", "entry.*", col("entry.action").eqNullSafe("block").alias("blocked")
    )
    return unwrap_struct(
        joined, "blocked", "action", "list_name", "rule", "valid_from", "valid_to"
    )


def _explode_candidate_rules(lookup_keys: DataFrame) -> DataFrame:
    """Emit a ``rule`` join key for every host suffix and path prefix pair, so that matching becomes an equi-join."""
    host = substring_index("place", "/", 1)
    exploded_hosts = lookup_keys.withColumn(
        "labels", explode(sequence(lit(1), size(split(host, r"\."))))
    )
    rules = exploded_hosts.withColumn(
        "parts", explode(sequence(lit(1), size(split("place", "/"))))
    )
    host_suffix = call_function("substring_index", host, lit("."), -col("labels"))
    path_prefix = substr(expr("substring_index(place, '/', parts)"), length(host) + 1)
    return rules.select(
        *lookup_keys.columns, concat(host_suffix, path_prefix).alias("rule")
    )


def _build_rule_key(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)
