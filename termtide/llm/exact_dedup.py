"""Skew-resistant exact deduplication.

Duplicates are aggregated in three stages: map-side before the shuffle, then by digest and salt, and finally across
the salts of each digest. Every stage groups by the full text. The digest only speeds up comparisons and identifies
the hot keys to salt, so a hash collision cannot merge different texts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from termtide import scratch
from termtide.executors import get_parallelism
from termtide.llm.frames import wrap_in_struct, text_or_empty, unwrap_struct


def group_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group by ``text`` and return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Among identical texts of any length, the row with the highest id is kept. Null text is treated as empty, and null
    ids sort lowest. Duplicate rows are all counted and returned, with exactly one row per text marked as kept.
    Columns other than ``doc_id`` and ``text`` are ignored, and empty input produces an empty result.
    """
    rows = _add_digest_and_salt(docs.select("doc_id", text_or_empty().alias("content")))
    members = sort_array(collect_list(struct("doc_id")), asc=False)
    partial_groups = rows.groupBy("digest", "salt", "content").agg(
        members.alias("members")
    )
    partial_groups = scratch.as_table(
        partial_groups.select(
            monotonically_increasing_id().alias("part"),
            "digest",
            "members",
            col("members")[0]["doc_id"].alias("winner"),
            size("members").cast("long").alias("copies"),
            sha2("content", 256).alias("text_sha256"),
            # Unsalted groups are already complete, so only salted groups need their text for the final aggregation.
            when(col("salt").isNotNull(), col("content")).alias("content"),
        ),
        "copy-groups",
    )
    merged_groups = (
        partial_groups.filter(col("content").isNotNull())
        .groupBy("digest", "content")
        .agg(
            F.max(struct("winner", "part")).alias("best"),
            F.sum("copies").alias("all_copies"),
            collect_list("part").alias("parts"),
        )
        .select(explode("parts").alias("part"), "best", "all_copies")
    )
    exploded = partial_groups.join(merged_groups, "part", "left").select(
        "*", posexplode("members").alias("place", "member")
    )
    return exploded.select(
        "member.doc_id",
        coalesce("best.winner", "winner").alias("keep_id"),
        coalesce("all_copies", "copies").alias("group_size"),
        ((col("place") == 0) & (coalesce("best.part", "part") == col("part"))).alias(
            "kept"
        ),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``group_exact_duplicates`` keeps, with all columns unchanged, shuffling the texts once.

    Ties between rows with the same text and id are broken arbitrarily.
    """
    # Shuffle the text only as the grouping key; the row struct just records whether it was null.
    text_placeholder = when(col("row.text").isNotNull(), "")
    rows = _add_digest_and_salt(
        wrap_in_struct(docs, content=text_or_empty()).withColumn(
            "row", col("row").withField("text", text_placeholder)
        )
    )
    max_id_row = max_by("row", struct("row.doc_id", "row.text")).alias("row")
    unsalted_groups = (
        rows.filter(col("salt").isNull()).groupBy("digest", "content").agg(max_id_row)
    )
    salted_groups = (
        rows.filter(col("salt").isNotNull())
        .groupBy("digest", "salt", "content")
        .agg(max_id_row)
    )
    deduplicated = unsalted_groups.unionByName(
        salted_groups.groupBy("digest", "content").agg(max_id_row)
    )
    return unwrap_struct(
        deduplicated.withColumn(
            "row", col("row").withField("text", concat("row.text", "content"))
        )
    )


def _add_digest_and_salt(rows: DataFrame) -> DataFrame:
    """Add the ``digest`` of ``content``, and a ``salt`` for the most frequent digests.

    Ten digests per task are salted, so any other accounts for under a tenth of a task's rows. The salt is the input
    partition id, which lets each task reduce its duplicates of a text to one row and bounds the ids per salt.
    """
    num_tasks = get_parallelism(rows.sparkSession)
    rows = rows.withColumn("digest", xxhash64("content"))
    duplicate_counts = rows.groupBy("digest").count().filter(col("count") > 1)
    hot_keys = scratch.checkpoint(
        duplicate_counts.orderBy(desc("count"), "digest").limit(10 * num_tasks)
    )
    salt = when(col("count").isNotNull(), spark_partition_id())
    return (
        rows.join(broadcast(hot_keys), "digest", "left")
        .withColumn("salt", salt)
        .drop("count")
    )
