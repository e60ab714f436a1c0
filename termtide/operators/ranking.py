"""Ranks and row numbers within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, shiftright, spark_partition_id

from termtide import scratch
from termtide.operators.joins import null_safe_join, salted_join

BAND_BITS = 12


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered in ``place``. Spark limits each partition before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def add_rank_and_total(
    df: DataFrame, group_cols: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Add ``rank`` (1 plus the number of rows in the group with a greater integer value) and the group's ``total``.

    Ties are counted before sorting, and distinct values are ranked in bands of width 4,096, so no window
    partition holds all of a group's rows. ``id_col`` identifies rows within a group and is used for salting.
    """
    df = scratch.checkpoint(df)
    value_counts = df.groupBy(*group_cols, value_col).agg(count("*").alias("_ties"))
    value_counts = value_counts.withColumn("_band", shiftright(value_col, BAND_BITS))
    bands = value_counts.groupBy(*group_cols, "_band").agg(
        F.sum("_ties").alias("_rows"),
        F.sum(col(value_col).cast("decimal(19,0)") * col("_ties")).alias("_sum"),
    )
    group_window = Window.partitionBy(*group_cols)
    bands = bands.select(
        *group_cols,
        "_band",
        _exclusive_running_sum("_rows", group_window.orderBy(desc("_band"))).alias(
            "_above"
        ),
        F.sum("_sum").over(group_window).alias("total"),
    )
    offset_in_band = _exclusive_running_sum(
        "_ties", Window.partitionBy(*group_cols, "_band").orderBy(desc(value_col))
    )
    ranks = null_safe_join(
        value_counts.withColumn("_within", offset_in_band),
        bands,
        [*group_cols, "_band"],
    ).select(
        *group_cols,
        value_col,
        (col("_above") + col("_within") + 1).alias("rank"),
        "total",
    )
    return salted_join(df, ranks, [*group_cols, value_col], id_col)


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1 using a distributed range sort. ``order`` is ascending and must have no ties."""
    # Range boundaries are sampled, so materialize the partitions before two query plans depend on them.
    partitioned = df.repartitionByRange(*group_cols, *order).withColumn(
        "_slice", spark_partition_id()
    )
    partitioned = scratch.as_table(partitioned, "slices")
    offset = _exclusive_running_sum(
        "count", Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offsets = (
        partitioned.groupBy(*group_cols, "_slice")
        .count()
        .select(*group_cols, "_slice", offset.alias("_offset"))
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*group_cols, "_slice").orderBy(*order)
    )
    numbered = null_safe_join(partitioned, offsets, [*group_cols, "_slice"]).withColumn(
        output_col, col("_offset") + local_row_number
    )
    return numbered.drop("_slice", "_offset")


def _exclusive_running_sum(column: str, window) -> Column:
    return F.sum(column).over(window) - col(column)
