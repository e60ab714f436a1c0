"""Streaming jobs over individual feed rows, which may arrive out of order and arbitrarily late.

Both feed tables in ``inputs`` are streaming DataFrames; the other tables are read at the start of each run.
"""

from collections.abc import Callable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    to_date,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from termtide import scratch
from termtide.operators.drops import tag_market
from termtide.operators.feeds import union_feeds
from termtide.operators.history import keyword_volumes
from termtide.operators.joins import (
    broadcast_if_local,
    null_safe_join,
    materialize_lookup,
    salted_join,
)
from termtide.operators.keywords import lower_keywords, drop_missing_keywords
from termtide.operators.rows import keep_last
from termtide.plans.inputs import Inputs
from termtide.schema import FEED_ROW_KEY, SECONDARY
from termtide.sinks.outputs import Outputs
from termtide.sinks.table import ParquetTable
from termtide.streaming.runner import run_available_now, clone_session

# Partial aggregation leaves few rows to shuffle, and each state partition writes a file per micro-batch.
STATE_PARTITIONS = 4
FILE_KEY = ["file_id", "feed"]
FILE_BUCKETS = 4

LATEST_VOLUMES_SCHEMA = (
    "market string, keywords string, period date, drop_id bigint, feed string, row_no bigint, search_volume bigint, "
    "compacted boolean"
)
# Compact a market after a run once this fraction of its rows is uncompacted, amortizing the rewrite over them.
COMPACTION_RATIO = 0.25

BASELINE_MONTHS, MIN_BASELINE_MONTHS = 12, 6
BASELINES_SCHEMA = (
    "country string, keywords string, period date, total decimal(29,0), months tinyint"
)


def latest_volumes(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Update and return the table of the latest volume per market and keyword.

    Each micro-batch only appends its latest row per key; these are merged with the stored rows on read. Ordering
    depends on row values rather than arrival time, so late or replayed batches give the same result.
    """
    key = ["market", "keywords"]
    order_by = ["period", "drop_id", col("feed") == SECONDARY, "row_no"]
    table = ParquetTable(
        outputs.spark,
        outputs.path("latest_volumes"),
        StructType.fromDDL(LATEST_VOLUMES_SCHEMA),
        key,
        ["market"],
    )

    def append_latest(batch: DataFrame) -> None:
        batch = lower_keywords(drop_missing_keywords(batch)).withColumn(
            "compacted", lit(False)
        )
        table.append(keep_last(batch.select(*table.schema.names), key, order_by))

    _process_feed_stream(inputs, outputs, "latest_volumes", append_latest)
    uncompacted_ratios = (
        table.read()
        .groupBy("market")
        .agg(avg((~col("compacted")).cast("int")).alias("share"))
    )
    if partitions_to_compact := table.partitions_of(
        uncompacted_ratios.filter(col("share") >= COMPACTION_RATIO)
    ):
        table.replace_partitions(
            keep_last(table.read(partitions_to_compact), key, order_by).withColumn(
                "compacted", lit(True)
            )
        )
    return keep_last(table.read().drop("compacted"), key, order_by)


def build_counts_session(spark: SparkSession) -> SparkSession:
    """Create the session used to read the input streams for ``delivery_counts``."""
    return clone_session(spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)})


def delivery_counts(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Update and return running counts of rows and data quality issues per day, feed and market.

    The state store and the output table hold totals per file, so rows are counted even if they arrive before their
    file's metadata. Upserting a total is idempotent.
    """
    metrics = {
        "row_count": count("*"),
        "missing_keywords": count_if(isnull("keywords")),
        "missing_volumes": count_if(isnull("volume_cell")),
        "malformed_volumes": count("volume_cell") - count("search_volume"),
        "total_volume": zeroifnull(F.sum("search_volume")),
    }
    counts = (
        _read_feed_rows(inputs)
        .groupBy(*FILE_KEY)
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    counts = counts.withColumn("bucket", pmod("file_id", FILE_BUCKETS))
    table = ParquetTable(
        outputs.spark,
        outputs.path("delivery_counts"),
        counts.schema,
        FILE_KEY,
        ["bucket"],
    )

    def upsert_counts(updated_counts: DataFrame, _batch_id: int) -> None:
        table.upsert(scratch.checkpoint(updated_counts))

    run_available_now(
        counts.writeStream.outputMode("update").foreachBatch(upsert_counts),
        outputs,
        "delivery_counts",
    )
    files = tag_market(inputs.files).withColumn("delivery_day", to_date("delivered_at"))
    daily_groups = (
        table.read().join(files, FILE_KEY).groupBy("delivery_day", "feed", "market")
    )
    return daily_groups.agg(*[F.sum(name).alias(name) for name in metrics])


def volume_alerts(inputs: Inputs, outputs: Outputs, factor: int = 3) -> DataFrame:
    """Append an alert for each volume at least ``factor`` times higher or lower than its baseline; return all alerts."""
    tracked_keywords = inputs.entries.select("market", "country", "keywords").distinct()
    baselines = scratch.as_table(
        null_safe_join(
            _get_or_create_baselines(inputs, outputs),
            tracked_keywords,
            ["country", "keywords"],
        ),
        "baselines",
    )
    join_key = ["market", "keywords", "period"]
    schema_template = _detect_anomalies(
        inputs.feed_rows.join(baselines, join_key), factor
    )
    table = outputs.table(
        "volume_alerts",
        schema_template,
        [*FEED_ROW_KEY, "country"],
        partition_by=["drop_id"],
    )

    def append_alerts(batch: DataFrame) -> None:
        batch = lower_keywords(batch).select(
            *FEED_ROW_KEY, "keywords", "period", "search_volume"
        )
        alerts = scratch.checkpoint(
            _detect_anomalies(salted_join(batch, baselines, join_key, "row_no"), factor)
        )
        table.insert_missing(alerts, table.partitions_of(alerts))

    _process_feed_stream(inputs, outputs, "volume_alerts", append_alerts)
    return table.read()


def _read_feed_rows(inputs: Inputs) -> DataFrame:
    return union_feeds(
        inputs.table("primary_feed"), inputs.table("secondary_feed"), inputs.layout
    )


def _process_feed_stream(
    inputs: Inputs, outputs: Outputs, name: str, sink: Callable[[DataFrame], None]
) -> None:
    """Send incoming rows from accepted files to ``sink`` with at-least-once semantics.

    A row can arrive before the metadata of its file or, for a secondary file, of the matching primary file. Such rows
    are buffered and forwarded by the first run that can validate their file.
    """
    feed_rows = _read_feed_rows(inputs)
    accepted_files = broadcast_if_local(inputs.accepted)
    pending_table = ParquetTable(
        outputs.spark,
        outputs.path(f"parked/{name}"),
        feed_rows.schema,
        [*FILE_KEY, "row_no"],
        ["file_id"],
    )
    unpaired_files = inputs.inspected.filter(
        col("sound") & ~col("paired") & (col("feed") == SECONDARY)
    )
    resolved_files = inputs.files.select("file_id").join(
        unpaired_files, "file_id", "left_anti"
    )
    resolved_files = broadcast_if_local(materialize_lookup(resolved_files))

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        sink(batch.join(accepted_files, FILE_KEY))
        pending_table.append(batch.join(resolved_files, "file_id", "left_anti"))

    if pending_table.folder.exists() and (
        ready_partitions := pending_table.partitions_of(
            pending_table.read().join(resolved_files, "file_id", "left_semi")
        )
    ):
        sink(
            pending_table.read(ready_partitions)
            .distinct()
            .join(accepted_files, FILE_KEY)
        )
        pending_table.replace_partitions(
            pending_table.read([]), also_empty=ready_partitions
        )
    run_available_now(feed_rows.writeStream.foreachBatch(process_batch), outputs, name)


def _detect_anomalies(volumes: DataFrame, factor: int) -> DataFrame:
    # Compare sums instead of means so rounding can't misclassify a volume exactly at the threshold.
    total = col("total")
    scaled_volume = col("search_volume").cast("decimal(19,0)") * col("months")
    direction = when(scaled_volume >= total * factor, "high").when(
        scaled_volume * factor <= total, "low"
    )
    baseline = total.cast("double") / col("months")
    alerts = volumes.withColumns({"baseline": baseline, "direction": direction}).filter(
        isnotnull("direction")
    )
    return alerts.select(
        *FEED_ROW_KEY,
        "country",
        "keywords",
        "period",
        "search_volume",
        "baseline",
        "direction",
    )


def compute_baselines(history: DataFrame, periods: Sequence[date]) -> DataFrame:
    """Return the ``total`` volume and count of ``months`` over the preceding 12 months per country, keyword and period."""
    month_offset = explode(sequence(lit(1), lit(BASELINE_MONTHS)))
    target_periods = history.sparkSession.createDataFrame(
        pa.table({"wanted": pa.array(periods, pa.date32())})
    )
    lookback_periods = target_periods.withColumn("back", month_offset).withColumn(
        "period", add_months("wanted", -col("back"))
    )
    years = sorted(
        {period.year - year_offset for period in periods for year_offset in (0, 1)}
    )
    return (
        keyword_volumes(history.filter(col("year").isin(years)))
        .join(broadcast_if_local(materialize_lookup(lookback_periods)), "period")
        .groupBy("country", "keywords", col("wanted").alias("period"))
        .agg(
            F.sum(col("volume").cast("decimal(19,0)")).alias("total"),
            count("*").cast("byte").alias("months"),
        )
        .filter((col("months") >= MIN_BASELINE_MONTHS) & (col("total") > 0))
    )


def _get_or_create_baselines(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Return the baselines, storing each month's on first delivery so restarts neither change nor recompute them."""
    key = ["country", "keywords", "period"]
    table = ParquetTable(
        outputs.spark,
        outputs.path("alert_baselines"),
        StructType.fromDDL(BASELINES_SCHEMA),
        key,
        ["period"],
    )
    if new_periods := [
        period for period in inputs.periods if not table.has_partition(period)
    ]:
        table.replace_partitions(compute_baselines(inputs.history, new_periods))
    return table.read()
