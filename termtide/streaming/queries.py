"""Entry points for streaming queries over an input folder that receives new files.

Each call processes the data that has arrived since the last call with the same ``output_dir``, then stops.
"""

from pyspark.sql import DataFrame, SparkSession

from termtide.layout import STANDARD_LAYOUT, Layout
from termtide.plans.inputs import Inputs
from termtide.sinks.outputs import Outputs
from termtide.sources.tables import FEED_TABLES
from termtide.streaming import drops, rows
from termtide.streaming.runner import read_table_stream

# Cap the feed files per micro-batch so little work is lost if a run is interrupted during a large backlog.
FILES_PER_BATCH = 5_000


def ingest_new_drops(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Load each drop registered in ``feed_files`` into the history exactly once, without deleting the drop."""
    feed_files_stream = read_table_stream(spark, input_dir, "feed_files")
    return drops.ingest_drops(
        feed_files_stream,
        Inputs.read(spark, input_dir, layout),
        Outputs(spark, output_dir),
    )


def stream_workbook_drops(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Scan all accounts' drop folders for newly delivered workbooks and load each drop exactly once."""
    return drops.ingest_account_drops(
        spark, input_dir, Outputs(spark, output_dir), layout
    )


def stream_latest_volumes(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Maintain a lookup table of the latest volume per keyword. Feed rows may arrive out of order."""
    return rows.latest_volumes(
        _with_streamed_feeds(spark, input_dir), Outputs(spark, output_dir)
    )


def stream_delivery_monitor(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Count incoming feed rows and data quality issues per day, feed and market to detect bad deliveries early."""
    inputs = Inputs.read(spark, input_dir).replacing(
        **_read_feed_streams(rows.build_counts_session(spark), input_dir)
    )
    return rows.delivery_counts(inputs, Outputs(spark, output_dir))


def stream_volume_alerts(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Alert on anomalous volumes as they arrive, since a rerun can't correct a month that is already loaded."""
    return rows.volume_alerts(
        _with_streamed_feeds(spark, input_dir), Outputs(spark, output_dir)
    )


def _with_streamed_feeds(spark: SparkSession, input_dir: str) -> Inputs:
    return Inputs.read(spark, input_dir).replacing(
        **_read_feed_streams(spark, input_dir)
    )


def _read_feed_streams(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table_stream(spark, input_dir, name, FILES_PER_BATCH)
        for name in FEED_TABLES
    }
