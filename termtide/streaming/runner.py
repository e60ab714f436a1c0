"""Shared file source and checkpoint configuration for the streaming queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from termtide.sinks.outputs import Outputs
from termtide.sources.tables import SCHEMAS, table_path

# By default, Spark ignores files over a week older than the newest it has seen. Late deliveries must never be skipped.
MAX_FILE_AGE = "36500d"


def build_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes each file once, regardless of age, and leaves source files in place."""
    reader = (
        spark.readStream.schema(schema)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("cleanSource", "off")
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up files added to its folder."""
    return build_stream_reader(spark, SCHEMAS[name], files_per_batch).parquet(
        table_path(input_dir, name)
    )


def run_available_now(writer: DataStreamWriter, outputs: Outputs, name: str) -> None:
    """Process all available data, resuming from the checkpoint for ``name``, then stop."""
    checkpoint_path = outputs.path(f"progress/{name}")
    writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    ).start().awaitTermination()


def clone_session(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> SparkSession:
    """Clone the session with config overrides, so stream-specific settings don't affect other jobs."""
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, **conf_overrides}.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session
