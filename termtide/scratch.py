"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. The config is optional only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and urlparse(configured_dir).path in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="termtide-"))
    elif not current_dir:
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A location in the shared folder that nothing has used yet."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the rows in a reliable checkpoint that survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def as_table(
    rows: DataFrame, purpose: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Materialize like ``checkpoint``, but as Parquet, so downstream plans get size statistics and column pruning."""
    spark = rows.sparkSession
    path = new_scratch_dir(spark, purpose)
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
