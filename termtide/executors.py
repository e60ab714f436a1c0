"""Utilities for distributing code and work to executors and their Python workers."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files
from importlib.resources.abc import Traversable
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from termtide import scratch
from termtide.folder import Folder

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package once per SparkContext so tasks can import it even if it isn't installed on the cluster."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, files(__package__), __package__)
        scratch_dir = scratch.new_scratch_dir(spark, "package")
        zip_name = f"{__package__}-tasks.zip"
        Folder(spark, scratch_dir).write(zip_name, buffer.getvalue())
        spark.sparkContext.addPyFile(quote(f"{scratch_dir}/{zip_name}", safe="/:@"))
        _shipped_contexts.add(spark.sparkContext)


def _add_sources(archive: zipfile.ZipFile, package: Traversable, prefix: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(rows: DataFrame, *columns: str, at_least: int = 1) -> DataFrame:
    """Repartition small but compute-heavy data that adaptive query execution would coalesce into a few tasks."""
    return rows.repartition(max(get_parallelism(rows.sparkSession), at_least), *columns)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in order.

    Running small jobs sequentially would underutilize the cluster.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
