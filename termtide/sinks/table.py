"""Crash-safe, retryable writes to plain Parquet tables."""

import json
import logging
import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from termtide import scratch
from termtide.folder import Folder
from termtide.operators.joins import (
    broadcast_if_local,
    null_safe_join,
    materialize_lookup,
)
from termtide.operators.rows import fingerprint, quoted

log = logging.getLogger(__name__)

# Readers skip directories that start with an underscore. A replacement is staged under WRITING and moved
# to READY once complete. The partitions it replaces are archived under REPLACED.
WRITING = "_writing"
READY = "_ready"
REPLACED = "_replaced"
# Spark task output awaiting job commit. If left behind, the next append would commit it along with its own rows.
UNCOMMITTED_DIR = "_temporary"
COLUMNS_FILE = "_columns.json"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Keywords rarely repeat within a file, so dictionary encoding helps little and file size depends on the codec.
COMPRESSION = "zstd"


class ParquetTable:
    """A directory of Parquet files with one row per ``key``. Supports only one writer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema.toNullable()
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.folder = Folder(spark, path)

    @classmethod
    def for_rows(
        cls,
        df: DataFrame,
        path: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        """Return the table at ``path``, using the schema of ``df``."""
        return cls(df.sparkSession, path, df.schema, key, partition_by)

    def has_partition(self, *values) -> bool:
        """Return whether a committed partition with these values exists."""
        return bool(self._partitions("", [values]))

    def stored_schema(self) -> StructType:
        """Return the schema of the first write or latest replacement (empty if new) without opening data files."""
        schema_files = [
            name
            for name in (f"{READY}/{COLUMNS_FILE}", COLUMNS_FILE)
            if self.folder.exists(name)
        ]
        return (
            StructType.fromJson(json.loads(self.folder.read(schema_files[0])))
            if schema_files
            else StructType()
        )

    def read(self, partitions: Iterable[tuple] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others.

        Partitions that an interrupted replacement has not yet committed are read from ``READY``.
        """
        requested = None if partitions is None else list(partitions)
        staged_dirs = self._partitions(READY, requested)
        if requested is None and not staged_dirs:
            committed_dirs = [""] if self.folder.exists() else []
        else:
            committed_dirs = [
                name
                for name in self._partitions("", requested)
                if name not in staged_dirs
            ]
        df = self._scan(self.path, committed_dirs)
        return (
            df.union(self._scan(f"{self.path}/{READY}", staged_dirs))
            if staged_dirs
            else df
        )

    def append(self, df: DataFrame, rebalance: bool = True) -> int:
        """Append rows whose keys are known to be new, and return the number written.

        Rebalancing costs a shuffle, but avoids each task writing a small file into every partition.
        """
        self.recover()
        if not self.folder.exists(COLUMNS_FILE):
            self.folder.write(COLUMNS_FILE, self.schema.json().encode())
        return self._write(df, self.path, rebalance)

    def insert_missing(
        self,
        df: DataFrame,
        partitions: Iterable[tuple] | None = None,
        dealt: bool = False,
    ) -> int:
        """Insert rows whose key is not in the table. A retry completes an interrupted write without duplicates.

        If the rows are known to fall into certain ``partitions``, only those are checked for existing keys. Set
        ``dealt`` if ``df`` is already partitioned to match the table, to skip the shuffle when the table is new.
        """
        self.recover()
        if self.folder.exists():
            return self.append(
                null_safe_join(df, self.read(partitions), self.key, "left_anti")
            )
        return self.append(df, rebalance=not dealt)

    def partitions_of(self, df: DataFrame) -> list[tuple]:
        """Collect the distinct partition values in ``df``, one entry per partition directory."""
        return df.select(*self.partition_by).distinct().collect()

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows, which must be unique by key.

        Only affected partitions are rewritten. ``df`` is read repeatedly, so it should be cheap or materialized.
        Rows where the optional ``deleted`` column is true delete their key instead.
        """
        self.recover()
        if affected_partitions := self.partitions_of(df):
            retained_df = null_safe_join(
                self.read(affected_partitions),
                df.select(*self.key),
                self.key,
                "left_anti",
            )
            upserts_df = df.filter("NOT deleted") if "deleted" in df.columns else df
            self.replace_partitions(
                retained_df.union(upserts_df.select(*self._columns())),
                also_empty=affected_partitions,
            )

    def replace_where(self, scope: DataFrame | None, df: DataFrame) -> None:
        """Store the rows in place of those with their key, and of all that match a row of ``scope`` in its columns.

        The rows must lie within the scope; ``None`` is the whole table. Only partitions that change are rewritten.
        """
        if not self.folder.exists():
            self.append(df)
            return
        self.recover()
        df = scratch.as_table(df.select(*self._columns()), "replacements")
        dfs_by_sign = {
            1: df,
            -1: (
                self.read()
                if scope is None
                else null_safe_join(self.read(), scope, scope.columns, "left_semi")
            ),
        }
        checksum = fingerprint(self._columns())[0].cast("decimal(20,0)")
        new_df, old_df = (
            side.select(*self.partition_by, (sign * checksum).alias("_sum"))
            for sign, side in dfs_by_sign.items()
        )
        checksum_diffs = (
            new_df.union(old_df)
            .groupBy(*self.partition_by)
            .agg(F.sum("_sum").alias("_sum"))
        )
        changed_partitions_df = materialize_lookup(
            checksum_diffs.filter(col("_sum") != 0).drop("_sum")
        )
        if partitions := changed_partitions_df.collect():
            df = null_safe_join(
                df,
                broadcast_if_local(changed_partitions_df),
                self.partition_by,
                "left_semi",
            )
            if scope is not None:
                out_of_scope_df = null_safe_join(
                    self.read(partitions), scope, scope.columns, "left_anti"
                )
                df = null_safe_join(out_of_scope_df, df, self.key, "left_anti").union(
                    df
                )
            self.replace_partitions(df, also_empty=partitions)

    def replace_partitions(
        self, df: DataFrame, also_empty: Iterable[tuple] = (), rebalance: bool = True
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate those in ``also_empty`` that receive no rows."""
        self.recover()
        staging_dir = f"{WRITING}/{uuid.uuid4().hex}"
        self._write(df, f"{self.path}/{staging_dir}", rebalance)
        for partition in self._partitions("", also_empty):
            self.folder.make(f"{staging_dir}/{partition}")
        self.folder.write(f"{staging_dir}/{COLUMNS_FILE}", self.schema.json().encode())
        self.folder.move(staging_dir, READY)
        self.recover()

    def recover(self) -> None:
        """Archive uncommitted output from an interrupted append and finish committing any fully staged replacement."""
        archive_dir = f"{REPLACED}/{uuid.uuid4().hex}"
        if self.folder.exists(UNCOMMITTED_DIR):
            self.folder.move(UNCOMMITTED_DIR, f"{archive_dir}/{UNCOMMITTED_DIR}")
        if not self.folder.exists(READY):
            return
        for name in self._partitions(READY) + [COLUMNS_FILE] * self.folder.exists(
            f"{READY}/{COLUMNS_FILE}"
        ):
            if self.folder.exists(name):
                self.folder.move(name, f"{archive_dir}/{name}")
            self.folder.move(f"{READY}/{name}", name)
        self.folder.move(READY, f"{archive_dir}/{READY}")

    def _write(self, df: DataFrame, path: str, rebalance: bool = True) -> int:
        observation = Observation()
        df = df.select(*self._columns())
        if rebalance and self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.mode("append").partitionBy(*self.partition_by).parquet(
            path, compression=COMPRESSION
        )
        count = observation.get["rows"]
        log.info("Wrote %d rows to %s", count, self.path)
        return count

    def _scan(self, base_path: str, partition_dirs: list[str]) -> DataFrame:
        if not partition_dirs:
            return (
                self.spark.range(0)
                .select(lit(None).cast(self.schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        reader = self.spark.read.schema(self.schema).option("basePath", base_path)
        return reader.parquet(
            *[f"{base_path}/{name}" for name in partition_dirs]
        ).select(*self._columns())

    def _columns(self) -> list[str]:
        return list(map(quoted, self.schema.names))

    def _partitions(
        self, base_path: str, values: Iterable[tuple] | None = None
    ) -> list[str]:
        """List the partition directories under ``base_path``, optionally filtered to the given values."""
        partition_dirs = {(): ""} if self.folder.exists(base_path) else {}
        for column in self.partition_by:
            partition_dirs = {
                (
                    *parent_values,
                    unquote(name.partition("=")[2]),
                ): f"{parent_dir}/{name}".lstrip("/")
                for parent_values, parent_dir in partition_dirs.items()
                for name in self.folder.subfolders(f"{base_path}/{parent_dir}")
                if name.startswith(f"{column}=")
            }
        if values is None:
            return list(partition_dirs.values())
        requested = {
            tuple(NULL_PARTITION if part in (None, "") else str(part) for part in value)
            for value in values
        }
        return [name for value, name in partition_dirs.items() if value in requested]
