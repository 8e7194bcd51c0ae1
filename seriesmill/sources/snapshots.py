"""Versioned snapshots of staged tables on shared storage.

Parquet folders cannot be updated in place, and overwriting a folder that the
same plan reads destroys it. Every write therefore goes to a new folder
``<root>/<table>/snapshot=<id>``; only after Spark has committed it is a
commit record appended to ``<root>/_commits``. Readers take the latest
committed snapshot, so a crashed write is never read and the previous
snapshot stays current until the new one is complete. Nothing is deleted.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

COMMIT_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("snapshot_id", StringType()),
    StructField("path", StringType()), StructField("format", StringType()),
    StructField("committed_at", TimestampType()),
])


class SnapshotStore:
    """Write-once snapshots with a commit log, rooted at a shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def snapshot_path(self, table_name: str, snapshot_id: str) -> str:
        return f"{self.root}/{table_name}/snapshot={snapshot_id}"

    def write(self, table_name: str, df: DataFrame, snapshot_id: str,
              partition_by: list[str] | None = None, sort_within: list[str] | None = None,
              fmt: str = "parquet") -> str:
        """Write ``df`` as a new snapshot and commit it; returns its path.

        With ``partition_by``, rows are clustered by those columns first so each
        partition folder gets few files; ``sort_within`` orders rows inside
        each file. Writing an id that is already committed is a no-op, so
        replaying a batch is harmless.
        """
        if self.is_committed(table_name, snapshot_id):
            return self.committed_path(table_name, snapshot_id)
        path = self.snapshot_path(table_name, snapshot_id)
        if self.exists(path):
            path = f"{path}-retry-{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%f')}"
        out = df
        if partition_by:
            out = out.repartition(*partition_by)
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if fmt == "csv":
            writer.option("header", True).csv(path)
        else:
            writer.format(fmt).save(path)
        self._commit(table_name, snapshot_id, path, fmt)
        return path

    def write_tables(self, df: DataFrame, names: list[str], snapshot_id: str) -> None:
        """Write a new snapshot of each of ``names`` in one pass over ``df``, whose column ``table`` names each row's table."""
        root = f"{self.root}/{'-'.join(names)}/{snapshot_id}"
        df.write.mode("errorifexists").partitionBy("table").parquet(root)
        for name in names:
            if self.exists(f"{root}/table={name}"):
                self._commit(name, snapshot_id, f"{root}/table={name}", "parquet")
            else:
                self.write(name, self.spark.createDataFrame([], df.drop("table").schema), snapshot_id)

    def _commit(self, table_name: str, snapshot_id: str, path: str, fmt: str) -> None:
        record = self.spark.createDataFrame(
            [(table_name, snapshot_id, path, fmt, datetime.now(timezone.utc))], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self.commits_path)

    def exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))

    def commits(self) -> DataFrame:
        if not self.exists(self.commits_path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)

    def _latest(self, table_name: str, snapshot_id: str | None = None):
        commits = self.commits().where(F.col("table_name") == table_name)
        if snapshot_id is not None:
            commits = commits.where(F.col("snapshot_id") == snapshot_id)
        return commits.orderBy(F.col("committed_at").desc(), F.col("snapshot_id").desc()).first()

    def is_committed(self, table_name: str, snapshot_id: str) -> bool:
        return self._latest(table_name, snapshot_id) is not None

    def committed_path(self, table_name: str, snapshot_id: str) -> str:
        return self._latest(table_name, snapshot_id)["path"]

    def latest_id(self, table_name: str) -> str | None:
        """Id of the latest committed snapshot of ``table_name``, or None."""
        row = self._latest(table_name)
        return None if row is None else row["snapshot_id"]

    def current(self, table_name: str) -> str | None:
        """Path of the latest committed snapshot of ``table_name``, or None."""
        row = self._latest(table_name)
        return None if row is None else row["path"]

    def read(self, table_name: str, schema: StructType | None = None,
             snapshot_id: str | None = None) -> DataFrame | None:
        """The latest (or the given) committed snapshot, or None when there is none."""
        row = self._latest(table_name, snapshot_id)
        if row is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        if row["format"] == "csv":
            return reader.option("header", True).csv(row["path"])
        return reader.format(row["format"]).load(row["path"])
