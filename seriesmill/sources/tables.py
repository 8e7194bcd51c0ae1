"""Readers for the landed and staged tables, each under its declared schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.schemas import TABLES


# Tables whose rows are expensive to process (JSON bodies): a scan that yields
# fewer splits than the cluster has task slots is spread over all of them.
SPREAD_TABLES = {"feed_payloads"}

# Tables that do not exist before the first refresh; they are read as empty then.
HISTORY_TABLES = {"bar_history", "scalar_history"}


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Round-robin a scan over all task slots when it has fewer splits than slots.

    A large table already arrives in many splits and is left as scanned, so
    this never adds a shuffle of a big input; it only keeps a small landing
    table that sits in one file from being parsed by a single task.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and cast it to the declared schema.

    Columns are selected by name, so extra columns in the files are pruned at
    the scan and a missing column fails here rather than later. NaN in a
    double column is read as null: downstream, a missing value is null only.
    A history table that does not exist yet is empty.
    """
    schema = TABLES[name]
    try:
        df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    except AnalysisException as exc:
        if name not in HISTORY_TABLES or exc.getCondition() != "PATH_NOT_FOUND":
            raise
        df = spark.createDataFrame([], schema)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`").cast(f.dataType)
        if f.dataType.typeName() == "double":
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f.name))
    df = df.select(*cols)
    if name in SPREAD_TABLES:
        df = spread_small_scan(df)
    return df


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).feed_payloads``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
