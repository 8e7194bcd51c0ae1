"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as stored, extra columns included."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ship_by_value(module_name: str) -> None:
    """Send a module's functions to executors as code, so they need no package install."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
