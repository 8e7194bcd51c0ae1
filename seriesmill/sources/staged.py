"""Readers of staged history: Parquet tables that may not exist yet, and CSV exports.

A series refreshed for the first time has no history, which is normal and
gives an empty table; any other read failure (permissions, a corrupt file)
still raises. CSV files are read under a declared schema, never inferred,
and every row keeps the stem of the file it came from.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StructField, StructType

BAR_CSV_SCHEMA = StructType([StructField("date", DateType())] +
                            [StructField(c, DoubleType()) for c in
                             ["open", "high", "low", "close", "volume", "high_low"]])


def read_or_empty(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """The table at ``path`` under ``schema``, or an empty table when nothing is stored there yet."""
    try:
        df = spark.read.schema(schema).format(fmt).load(path)
        df.schema  # resolve the path now, so a missing folder is caught here
        return df
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def _file_stem() -> F.Column:
    return F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.csv)?$", 1)


def read_bar_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Bar history CSV files (header, then date and six numbers) with each row's ``file_stem``.

    The header's column names carry the series prefix and differ per file;
    columns are taken by position under the declared schema.
    """
    df = (spark.read.schema(BAR_CSV_SCHEMA).option("header", True).option("enforceSchema", True)
          .option("mode", "FAILFAST").option("dateFormat", "yyyy-MM-dd").csv(paths))
    return df.select(_file_stem().alias("file_stem"), *[F.col(c) for c in BAR_CSV_SCHEMA.fieldNames()])


def staged_file_summary(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Per file stem of staged CSV files of any width: data lines, date bounds and header width.

    All files are read in one scan as lines; a file's header is the line whose
    first field is ``date``, and its width is one more than its commas outside
    quotes. Files of the same stem in different folders are counted together.
    """
    lines = (spark.read.text(paths).select(_file_stem().alias("file_stem"), "value")
             .where(F.trim("value") != "")
             .withColumn("first", F.regexp_extract("value", r'^"?([^",]*)', 1)))
    is_header = F.col("first") == "date"
    width = F.size(F.split(F.regexp_replace("value", r'"[^"]*"', ""), ","))
    day = F.to_date(F.when(~is_header & (F.col("first") != ""), F.col("first")), "yyyy-MM-dd")
    return (lines.groupBy("file_stem")
            .agg(F.count(F.when(~is_header, 1)).alias("rows"), F.min(day).alias("first_date"),
                 F.max(day).alias("last_date"), F.max(F.when(is_header, width)).alias("columns"))
            .select("file_stem", F.col("rows").cast("bigint"), "first_date", "last_date",
                    F.col("columns").cast("int")))
