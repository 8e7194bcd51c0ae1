"""Wide CSV files, one per panel, whose columns have names of their own.

Names may hold commas, quotes and line breaks, and two columns may share one,
so columns are written and read back by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def quoted(name: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"'))


def write_wide(rows: DataFrame, names: DataFrame, path: str) -> None:
    """Write one file per panel: a header line, then ``rows`` by date.

    ``rows`` has panel_id, date and ``values``, an array of doubles; ``names``
    has panel_id and ``names``, one for each of them. Missing values are empty fields.
    """
    fields = F.transform("values", lambda v: F.coalesce(v.cast("string"), F.lit("")))
    lines = rows.select("panel_id", "date", F.array_join(F.concat(F.array(F.date_format("date", "yyyy-MM-dd")), fields), ",")
                        .alias("line"))
    header = names.join(rows.select("panel_id").distinct(), "panel_id", "left_semi").select(
        "panel_id", F.lit(None).cast("date").alias("date"),
        F.array_join(F.concat(F.array(F.lit("date")), F.transform("names", quoted)), ",").alias("line"))
    (header.unionByName(lines).repartition("panel_id").sortWithinPartitions("panel_id", F.asc_nulls_first("date"))
     .select("panel_id", "line").write.partitionBy("panel_id").text(path))


def read_wide(spark: SparkSession, path: str, width: int) -> DataFrame:
    """The files below ``path`` as panel_id, date, position (from 1), column_name and value.

    ``width`` is the number of columns after the date in the widest file; narrower files give fewer positions.
    """
    columns = ", ".join(f"c{i} string" for i in range(1, width + 1))
    lines = (spark.read.schema(f"date string, {columns}, panel_id string").option("multiLine", True).option("escape", '"')
             .option("lineSep", "\n").option("mode", "PERMISSIVE").csv(path))
    fields = lines.select("panel_id", "date", F.posexplode(F.array(*[f"c{i}" for i in range(1, width + 1)])).alias("at", "field"))
    names = fields.where("date = 'date' and field is not null").select("panel_id", "at", F.col("field").alias("column_name"))
    return fields.where("date != 'date'").join(names, ["panel_id", "at"]).select(
        "panel_id", F.col("date").cast("date"), (F.col("at") + 1).alias("position"), "column_name",
        F.col("field").cast("double").alias("value"))
