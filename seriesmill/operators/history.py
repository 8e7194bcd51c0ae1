"""Operators over staged daily history tables keyed by ``(series_id, date)``.

Staged history may store a date twice for a series; every operator here counts
such a date once. Windows are partitioned by ``series_id`` only: a series holds
at most one row per calendar day, so one window partition stays a few
thousand rows however many series or fetches the tables grow to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.schemas import BAR_VALUE_COLUMNS

KEYS = ["series_id", "date"]


def distinct_dates(history: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per key, a repeated key counted once.

    Copies are normally identical; when they are not, the row kept is the
    greatest by its values (non-null values win), so the result never depends
    on how the table is partitioned. Partial aggregation removes copies before
    the shuffle.
    """
    keys = keys or KEYS
    values = [c for c in history.columns if c not in keys]
    if not values:
        return history.dropDuplicates(keys)
    kept = F.max(F.struct(*[F.col(c) for c in values])).alias("_row")
    return history.groupBy(*keys).agg(kept).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def history_values(bar_history: DataFrame, scalar_history: DataFrame) -> DataFrame:
    """Bar opens and scalar values as one long table ``series_id, date, value, table_name``."""
    bars = bar_history.select("series_id", "date", F.col("open").alias("value"),
                              F.lit("bar_history").alias("table_name"))
    scalars = scalar_history.select("series_id", "date", "value",
                                    F.lit("scalar_history").alias("table_name"))
    return bars.unionByName(scalars)


def spec_history(series_spec: DataFrame, bar_history: DataFrame, scalar_history: DataFrame) -> DataFrame:
    """Each configured series' own history rows: bar history for feed ``bars``, else scalar.

    Returns ``series_id, date, value`` with a repeated date counted once.
    """
    bars = distinct_dates(bar_history.select("series_id", "date", F.col("open").alias("value")))
    scalars = distinct_dates(scalar_history.select("series_id", "date", "value"))
    spec = series_spec.select("series_id", "feed")
    bar_rows = bars.join(spec.where(F.col("feed") == "bars").select("series_id"), "series_id", "left_semi")
    scalar_rows = scalars.join(spec.where(F.col("feed") != "bars").select("series_id"), "series_id", "left_semi")
    return bar_rows.unionByName(scalar_rows)


def sort_by_date(history: DataFrame) -> DataFrame:
    """Number each series' dates in ascending order from 1: ``series_id, date, position``."""
    w = Window.partitionBy("series_id").orderBy("date")
    return distinct_dates(history.select(*KEYS)).withColumn("position", F.row_number().over(w).cast("bigint"))


def nth_from_last(series_spec: DataFrame, history: DataFrame) -> DataFrame:
    """Per series with a lookback: its row count and the date of the lookback-th row from the end.

    ``history`` is the series' own history (``series_id, date``), one row per
    date. The lookback-th date from the end is found with one descending row
    number per series, not by sorting whole histories on the driver.
    """
    spec = series_spec.where(F.col("lookback").isNotNull()).select("series_id", "lookback")
    w = Window.partitionBy("series_id").orderBy(F.col("date").desc())
    ranked = (history.select(*KEYS).join(spec, "series_id")
              .withColumn("_rn", F.row_number().over(w)))
    summary = ranked.groupBy("series_id").agg(
        F.count("*").alias("rows"),
        F.max(F.when(F.col("_rn") == F.col("lookback"), F.col("date"))).alias("nth_date"))
    return (spec.join(summary, "series_id", "left")
            .select("series_id", "lookback",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"), "nth_date"))


def first_row(history: DataFrame, value_col: str = "value") -> DataFrame:
    """Each series' least date and the value stored on it (a stored null counts)."""
    return (history.groupBy("series_id")
            .agg(F.min("date").alias("first_date"),
                 F.min_by(F.struct(F.col(value_col).alias("v")), F.col("date")).alias("_first"))
            .select("series_id", "first_date", F.col("_first.v").alias("first_value")))


def date_floor(history: DataFrame, floors: DataFrame) -> DataFrame:
    """Rows on or after their series' ``floor_date``; a null floor keeps every row.

    ``floors`` holds ``series_id, floor_date``; series missing from it are dropped.
    """
    return (history.join(floors.select("series_id", "floor_date"), "series_id")
            .where(F.col("floor_date").isNull() | (F.col("date") >= F.col("floor_date")))
            .drop("floor_date"))


def drop_missing(history: DataFrame, subset: list[str]) -> DataFrame:
    """Rows whose ``subset`` columns are all present (NaN counts as missing)."""
    cond = F.lit(True)
    for c in subset:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return history.where(cond)


def weekdays_only(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Rows dated Monday to Friday; weekday holidays stay."""
    return df.where(F.weekday(F.col(date_col)) < 5)


def flag_duplicates(history: DataFrame, table_name: str, keys: list[str] | None = None) -> DataFrame:
    """Keys stored more than once: ``table_name, keys.., copies, identical``.

    ``identical`` compares whole rows with nulls counting as equal: the least
    and greatest row of the key are null-safe equal exactly when all agree.
    """
    keys = keys or KEYS
    values = [c for c in history.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in values]) if values else F.lit(True)
    return (history.groupBy(*keys)
            .agg(F.count("*").alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .where(F.col("copies") > 1)
            .select(F.lit(table_name).alias("table_name"), *keys, "copies",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def history_summary(series_spec: DataFrame, history: DataFrame) -> DataFrame:
    """Per configured series: ``has_history, rows, first_date, last_date`` of its history."""
    stats = history.groupBy("series_id").agg(
        F.countDistinct("date").alias("rows"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    return (series_spec.select("series_id").join(stats, "series_id", "left")
            .select("series_id", F.coalesce(F.col("rows") > 0, F.lit(False)).alias("has_history"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                    "first_date", "last_date"))


def bar_columns() -> list[str]:
    return list(BAR_VALUE_COLUMNS)
