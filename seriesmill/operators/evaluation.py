"""Splits, walk-forward folds, ranges, fallback and error metrics over panel rows.

Every operator takes panel rows keyed by ``(panel_id, date)`` and works per
panel with windows partitioned by ``panel_id``. A panel holds at most one row
per weekday, so a window partition stays small however many panels there are;
metrics are ordinary grouped aggregates with partial aggregation.

The predictor is a column of the input, so the same logic serves the boosted
model and simple stand-ins such as "yesterday's target".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PANEL = ["panel_id"]


def holdout_split(rows: DataFrame, n: int = 300, keys: list[str] | None = None) -> DataFrame:
    """Tag the ``n`` latest rows of each panel ``test`` and the rest ``train``.

    Adds ``position`` (1-based, by date) and ``split``. Rows are counted, not
    days; a panel of ``n`` rows or fewer is all test.
    """
    keys = keys or PANEL
    w = Window.partitionBy(*keys).orderBy("date")
    size = F.count("*").over(Window.partitionBy(*keys))
    return (rows.withColumn("position", F.row_number().over(w).cast("bigint"))
            .withColumn("_size", size)
            .withColumn("split", F.when(F.col("position") > F.col("_size") - n, F.lit("test"))
                        .otherwise(F.lit("train")))
            .drop("_size"))


def walk_forward_folds(train_rows: DataFrame, k: int = 11, keys: list[str] | None = None) -> DataFrame:
    """Expanding-window folds over each panel's training rows: ``keys.., fold, date, role``.

    With ``n`` rows numbered from 0 and ``s = n // (k + 1)``, fold ``f``
    validates rows ``n - (k-f)s <= i < n - (k-f-1)s`` and trains on every
    earlier row. Each row is emitted once per fold it belongs to, computed from
    its own position (no pairing of rows). A panel with fewer than ``k + 1``
    rows has no folds.
    """
    keys = keys or PANEL
    w = Window.partitionBy(*keys).orderBy("date")
    numbered = (train_rows.select(*keys, "date")
                .withColumn("_i", F.row_number().over(w) - 1)
                .withColumn("_n", F.count("*").over(Window.partitionBy(*keys)))
                .withColumn("_s", F.floor(F.col("_n") / (k + 1)))
                .where(F.col("_s") > 0))
    # Validation block counted from the end (1 = last block, fold k-1).
    block = F.ceil((F.col("_n") - F.col("_i")) / F.col("_s"))
    valid_fold = F.lit(k) - block
    numbered = numbered.withColumn("_vf", valid_fold.cast("int"))
    first_train = F.greatest(F.col("_vf") + 1, F.lit(0))
    train = numbered.where(first_train <= k - 1).select(
        *keys, "date", F.explode(F.sequence(first_train, F.lit(k - 1))).alias("fold"),
        F.lit("train").alias("role"))
    valid = numbered.where(F.col("_vf") >= 0).select(
        *keys, "date", F.col("_vf").alias("fold"), F.lit("valid").alias("role"))
    return train.unionByName(valid).select(*keys, F.col("fold").cast("int"), "date", "role")


def expanding_range(rows: DataFrame, target: str = "target", keys: list[str] | None = None) -> DataFrame:
    """Add ``run_min``/``run_max``: least and greatest non-null target up to and including the row."""
    keys = keys or PANEL
    upto = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("run_min", F.min(target).over(upto))
            .withColumn("run_max", F.max(target).over(upto)))


def prior_range(rows: DataFrame, target: str = "target", keys: list[str] | None = None) -> DataFrame:
    """Add ``min_range``/``max_range``: least and greatest non-null target of strictly earlier rows."""
    keys = keys or PANEL
    before = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("min_range", F.min(target).over(before))
            .withColumn("max_range", F.max(target).over(before)))


def train_bounds(split_rows: DataFrame, target: str = "target", keys: list[str] | None = None) -> DataFrame:
    """Per panel, least and greatest non-null training target: ``keys.., min_range, max_range``.

    Equal to the prior range at the first test row, since every earlier row is
    a training row.
    """
    keys = keys or PANEL
    return (split_rows.groupBy(*keys)
            .agg(F.min(F.when(F.col("split") == "train", F.col(target))).alias("min_range"),
                 F.max(F.when(F.col("split") == "train", F.col(target))).alias("max_range")))


def attach_train_bounds(split_rows: DataFrame, target: str = "target",
                        keys: list[str] | None = None) -> DataFrame:
    """Test rows with their panel's training range attached (null without training rows)."""
    keys = keys or PANEL
    bounds = train_bounds(split_rows, target, keys)
    return split_rows.where(F.col("split") == "test").join(bounds, keys, "left")


def outside_range(actual: Column, lo: Column, hi: Column) -> Column:
    """False exactly when ``lo < actual < hi`` with all three present; otherwise true."""
    return ~F.coalesce((actual > lo) & (actual < hi), F.lit(False))


def fallback_prediction(raw: Column, outside: Column, fallback: Column) -> Column:
    """The fallback value on rows flagged outside the range, else the raw prediction."""
    return F.when(outside, fallback).otherwise(raw)


def residual(actual: Column, prediction: Column) -> Column:
    """Signed error ``actual - prediction`` (null when either is null)."""
    return actual - prediction


def previous_target(rows: DataFrame, target: str = "target", out: str = "raw",
                    keys: list[str] | None = None) -> DataFrame:
    """Add the stand-in prediction: the target of the panel's previous row."""
    keys = keys or PANEL
    return rows.withColumn(out, F.lag(target).over(Window.partitionBy(*keys).orderBy("date")))


def rmse_agg(actual: str, prediction: str, prefix: str) -> list[Column]:
    """Aggregates ``n_<prefix>`` and ``rmse_<prefix>`` over rows where both values are present."""
    both = F.col(actual).isNotNull() & F.col(prediction).isNotNull()
    sq = F.when(both, F.pow(F.col(actual) - F.col(prediction), 2))
    return [F.count(sq).alias(f"n_{prefix}"), F.sqrt(F.avg(sq)).alias(f"rmse_{prefix}")]


def fold_rmse(fold_rows: DataFrame, actual: str = "target", prediction: str = "prediction",
              keys: list[str] | None = None) -> DataFrame:
    """Per panel and fold, RMSE over validation rows with both values: ``keys.., fold, n, fold_rmse``."""
    keys = keys or PANEL
    return (fold_rows.where(F.col("role") == "valid").groupBy(*keys, "fold")
            .agg(*rmse_agg(actual, prediction, "fold"))
            .withColumnRenamed("n_fold", "n").withColumnRenamed("rmse_fold", "fold_rmse"))


def mean_fold_rmse(per_fold: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Unweighted mean of per-fold RMSE over folds with at least one scored row."""
    keys = keys or PANEL
    return (per_fold.where(F.col("n") > 0).groupBy(*keys)
            .agg(F.count("*").cast("int").alias("folds"), F.avg("fold_rmse").alias("mean_rmse")))


def long_features(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Panel rows as ``keys.., date, split.., feature, value``: each feature entry plus ``target_ema``."""
    keys = keys or PANEL
    extra = [c for c in rows.columns if c not in (*keys, "date", "features", "target", "target_ema")]
    entries = F.concat(F.map_entries("features"),
                       F.array(F.struct(F.lit("target_ema").alias("key"), F.col("target_ema").alias("value"))))
    return (rows.select(*keys, "date", *extra, F.explode(entries).alias("_e"))
            .select(*keys, "date", *extra, F.col("_e.key").alias("feature"), F.col("_e.value").alias("value")))


def scaling_stats(long_rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per panel and feature: mean and population deviation of non-null training values (0 becomes 1)."""
    keys = keys or PANEL
    train = long_rows.where(F.col("split") == "train")
    sd = F.stddev_pop("value")
    return (train.groupBy(*keys, "feature")
            .agg(F.avg("value").alias("mean"),
                 F.when((sd == 0) | sd.isNull(), F.lit(1.0)).otherwise(sd).alias("sd")))


def standard_scale(long_rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add ``scaled = (value - mean) / sd`` with training statistics of the panel and feature."""
    keys = keys or PANEL
    stats = scaling_stats(long_rows, keys)
    return (long_rows.join(stats, [*keys, "feature"], "left")
            .withColumn("scaled", (F.col("value") - F.col("mean")) / F.col("sd"))
            .drop("mean", "sd"))
