"""Holdout, walk-forward validation, fallback and error jobs over the panel table.

The predictor is a column: these jobs use the stand-in "previous row's target"
so that all the logic around a model can be checked exactly, and the model
jobs pass the boosted model's scores through the same functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.jobs.panels import model_dataset
from seriesmill.operators import evaluation as E

HOLDOUT = 300
FOLDS = 11


def split_panel(panel: DataFrame, n: int = HOLDOUT) -> DataFrame:
    """Panel rows with ``position`` and ``split`` added."""
    return E.holdout_split(panel, n)


def corrected_test_rows(split_rows: DataFrame, raw: str = "raw") -> DataFrame:
    """Test rows with training bounds, the outside flag and the fallback-corrected prediction.

    ``split_rows`` holds panel rows with ``split``, ``target``, ``target_ema``
    and the raw prediction column ``raw``.
    """
    tested = E.attach_train_bounds(split_rows)
    outside = E.outside_range(F.col("target"), F.col("min_range"), F.col("max_range"))
    return (tested.withColumn("outside", outside)
            .withColumn("prediction", E.fallback_prediction(F.col(raw), F.col("outside"), F.col("target_ema"))))


def _stand_in(spark: SparkSession, data_dir: str, n: int = HOLDOUT) -> DataFrame:
    panel = model_dataset(spark, data_dir)
    return split_panel(E.previous_target(panel, out="raw"), n)


def holdout_split(spark: SparkSession, data_dir: str, n: int = HOLDOUT) -> DataFrame:
    """The last ``n`` rows of every panel tagged test, earlier rows train."""
    return split_panel(model_dataset(spark, data_dir), n).select("panel_id", "date", "position", "split")


def walk_forward_folds(spark: SparkSession, data_dir: str, n: int = HOLDOUT, k: int = FOLDS) -> DataFrame:
    """Expanding-window folds over each panel's training rows."""
    train = split_panel(model_dataset(spark, data_dir), n).where(F.col("split") == "train")
    return E.walk_forward_folds(train, k)


def expanding_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running minimum and maximum of the target up to and including each row."""
    return E.expanding_range(model_dataset(spark, data_dir)).select(
        "panel_id", "date", "target", "run_min", "run_max")


def prior_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of the target over strictly earlier rows."""
    return E.prior_range(model_dataset(spark, data_dir)).select("panel_id", "date", "min_range", "max_range")


def attach_train_bounds(spark: SparkSession, data_dir: str, n: int = HOLDOUT) -> DataFrame:
    """Every test row with its panel's training target range."""
    rows = split_panel(model_dataset(spark, data_dir), n)
    return E.attach_train_bounds(rows).select("panel_id", "date", "target", "min_range", "max_range")


def outside_range(spark: SparkSession, data_dir: str, n: int = HOLDOUT) -> DataFrame:
    """Test rows flagged when the target is not strictly inside the training range."""
    rows = split_panel(model_dataset(spark, data_dir), n)
    tested = E.attach_train_bounds(rows)
    return tested.select("panel_id", "date",
                         E.outside_range(F.col("target"), F.col("min_range"), F.col("max_range")).alias("outside"))


def fallback_prediction(spark: SparkSession, data_dir: str, n: int = HOLDOUT) -> DataFrame:
    """The stand-in prediction, replaced by the moving average on rows outside the range."""
    return corrected_test_rows(_stand_in(spark, data_dir, n)).select(
        "panel_id", "date", "raw", "outside", "prediction")


def residual(spark: SparkSession, data_dir: str, n: int = HOLDOUT) -> DataFrame:
    """Signed error of the corrected stand-in prediction on every test row."""
    rows = corrected_test_rows(_stand_in(spark, data_dir, n))
    return rows.select("panel_id", "date", "target", "prediction",
                       E.residual(F.col("target"), F.col("prediction")).alias("error"))


def test_errors(corrected: DataFrame, raw: str = "raw") -> DataFrame:
    """Per panel, RMSE of the raw and of the corrected prediction over test rows."""
    return corrected.groupBy("panel_id").agg(*E.rmse_agg("target", raw, "raw"),
                                             *E.rmse_agg("target", "prediction", "corrected"))


def rmse(spark: SparkSession, data_dir: str, n: int = HOLDOUT) -> DataFrame:
    """Test RMSE per panel before and after the fallback, for the stand-in predictor."""
    return test_errors(corrected_test_rows(_stand_in(spark, data_dir, n))).select(
        "panel_id", "n_raw", "rmse_raw", "n_corrected", "rmse_corrected")


def mean_fold_rmse(spark: SparkSession, data_dir: str, n: int = HOLDOUT, k: int = FOLDS) -> DataFrame:
    """Unweighted mean over folds of the stand-in predictor's validation RMSE."""
    rows = _stand_in(spark, data_dir, n)
    folds = E.walk_forward_folds(rows.where(F.col("split") == "train"), k)
    scored = folds.join(rows.select("panel_id", "date", "target", F.col("raw").alias("prediction")),
                        ["panel_id", "date"])
    return E.mean_fold_rmse(E.fold_rmse(scored)).select("panel_id", "folds", "mean_rmse")


def standard_scale(spark: SparkSession, data_dir: str, n: int = HOLDOUT) -> DataFrame:
    """Every panel feature standardised with its training mean and population deviation."""
    rows = split_panel(model_dataset(spark, data_dir), n).select(
        "panel_id", "date", "split", "features", "target", "target_ema")
    return E.standard_scale(E.long_features(rows)).select("panel_id", "date", "feature", "value", "scaled")
