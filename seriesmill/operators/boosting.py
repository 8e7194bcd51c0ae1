"""Boosted-tree fitting, search and scoring as grouped Spark tasks.

A panel is small (one row per weekday) but there are many panels, folds and
candidate settings, and every combination is an independent fit. Spark
distributes those fits: a panel's training rows are packed into one row of
arrays, and each task fits a few candidates on it with the learner of
:mod:`seriesmill.functions.trees`, cutting the folds itself. Everything around the fits (scaling,
fold assignment, RMSE, winners, importance) is ordinary DataFrame work.

Fitted models are tables: one row per tree node, keyed by ``panel_id``. They
are written with the results, read back for scoring, and aggregated for
feature importance.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from dataclasses import asdict, fields

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.functions import shapley, trees
from seriesmill.functions.trees import DEPLOYED, BoostParams, fit, fit_all, predict
from seriesmill.operators import evaluation as E

# The grouped tasks run this module's functions and the learner on the
# executors; shipping them by value means executors need only numpy and pandas,
# not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(trees)
cloudpickle.register_pickle_by_value(shapley)

PARAM_COLUMNS = [f.name for f in fields(BoostParams) if f.name != "seed"]

MODEL_SCHEMA = ("panel_id string, tree int, node int, feature_index int, feature string, threshold double, "
                "value double, gain double, base double, max_depth int, n_train bigint")
SCORE_SCHEMA = ("panel_id string, fold int, candidate_id bigint, n_train bigint, n_valid bigint, "
                "train_rmse double, valid_rmse double, baseline_rmse double")
FOLD_PREDICTION_SCHEMA = "panel_id string, fold int, candidate_id bigint, date date, actual double, prediction double"


def params_from(row: dict, base: BoostParams = DEPLOYED) -> BoostParams:
    """Settings from a mapping of parameter columns; missing or null entries keep ``base``."""
    values = asdict(base)
    for name in PARAM_COLUMNS:
        v = row.get(name)
        if v is not None and not (isinstance(v, float) and math.isnan(v)):
            values[name] = type(values[name])(v)
    return BoostParams(**values)


def design_matrix(split_rows: DataFrame) -> DataFrame:
    """Panel rows with their scaled feature vector ``x`` and the feature ``names``.

    Features are the panel's feature series in ascending order, then
    ``target_ema``; each is standardised with its training mean and population
    deviation, and a missing value becomes 0, the training mean. The scaling
    statistics are one small row per panel, joined to its rows.
    """
    stats = E.scaling_stats(E.long_features(split_rows.select(
        "panel_id", "date", "split", "features", "target", "target_ema")))
    per_panel = stats.groupBy("panel_id").agg(F.map_from_entries(F.collect_list(
        F.struct("feature", F.struct("mean", "sd")))).alias("_stats"))
    entries = F.concat(F.array_sort(F.map_entries("features")),
                       F.array(F.struct(F.lit("target_ema").alias("key"), F.col("target_ema").alias("value"))))
    scaled = F.transform("_entries", lambda e: F.coalesce(
        (e["value"] - F.col("_stats")[e["key"]]["mean"]) / F.col("_stats")[e["key"]]["sd"], F.lit(0.0)))
    return (split_rows.withColumn("_entries", entries)
            .join(per_panel, "panel_id", "left")
            .withColumn("names", F.transform("_entries", lambda e: e["key"]))
            .withColumn("x", scaled)
            .drop("_entries", "_stats"))


def spread_fits(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash the rows of the fit groups over every task slot of the cluster.

    Fit groups are small in bytes but heavy in compute, so adaptive execution
    would merge their shuffle into a few tasks; an explicit partition count is
    kept as given, and the grouped task that follows reuses this partitioning.
    """
    slots = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(2 * slots, 1), *keys)


def _matrix(pdf: pd.DataFrame) -> np.ndarray:
    if len(pdf) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=float) for v in pdf["x"]])


def _rmse(actual: np.ndarray, pred: np.ndarray) -> float | None:
    ok = ~np.isnan(actual)
    return float(np.sqrt(np.mean((actual[ok] - pred[ok]) ** 2))) if ok.any() else None


def packed_training(design: DataFrame) -> DataFrame:
    """One row per panel with its training rows by date: days (since 1970), y, and x with the rows' features in a line."""
    rows = design.where(F.col("split") == "train").groupBy("panel_id").agg(
        F.array_sort(F.collect_list(F.struct("date", "target", "x"))).alias("rows"))
    return rows.select("panel_id", F.transform("rows", lambda r: F.unix_date(r["date"])).alias("days"),
                       F.transform("rows", lambda r: r["target"]).alias("y"),
                       F.flatten(F.transform("rows", lambda r: r["x"])).alias("x"))


def _fold_fits(panel: dict, candidates: list[dict], k: int, emit_rows: bool) -> list[tuple]:
    """Score or prediction rows of some candidates on the expanding folds of one packed panel.

    Folds are those of :func:`seriesmill.operators.evaluation.walk_forward_folds`; a fold without a training target has none.
    """
    days, y = np.asarray(panel["days"], int), np.asarray(panel["y"], float)
    x = np.asarray(panel["x"], float).reshape(len(y), -1)
    base, block, out = params_from({c: panel[f"base_{c}"] for c in PARAM_COLUMNS}), len(y) // (k + 1), []
    for fold in range(k if block else 0):
        first = len(y) - (k - fold) * block
        train, valid = np.flatnonzero(~np.isnan(y[:first])), slice(first, first + block)
        if not len(train):
            continue
        xt, yt, yv = x[train], y[train], y[valid]
        for candidate, model in zip(candidates, fit_all(xt, yt, [params_from(c, base) for c in candidates])):
            predicted = predict(model, x[valid])
            key = (panel["panel_id"], fold, candidate["candidate_id"])
            if emit_rows:
                out += [(*key, np.datetime64(int(day), "D").item(), None if np.isnan(actual) else actual, p)
                        for day, actual, p in zip(days[valid], yv, predicted)]
            else:
                out.append((*key, len(train), int((~np.isnan(yv)).sum()), _rmse(yt, predict(model, xt)),
                            _rmse(yv, predicted), _rmse(yv, np.full(len(yv), yt.mean()))))
    return out


def _with_base(rows: DataFrame, base: DataFrame | None) -> DataFrame:
    """Attach per-panel base settings as ``base_<param>`` columns (null keeps the deployed value)."""
    if base is None:
        return rows.select("*", *[F.lit(None).cast("double").alias(f"base_{c}") for c in PARAM_COLUMNS])
    cols = [F.col(c).cast("double").alias(f"base_{c}") if c in base.columns
            else F.lit(None).cast("double").alias(f"base_{c}") for c in PARAM_COLUMNS]
    return rows.join(base.select("panel_id", *cols), "panel_id", "left")


def fold_search(design: DataFrame, candidates: list[dict], k: int, base: DataFrame | None = None,
                per_task: int = 2, emit_rows: bool = False) -> DataFrame:
    """Fit every candidate on each of ``k`` walk-forward folds of every panel's training rows and score it.

    Each task takes about ``per_task`` candidates and one packed panel, so no
    training row is copied per fold, and the work spreads over the cluster
    however many panels or candidates there are. ``base`` optionally gives
    per-panel settings that a candidate's null entries fall back to. Returns one
    score row per ``(panel_id, fold, candidate_id)``, whose ``baseline_rmse`` is
    the error of the mean training target, or with ``emit_rows`` one row per
    validation date with its prediction.
    """
    alike = defaultdict(list)  # candidates that differ only in the number of trees share a fit, so a task takes them all
    for c in candidates:
        alike[tuple(c.get(name) for name in PARAM_COLUMNS if name != "n_estimators")].append(c)
    chunks = max(1, min(len(alike), math.ceil(len(candidates) / per_task)))
    by_chunk = [[c for some in list(alike.values())[i::chunks] for c in some] for i in range(chunks)]
    packed = _with_base(packed_training(design), base).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    schema = FOLD_PREDICTION_SCHEMA if emit_rows else SCORE_SCHEMA
    columns = [field.split()[0] for field in schema.split(", ")]

    def run(batches):
        for batch in batches:
            for panel in batch.to_dict("records"):
                yield pd.DataFrame(_fold_fits(panel, by_chunk[panel["chunk"]], k, emit_rows), columns=columns)

    return spread_fits(packed, "panel_id", "chunk").mapInPandas(run, schema)


def fit_final(design: DataFrame, settings: DataFrame | None = None) -> DataFrame:
    """Fit one model per panel on its training rows; returns the model table (one row per node).

    ``settings`` optionally holds per-panel parameter columns (by name); the
    deployed settings fill the rest. Panels without a row there are not fitted.
    """
    train = design.where((F.col("split") == "train") & F.col("target").isNotNull())
    if settings is not None:
        train = train.join(settings.select("panel_id"), "panel_id", "left_semi")
    train = _with_base(train, settings)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        first = pdf.iloc[0].to_dict()
        params = params_from({k: first.get(f"base_{k}") for k in PARAM_COLUMNS})
        x, y = _matrix(pdf), pdf["target"].to_numpy(dtype=float)
        names = list(first["names"])
        m = fit(x, y, params)
        t, node = np.nonzero(np.ones_like(m["value"], dtype=bool))
        fi = m["feature"][t, node]
        return pd.DataFrame({
            "panel_id": first["panel_id"], "tree": t.astype("int32"), "node": node.astype("int32"),
            "feature_index": fi.astype("int32"),
            "feature": [names[i] if i >= 0 else None for i in fi],
            "threshold": m["threshold"][t, node], "value": m["value"][t, node], "gain": m["gain"][t, node],
            "base": m["base"], "max_depth": int(m["max_depth"]), "n_train": len(pdf)})

    return spread_fits(train, "panel_id").groupBy("panel_id").applyInPandas(run, MODEL_SCHEMA)


def _ensemble(nodes: pd.DataFrame) -> dict:
    """The learner's model from one panel's rows of a model table."""
    shape = int(nodes["tree"].max()) + 1, int(nodes["node"].max()) + 1
    model = {"base": float(nodes["base"].iloc[0]), "max_depth": int(nodes["max_depth"].iloc[0]),
             "feature": np.full(shape, -1, dtype=np.int64), "threshold": np.full(shape, np.nan), "value": np.zeros(shape)}
    t, n = nodes["tree"].to_numpy(), nodes["node"].to_numpy()
    model["feature"][t, n] = nodes["feature_index"].to_numpy()
    model["threshold"][t, n] = nodes["threshold"].to_numpy()
    model["value"][t, n] = nodes["value"].to_numpy()
    return model


def score(design: DataFrame, models: DataFrame) -> DataFrame:
    """Score rows with their panel's model: ``panel_id, date, raw_prediction``.

    Rows and model nodes of a panel meet in one task through a cogroup, so a
    model is never broadcast and only panels with a model are scored.
    """
    def run(rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        if len(rows) == 0 or len(nodes) == 0:
            return pd.DataFrame({"panel_id": [], "date": [], "raw_prediction": []}, dtype=object)
        return pd.DataFrame({"panel_id": rows["panel_id"], "date": rows["date"],
                             "raw_prediction": predict(_ensemble(nodes), _matrix(rows))})

    return (design.select("panel_id", "date", "x").groupBy("panel_id")
            .cogroup(models.groupBy("panel_id"))
            .applyInPandas(run, "panel_id string, date date, raw_prediction double"))


def explain(design: DataFrame, models: DataFrame) -> DataFrame:
    """Shapley values of each test row: ``panel_id, date, contributions, base_score, score``.

    ``contributions`` has one value per entry of ``x``, measured against the panel's training rows with a target,
    whose mean score is ``base_score``.
    """
    def run(rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        test = rows[rows["split"] == "test"]
        if len(test) == 0 or len(nodes) == 0:
            return pd.DataFrame({c: [] for c in ("panel_id", "date", "contributions", "base_score", "score")}, dtype=object)
        model = _ensemble(nodes)
        x, known = _matrix(test), _matrix(rows[(rows["split"] == "train") & rows["target"].notna()].sort_values("date"))
        return pd.DataFrame({"panel_id": test["panel_id"], "date": test["date"],
                             "contributions": list(shapley.contributions(model, x, known)),
                             "base_score": predict(model, known).mean(), "score": predict(model, x)})

    return (design.select("panel_id", "date", "split", "target", "x").groupBy("panel_id")
            .cogroup(models.groupBy("panel_id"))
            .applyInPandas(run, "panel_id string, date date, contributions array<double>, base_score double, score double"))


def feature_importance(models: DataFrame, design: DataFrame) -> DataFrame:
    """Per panel and feature: splits using it, its share of the total split gain, and its rank."""
    names = (design.select("panel_id", "names").dropDuplicates(["panel_id"])
             .select("panel_id", F.explode("names").alias("feature")))
    used = (models.where(F.col("feature_index") >= 0).groupBy("panel_id", "feature")
            .agg(F.count("*").alias("splits"), F.sum("gain").alias("_gain")))
    totals = used.groupBy("panel_id").agg(F.sum("_gain").alias("_total"))
    joined = (names.join(used, ["panel_id", "feature"], "left").join(totals, "panel_id", "left")
              .select("panel_id", "feature", F.coalesce("splits", F.lit(0)).cast("bigint").alias("splits"),
                      F.when(F.col("_total") > 0, F.coalesce("_gain", F.lit(0.0)) / F.col("_total"))
                      .otherwise(F.lit(0.0)).alias("gain")))
    w = Window.partitionBy("panel_id").orderBy(F.col("splits").desc(), F.col("feature"))
    return joined.withColumn("rank", F.row_number().over(w).cast("int"))


def best_by_mean(scores: DataFrame) -> DataFrame:
    """Per panel and candidate, the mean validation RMSE over folds, and the panel's winner."""
    means = (scores.where(F.col("valid_rmse").isNotNull()).groupBy("panel_id", "candidate_id")
             .agg(F.count("*").cast("int").alias("folds"), F.avg("valid_rmse").alias("mean_rmse")))
    best = means.groupBy("panel_id").agg(F.min_by("candidate_id", F.struct("mean_rmse", "candidate_id"))
                                         .alias("_best"))
    return (means.join(best, "panel_id")
            .withColumn("is_best", F.col("candidate_id") == F.col("_best")).drop("_best"))
