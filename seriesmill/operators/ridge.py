"""Linear models per panel, which go on where boosted trees can't: beyond the targets they were trained on."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> tuple[float, np.ndarray]:
    """Intercept and weights with the least sum of squared errors and ``penalty`` times squared weights."""
    middle, level = x.mean(axis=0), y.mean()
    apart = x - middle
    weights = np.linalg.solve(apart.T @ apart + penalty * np.eye(x.shape[1]), apart.T @ (y - level))
    return float(level - middle @ weights), weights


def fit_linear(design: DataFrame, penalty: float = 1.0) -> DataFrame:
    """One linear model per panel with a training target: panel_id, intercept, weights (one per entry of ``x``).

    ``design`` is that of :func:`seriesmill.operators.boosting.design_matrix`. A panel's training rows fit one task.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        intercept, weights = solve(np.stack(rows["x"]), rows["target"].to_numpy(float), penalty)
        return pd.DataFrame({"panel_id": rows["panel_id"].iloc[:1], "intercept": intercept, "weights": [weights]})

    train = design.where("split = 'train' and target is not null").select("panel_id", "date", "target", "x")
    return train.groupBy("panel_id").applyInPandas(run, "panel_id string, intercept double, weights array<double>")


def linear_score(x: Column, intercept: Column, weights: Column) -> Column:
    return F.aggregate(F.zip_with(x, weights, lambda a, b: a * b), intercept, lambda total, part: total + part)
