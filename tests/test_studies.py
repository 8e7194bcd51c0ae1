"""The second model, the folds of packed panels, and wide files; all panels here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesmill.functions.shapley import contributions
from seriesmill.functions.trees import DEPLOYED, BoostParams, fit, predict
from seriesmill.operators import boosting as B
from seriesmill.operators import evaluation as E
from seriesmill.operators import forecasting, ridge
from seriesmill.sources.wide_csv import read_wide, write_wide

START = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def panel(spark):
    """Panel p rises beyond its training range, q has no training target, r is all test rows."""
    draw, rows = np.random.default_rng(5), []
    for name, size in (("p", 140), ("q", 60), ("r", 40)):
        for i in range(size):
            a, b = i / 10 + draw.normal() / 5, float(draw.normal())
            target = None if name == "q" and i < 20 or name == "p" and i % 17 == 3 else 5 * a + b
            rows.append((name, START + dt.timedelta(days=i), {"a": None if i % 23 == 5 else a, "b": b}, target, 5 * a))
    return spark.createDataFrame(rows, "panel_id string, date date, features map<string,double>, target double, target_ema double")


def test_ridge_has_the_least_penalised_error():
    draw = np.random.default_rng(0)
    x, y = draw.normal(size=(50, 4)), draw.normal(size=50) + 9
    intercept, weights = ridge.solve(x, y)

    def loss(b, w):
        return ((y - b - x @ w) ** 2).sum() + (w ** 2).sum()

    least = loss(intercept, weights)
    assert all(loss(intercept + step[0], weights + step[1:]) > least for step in draw.normal(size=(50, 5)) / 100)


def test_packed_panels_give_the_walk_forward_folds(panel):
    """Scores of each fold equal those of a fit on the rows that the fold operator assigns to it."""
    design = B.design_matrix(E.holdout_split(panel, 40)).cache()
    folds = E.walk_forward_folds(design.where("split = 'train'"), 5).join(design, ["panel_id", "date"]).toPandas()
    scores = {(r.panel_id, r.fold): r for r in B.fold_search(design, [{"candidate_id": 1}], 5).collect()}
    wanted = set()
    for (panel_id, fold), rows in folds.sort_values("date").groupby(["panel_id", "fold"]):
        train = rows[(rows["role"] == "train") & rows["target"].notna()]
        valid = rows[(rows["role"] == "valid") & rows["target"].notna()]
        if len(train):
            wanted.add((panel_id, fold))
            score, y = scores[panel_id, fold], valid["target"].to_numpy(float)
            model = fit(np.stack(train["x"]), train["target"].to_numpy(float), DEPLOYED)
            assert (score.n_train, score.n_valid) == (len(train), len(valid))
            assert score.valid_rmse == pytest.approx(np.sqrt(np.mean((y - predict(model, np.stack(valid["x"]))) ** 2)))
            assert score.baseline_rmse == pytest.approx(np.sqrt(np.mean((y - train["target"].mean()) ** 2)))
    assert scores.keys() == wanted and wanted


def test_wide_files_keep_names_and_values(spark, tmp_path):
    names = {"0007": ["a, b", 'the "x"', "two\nlines", "same", "same"], "b/c": [" Wide ", "É"]}
    rows = [("0007", START, [1.5, None, 0.1 + 0.2, -1e-300, 5.0]), ("0007", START + dt.timedelta(days=1), [None] * 5),
            ("b/c", START, [3.0, 1 / 3])]
    path = f"{tmp_path}/wide"
    write_wide(spark.createDataFrame(rows[::-1], "panel_id string, date date, values array<double>"),
               spark.createDataFrame([*names.items(), ("absent", ["n"])], "panel_id string, names array<string>"), path)
    found = sorted(tuple(r) for r in read_wide(spark, path, 5).select(
        "panel_id", "date", "position", "column_name", F.coalesce("value", F.lit(-7.0))).collect())
    assert found == sorted((p, d, i, name, -7.0 if value is None else value)
                           for p, d, values in rows for i, (name, value) in enumerate(zip(names[p], values), 1))
    assert len(list((tmp_path / "wide").glob("*/part-*"))) == 2


def test_contributions_equal_the_mean_over_all_orders_of_switching():
    draw = np.random.default_rng(3)
    known, x = np.round(draw.normal(size=(25, 4)), 1), np.round(draw.normal(size=(6, 4)), 1)
    model = fit(known, known[:, 0] * known[:, 1] + known[:, 2], BoostParams(max_depth=3, n_estimators=12))
    wanted, orders = np.zeros(x.shape), list(itertools.permutations(range(4)))
    for row, total in zip(x, wanted):
        for order in orders:
            mixed = known.copy()
            for feature in order:
                before = predict(model, mixed).mean()
                mixed[:, feature] = row[feature]
                total[feature] += (predict(model, mixed).mean() - before) / len(orders)
    assert np.allclose(contributions(model, x, known), wanted, atol=1e-9)


def test_forecasts_use_only_what_was_known(spark):
    days = np.flatnonzero(np.is_busday(np.arange(19700, 20000).astype("datetime64[D]"))) + 19700
    draw = np.random.default_rng(2)
    y, x = np.cumsum(draw.normal(size=len(days))), draw.normal(size=(len(days), 2))
    y[[0, 50, 150]], x[::9, 1] = np.nan, np.nan
    for horizon in (1, 5, 20):
        rows = forecasting.forecast_panel(days, y, x, horizon, 60)
        for cut in (170, 190):
            later = np.arange(len(days)) > cut
            again = forecasting.forecast_panel(days, np.where(later, 99.0, y), np.where(later[:, None], 99.0, x), horizon, 60)
            upto = rows.index <= cut
            assert rows[upto][["last_known", "forecast", "n_train"]].equals(again[upto][["last_known", "forecast", "n_train"]])
        for i, r in rows.iterrows():
            known = [v for v in y[:i + 1] if v == v]
            first = min(d for d in rows["date"] if (d.year, d.month) == (r["date"].year, r["date"].month))
            outcomes = [j + horizon for j in range(1, len(days) - horizon) if y[j + horizon] == y[j + horizon]]
            assert r["last_known"] == known[-1]
            assert r["n_train"] == sum(days[j] < (first - dt.date(1970, 1, 1)).days for j in outcomes)
            assert i + horizon >= len(days) or np.array_equal(r["actual"], y[i + horizon], equal_nan=True)
