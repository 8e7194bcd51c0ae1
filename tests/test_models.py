"""Boosted trees: a planted signal is learned and ranked first; short panels are refused clearly."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesmill.functions import trees
from seriesmill.functions.trees import DEPLOYED, BoostParams, fit, predict
from seriesmill.jobs.models import ShortPanelError, long_panels
from seriesmill.operators import boosting as B
from seriesmill.operators import evaluation as E


def test_learner_beats_the_mean_and_finds_the_signal():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 6))
    y = 4 * x[:, 2] + 0.1 * rng.normal(size=400)
    model = fit(x, y, DEPLOYED)
    rmse = np.sqrt(np.mean((predict(model, x) - y) ** 2))
    assert rmse < 0.5 * y.std()
    used = model["feature"][model["feature"] >= 0]
    assert np.bincount(used, minlength=6).argmax() == 2
    assert len(used) <= 300


def test_learner_is_deterministic_and_respects_depth():
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(100, 3)), rng.normal(size=100)
    p = BoostParams(max_depth=3, n_estimators=10, subsample=0.7, colsample_bytree=0.7)
    a, b = fit(x, y, p), fit(x, y, p)
    assert np.array_equal(predict(a, x), predict(b, x))
    assert a["feature"].shape == (10, 15)


def _panel(spark, n, noise=0.1, seed=0):
    rng = np.random.default_rng(seed)
    d0 = dt.date(2020, 1, 1)
    rows = []
    for i in range(n):
        signal, other = float(rng.normal()), float(rng.normal())
        rows.append(("p", d0 + dt.timedelta(days=i), {"sig": signal, "noise": other},
                     3 * signal + float(noise * rng.normal()), float(rng.normal())))
    return spark.createDataFrame(rows, "panel_id string, date date, features map<string,double>, "
                                       "target double, target_ema double")


def test_panel_fit_score_and_importance(spark):
    panel = _panel(spark, 260)
    design = B.design_matrix(E.holdout_split(panel, 60))
    models = B.fit_final(design)
    test = design.where("split = 'test'")
    scored = B.score(test, models).join(test.select("panel_id", "date", "target"), ["panel_id", "date"])
    assert scored.count() == 60
    err = scored.select(F.sqrt(F.avg(F.pow(F.col("target") - F.col("raw_prediction"), 2)))).first()[0]
    sd = test.select(F.stddev_pop("target")).first()[0]
    assert err < 0.5 * sd
    ranks = {r["feature"]: r for r in B.feature_importance(models, design).collect()}
    assert set(ranks) == {"sig", "noise", "target_ema"}
    assert ranks["sig"]["rank"] == 1
    assert sum(r["gain"] for r in ranks.values()) == pytest.approx(1.0)


def test_fold_search_scores_every_candidate_and_fold(spark):
    design = B.design_matrix(E.holdout_split(_panel(spark, 150), 30))
    cands = [{"candidate_id": 1, "max_depth": 1, "n_estimators": 5},
             {"candidate_id": 2, "max_depth": 2, "n_estimators": 20},
             {"candidate_id": 3, "max_depth": 2, "n_estimators": 20}]
    scores = B.fold_search(design, cands, 3, per_task=2)
    assert scores.count() == 9
    ranked = B.best_by_mean(scores).collect()
    best = [r for r in ranked if r["is_best"]]
    assert len(best) == 1 and best[0]["candidate_id"] == 2  # 3 ties with 2 and loses on id


def test_short_panels_raise_a_clear_error(spark):
    panel = _panel(spark, 20)
    with pytest.raises(ShortPanelError, match="p \\(20 rows\\)"):
        long_panels(panel, 300, on_short="raise")
    assert long_panels(panel, 300, on_short="skip").count() == 0


def test_two_stage_search_takes_first_round_settings(spark):
    from seriesmill.jobs.models import two_stage
    from seriesmill.schemas import PARAM_GRID
    design = B.design_matrix(E.holdout_split(_panel(spark, 120), 20))
    grid_rows = [
        (1, 1, 1, 0.1, 5, 1.0, 1.0, 1.0, 1, 0.0, 1.0, None),
        (2, 1, 2, 0.3, 30, 1.0, 1.0, 1.0, 1, 0.0, 1.0, None),
        (3, 2, None, None, None, 0.8, 1.0, 1.0, 1, 0.0, 1.0, 0.0),
        (4, 2, None, None, None, 1.0, 1.0, 1.0, 3, 0.1, 0.5, 0.1),
    ]
    grid = spark.createDataFrame(grid_rows, PARAM_GRID)
    winners, final = two_stage(design, grid, k=3)
    row = winners.collect()
    assert len(row) == 1 and row[0]["stage1_candidate_id"] == 2
    assert row[0]["stage2_candidate_id"] in (3, 4)
    # the final model uses the first round's depth and tree count
    assert final.agg(F.countDistinct("tree")).first()[0] == 30
    assert final.agg(F.max("max_depth")).first()[0] == 2


def test_settings_that_differ_in_tree_count_share_one_fit(monkeypatch):
    rng = np.random.default_rng(2)
    x, y = rng.normal(size=(60, 3)), rng.normal(size=60)
    settings = [BoostParams(n_estimators=n, subsample=0.7, learning_rate=rate) for rate in (0.1, 0.2) for n in (5, 12)]
    alone, fits = [fit(x, y, p) for p in settings], []
    monkeypatch.setattr(trees, "fit", lambda *args: fits.append(args) or fit(*args))
    for a, b in zip(alone, trees.fit_all(x, y, settings)):
        assert all(np.array_equal(a[k], b[k], equal_nan=True) for k in a)
    assert len(fits) == 2


def test_first_split_is_the_best_of_all_splits():
    """The learner's first tree splits where trying every value of every column finds the greatest gain."""
    rng = np.random.default_rng(3)
    x, y = np.round(rng.normal(size=(60, 4)), 1), rng.normal(size=60)
    p = BoostParams(max_depth=1, n_estimators=1, min_child_weight=3, reg_alpha=0.1, reg_lambda=0.5, gamma=0.01)
    g, best = y.mean() - y, (0.0, -1)

    def score(part):
        return max(abs(part.sum()) - p.reg_alpha, 0) ** 2 / (len(part) + p.reg_lambda)

    for column in range(4):
        for cut in np.unique(x[:, column])[1:]:
            left = x[:, column] < cut
            if min(left.sum(), (~left).sum()) >= 3:
                best = max(best, ((score(g[left]) + score(g[~left]) - score(g)) / 2 - p.gamma, column))
    model = fit(x, y, p)
    assert model["feature"][0, 0] == best[1] and np.isclose(model["gain"][0, 0], best[0])
