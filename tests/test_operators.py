"""Hand-computed cases for the window, range, error and parsing operators."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seriesmill.functions.dates import parse_iso_date
from seriesmill.functions.numeric import coerce_number
from seriesmill.operators import evaluation as E
from seriesmill.operators.ema import ema

D0 = dt.date(2024, 1, 1)


def _series(spark, values, key="s", col="open"):
    rows = [(key, D0 + dt.timedelta(days=i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"series_id string, date date, {col} double")


def _col(df, name, order="date"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_ema_examples(spark):
    out = _col(ema(_series(spark, [10, 20, 30])), "ema")
    assert out == pytest.approx([10, 15.1666667, 20.4442799], abs=1e-6)
    out = _col(ema(_series(spark, [10, None, 30])), "ema")
    assert out == pytest.approx([10, 10, 20.6659267], abs=1e-6)
    assert _col(ema(_series(spark, [None, 4, None])), "ema") == [None, 4.0, 4.0]
    assert _col(ema(_series(spark, [3, 5, None, 7]), span=1), "ema") == [3.0, 5.0, 5.0, 7.0]


def test_ema_matches_pandas_over_many_blocks(spark):
    rng = np.random.default_rng(1)
    values = list(1000 + rng.normal(size=3000).cumsum())
    values[5] = None
    got = _col(ema(_series(spark, values)), "ema")
    want = pd.Series(values, dtype=float).ewm(span=30, adjust=True, ignore_na=False).mean().tolist()
    assert got == pytest.approx(want, rel=1e-12)


def test_series_do_not_affect_each_other(spark):
    both = _series(spark, [1, 2, 3], "a").unionByName(_series(spark, [100, 200], "b"))
    alone = _col(ema(_series(spark, [1, 2, 3], "a")), "ema")
    assert _col(ema(both).where("series_id = 'a'"), "ema") == pytest.approx(alone)


def _panel(spark, targets):
    rows = [("p", D0 + dt.timedelta(days=i), None if t is None else float(t)) for i, t in enumerate(targets)]
    return spark.createDataFrame(rows, "panel_id string, date date, target double")


def test_expanding_and_prior_range(spark):
    rows = E.prior_range(E.expanding_range(_panel(spark, [5, 7, 3, 9])))
    assert _col(rows, "run_min") == [5, 5, 3, 3]
    assert _col(rows, "run_max") == [5, 7, 7, 9]
    assert _col(rows, "min_range") == [None, 5, 5, 3]
    assert _col(rows, "max_range") == [None, 5, 7, 7]


def test_outside_range_is_strict_and_null_is_outside(spark):
    df = _panel(spark, [10, 15, 20, 25, None]).select(
        "date", E.outside_range(F.col("target"), F.lit(10.0), F.lit(20.0)).alias("outside"))
    assert _col(df, "outside") == [True, False, True, True, True]


def test_residual_and_rmse(spark):
    df = spark.createDataFrame([("p", 1.0, 4.0), ("p", 2.0, -2.0)], "panel_id string, target double, raw double")
    assert sorted(r[0] for r in df.select(E.residual(F.col("target"), F.col("raw"))).collect()) == [-3.0, 4.0]
    row = df.groupBy("panel_id").agg(*E.rmse_agg("target", "raw", "raw")).first()
    assert row["n_raw"] == 2 and row["rmse_raw"] == pytest.approx(3.5355339, abs=1e-7)


def _folds(spark, n, k):
    train = _panel(spark, list(range(n)))
    folds = E.walk_forward_folds(train.select("panel_id", "date"), k).collect()
    index = {D0 + dt.timedelta(days=i): i for i in range(n)}
    out = {}
    for r in folds:
        out.setdefault((r["fold"], r["role"]), []).append(index[r["date"]])
    return {key: sorted(v) for key, v in out.items()}


def test_walk_forward_folds_examples(spark):
    f = _folds(spark, 26, 3)
    assert [f[(i, "valid")] for i in range(3)] == [list(range(8, 14)), list(range(14, 20)), list(range(20, 26))]
    assert f[(0, "train")] == list(range(0, 8)) and f[(2, "train")] == list(range(0, 20))
    big = _folds(spark, 1356, 11)
    assert all(len(big[(i, "valid")]) == 113 for i in range(11))
    assert len(big[(0, "train")]) == 113
    assert _folds(spark, 11, 11) == {}


def test_holdout_counts_rows(spark):
    rows = E.holdout_split(_panel(spark, list(range(10))), n=3)
    assert _col(rows, "split") == ["train"] * 7 + ["test"] * 3
    assert set(_col(E.holdout_split(_panel(spark, [1, 2]), n=3), "split")) == {"test"}


def test_standard_scale_examples(spark):
    rows = [("p", D0 + dt.timedelta(days=i), s, f, v) for i, (s, f, v) in enumerate(
        [("train", "a", 1.0), ("train", "a", 2.0), ("train", "a", 3.0)])]
    rows += [("p", D0 + dt.timedelta(days=10 + i), s, "b", v) for i, (s, v) in enumerate(
        [("train", 2.0), ("train", 2.0), ("test", 5.0), ("test", None)])]
    df = spark.createDataFrame(rows, "panel_id string, date date, split string, feature string, value double")
    out = E.standard_scale(df)
    a = _col(out.where("feature = 'a'"), "scaled")
    b = _col(out.where("feature = 'b'"), "scaled")
    assert a == pytest.approx([-1.2247449, 0.0, 1.2247449], abs=1e-7)
    assert b[:3] == pytest.approx([0.0, 0.0, 3.0]) and b[3] is None


def test_numeric_coerce_and_dates(spark):
    # Made-up vendor value texts, including the gap markers vendors send.
    texts = ["1.5", "n/a", "", "NaN", "-", "None", " 2 ", "1e3", "Infinity", ".", "1e999", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(coerce_number(F.col("t"))).collect()]
    assert got == [1.5, None, None, None, None, None, 2.0, 1000.0, None, None, None, None]
    days = spark.createDataFrame([("2026-03-02",), ("2026/03/02",), ("2026-02-30",), ("26-03-02",)], "t string")
    parsed = [r[0] for r in days.select(parse_iso_date(F.col("t"))).collect()]
    assert parsed == [dt.date(2026, 3, 2), None, None, None]


def test_days_are_read_without_a_format_and_only_in_full(spark):
    texts = ["2024-02-29", "0001-01-01", "2023-02-29", "2024-13-01", "2024-01-01\n", " 2024-01-01", "2024-1-1", "2024-01",
             "+2024-01-01", "2024-01-01T00", "", None]
    days = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", parse_iso_date(F.col("t")).alias("date"))
    assert _col(days, "date", "i") == [dt.date(2024, 2, 29), dt.date(1, 1, 1)] + [None] * 10
    # A parser with a format takes several times as long, for each entry of every response.
    assert "gettimestamp" not in days._jdf.queryExecution().optimizedPlan().toString()
