"""Whole jobs over a small landing folder whose results are worked out by hand.

The series, panels and response bodies are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest

from seriesmill.jobs import evaluation, models, panels, refresh
from seriesmill.operators import panels as panel_ops
from seriesmill.schemas import FEED_PAYLOADS, PANEL_MEMBERS, SERIES_SPEC
from seriesmill.session import checkpoint_root
from seriesmill.sources.payloads import quarantine
from seriesmill.sources.snapshots import SnapshotStore
from seriesmill.sources.staged import staged_file_summary

MONDAY = dt.date(2024, 1, 1)


def _day(i):
    return MONDAY + dt.timedelta(days=i)


def _at(i, hour=12):
    return dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=i)


def _bars(opens):
    days = {str(_day(i)): {"1. open": str(v), "2. high": str(v + 1), "3. low": str(v), "4. close": str(v),
                           "5. volume": "1"} for i, v in opens.items()}
    return json.dumps({"Meta Data": {}, "Time Series (Daily)": days})


def _observations(values):
    return json.dumps({"observations": [{"date": str(_day(i)), "value": str(v)} for i, v in values.items()]})


def _fetch(fetch_id, series_id, feed, day, body):
    return (fetch_id, series_id, feed, "full", None, None, _at(day), _at(day, 13), body)


# Twelve days from a Monday: opens 1..12, an observation series of ten times that, and one that starts on day 10.
FETCHES = [
    _fetch(1, "stock", "bars", 6, _bars({i: i + 1 for i in range(7)})),
    _fetch(2, "macro", "observations", 11, _observations({i: 10 * (i + 1) for i in range(12)})),
    _fetch(3, "late", "observations", 11, _observations({10: 5, 11: 6})),
    # Day 5 is revised and day 8 is missing from the later response.
    _fetch(4, "stock", "bars", 11, _bars({i: i + 1 for i in range(5, 12) if i != 8} | {5: 60})),
]


def _folder(spark, path, fetches):
    spec = [("stock", "bars", "S", "bars", "stk", "daily", 3, None, False, False, None),
            ("macro", "observations", "M", "observations", "mac", "daily", 3, None, False, False, None),
            ("late", "observations", "L", "observations", "lat", "daily", 3, None, False, False, None)]
    members = [("0007", "stock", "target"), ("0007", "macro", "feature"),
               ("0008", "stock", "target"), ("0008", "late", "feature")]
    for name, rows, schema in [("series_spec", spec, SERIES_SPEC), ("panel_members", members, PANEL_MEMBERS),
                               ("feed_payloads", fetches, FEED_PAYLOADS)]:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return _folder(spark, tmp_path_factory.mktemp("landing") / "all", FETCHES)


@pytest.fixture(scope="module")
def panel(spark, folder):
    return panels.model_dataset(spark, folder)


# The refreshed opens: the revision wins, and the missing day repeats the day before.
OPENS = [1, 2, 3, 4, 5, 60, 7, 8, 8, 10, 11, 12]


def test_a_resumed_refresh_equals_one_over_all_responses(spark, folder, tmp_path):
    root = str(tmp_path / "staging")
    refresh.run_refresh(spark, _folder(spark, tmp_path / "first", FETCHES[:2]), root)
    resumed = refresh.run_refresh(spark, _folder(spark, tmp_path / "second", FETCHES[2:]), root, resume=True)
    whole = refresh.run_refresh(spark, folder, str(tmp_path / "whole"))
    for table in ("bar_history", "scalar_history", "refresh_status"):
        got, want = (sorted(map(str, spark.read.parquet(p[table]).collect())) for p in (resumed, whole))
        assert got == want and got


def test_calendar_jobs(spark, folder):
    days = refresh.daily_calendar(spark, folder, as_of="2000-01-03").where("series_id = 'stock'")
    assert days.count() == 3  # without history or floor, a calendar starts with the year 2000
    joined = refresh.calendar_outer_join(spark, folder, as_of="2024-01-13").where("date >= '2024-01-01'")
    assert [r.open for r in joined.orderBy("date").collect()] == OPENS[:8] + [None] + OPENS[9:] + [None]
    filled = refresh.forward_fill(spark, folder, as_of="2024-01-13").where("date >= '2024-01-01'")
    assert [r.open for r in filled.orderBy("date").collect()] == OPENS + [12]


def test_panel_rows_and_names(panel):
    rows = panel.where("panel_id = '0007'").orderBy("date").collect()
    weekdays = [i for i in range(12) if i % 7 < 5]
    assert [r.date for r in rows] == [_day(i) for i in weekdays]
    assert [r.target for r in rows] == [OPENS[i] for i in weekdays]
    assert [r.features for r in rows] == [{"macro": 10.0 * (i + 1)} for i in weekdays]
    smooth = pd.Series(OPENS, dtype=float).ewm(span=30, adjust=True).mean()
    assert [r.target_ema for r in rows] == pytest.approx([smooth[i] for i in weekdays])
    assert [r.date for r in panel.where("panel_id = '0008'").orderBy("date").collect()] == [_day(10), _day(11)]


def test_coverage_names_the_member_that_ends_first(spark, folder):
    rows = {r.panel_id: (r.members, r.missing, r["rows"], r.earliest_end_member)
            for r in panels.panel_coverage(spark, folder).collect()}
    assert rows == {"0007": (2, 0, 10, "macro"), "0008": (2, 0, 2, "late")}


def test_results_fold_scores_and_error_report(spark, folder, panel):
    results = models.model_results(spark, folder, panel=panel, n=3, k=2).orderBy("date").collect()
    assert [(r.panel_id, r.date) for r in results] == [("0007", _day(i)) for i in (9, 10, 11)]
    # The training rows end at 8 and the targets are 10, 11 and 12, so the moving average takes over.
    assert [r.prediction for r in results] == [r.target_ema for r in results]
    assert [r.error for r in results] == pytest.approx([r.target - r.target_ema for r in results])
    store = SnapshotStore(spark, f"{checkpoint_root(spark)}/curated")
    folds = store.read("fold_scores").orderBy("fold").collect()
    assert [(r.panel_id, r.fold, r.n_train, r.n_valid) for r in folds] == [("0007", 0, 3, 2), ("0007", 1, 5, 2)]
    errors = store.read("error_report").collect()
    assert [r.panel_id for r in errors] == ["0008"] and "panel has 2 rows" in errors[0].error


def test_fallback_and_fold_errors_of_the_stand_in(spark, folder):
    bounds = evaluation.attach_train_bounds(spark, folder, n=3).where("panel_id = '0007'").collect()
    assert {(r.min_range, r.max_range) for r in bounds} == {(1.0, 8.0)}
    rows = evaluation.fallback_prediction(spark, folder, n=3).where("panel_id = '0007'").orderBy("date").collect()
    assert [r.raw for r in rows] == [8.0, 10.0, 11.0] and all(r.outside for r in rows)
    # Training targets 1 2 3 4 5 8 8; folds validate (4, 5) and (8, 8), each predicted by the row before.
    mean = evaluation.mean_fold_rmse(spark, folder, n=3, k=2).collect()
    assert [(r.panel_id, r.folds) for r in mean] == [("0007", 2)]
    assert mean[0].mean_rmse == pytest.approx((1 + (9 / 2) ** 0.5) / 2)


def test_a_series_shared_by_many_panels(spark):
    members = spark.range(500).selectExpr("cast(id as string) panel_id", "'s' series_id")
    members = members.unionByName(spark.createDataFrame([("1", "other"), ("1", "none")], members.schema))
    rows = spark.createDataFrame([("s", _day(0), 1.0), ("s", _day(1), None), ("other", _day(0), 3.0)],
                                 "series_id string, date date, value double")
    got = panel_ops.member_rows(members, rows)
    assert got.count() == got.distinct().count() == 1001
    assert got.where("panel_id = '1'").count() == 3


def test_text_after_the_object_is_not_json(spark):
    good = _bars({0: 1})
    bodies = [good, f" {good}\n", f"{good} trailing", f"{good}{good}", f"[{good}]"]
    rows = [_fetch(i, "stock", "bars", 0, body) for i, body in enumerate(bodies)]
    spec = spark.createDataFrame([("stock",)], "series_id string")
    bad = quarantine(spark.createDataFrame(rows, FEED_PAYLOADS), spec).collect()
    assert {r.fetch_id: r.reason for r in bad} == {2: "not_json", 3: "not_json", 4: "not_json"}


def test_width_of_wide_csv_files(spark, tmp_path):
    header = ",".join(["date", '"a, quoted"', *[f"c{i}" for i in range(10)]])
    (tmp_path / "wide.csv").write_text(f"{header}\n2024-01-02,{',' * 10}\n2024-01-01,1{',' * 10}\n")
    row = staged_file_summary(spark, f"{tmp_path}/*.csv").collect()[0]
    assert tuple(row) == ("wide", 2, dt.date(2024, 1, 1), dt.date(2024, 1, 2), 12)
