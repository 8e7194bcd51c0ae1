"""Jobs that depend on when responses landed, against plain refreshes of what had landed by then.

The series and responses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from seriesmill.jobs import  retention
from seriesmill.operators import ema, panels as panel_ops
from seriesmill.plans import refresh as R
from seriesmill.schemas import BAR_HISTORY, FEED_PAYLOADS, PANEL_MEMBERS, SCALAR_HISTORY, SERIES_SPEC
from seriesmill.session import materialize
from seriesmill.sources.payloads import decode_landing
from seriesmill.sources.tables import Tables

MONDAY = dt.date(2024, 1, 1)


def day(i):
    return MONDAY + dt.timedelta(days=i)


def noon(i):
    return dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=i)


def bars(opens):
    return json.dumps({"Time Series (Daily)": {
        str(day(i)): {"1. open": str(v), "2. high": "9", "3. low": "1", "4. close": "5", "5. volume": "1"}
        for i, v in opens.items()}})


def dated(section, values):
    return json.dumps({section: [{"date": str(day(i)), "value": str(v)} for i, v in values.items()]})


def response(fetch_id, series_id, feed, fetched, landed, body):
    return (fetch_id, series_id, feed, "incremental", None, None, noon(fetched), noon(landed), body)


# Fetch 3 was made before fetch 2 but lands after it; fetch 5 revises days that were filled; fetch 8 is a later whole
# response that lacks a day of fetch 7; fetch 9 is no data at all.
RESPONSES = [
    response(1, "stock", "bars", 2, 2, bars({0: 10, 1: 11, 2: "n/a"})),
    response(2, "stock", "bars", 4, 4, bars({2: 12, 4: 14})),
    response(3, "stock", "bars", 3, 6, bars({1: 99, 2: 98, 3: 13})),
    response(5, "stock", "bars", 9, 9, bars({4: 40, 7: 17, 9: 19})),
    response(6, "macro", "observations", 3, 4, dated("observations", {-9: 1, -2: 5, 1: "."})),
    response(7, "rate", "indicator", 2, 2, dated("data", {-3: 3, 0: 4, 1: 6})),
    response(8, "rate", "indicator", 8, 9, dated("data", {-3: 3, 1: 7})),
    response(9, "quiet", "bars", 5, 5, "{"),
    response(10, "listed", "bars", 5, 5, bars({3: "n/a", 5: 50})),
]
SPEC = [("stock", "bars", "S", "bars", "stk", "daily", 3, day(-2), False, False, None),
        ("macro", "observations", "M", "observations", "mac", "monthly", 3, day(-5), True, False, None),
        ("rate", "indicator", "R", "full_reload", "rat", "monthly", None, day(-3), False, False, None),
        ("quiet", "bars", "Q", "bars", "qui", "daily", 3, None, False, False, None),
        ("listed", "bars", "L", "bars", "lis", "daily", 3, None, False, True, None)]
MEMBERS = [("p", "stock", "target"), ("p", "macro", "feature"), ("p", "rate", "feature"), ("p", "rate", "feature"),
           ("q", "listed", "target"), ("q", "quiet", "feature"), ("r", "quiet", "target"), ("r", "absent", "feature")]
BARS = [("stock", day(i), float(i), None, None, None, None, None) for i in range(-4, 0)] + \
       [("quiet", day(i), None if i == 1 else 7.0 + i, None, None, None, None, None) for i in range(-1, 2)]
SCALARS = [("macro", day(-7), 2.0), ("macro", day(-6), 2.5), ("rate", day(-1), 8.0), ("rate", day(0), 9.0)]


def write_folder(spark, path, responses, history=True):
    tables = [("series_spec", SPEC, SERIES_SPEC), ("panel_members", MEMBERS, PANEL_MEMBERS),
              ("feed_payloads", responses, FEED_PAYLOADS)]
    if history:
        tables += [("bar_history", BARS, BAR_HISTORY), ("scalar_history", SCALARS, SCALAR_HISTORY)]
    for name, rows, schema in tables:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_folder(spark, tmp_path_factory.mktemp("landing") / "all", RESPONSES + RESPONSES[:1])


def decoded_until(tables, until):
    return materialize(decode_landing(tables.feed_payloads.where(F.col("landed_at") < F.lit(until)), tables.series_spec)
                       .coalesce(1), "landed")


def refreshed(tables, until):
    """The rows of a plain refresh of what landed before ``until``: (series, date) to values."""
    landed = decoded_until(tables, until)
    rows = R.stage_bar_series(tables.series_spec, landed, tables.bar_history).unionByName(
        R.refreshed_scalars(tables.series_spec, landed, tables.scalar_history), allowMissingColumns=True)
    return {(r.series_id, r.date): tuple(r)[2:] for r in rows.collect()}


def test_a_refresh_needs_only_the_kept_responses(spark, folder, tmp_path):
    tables = Tables(spark, folder)
    uses = retention.response_uses(decoded_until(tables, noon(99)), tables.series_spec)
    found = {r.fetch_id: (r.days_used, r.decision) for r in uses.collect()}
    assert found == {1: (1, "keep"), 2: (1, "keep"), 3: (2, "keep"), 5: (3, "keep"), 6: (2, "keep"), 7: (0, "superseded"),
                     8: (2, "keep"), 9: (0, "unusable"), 10: (2, "keep")}
    kept, archived = retention.split_landing(tables.feed_payloads, uses)
    assert sorted(r.fetch_id for r in kept.collect()) == [1, 2, 3, 5, 6, 8, 10]
    assert sorted(r.fetch_id for r in archived.collect()) == [7, 9]
    smaller = write_folder(spark, tmp_path / "kept", [r for r in RESPONSES if found[r[0]][1] == "keep"])
    assert refreshed(Tables(spark, smaller), noon(99)) == refreshed(tables, noon(99))
