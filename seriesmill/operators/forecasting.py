"""Forecasts several weekdays ahead, from models that are refitted every month on what was known by then."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.trees import DEPLOYED, BoostParams, fit, predict
from seriesmill.operators.boosting import spread_fits

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORECAST_SCHEMA = ("panel_id string, date date, horizon int, target_date date, last_known double, forecast double, "
                   "n_train bigint, actual double")


def packed_rows(panel: DataFrame) -> DataFrame:
    """One row per panel with its rows by date: days (since 1970), y, and x with the rows' features in a line."""
    values = F.concat(F.transform(F.array_sort(F.map_entries("features")), lambda e: e["value"]), F.array("target_ema"))
    rows = panel.groupBy("panel_id").agg(F.array_sort(F.collect_list(
        F.struct("date", "target", values.alias("x")))).alias("rows"))
    return rows.select("panel_id", F.transform("rows", lambda r: F.unix_date(r["date"])).alias("days"),
                       F.transform("rows", lambda r: r["target"]).alias("y"),
                       F.flatten(F.transform("rows", lambda r: r["x"])).alias("x"))


def last_known(y: np.ndarray) -> np.ndarray:
    """The latest value up to each place; NaN before the first."""
    at = np.maximum.accumulate(np.where(np.isnan(y), -1, np.arange(len(y))))
    return np.where(at >= 0, y[at], np.nan)


def forecast_panel(days: np.ndarray, y: np.ndarray, x: np.ndarray, horizon: int, n: int,
                   params: BoostParams = DEPLOYED) -> pd.DataFrame:
    """Forecasts of the change in ``y`` over ``horizon`` weekdays for the last ``n`` rows of one panel.

    Each calendar month has a model of its own, fitted on the rows whose outcome was known before the month's first
    forecast. A missing feature counts as its mean over those rows.
    """
    dates = days.astype("datetime64[D]")
    ahead = np.busday_offset(dates, horizon, roll="backward")
    known = last_known(y)
    at = np.minimum(np.searchsorted(dates, ahead), len(dates) - 1)
    actual = np.where(dates[at] == ahead, y[at], np.nan)
    change = actual - known
    forecast, used = np.full(len(y), np.nan), np.zeros(len(y), dtype=np.int64)
    months = dates.astype("datetime64[M]")
    months[:-n] = np.datetime64("NaT")
    for month in np.unique(months[-n:]):
        rows = np.flatnonzero(months == month)
        train = np.flatnonzero((ahead < dates[rows[0]]) & ~np.isnan(change))
        used[rows] = len(train)
        if len(train):
            seen = ~np.isnan(x[train])
            mean = np.where(seen, x[train], 0).sum(axis=0) / np.maximum(seen.sum(axis=0), 1)
            filled = np.where(np.isnan(x), mean, x)
            forecast[rows] = known[rows] + predict(fit(filled[train], change[train], params), filled[rows])
    return pd.DataFrame({"date": dates.astype(object), "horizon": horizon, "target_date": ahead.astype(object),
                         "last_known": known, "forecast": forecast, "n_train": used, "actual": actual})[-n:]


def forecast_ahead(panel: DataFrame, horizons: list[int], n: int) -> DataFrame:
    """:func:`forecast_panel` for every panel of more than ``n`` rows and each horizon, one task each."""
    packed = packed_rows(panel).where(F.size("days") > n).withColumn(
        "horizon", F.explode(F.array(*[F.lit(h) for h in horizons])))
    columns = [field.split()[0] for field in FORECAST_SCHEMA.split(", ")]

    def run(batches):
        for batch in batches:
            for row in batch.to_dict("records"):
                y = np.asarray(row["y"], float)
                out = forecast_panel(np.asarray(row["days"], int), y, np.asarray(row["x"], float).reshape(len(y), -1),
                                     row["horizon"], n)
                yield out.assign(panel_id=row["panel_id"])[columns].astype(
                    {c: object for c in ("last_known", "forecast", "actual")}).replace({np.nan: None})

    return spread_fits(packed, "panel_id", "horizon").mapInPandas(run, FORECAST_SCHEMA)
