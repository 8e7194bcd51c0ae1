"""Search series for those whose weekly moves go with or lead a target."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LAGS = 12  # weeks by which a series may lead
TEST_WEEKS = 60  # latest moves of a target, on which finds are checked
LEAST_PAIRS = 26
TIE = 1e-9
BLOCK = 256  # series or targets of a task, about


def weekly_moves(values: DataFrame) -> DataFrame:
    """``series_id, date, move``: each Friday's value less that of the Friday before, where both are known."""
    week = Window.partitionBy("series_id").orderBy("date")
    fridays = values.where((F.weekday("date") == 4) & F.col("value").isNotNull())
    return (fridays.withColumn("move", F.when(F.lag("date").over(week) == F.date_sub("date", 7),
                                              F.col("value") - F.lag("value").over(week)))
            .where("move is not null").select("series_id", "date", "move"))


def packed(moves: DataFrame) -> DataFrame:
    """One row per series with its moves by week."""
    weeks = moves.select("series_id", F.struct(F.floor(F.unix_date("date") / 7).cast("int").alias("week"), "move").alias("at"))
    return weeks.groupBy("series_id").agg(F.array_sort(F.collect_list("at")).alias("at")).select(
        "series_id", F.col("at.week").alias("weeks"), F.col("at.move").alias("moves"))


def _grid(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The weeks in which any series moved, and a line per series with its moves in them, NaN where it has none."""
    weeks = np.unique(np.concatenate(list(rows["weeks"])))
    grid = np.full((len(rows), len(weeks)), np.nan)
    for line, at, moves in zip(grid, rows["weeks"], rows["moves"]):
        line[np.searchsorted(weeks, at)] = moves
    return weeks, grid


def _exact(y: np.ndarray, x: np.ndarray) -> float:
    """Pearson's correlation over the weeks that both have, NaN where either side is constant."""
    both = ~np.isnan(y) & ~np.isnan(x)
    y, x = y[both], x[both]
    if not len(x) or x.min() == x.max() or y.min() == y.max():
        return np.nan
    y, x = y - y.mean(), x - x.mean()
    return float((y / np.sqrt(y @ y)) @ (x / np.sqrt(x @ x)))


def correlations(ys: np.ndarray, xs: np.ndarray, least: int = 2) -> np.ndarray:
    """Pearson's correlation of each line of ``ys`` with each of ``xs`` over the weeks that both have.

    NaN where they share fewer than ``least`` weeks or either side is constant there. The sums are matrix products;
    pairs of little variance, where differences of sums would be inexact, are computed one by one.
    """
    (in_y, y), (in_x, x) = (((~np.isnan(a)).astype(float), np.nan_to_num(
        a - np.nansum(a, axis=1, keepdims=True) / np.maximum((~np.isnan(a)).sum(axis=1, keepdims=True), 1))) for a in (ys, xs))
    n, sum_y, sum_x = in_y @ in_x.T, y @ in_x.T, in_y @ x.T
    square_y, square_x = (y * y) @ in_x.T, in_y @ (x * x).T
    some = np.maximum(n, 1)
    var_y, var_x = square_y - sum_y * sum_y / some, square_x - sum_x * sum_x / some
    with np.errstate(all="ignore"):
        found = (y @ x.T - sum_y * sum_x / some) / np.sqrt(var_y) / np.sqrt(var_x)
    # A side without any two different moves has no correlation with anything.
    varied = [np.array([len(np.unique(line[~np.isnan(line)])) > 1 for line in a], dtype=bool) for a in (ys, xs)]
    possible = (n >= least) & varied[0][:, None] & varied[1]
    for i, j in np.argwhere(possible & ~((var_y > 1e-4 * square_y) & (var_x > 1e-4 * square_x))):
        found[i, j] = _exact(ys[i], xs[j])
    return np.where(possible, found, np.nan)


def best_lags(targets: pd.DataFrame, series: pd.DataFrame) -> pd.DataFrame:
    """For each target and other series the lag of the greatest search correlation, with both correlations at it."""
    weeks, y = _grid(targets)
    later, x = _grid(series)
    age = np.cumsum(~np.isnan(y)[:, ::-1], axis=1)[:, ::-1]
    search, test = (np.where(tested, y, np.nan) for tested in (age > TEST_WEEKS, age <= TEST_WEEKS))
    shape = LAGS + 1, len(targets), len(series)
    found, checked = np.full(shape, np.nan), np.full(shape, np.nan)
    for lag in range(LAGS + 1):
        at = np.minimum(np.searchsorted(later, weeks - lag), len(later) - 1)
        led = np.where(later[at] == weeks - lag, x[:, at], np.nan)
        found[lag], checked[lag] = correlations(search, led, LEAST_PAIRS), correlations(test, led)
    size = np.where(np.isnan(found), -np.inf, np.abs(found))
    best = np.argmax(size >= size.max(axis=0) - TIE, axis=0)
    ids, others = targets["series_id"].to_numpy(), series["series_id"].to_numpy()
    i, j = np.nonzero((size.max(axis=0) >= 0) & (ids[:, None] != others))
    return pd.DataFrame({"target_id": ids[i], "series_id": others[j], "best_lag": best[i, j],
                         "search_correlation": found[best[i, j], i, j], "test_correlation": checked[best[i, j], i, j]})


def screen(values: DataFrame, members: DataFrame) -> DataFrame:
    """Each target and other series with the lag at which their moves correlate most in the search weeks.

    ``values`` has one row per ``series_id, date``; ``members`` are panel members with their role. Targets and series
    are dealt into blocks, and a task correlates one block of targets with one of series; the result has a row for
    each target and series. Of lags that tie the least wins.
    """
    series = materialize(packed(weekly_moves(values)), "weekly_moves")
    named = members.where("role = 'target'").select("panel_id", F.col("series_id").alias("target_id")).distinct()
    targets = series.join(named.select(F.col("target_id").alias("series_id")).distinct(), "series_id", "left_semi")
    across, down = (rows.count() // BLOCK + 1 for rows in (targets, series))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        # toDF gives the columns an identity of their own, as both sides come from one table.
        return (rows.toDF(*rows.columns).withColumn(own, F.pmod(F.xxhash64("series_id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))

    def run(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return best_lags(some, others) if len(some) and len(others) else pd.DataFrame(columns=columns)

    schema = "target_id string, series_id string, best_lag int, search_correlation double, test_correlation double"
    columns = [field.split()[0] for field in schema.split(", ")]
    # As many partitions as pairs of blocks: few bytes, but much work each, which must not be merged into few tasks.
    best = (dealt(targets, "across", across, "down", down).repartition(across * down, "across", "down").groupBy("across", "down")
            .cogroup(dealt(series, "down", down, "across", across).repartition(across * down, "across", "down")
                     .groupBy("across", "down")).applyInPandas(run, schema))
    together = named.join(members.select("panel_id", "series_id").distinct(), "panel_id").select(
        "target_id", "series_id", F.lit(True).alias("is_member")).distinct()
    known = F.when(~F.isnan("test_correlation"), F.col("test_correlation"))
    return best.join(together, ["target_id", "series_id"], "left").select(
        "target_id", "series_id", "best_lag", "search_correlation", known.alias("test_correlation"),
        F.coalesce("is_member", F.lit(False)).alias("is_member"))
