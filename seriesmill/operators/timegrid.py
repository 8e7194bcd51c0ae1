"""Daily calendars, calendar joins and forward fill.

The fill is one window pass per series. Calendar days and observed days are
unioned rather than joined: ordering each series by ``(date, kind)`` puts an
observed row right before the calendar row of the same day, so a single
sorted window computes the carried values and tells which rows to keep. That
is one shuffle (by ``series_id``) where a full outer join followed by a fill
window would take two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_calendar(bounds: DataFrame, start: str = "start", end: str = "end",
                   keys: list[str] | None = None) -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive per key: ``keys.., date``.

    A start after the end gives no rows (``sequence`` would count down).
    """
    keys = keys or ["series_id"]
    return (bounds.where(F.col(start) <= F.col(end))
            .select(*keys, F.explode(F.sequence(F.col(start), F.col(end))).alias("date")))


def _fill_pass(observed: DataFrame, calendar: DataFrame, values: list[str],
               keys: list[str]) -> DataFrame:
    """Union observed and calendar rows, fill forward, mark ``observed`` and ``in_calendar``."""
    obs = observed.select(*keys, "date", *values, F.lit(0).alias("_kind"))
    cal = calendar.select(*keys, "date", *[F.lit(None).cast("double").alias(v) for v in values],
                          F.lit(1).alias("_kind"))
    both = obs.unionByName(cal)
    w = Window.partitionBy(*keys).orderBy("date", "_kind")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = both.select(
        *keys, "date", "_kind",
        *[F.col(v).alias(f"_raw_{v}") for v in values],
        *[F.last(v, ignorenulls=True).over(upto).alias(v) for v in values],
        F.lag("date").over(w).alias("_prev_date"),
        F.lag("_kind").over(w).alias("_prev_kind"),
        F.lead("date").over(w).alias("_next_date"),
        F.lead("_kind").over(w).alias("_next_kind"))
    same_prev = (F.col("_prev_date") == F.col("date")) & (F.col("_prev_kind") == 0)
    same_next = (F.col("_next_date") == F.col("date")) & (F.col("_next_kind") == 1)
    keep = (F.col("_kind") == 0) | ~F.coalesce(same_prev, F.lit(False))
    return (out.where(keep)
            .withColumn("observed", F.col("_kind") == 0)
            .withColumn("in_calendar", (F.col("_kind") == 1) | F.coalesce(same_next, F.lit(False))))


def calendar_outer_join(observed: DataFrame, calendar: DataFrame, values: list[str],
                        keys: list[str] | None = None) -> DataFrame:
    """Every calendar day and every observed day, with the observed values (no fill).

    Returns ``keys.., date, observed, values..``; values are null on
    calendar-only days. Observed days outside the calendar are kept.
    """
    keys = keys or ["series_id"]
    rows = _fill_pass(observed, calendar, values, keys)
    return rows.select(*keys, "date", "observed", *[F.col(f"_raw_{v}").alias(v) for v in values])


def forward_fill(rows: DataFrame, values: list[str], keys: list[str] | None = None,
                 order: str = "date") -> DataFrame:
    """Each value column takes its latest non-null value on or before the row, per key.

    Columns are filled independently, without limit; leading gaps stay null.
    Filling twice changes nothing.
    """
    keys = keys or ["series_id"]
    upto = (Window.partitionBy(*keys).orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select(*[F.last(c, ignorenulls=True).over(upto).alias(c) if c in values else F.col(c)
                         for c in rows.columns])


def fill_to_calendar(observed: DataFrame, bounds: DataFrame, values: list[str],
                     keys: list[str] | None = None) -> DataFrame:
    """Forward-filled daily rows from ``bounds.start`` to ``bounds.end`` per key.

    Observed rows before the start still seed the fill but are not returned;
    the result is ``keys.., date, values..`` with one row per calendar day.
    """
    keys = keys or ["series_id"]
    calendar = daily_calendar(bounds, keys=keys)
    rows = _fill_pass(observed, calendar, values, keys)
    return rows.where("in_calendar").select(*keys, "date", *values)
