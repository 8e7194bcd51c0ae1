"""The daily refresh: landed responses merged into staged history, per recipe.

Every recipe works on all of its series at once, keyed by ``series_id``:

* ``bars``: the newest fetch of each day wins whole, new rows replace staged
  rows of the same day, and the merged rows are filled to a daily calendar,
  then floored and, where configured, cut before the first price;
* ``observations``: the same merge for macro observations, floored before the
  merge, with leading gaps kept;
* ``full_reload``: the series is rebuilt from its latest usable response alone.

Observed rows are merged first and filled afterwards, so a revision reaches
every later filled day. The merged rows are written once, as the bounds of each
series and the fill both read them. A series with no usable response keeps its staged
history exactly; one series failing never changes another.

The input is the long table of :func:`seriesmill.sources.payloads.decode_landing`
(or its compact form :func:`reduce_landed`, which gives identical results), so
each response body is parsed once per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.dates import utc_date
from seriesmill.operators.history import distinct_dates
from seriesmill.operators.merge import latest_per_key
from seriesmill.operators.timegrid import fill_to_calendar
from seriesmill.schemas import BAR_VALUE_COLUMNS
from seriesmill.session import materialize
from seriesmill.sources.payloads import LANDED_COLUMNS

BAR = list(BAR_VALUE_COLUMNS)
DEFAULT_START = "2000-01-01"


def reduce_landed(landed: DataFrame) -> DataFrame:
    """A compact equivalent of the decoded landing table.

    Keeps one marker row per fetch (for counts, validity and the latest fetch
    time), the winning entry per ``(series_id, feed, date)`` of bar and
    observation responses, and the entries of each series' latest usable
    indicator response. Reducing is idempotent and order-free: reducing the
    union of two reduced tables equals reducing the union of their inputs,
    which is what lets a stream apply batches in any order.
    """
    facts = ["series_id", "feed", "mode", "fetched_at", "landed_at", "reason"]
    # Each response's entries are first reduced to one row by hashing; the greatest row of texts needs a sort.
    markers = (landed.select("fetch_id", *facts).distinct().groupBy("fetch_id").agg(F.max(F.struct(*facts)).alias("_m"))
               .select("fetch_id", "_m.*"))
    for c in ["date", *BAR, "value"]:
        markers = markers.withColumn(c, F.lit(None).cast("date" if c == "date" else "double"))
    entries = landed.where(F.col("reason").isNull() & F.col("date").isNotNull())
    merged_feeds = entries.where(F.col("feed").isin("bars", "observations"))
    winners = latest_per_key(merged_feeds, ["series_id", "feed", "date"], ["fetched_at", "fetch_id"],
                             ["fetch_id", "mode", "fetched_at", "landed_at", "reason", *BAR, "value"])
    indicator = entries.where(F.col("feed") == "indicator")
    latest = (indicator.groupBy("series_id")
              .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_p"))
              .select("series_id", F.col("_p.fetch_id").alias("fetch_id")))
    reload_rows = (indicator.join(latest, ["series_id", "fetch_id"], "left_semi")
                   .dropDuplicates(["fetch_id", "date"]))
    return (markers.select(*LANDED_COLUMNS)
            .unionByName(winners.select(*LANDED_COLUMNS))
            .unionByName(reload_rows.select(*LANDED_COLUMNS)))


def _recipe_spec(series_spec: DataFrame, recipe: str) -> DataFrame:
    return (series_spec.where(F.col("recipe") == recipe)
            .select("series_id", "floor_date", "drop_leading").dropDuplicates(["series_id"]))


def _usable_rows(landed: DataFrame, feed: str, spec: DataFrame) -> DataFrame:
    return (landed.where((F.col("feed") == feed) & F.col("reason").isNull())
            .join(spec.select("series_id", "floor_date"), "series_id"))


def _merge_with_history(history: DataFrame, new: DataFrame, values: list[str]) -> DataFrame:
    """Staged rows and new entries merged per ``(series_id, date)``; new wins whole.

    ``new`` may hold marker rows (null ``date``): they carry the fetch time of
    usable responses without entries. Returns ``series_id, date, values..,
    is_new, has_hist, last_fetch``.
    """
    hist = history.select("series_id", "date", *values, F.lit(0).alias("_prio"),
                          F.lit(None).cast("timestamp").alias("fetched_at"),
                          F.lit(None).cast("bigint").alias("fetch_id"))
    upd = new.select("series_id", "date", *values, F.lit(1).alias("_prio"), "fetched_at", "fetch_id")
    both = hist.unionByName(upd)
    order = F.struct("_prio", "fetched_at", "fetch_id", *[F.col(v) for v in values])
    winner = F.max_by(F.struct(*[F.col(v) for v in values], F.col("_prio")), order)
    return (both.groupBy("series_id", "date")
            .agg(winner.alias("_w"), F.max("fetched_at").alias("last_fetch"),
                 F.min("_prio").alias("_min_prio"))
            .select("series_id", "date", *[F.col(f"_w.{v}").alias(v) for v in values],
                    (F.col("_w._prio") == 1).alias("is_new"),
                    (F.col("_min_prio") == 0).alias("has_hist"), "last_fetch"))


def _series_bounds(merged: DataFrame) -> DataFrame:
    dated = F.col("date").isNotNull()
    return merged.groupBy("series_id").agg(
        F.max(F.when(dated, F.col("is_new"))).alias("has_new"),
        F.min(F.when(dated, F.col("date"))).alias("first_date"),
        F.max(F.when(dated, F.col("date"))).alias("last_date"),
        F.min(F.when(dated & F.col("has_hist"), F.col("date"))).alias("hist_first"),
        F.min(F.when(dated & F.col("is_new"), F.col("date"))).alias("new_first"),
        utc_date(F.max("last_fetch")).alias("last_fetch_date"))


def stage_bar_series(series_spec: DataFrame, landed: DataFrame, bar_history: DataFrame) -> DataFrame:
    """Refreshed daily bars of every ``bars`` series: ``series_id, date, open .. high_low``.

    The fill runs from the merged rows' first date to the later of the latest
    usable fetch day and the last merged date; then rows before ``floor_date``
    go and, with ``drop_leading``, rows before the first open price.
    """
    spec = _recipe_spec(series_spec, "bars")
    new = _usable_rows(landed, "bars", spec)
    history = bar_history.join(spec.select("series_id"), "series_id", "left_semi")
    merged = materialize(_merge_with_history(history, new, BAR), "merged_bars")
    bounds = _series_bounds(merged)
    rows = merged.where(F.col("date").isNotNull()).join(
        bounds.select("series_id", "has_new"), "series_id")
    unchanged = rows.where(~F.coalesce(F.col("has_new"), F.lit(False))).select("series_id", "date", *BAR)
    fill_bounds = (bounds.where("has_new")
                   .select("series_id", F.col("first_date").alias("start"),
                           F.greatest("last_date", "last_fetch_date").alias("end")))
    filled = fill_to_calendar(rows.where("has_new").select("series_id", "date", *BAR), fill_bounds, BAR)
    kept = (filled.join(spec, "series_id")
            .where(F.col("floor_date").isNull() | (F.col("date") >= F.col("floor_date")))
            .where(~F.col("drop_leading") | F.col("open").isNotNull())
            .select("series_id", "date", *BAR))
    return kept.unionByName(unchanged)


def stage_macro_observations(series_spec: DataFrame, landed: DataFrame,
                             scalar_history: DataFrame) -> DataFrame:
    """Refreshed daily values of every ``observations`` series: ``series_id, date, value``.

    New observations before ``floor_date`` are dropped before the merge. The
    fill starts at the staged history's first date (else the floor, else the
    first new date) and ends at the later of the latest usable fetch day and
    the last merged date. Monthly and quarterly values hold until the next.
    """
    spec = _recipe_spec(series_spec, "observations")
    new = _usable_rows(landed, "observations", spec)
    new = new.where(F.col("date").isNull() | F.col("floor_date").isNull()
                    | (F.col("date") >= F.col("floor_date")))
    history = scalar_history.join(spec.select("series_id"), "series_id", "left_semi")
    merged = materialize(_merge_with_history(history, new, ["value"]), "merged_observations")
    bounds = _series_bounds(merged).join(spec.select("series_id", "floor_date"), "series_id")
    rows = merged.where(F.col("date").isNotNull()).join(
        bounds.select("series_id", "has_new"), "series_id")
    unchanged = rows.where(~F.coalesce(F.col("has_new"), F.lit(False))).select("series_id", "date", "value")
    fill_bounds = (bounds.where("has_new")
                   .select("series_id",
                           F.coalesce("hist_first", "floor_date", "new_first").alias("start"),
                           F.greatest("last_date", "last_fetch_date").alias("end")))
    filled = fill_to_calendar(rows.where("has_new").select("series_id", "date", "value"),
                              fill_bounds, ["value"])
    return filled.unionByName(unchanged)


def stage_rate_full_reload(series_spec: DataFrame, landed: DataFrame,
                           scalar_history: DataFrame) -> DataFrame:
    """Each ``full_reload`` series rebuilt from its latest usable indicator response alone.

    Entries on or after ``floor_date`` fill a daily calendar from the floor
    (or the first entry) to the UTC day of that response. Without a usable
    response the staged history stays as it is.
    """
    spec = _recipe_spec(series_spec, "full_reload")
    usable = _usable_rows(landed, "indicator", spec)
    latest = (usable.groupBy("series_id")
              .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_p"))
              .select("series_id", F.col("_p.fetch_id").alias("fetch_id"),
                      utc_date(F.col("_p.fetched_at")).alias("fetch_date")))
    entries = (usable.join(latest.select("series_id", "fetch_id"), ["series_id", "fetch_id"], "left_semi")
               .where(F.col("date").isNotNull())
               .where(F.col("floor_date").isNull() | (F.col("date") >= F.col("floor_date")))
               .groupBy("series_id", "date").agg(F.max("value").alias("value")))
    first_entry = entries.groupBy("series_id").agg(F.min("date").alias("first_entry"))
    fill_bounds = (latest.join(spec, "series_id").join(first_entry, "series_id", "left")
                   .select("series_id", F.coalesce("floor_date", "first_entry").alias("start"),
                           F.col("fetch_date").alias("end")))
    filled = fill_to_calendar(entries, fill_bounds, ["value"])
    history = distinct_dates(scalar_history.select("series_id", "date", "value")
                             .join(spec.select("series_id"), "series_id", "left_semi"))
    unchanged = history.join(latest.select("series_id"), "series_id", "left_anti")
    return filled.unionByName(unchanged)


def refreshed_scalars(series_spec: DataFrame, landed: DataFrame, scalar_history: DataFrame) -> DataFrame:
    """Refreshed rows of every observation and full-reload series."""
    return (stage_macro_observations(series_spec, landed, scalar_history)
            .unionByName(stage_rate_full_reload(series_spec, landed, scalar_history)))


def refresh_status(series_spec: DataFrame, landed: DataFrame, bars: DataFrame,
                   scalars: DataFrame) -> DataFrame:
    """One status row per configured series.

    ``ok`` is true when the series has at least one usable response of its
    feed; ``rows``, ``first_date`` and ``filled_through`` describe its
    refreshed rows; ``valid_fetches`` and ``failed_fetches`` count its
    distinct fetches by usability.
    """
    spec = series_spec.select("series_id", "recipe", "feed").dropDuplicates(["series_id"])
    fetches = (landed.select("fetch_id", "series_id", "feed", F.col("reason").isNull().alias("valid"))
               .dropDuplicates(["fetch_id"]))
    counts = (fetches.join(spec.select("series_id", F.col("feed").alias("_spec_feed")), "series_id")
              .groupBy("series_id").agg(
                  F.count(F.when(F.col("valid"), 1)).alias("valid_fetches"),
                  F.count(F.when(~F.col("valid"), 1)).alias("failed_fetches"),
                  F.max(F.col("valid") & (F.col("feed") == F.col("_spec_feed"))).alias("ok")))
    rows = (bars.select("series_id", "date").unionByName(scalars.select("series_id", "date"))
            .groupBy("series_id").agg(F.count("*").alias("rows"), F.min("date").alias("first_date"),
                                      F.max("date").alias("filled_through")))
    return (spec.join(counts, "series_id", "left").join(rows, "series_id", "left")
            .select("series_id", "recipe", F.coalesce("ok", F.lit(False)).alias("ok"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    "first_date", "filled_through",
                    F.coalesce("valid_fetches", F.lit(0)).cast("bigint").alias("valid_fetches"),
                    F.coalesce("failed_fetches", F.lit(0)).cast("bigint").alias("failed_fetches")))


def refresh_plan(series_spec: DataFrame, history: DataFrame, as_of: str = "2026-01-02") -> DataFrame:
    """Per series: ``mode`` (incremental or full), ``start_date`` and ``end_date`` of the next load.

    ``history`` is each series' own history, one row per date. A series loads
    incrementally from the lookback-th row from the end when its recipe is not
    a full reload and its history has at least that many rows; otherwise it
    loads in full from its floor (or 2000-01-01).
    """
    from seriesmill.operators.history import nth_from_last
    nth = nth_from_last(series_spec, history).select("series_id", "rows", "nth_date")
    spec = series_spec.select("series_id", "recipe", "lookback", "floor_date")
    joined = spec.join(nth, "series_id", "left")
    incremental = ((F.col("recipe") != "full_reload") & F.col("lookback").isNotNull()
                   & F.col("nth_date").isNotNull())
    return joined.select(
        "series_id",
        F.when(incremental, F.lit("incremental")).otherwise(F.lit("full")).alias("mode"),
        F.when(incremental, F.col("nth_date"))
         .otherwise(F.coalesce(F.col("floor_date"), F.lit(DEFAULT_START).cast("date"))).alias("start_date"),
        F.lit(as_of).cast("date").alias("end_date"))
