"""Jobs of the daily refresh: staging recipes, merges, fills and the full run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.operators import history as H
from seriesmill.operators.merge import keep_latest_fetch, union_tagged as _union_tagged
from seriesmill.operators.merge import upsert_new_wins as _upsert
from seriesmill.operators.timegrid import calendar_outer_join as _outer_join
from seriesmill.operators.timegrid import daily_calendar as _calendar
from seriesmill.operators.timegrid import forward_fill as _ffill
from seriesmill.plans import refresh as R
from seriesmill.schemas import BAR_HISTORY, BAR_VALUE_COLUMNS, QUARANTINE, REFRESH_STATUS, SCALAR_HISTORY
from seriesmill.session import checkpoint_root, materialize, new_run_id
from seriesmill.sources.payloads import decode_bars, decode_landing
from seriesmill.sources.snapshots import SnapshotStore
from seriesmill.jobs.ingest import (DECODE_DAILY_BARS_SQL, DECODE_INDICATOR_SQL, DEDUP_KEEP_LAST_SQL,
                                    QUARANTINE_BAD_PAYLOADS_SQL, USABLE_BODIES_SQL)
from seriesmill.sources.tables import Tables

BAR = list(BAR_VALUE_COLUMNS)


def _landed(t: Tables) -> DataFrame:
    """The decoded landing table in its compact form, checkpointed once per run.

    Every recipe, the status table and the quarantine read this one table, so
    each response body is parsed once; writing it to the shared folder also
    cuts the lineage back to the JSON, so a lost executor recomputes from the
    compact rows rather than from the bodies.
    """
    return materialize(_reduced(t), "landed")


def _reduced(t: Tables, earlier: DataFrame | None = None) -> DataFrame:
    """The landing table in compact form, together with the compact rows of earlier runs.

    The decoded rows are written once, as three reductions (per fetch, per day,
    per series) read them.
    """
    decoded = materialize(decode_landing(t.feed_payloads, t.series_spec), "decoded")
    return R.reduce_landed(decoded if earlier is None else decoded.unionByName(earlier))


def stage_bar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshed daily bars of every bar series."""
    t = Tables(spark, data_dir)
    return R.stage_bar_series(t.series_spec, _landed(t), t.bar_history)


def stage_macro_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshed daily values of every macro observation series."""
    t = Tables(spark, data_dir)
    return R.stage_macro_observations(t.series_spec, _landed(t), t.scalar_history)


def stage_rate_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every full-reload indicator series rebuilt from its latest usable response."""
    t = Tables(spark, data_dir)
    return R.stage_rate_full_reload(t.series_spec, _landed(t), t.scalar_history)


@dataclass
class RefreshedTables:
    """Lazy refreshed histories of one run."""

    landed: DataFrame
    bars: DataFrame
    scalars: DataFrame


def refreshed_tables(spark: SparkSession, data_dir: str) -> RefreshedTables:
    """The refreshed bar and scalar histories, computed lazily from the tables."""
    t = Tables(spark, data_dir)
    landed = _landed(t)
    return RefreshedTables(landed, R.stage_bar_series(t.series_spec, landed, t.bar_history),
                           R.refreshed_scalars(t.series_spec, landed, t.scalar_history))


def refreshed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshed rows of every series as ``series_id, date, value``: bar opens and scalar values.

    Written once to the shared folder, since every panel operator reads these rows several times
    (spans, alignment, the target's moving average).
    """
    r = refreshed_tables(spark, data_dir)
    rows = (r.bars.select("series_id", "date", F.col("open").alias("value"))
            .unionByName(r.scalars.select("series_id", "date", "value")))
    return materialize(rows, "refreshed_members")


def run_refresh(spark: SparkSession, data_dir: str, root: str | None = None,
                run_id: str | None = None, resume: bool = False) -> dict[str, str]:
    """Run the refresh for every series and write its outputs as new snapshots.

    Writes the refreshed bar and scalar histories (one partition per series,
    sorted by date), the quarantined responses and the status table, each as
    a committed snapshot; a ``refresh_complete`` record marks the run done
    after all of them. The compact landing rows are a snapshot too, so each
    body is parsed once. Returns the snapshot paths by table name.

    With ``resume``, the compact rows of the last complete run under ``root``
    are merged with the responses now in the landing table. Responses of earlier
    runs can then be pruned: the result is that of one run over all of them,
    on top of the given history tables.
    """
    t = Tables(spark, data_dir)
    store = SnapshotStore(spark, root or f"{checkpoint_root(spark)}/staging")
    run_id = run_id or new_run_id()
    last = store.latest_id("refresh_complete") if resume else None
    earlier = None if last is None else store.read("landed", snapshot_id=last)
    landed_path = store.write("landed", _reduced(t, earlier), run_id)
    landed = store.read("landed", snapshot_id=run_id)
    bars = R.stage_bar_series(t.series_spec, landed, t.bar_history)
    scalars = R.refreshed_scalars(t.series_spec, landed, t.scalar_history)
    paths = {
        "landed": landed_path,
        "bar_history": store.write("bar_history", bars, run_id, partition_by=["series_id"],
                                   sort_within=["series_id", "date"]),
        "scalar_history": store.write("scalar_history", scalars, run_id, partition_by=["series_id"],
                                      sort_within=["series_id", "date"]),
        "quarantine": store.write("quarantine", quarantined(landed), run_id),
    }
    bars_written = store.read("bar_history", BAR_HISTORY, run_id)
    scalars_written = store.read("scalar_history", SCALAR_HISTORY, run_id)
    status = R.refresh_status(t.series_spec, landed, bars_written, scalars_written)
    paths["refresh_status"] = store.write("refresh_status", status, run_id)
    store.write("refresh_complete", spark.createDataFrame([(run_id,)], "run_id string"), run_id)
    paths["root"] = store.root
    paths["run_id"] = run_id
    return paths


def quarantined(landed: DataFrame) -> DataFrame:
    """Failing fetches of a decoded landing table, one row per fetch."""
    return (landed.where(F.col("reason").isNotNull())
            .select("fetch_id", "series_id", "feed", "fetched_at", "reason")
            .dropDuplicates(["fetch_id"]))


def refresh_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full refresh, writing new snapshots, and return the status table read back."""
    paths = run_refresh(spark, data_dir)
    return spark.read.schema(REFRESH_STATUS).parquet(paths["refresh_status"])


def rebuild_history_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All histories rebuilt from landed responses alone, written as a snapshot and read back."""
    t = Tables(spark, data_dir)
    landed = _landed(t)
    empty_bars = t.bar_history.limit(0)
    empty_scalars = t.scalar_history.limit(0)
    bars = R.stage_bar_series(t.series_spec, landed, empty_bars)
    scalars = R.refreshed_scalars(t.series_spec, landed, empty_scalars)
    wide = (bars.withColumn("value", F.lit(None).cast("double"))
            .unionByName(scalars.select("series_id", "date", *[F.lit(None).cast("double").alias(c) for c in BAR],
                                        "value")))
    store = SnapshotStore(spark, f"{checkpoint_root(spark)}/rebuild")
    path = store.write("history", wide, new_run_id(), partition_by=["series_id"],
                       sort_within=["series_id", "date"])
    return spark.read.schema(wide.schema).parquet(path).select("series_id", "date", *BAR, "value")


def refresh_plan(spark: SparkSession, data_dir: str, as_of: str = "2026-01-02") -> DataFrame:
    """Per series, whether the next load is incremental or full, and over which dates."""
    t = Tables(spark, data_dir)
    own = H.spec_history(t.series_spec, t.bar_history, t.scalar_history)
    return R.refresh_plan(t.series_spec, own, as_of)


def _latest_bars(t: Tables) -> DataFrame:
    bars = decode_bars(t.feed_payloads, distinct_fetches=False)
    return keep_latest_fetch(bars, BAR)


def upsert_new_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest decoded bars merged into staged bar history; a new day replaces the old row whole."""
    t = Tables(spark, data_dir)
    return _upsert(t.bar_history, _latest_bars(t), BAR)


def union_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged opens and newly decoded opens appended, each tagged; nothing removed."""
    t = Tables(spark, data_dir)
    return _union_tagged(t.bar_history, _latest_bars(t), ["series_id", "date", "open"])


def _bar_calendar(t: Tables, as_of: str) -> DataFrame:
    spec = t.series_spec.where(F.col("feed") == "bars")
    return _calendar(_calendar_bounds(spec, t.bar_history, as_of))


def _calendar_bounds(spec: DataFrame, history: DataFrame, as_of: str) -> DataFrame:
    first = history.groupBy("series_id").agg(F.min("date").alias("_first"))
    return (spec.select("series_id", "floor_date").join(first, "series_id", "left")
            .select("series_id",
                    F.coalesce("_first", "floor_date", F.lit(R.DEFAULT_START).cast("date")).alias("start"),
                    F.lit(as_of).cast("date").alias("end")))


def daily_calendar(spark: SparkSession, data_dir: str, as_of: str = "2026-12-31") -> DataFrame:
    """Every calendar day from each series' history start to the run date."""
    t = Tables(spark, data_dir)
    bars = t.series_spec.where(F.col("feed") == "bars")
    others = t.series_spec.where(F.col("feed") != "bars")
    bounds = (_calendar_bounds(bars, t.bar_history, as_of)
              .unionByName(_calendar_bounds(others, t.scalar_history, as_of)))
    return _calendar(bounds)


def calendar_outer_join(spark: SparkSession, data_dir: str, as_of: str = "2026-12-31") -> DataFrame:
    """Each bar series' calendar joined with its merged bars; every calendar and observed day has a row."""
    t = Tables(spark, data_dir)
    observed = _upsert(t.bar_history, _latest_bars(t), BAR).drop("source")
    return _outer_join(observed, _bar_calendar(t, as_of), BAR)


def forward_fill(spark: SparkSession, data_dir: str, as_of: str = "2026-12-31") -> DataFrame:
    """The calendar join with each bar field carried forward without limit."""
    rows = calendar_outer_join(spark, data_dir, as_of).drop("observed")
    return _ffill(rows, BAR)


__all__ = ["stage_bar_series", "stage_macro_observations", "stage_rate_full_reload",
           "refresh_all_series", "rebuild_history_from_landing", "refresh_plan",
           "upsert_new_wins", "union_tagged", "daily_calendar", "calendar_outer_join",
           "forward_fill", "run_refresh", "refreshed_tables", "refreshed_members",
           "QUARANTINE"]


# Reference SQL (DuckDB): the observation recipe by its rules. Newest fetch per day wins (floored),
# merged over staged history, filled daily from the history start to the later of the last
# valid fetch day and the last merged day; series without new observations keep their history.
STAGE_MACRO_OBSERVATIONS_SQL = USABLE_BODIES_SQL + r"""
, spec as (select series_id, floor_date from series_spec where recipe = 'observations'),
obs_bodies as (select fetch_id, series_id, fetched_at, window_start, window_end, js from objects
               where feed = 'observations' and json_type(js->'observations') = 'ARRAY'),
entries as (select fetch_id, series_id, fetched_at, window_start, window_end,
                   unnest(from_json(js->'observations', '[{"date":"VARCHAR","value":"VARCHAR"}]')) as e
            from obs_bodies),
typed as (select fetch_id, series_id, fetched_at, window_start, window_end,
                 case when regexp_full_match(e.date, '\d{4}-\d{2}-\d{2}') then try_strptime(e.date, '%Y-%m-%d')::date end as date,
                 case when regexp_full_match(e.value, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                      and isfinite(try_cast(trim(e.value) as double)) then try_cast(trim(e.value) as double) end as value
          from entries),
bad as (select distinct fetch_id from typed where date is null),
valid_fetch as (select b.fetch_id, b.series_id, b.fetched_at from obs_bodies b where b.fetch_id not in (select fetch_id from bad)),
rows_in as (select t.* from typed t where t.fetch_id not in (select fetch_id from bad)
            and (window_start is null or date >= window_start) and (window_end is null or date <= window_end)),
o as (select r.series_id, r.date, arg_max(r.value, (r.fetched_at, r.fetch_id)) as value,
             max((r.fetched_at, r.fetch_id)) as k
      from rows_in r join spec s using (series_id)
      where s.floor_date is null or r.date >= s.floor_date group by r.series_id, r.date),
o2 as (select o.series_id, o.date, r.value from o join rows_in r on r.series_id = o.series_id and r.date = o.date
       and (r.fetched_at, r.fetch_id) = o.k),
h as (select distinct h.series_id, h.date, h.value from scalar_history h join spec using (series_id)),
has_o as (select distinct series_id from o2),
m as (select series_id, date, value from h where series_id in (select series_id from has_o)
        and (series_id, date) not in (select series_id, date from o2)
      union all select series_id, date, value from o2),
e as (select series_id, timezone('UTC', max(fetched_at))::date as e from valid_fetch group by series_id),
bounds as (select s.series_id,
             coalesce((select min(date) from h where h.series_id = s.series_id), s.floor_date,
                      (select min(date) from o2 where o2.series_id = s.series_id)) as start_day,
             greatest(e.e, (select max(date) from m where m.series_id = s.series_id)) as end_day
           from spec s join has_o using (series_id) left join e using (series_id)),
days as (select series_id, unnest(generate_series(start_day, end_day, interval 1 day))::date as date from bounds),
filled as (select d.series_id, d.date,
             (select m.value from m where m.series_id = d.series_id and m.date <= d.date and m.value is not null
              order by m.date desc limit 1) as value
           from days d)
select series_id, date, value from filled
union all
select series_id, date, value from h where series_id not in (select series_id from has_o)
"""

# Reference SQL (DuckDB): the full-reload recipe by its rules. Only the latest fully valid indicator
# response counts; it is floored and filled daily up to its fetch day; without one, history stays.
STAGE_RATE_FULL_RELOAD_SQL = "with ind as (" + DECODE_INDICATOR_SQL + r"""),
spec as (select series_id, floor_date from series_spec where recipe = 'full_reload'),
p as (select i.series_id, max((i.fetched_at, i.fetch_id)) as k from ind i join spec using (series_id)
      group by i.series_id),
e as (select i.series_id, i.date, i.value from ind i join p on p.series_id = i.series_id
        and (i.fetched_at, i.fetch_id) = p.k join spec s on s.series_id = i.series_id
      where s.floor_date is null or i.date >= s.floor_date),
bounds as (select p.series_id, coalesce(s.floor_date, (select min(date) from e where e.series_id = p.series_id))
                  as start_day, timezone('UTC', p.k[1])::date as end_day
           from p join spec s using (series_id)),
days as (select series_id, unnest(generate_series(start_day, end_day, interval 1 day))::date as date
         from bounds where start_day <= end_day),
filled as (select d.series_id, d.date,
             (select e.value from e where e.series_id = d.series_id and e.date <= d.date
              order by e.date desc limit 1) as value
           from days d)
select series_id, date, value from filled
union all
select distinct h.series_id, h.date, h.value from scalar_history h join spec using (series_id)
where h.series_id not in (select series_id from p)
"""

# Reference SQL (DuckDB): the bar recipe by its rules. The newest fetch of each day wins whole,
# merged over staged history, each field filled daily up to the later of the last valid fetch day
# and the last merged day, then floored and, where configured, cut before the first open price.
STAGE_BAR_SERIES_SQL = (USABLE_BODIES_SQL + ", dec as (with "
                        + DECODE_DAILY_BARS_SQL[len(USABLE_BODIES_SQL):].lstrip().lstrip(",") + r"""),
spec as (select series_id, floor_date, drop_leading from series_spec where recipe = 'bars'),
o as (select d.* from dec d join spec using (series_id)
      qualify row_number() over (partition by d.series_id, d.date order by d.fetched_at desc, d.fetch_id desc) = 1),
h as (select distinct h.series_id, h.date, h.open, h.high, h.low, h.close, h.volume, h.high_low
      from bar_history h join spec using (series_id)),
has_o as (select distinct series_id from o),
m as (select series_id, date, open, high, low, close, volume, high_low from h
      where series_id in (select series_id from has_o)
        and (series_id, date) not in (select series_id, date from o)
      union all select series_id, date, open, high, low, close, volume, high_low from o),
bar_sections as (select fetch_id, series_id, fetched_at,
                    (js->'Time Series (Daily)')::MAP(VARCHAR, JSON) as ts from objects
             where feed = 'bars' and json_type(js->'Time Series (Daily)') = 'OBJECT'),
keys as (select fetch_id, series_id, fetched_at, unnest(map_keys(ts)) as k from bar_sections),
bad as (select distinct fetch_id from keys
        where not coalesce(regexp_full_match(k, '\d{4}-\d{2}-\d{2}') and try_strptime(k, '%Y-%m-%d') is not null, false)),
valid_fetch as (select fetch_id, series_id, fetched_at from bar_sections where fetch_id not in (select fetch_id from bad)),
e as (select series_id, timezone('UTC', max(fetched_at))::date as e from valid_fetch group by series_id),
bounds as (select m.series_id, min(m.date) as start_day, greatest(max(e.e), max(m.date)) as end_day
           from m left join e using (series_id) group by m.series_id),
days as (select series_id, unnest(generate_series(start_day, end_day, interval 1 day))::date as date from bounds),
both_rows as (select series_id, date, 0 as kind, open, high, low, close, volume, high_low from m
              union all select series_id, date, 1, null, null, null, null, null, null from days),
filled as (select series_id, date, kind,
  last_value(open ignore nulls) over w as open, last_value(high ignore nulls) over w as high,
  last_value(low ignore nulls) over w as low, last_value(close ignore nulls) over w as close,
  last_value(volume ignore nulls) over w as volume, last_value(high_low ignore nulls) over w as high_low
  from both_rows window w as (partition by series_id order by date, kind rows between unbounded preceding and current row)),
day_rows as (select f.* exclude (kind) from filled f where kind = 1),
floored as (select d.* from day_rows d join spec s using (series_id)
            where s.floor_date is null or d.date >= s.floor_date),
firsts as (select series_id, min(date) filter (where open is not null) as first_open from floored group by series_id),
refreshed as (select f.* from floored f join spec s using (series_id) join firsts using (series_id)
              where not s.drop_leading or f.date >= firsts.first_open)
select * from refreshed
union all
select * from h where series_id not in (select series_id from has_o)
""")

# Reference SQL (DuckDB): one status row per configured series from the three recipes above and
# the quarantine; ok means at least one usable response of the series' own feed.
REFRESH_ALL_SERIES_SQL = ("with refreshed as (select series_id, date from (" + STAGE_BAR_SERIES_SQL + ")"
                          " union all select series_id, date from (" + STAGE_MACRO_OBSERVATIONS_SQL + ")"
                          " union all select series_id, date from (" + STAGE_RATE_FULL_RELOAD_SQL + ")),"
                          " bad as (" + QUARANTINE_BAD_PAYLOADS_SQL + ")" + r"""
, fetches as (select distinct f.fetch_id, f.series_id, f.feed, f.fetch_id not in (select fetch_id from bad) as valid
              from feed_payloads f)
select s.series_id, s.recipe,
       coalesce((select bool_or(x.valid and x.feed = s.feed) from fetches x where x.series_id = s.series_id),
                false) as ok,
       (select count(*) from refreshed r where r.series_id = s.series_id)::bigint as rows,
       (select min(date) from refreshed r where r.series_id = s.series_id) as first_date,
       (select max(date) from refreshed r where r.series_id = s.series_id) as filled_through,
       (select count(*) from fetches x where x.series_id = s.series_id and x.valid)::bigint as valid_fetches,
       (select count(*) from fetches x where x.series_id = s.series_id and not x.valid)::bigint as failed_fetches
from series_spec s
""")

# Reference SQL (DuckDB): newest decoded bars merged over staged history; a new day replaces the row whole.
UPSERT_NEW_WINS_SQL = "with n as (" + DEDUP_KEEP_LAST_SQL + r"""),
h as (select distinct series_id, date, open, high, low, close, volume, high_low from bar_history)
select series_id, date, open, high, low, close, volume, high_low, 'new' as source from n
union all
select h.series_id, h.date, h.open, h.high, h.low, h.close, h.volume, h.high_low, 'history' from h
where not exists (select 1 from n where n.series_id = h.series_id and n.date = h.date)
"""

# Reference SQL (DuckDB): staged and newly decoded opens appended with their tags, nothing removed.
UNION_TAGGED_SQL = r"""
select series_id, date, open, 'history' as tag from bar_history
union all
select series_id, date, open, 'new' from (""" + DEDUP_KEEP_LAST_SQL + ")"

# Reference SQL (DuckDB): the next load per series, incremental from the lookback-th row from the end.
REFRESH_PLAN_SQL = r"""
with own as (
  select distinct h.series_id, h.date from bar_history h join series_spec s using (series_id) where s.feed = 'bars'
  union
  select distinct h.series_id, h.date from scalar_history h join series_spec s using (series_id) where s.feed <> 'bars'),
ranked as (select series_id, date, row_number() over (partition by series_id order by date desc) as rn from own),
nth as (select s.series_id,
               (select max(r.date) from ranked r where r.series_id = s.series_id and r.rn = s.lookback) as nth_date
        from series_spec s),
plan as (select s.*, n.nth_date,
                s.recipe <> 'full_reload' and s.lookback is not null and n.nth_date is not null as incremental
         from series_spec s join nth n using (series_id))
select series_id, case when incremental then 'incremental' else 'full' end as mode,
       case when incremental then nth_date else coalesce(floor_date, date '2000-01-01') end as start_date,
       date '2026-01-02' as end_date
from plan
"""
