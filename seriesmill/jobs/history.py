"""Jobs over the staged daily histories: ordering, cursors, floors and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.operators import history as H
from seriesmill.operators.ema import ema as _ema
from seriesmill.operators.ema import ema_lagged as _ema_lagged
from seriesmill.schemas import BAR_VALUE_COLUMNS
from seriesmill.session import checkpoint_root, new_run_id
from seriesmill.sources.snapshots import SnapshotStore
from seriesmill.sources.tables import Tables

# Vendor field names of a daily bar, as the bar responses spell them.
VENDOR_BAR_FIELDS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]


def _all_history_keys(t: Tables) -> DataFrame:
    return (t.bar_history.select("series_id", "date")
            .unionByName(t.scalar_history.select("series_id", "date")))


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' stored dates numbered from 1 in date order, written sorted and read back.

    The numbering is one window per series; the output is written as a
    snapshot clustered by series and sorted by date inside each file.
    """
    t = Tables(spark, data_dir)
    numbered = H.sort_by_date(_all_history_keys(t))
    store = SnapshotStore(spark, f"{checkpoint_root(spark)}/sorted_history")
    path = store.write("sorted_history", numbered, new_run_id(), sort_within=["series_id", "date"])
    return spark.read.parquet(path).select("series_id", "date", "position")


def nth_from_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series with a lookback, its row count and the lookback-th date from the end."""
    t = Tables(spark, data_dir)
    own = H.spec_history(t.series_spec, t.bar_history, t.scalar_history)
    return H.nth_from_last(t.series_spec, own)


def first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' first stored date and the open or value stored on it."""
    t = Tables(spark, data_dir)
    rows = H.distinct_dates(H.history_values(t.bar_history, t.scalar_history).drop("table_name"))
    return H.first_row(rows, "value")


def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days stored more than once per series in either history table."""
    t = Tables(spark, data_dir)
    return (H.flag_duplicates(t.bar_history, "bar_history")
            .unionByName(H.flag_duplicates(t.scalar_history, "scalar_history"))
            .withColumn("copies", F.col("copies").cast("bigint")))


def date_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured series' history rows on or after their floor date."""
    t = Tables(spark, data_dir)
    own = H.spec_history(t.series_spec, t.bar_history, t.scalar_history)
    return H.date_floor(own, t.series_spec).select("series_id", "date", "value")


def _bar_opens(t: Tables) -> DataFrame:
    return H.distinct_dates(t.bar_history.select("series_id", "date", "open"))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar history rows that have an opening price."""
    return H.drop_missing(_bar_opens(Tables(spark, data_dir)), ["open"])


def weekdays_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar history opens dated Monday to Friday."""
    return H.weekdays_only(_bar_opens(Tables(spark, data_dir)))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bar rows of every panel target, reduced to date and open."""
    t = Tables(spark, data_dir)
    targets = t.panel_members.where(F.col("role") == "target").select("series_id").dropDuplicates()
    return t.bar_history.join(targets, "series_id", "left_semi").select("series_id", "date", "open")


def rename_with_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor bar field names mapped to each bar series' own column names."""
    t = Tables(spark, data_dir)
    fields = F.array(*[F.lit(f) for f in VENDOR_BAR_FIELDS])
    return (t.series_spec.where(F.col("feed") == "bars")
            .select("series_id", "prefix", F.explode(fields).alias("source_field"))
            .select("series_id", "source_field",
                    F.concat(F.col("prefix"), F.col("source_field").substr(F.lit(3), F.length("source_field"))).alias("column_name")))


def ema(spark: SparkSession, data_dir: str, span: float = 30) -> DataFrame:
    """The adjusted moving average of every bar series' open over its staged history."""
    rows = _bar_opens(Tables(spark, data_dir))
    return _ema(rows, value="open", span=span).select("series_id", "date", "open", "ema")


def ema_lagged(spark: SparkSession, data_dir: str, span: float = 30, lag: int = 1) -> DataFrame:
    """Each bar series' moving average of ``lag`` rows earlier."""
    return _ema_lagged(ema(spark, data_dir, span), lag=lag).select("series_id", "date", "ema_lag")


__all__ = ["sort_by_date", "nth_from_last", "first_row", "flag_duplicates", "date_floor",
           "drop_missing", "weekdays_only", "project_columns", "rename_with_prefix", "ema",
           "ema_lagged", "BAR_VALUE_COLUMNS"]


# Reference SQL (DuckDB, tables as views under their names) for the history jobs.

SORT_BY_DATE_SQL = """
with d as (select distinct series_id, date from bar_history
           union select distinct series_id, date from scalar_history)
select series_id, date, row_number() over (partition by series_id order by date)::bigint as position
from d
"""

NTH_FROM_LAST_SQL = """
with own as (
  select distinct h.series_id, h.date from bar_history h join series_spec s using (series_id) where s.feed = 'bars'
  union
  select distinct h.series_id, h.date from scalar_history h join series_spec s using (series_id) where s.feed <> 'bars'),
ranked as (select series_id, date, row_number() over (partition by series_id order by date desc) as rn from own)
select s.series_id, s.lookback::int as lookback,
       (select count(*) from own o where o.series_id = s.series_id)::bigint as rows,
       (select max(r.date) from ranked r where r.series_id = s.series_id and r.rn = s.lookback) as nth_date
from series_spec s where s.lookback is not null
"""

FIRST_ROW_SQL = """
with h as (select distinct series_id, date, open as v from bar_history
           union all select distinct series_id, date, value as v from scalar_history),
firsts as (select series_id, min(date) as first_date from h group by series_id)
select f.series_id, f.first_date, max(h.v) as first_value
from firsts f join h on h.series_id = f.series_id and h.date = f.first_date
group by f.series_id, f.first_date
"""

FLAG_DUPLICATES_SQL = """
select 'bar_history' as table_name, series_id, date, count(*)::bigint as copies,
  (count(open) = 0 or (count(open) = count(*) and min(open) = max(open)))
  and (count(high) = 0 or (count(high) = count(*) and min(high) = max(high)))
  and (count(low) = 0 or (count(low) = count(*) and min(low) = max(low)))
  and (count(close) = 0 or (count(close) = count(*) and min(close) = max(close)))
  and (count(volume) = 0 or (count(volume) = count(*) and min(volume) = max(volume)))
  and (count(high_low) = 0 or (count(high_low) = count(*) and min(high_low) = max(high_low))) as identical
from bar_history group by series_id, date having count(*) > 1
union all
select 'scalar_history', series_id, date, count(*)::bigint,
  count(value) = 0 or (count(value) = count(*) and min(value) = max(value))
from scalar_history group by series_id, date having count(*) > 1
"""

DATE_FLOOR_SQL = """
with own as (
  select distinct h.series_id, h.date, h.open as value from bar_history h
    join series_spec s using (series_id) where s.feed = 'bars'
  union all
  select distinct h.series_id, h.date, h.value from scalar_history h
    join series_spec s using (series_id) where s.feed <> 'bars')
select o.series_id, o.date, o.value from own o join series_spec s using (series_id)
where s.floor_date is null or o.date >= s.floor_date
"""

DROP_MISSING_SQL = """
select distinct series_id, date, open from bar_history where open is not null and not isnan(open)
"""

WEEKDAYS_ONLY_SQL = """
select distinct series_id, date, open from bar_history where isodow(date) <= 5
"""

PROJECT_COLUMNS_SQL = """
select series_id, date, open from bar_history
where series_id in (select series_id from panel_members where role = 'target')
"""

RENAME_WITH_PREFIX_SQL = """
select s.series_id, f.source_field, s.prefix || substr(f.source_field, 3) as column_name
from series_spec s,
     (values ('1. open'), ('2. high'), ('3. low'), ('4. close'), ('5. volume')) f(source_field)
where s.feed = 'bars'
"""

# The moving average by its definition: a weighted sum over all earlier rows.
EMA_SQL = """
with b as (select distinct series_id, date, open from bar_history),
n as (select *, row_number() over (partition by series_id order by date) - 1 as t from b)
select a.series_id, a.date, a.open,
  sum(case when s.open is not null then pow(29.0 / 31.0, a.t - s.t) * s.open end)
  / sum(case when s.open is not null then pow(29.0 / 31.0, a.t - s.t) end) as ema
from n a join n s on a.series_id = s.series_id and s.t <= a.t
group by a.series_id, a.date, a.open
"""

EMA_LAGGED_SQL = f"""
with e as ({EMA_SQL})
select series_id, date, lag(ema) over (partition by series_id order by date) as ema_lag from e
"""
