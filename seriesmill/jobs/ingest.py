"""Jobs over the landing table: decoding, validation and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.functions.dates import format_iso_date
from seriesmill.operators.merge import keep_latest_fetch
from seriesmill.schemas import BAR_VALUE_COLUMNS, QUARANTINE
from seriesmill.session import checkpoint_root, new_run_id
from seriesmill.sources.snapshots import SnapshotStore
from seriesmill.sources import payloads as P
from seriesmill.sources.tables import Tables


def decode_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily bars, one row per fetch and trading day of every usable bar response."""
    return P.decode_bars(Tables(spark, data_dir).feed_payloads)


def decode_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated macro observations inside each request's window; '.' and other gaps are null."""
    return P.decode_observations(Tables(spark, data_dir).feed_payloads)


def decode_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated indicator values of responses whose every value is a number."""
    return P.decode_indicator(Tables(spark, data_dir).feed_payloads)


def numeric_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw bar field of usable bar responses with the number it spells, or null."""
    return P.bar_field_values(Tables(spark, data_dir).feed_payloads)


def numeric_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indicator response: how many values, how many are not numbers, and whether it passes."""
    return P.indicator_value_check(Tables(spark, data_dir).feed_payloads)


def parse_format_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day key of bar responses, parsed as an ISO date and written back as text."""
    return P.bar_day_keys(Tables(spark, data_dir).feed_payloads)


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and day, the decoded bar of the most recent fetch, taken whole."""
    bars = P.decode_bars(Tables(spark, data_dir).feed_payloads, distinct_fetches=False)
    return keep_latest_fetch(bars, BAR_VALUE_COLUMNS).select(
        "series_id", "date", "fetch_id", *BAR_VALUE_COLUMNS)


def high_low_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """High minus low of each winning bar, the last known spread carried over gaps."""
    from seriesmill.operators.timegrid import forward_fill
    latest = dedup_keep_last(spark, data_dir)
    return forward_fill(latest.select("series_id", "date", "high", "low",
                                      (F.col("high") - F.col("low")).alias("spread")), ["spread"])


def quarantine_bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed response that cannot be used, with the first reason that applies.

    The list is written as its own table, apart from any decoded data, and read back.
    """
    t = Tables(spark, data_dir)
    store = SnapshotStore(spark, f"{checkpoint_root(spark)}/quarantine")
    path = store.write("quarantine", P.quarantine(t.feed_payloads, t.series_spec), new_run_id())
    return spark.read.schema(QUARANTINE).parquet(path)


def dedupe_landed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct fetch, all columns as landed."""
    return P.dedupe_landed(Tables(spark, data_dir).feed_payloads)


__all__ = ["decode_daily_bars", "decode_observations", "decode_indicator", "numeric_coerce",
           "numeric_strict", "parse_format_date", "dedup_keep_last", "high_low_spread",
           "quarantine_bad_payloads", "dedupe_landed_payloads", "format_iso_date"]


# Reference SQL (DuckDB): one copy of each landed fetch.
DEDUPE_LANDED_PAYLOADS_SQL = """
select distinct fetch_id, series_id, feed, mode, window_start, window_end, fetched_at, landed_at, payload
from feed_payloads
"""


# Reference SQL (DuckDB) for the decoders: each body parsed with DuckDB's own JSON functions.
# A usable body is a JSON object without a vendor note or error message that holds its feed's section.
USABLE_BODIES_SQL = r"""
with landed as (select distinct fetch_id, series_id, feed, window_start, window_end, fetched_at, payload
                from feed_payloads),
parsed as (select *, case when json_valid(payload) then payload::json end as js from landed),
objects as (select * from parsed where js is not null and json_type(js) = 'OBJECT'
            and json_extract(js, '$."Information"') is null and json_extract(js, '$."Error Message"') is null)
"""

_ISO_DATE_SQL = r"case when regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}}') then try_strptime({x}, '%Y-%m-%d')::date end"
_NUMBER_SQL = (r"case when regexp_full_match({x}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') "
               r"and isfinite(try_cast(trim({x}) as double)) then try_cast(trim({x}) as double) end")

DECODE_INDICATOR_SQL = USABLE_BODIES_SQL + rf"""
, entries as (select fetch_id, series_id, fetched_at,
                     unnest(from_json(js->'data', '[{{"date":"VARCHAR","value":"VARCHAR"}}]')) as e
              from objects where feed = 'indicator' and json_type(js->'data') = 'ARRAY'),
typed as (select fetch_id, series_id, fetched_at, {_ISO_DATE_SQL.format(x="e.date")} as date,
                 {_NUMBER_SQL.format(x="e.value")} as value from entries),
good as (select fetch_id from typed group by fetch_id having bool_and(date is not null and value is not null))
select fetch_id, series_id, fetched_at, date, value from typed where fetch_id in (select fetch_id from good)
"""

DECODE_OBSERVATIONS_SQL = USABLE_BODIES_SQL + rf"""
, entries as (select fetch_id, series_id, fetched_at, window_start, window_end,
                     unnest(from_json(js->'observations', '[{{"date":"VARCHAR","value":"VARCHAR"}}]')) as e
              from objects where feed = 'observations' and json_type(js->'observations') = 'ARRAY'),
typed as (select fetch_id, series_id, fetched_at, window_start, window_end,
                 {_ISO_DATE_SQL.format(x="e.date")} as date, {_NUMBER_SQL.format(x="e.value")} as value
          from entries),
good as (select fetch_id from typed group by fetch_id having bool_and(date is not null))
select fetch_id, series_id, fetched_at, date, value from typed
where fetch_id in (select fetch_id from good)
  and (window_start is null or date >= window_start) and (window_end is null or date <= window_end)
"""

NUMERIC_STRICT_SQL = r"""
with landed as (select distinct fetch_id, series_id, payload from feed_payloads where feed = 'indicator'),
parsed as (select *, case when json_valid(payload) then payload::json end as js from landed),
arrays as (select * from parsed where js is not null and json_type(js) = 'OBJECT'
           and json_type(js->'data') = 'ARRAY'),
entries as (select fetch_id, unnest(from_json(js->'data', '[{"date":"VARCHAR","value":"VARCHAR"}]')) as e
            from arrays),
bad as (select fetch_id, count(*) filter (where not coalesce(
          regexp_full_match(e.value, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
          and isfinite(try_cast(trim(e.value) as double)), false)) as n_bad
        from entries group by fetch_id)
select a.fetch_id, a.series_id, json_array_length(a.js->'data')::bigint as n_values,
       coalesce(b.n_bad, 0)::bigint as n_bad, coalesce(b.n_bad, 0) = 0 as ok
from arrays a left join bad b using (fetch_id)
"""

DECODE_DAILY_BARS_SQL = USABLE_BODIES_SQL + rf"""
, sections as (select fetch_id, series_id, fetched_at,
                      (js->'Time Series (Daily)')::MAP(VARCHAR, JSON) as ts
               from objects where feed = 'bars' and json_type(js->'Time Series (Daily)') = 'OBJECT'),
days as (select fetch_id, series_id, fetched_at, unnest(map_entries(ts)) as kv from sections),
typed as (select fetch_id, series_id, fetched_at, {_ISO_DATE_SQL.format(x="kv.key")} as date,
  {_NUMBER_SQL.format(x="(kv.value ->> '1. open')")} as open,
  {_NUMBER_SQL.format(x="(kv.value ->> '2. high')")} as high,
  {_NUMBER_SQL.format(x="(kv.value ->> '3. low')")} as low,
  {_NUMBER_SQL.format(x="(kv.value ->> '4. close')")} as close,
  {_NUMBER_SQL.format(x="(kv.value ->> '5. volume')")} as volume
  from days),
good as (select fetch_id from typed group by fetch_id having bool_and(date is not null))
select fetch_id, series_id, fetched_at, date, open, high, low, close, volume, high - low as high_low
from typed where fetch_id in (select fetch_id from good)
"""


# Reference SQL (DuckDB): the first reason each landed response cannot be used, in the order
# null body, blank body, not a JSON object, vendor note, error message, missing section, bad date,
# bad indicator value, unknown series.
QUARANTINE_BAD_PAYLOADS_SQL = r"""
with landed as (select distinct fetch_id, series_id, feed, fetched_at, payload from feed_payloads),
parsed as (select *, case when payload is not null and json_valid(payload) then payload::json end as js from landed),
obj as (select *, js is not null and json_type(js) = 'OBJECT' as is_obj from parsed),
sect as (select *,
  case when not is_obj then null
       when feed = 'bars' then json_type(js->'Time Series (Daily)') = 'OBJECT'
       when feed = 'observations' then json_type(js->'observations') = 'ARRAY'
       when feed = 'indicator' then json_type(js->'data') = 'ARRAY'
       else false end as has_section
  from obj),
dates as (
  select fetch_id, bool_and(coalesce(regexp_full_match(k, '\d{4}-\d{2}-\d{2}') and try_strptime(k, '%Y-%m-%d') is not null, false)) as ok
  from (select fetch_id, unnest(map_keys((js->'Time Series (Daily)')::MAP(VARCHAR, JSON))) as k from sect
        where feed = 'bars' and has_section) group by fetch_id
  union all
  select fetch_id, bool_and(coalesce(regexp_full_match(e.date, '\d{4}-\d{2}-\d{2}') and try_strptime(e.date, '%Y-%m-%d') is not null, false))
  from (select fetch_id, unnest(from_json(js->(case when feed = 'observations' then 'observations' else 'data' end),
                                          '[{"date":"VARCHAR","value":"VARCHAR"}]')) as e
        from sect where feed in ('observations', 'indicator') and has_section) group by fetch_id),
vals as (
  select fetch_id, bool_and(coalesce(regexp_full_match(e.value, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                                     and isfinite(try_cast(trim(e.value) as double)), false)) as ok
  from (select fetch_id, unnest(from_json(js->'data', '[{"date":"VARCHAR","value":"VARCHAR"}]')) as e
        from sect where feed = 'indicator' and has_section) group by fetch_id),
reasons as (
  select s.fetch_id, s.series_id, s.feed, s.fetched_at,
    case when s.payload is null then 'null_body'
         when regexp_full_match(s.payload, '\s*') then 'empty_body'
         when not s.is_obj then 'not_json'
         when json_extract(s.js, '$."Information"') is not null then 'vendor_note'
         when json_extract(s.js, '$."Error Message"') is not null then 'error_message'
         when not s.has_section then 'missing_section'
         when not coalesce(d.ok, true) then 'bad_date'
         when not coalesce(v.ok, true) then 'bad_value'
         when s.series_id not in (select series_id from series_spec) then 'unknown_series'
    end as reason
  from sect s left join dates d using (fetch_id) left join vals v using (fetch_id))
select fetch_id, series_id, feed, fetched_at, reason from reasons where reason is not null
"""

# Reference SQL (DuckDB): the newest fetch of each series and day, taken whole.
DEDUP_KEEP_LAST_SQL = "with bars as (" + DECODE_DAILY_BARS_SQL + r""")
select series_id, date, fetch_id, open, high, low, close, volume, high_low from bars
qualify row_number() over (partition by series_id, date order by fetched_at desc, fetch_id desc) = 1
"""

# Reference SQL (DuckDB): each winning bar's high minus low, the last known spread carried forward.
HIGH_LOW_SPREAD_SQL = "with latest as (" + DEDUP_KEEP_LAST_SQL + r""")
select series_id, date, high, low,
       last_value(high - low ignore nulls) over (partition by series_id order by date
                                                 rows between unbounded preceding and current row) as spread
from latest
"""

# Reference SQL (DuckDB): every day key of parsable bar bodies, read as a date and written back.
PARSE_FORMAT_DATE_SQL = r"""
with landed as (select distinct fetch_id, payload from feed_payloads where feed = 'bars'),
parsed as (select fetch_id, case when json_valid(payload) then payload::json end as js from landed),
sections as (select fetch_id, (js->'Time Series (Daily)')::MAP(VARCHAR, JSON) as ts from parsed
             where js is not null and json_type(js) = 'OBJECT' and json_type(js->'Time Series (Daily)') = 'OBJECT'),
keys as (select fetch_id, unnest(map_keys(ts)) as key_text from sections),
typed as (select fetch_id, key_text,
                 case when regexp_full_match(key_text, '\d{4}-\d{2}-\d{2}') then try_strptime(key_text, '%Y-%m-%d')::date end as date
          from keys)
select fetch_id, key_text, date, date is not null as valid, strftime(date, '%Y-%m-%d') as text from typed
"""
