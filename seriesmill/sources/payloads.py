"""Decoding of landed vendor responses.

Every landed response is one row of ``feed_payloads`` holding the response body
as JSON text. Three body formats occur:

* ``bars``: a ``Time Series (Daily)`` object keyed by ``yyyy-MM-dd``, each day an
  object of the five fields ``1. open`` .. ``5. volume``, next to a
  ``Meta Data`` block that is never data;
* ``observations``: an ``observations`` array of ``{date, value}`` records for
  the requested window, ``.`` meaning missing;
* ``indicator``: a ``data`` array of ``{date, value}`` over the whole history.

Each body is parsed once with ``from_json`` into one struct that covers all
three formats, then classified. Classification and decoding are narrow,
per-row expressions (no shuffle); only removing landed copies of the same
fetch needs one, and that runs on the small decoded rows or on the
classification rows, never on the payload text. No filter tests the parsed
body: Spark would move it below the parse and parse again there. An unusable
body gives a null array instead, which explodes to no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.dates import is_iso_date, parse_iso_date
from seriesmill.functions.numeric import coerce_number, decimal_value, finite, is_decimal_text

BARS_SECTION = "Time Series (Daily)"
OBSERVATIONS_SECTION = "observations"
INDICATOR_SECTION = "data"

# Vendor field names of a daily bar, in the order the vendor numbers them,
# and the column each becomes.
BAR_FIELDS = [("1. open", "open"), ("2. high", "high"), ("3. low", "low"),
              ("4. close", "close"), ("5. volume", "volume")]

# Quarantine reasons, in the order they are tested; the first that applies is kept.
REASONS = ["null_body", "empty_body", "not_json", "vendor_note", "error_message",
           "missing_section", "bad_date", "bad_value", "unknown_series"]

BODY_SCHEMA = (
    "struct<`Time Series (Daily)`: map<string, map<string, string>>, "
    "observations: array<struct<date: string, value: string>>, "
    "data: array<struct<date: string, value: string>>>"
)


def parse_bodies(payloads: DataFrame) -> DataFrame:
    """Add ``keys`` (top-level keys, null unless the text is one JSON object) and ``body``.

    JSON functions ignore what follows the first value. Inside brackets, a text
    with more than one value is no array of one element, so it gets no keys.
    """
    one_value = F.json_array_length(F.concat(F.lit("["), F.col("payload"), F.lit("]"))) == 1
    return (payloads
            .withColumn("keys", F.when(one_value, F.json_object_keys("payload")))
            .withColumn("body", F.from_json("payload", BODY_SCHEMA)))


def _has_key(name: str) -> Column:
    return F.coalesce(F.array_contains("keys", name), F.lit(False))


def _section_present(feed: Column) -> Column:
    bars = F.col("body").getField(BARS_SECTION).isNotNull()
    obs = F.col("body").getField(OBSERVATIONS_SECTION).isNotNull()
    ind = F.col("body").getField(INDICATOR_SECTION).isNotNull()
    return (F.when(feed == "bars", bars)
            .when(feed == "observations", obs)
            .when(feed == "indicator", ind)
            .otherwise(F.lit(False)))


def _dates_valid(feed: Column) -> Column:
    bars = F.forall(F.map_keys(F.col("body").getField(BARS_SECTION)), lambda k: is_iso_date(k))
    obs = F.forall(F.col("body").getField(OBSERVATIONS_SECTION), lambda e: is_iso_date(e["date"]))
    ind = F.forall(F.col("body").getField(INDICATOR_SECTION), lambda e: is_iso_date(e["date"]))
    return (F.when(feed == "bars", bars)
            .when(feed == "observations", obs)
            .when(feed == "indicator", ind)
            .otherwise(F.lit(True)))


def _values_valid(feed: Column) -> Column:
    ind = F.forall(F.col("body").getField(INDICATOR_SECTION), lambda e: is_decimal_text(e["value"]))
    return F.when(feed == "indicator", ind).otherwise(F.lit(True))


def body_problem(feed: Column | None = None) -> Column:
    """The first reason a parsed body cannot be used, or null when it is usable.

    Needs the ``keys`` and ``body`` columns of :func:`parse_bodies`. The
    ``unknown_series`` test needs the spec table and is added by
    :func:`classify_payloads`.
    """
    feed = F.col("feed") if feed is None else feed
    payload = F.col("payload")
    return (F.when(payload.isNull(), F.lit("null_body"))
            .when(payload.rlike(r"^\s*$"), F.lit("empty_body"))
            .when(F.col("keys").isNull(), F.lit("not_json"))
            .when(_has_key("Information"), F.lit("vendor_note"))
            .when(_has_key("Error Message"), F.lit("error_message"))
            .when(~_section_present(feed), F.lit("missing_section"))
            .when(~_dates_valid(feed), F.lit("bad_date"))
            .when(~_values_valid(feed), F.lit("bad_value")))


def classify_payloads(payloads: DataFrame, series_spec: DataFrame | None = None) -> DataFrame:
    """Landed rows with ``body`` parsed and ``reason`` (null when usable).

    With ``series_spec`` given, rows of unknown series get ``unknown_series``
    when nothing else is wrong. The spec table is small (one row per series);
    the join lets adaptive execution broadcast it when it is.
    """
    parsed = parse_bodies(payloads).withColumn("reason", body_problem())
    if series_spec is None:
        return parsed
    known = series_spec.select("series_id", F.lit(True).alias("_known")).dropDuplicates(["series_id"])
    return (parsed.join(known, "series_id", "left")
            .withColumn("reason", F.when(F.col("reason").isNotNull(), F.col("reason"))
                        .when(F.col("_known").isNull(), F.lit("unknown_series")))
            .drop("_known"))


def quarantine(payloads: DataFrame, series_spec: DataFrame) -> DataFrame:
    """One row per failing fetch: ``fetch_id, series_id, feed, fetched_at, reason``.

    Landed copies of one fetch are identical, so they classify alike; the
    copies are removed after classification, on rows without the body.
    """
    return (fetch_validity(payloads, series_spec)
            .where(F.col("reason").isNotNull())
            .select("fetch_id", "series_id", "feed", "fetched_at", "reason"))


def fetch_validity(payloads: DataFrame, series_spec: DataFrame | None = None) -> DataFrame:
    """One row per distinct fetch: ``fetch_id, series_id, feed, fetched_at, landed_at, valid, reason``."""
    return (classify_payloads(payloads, series_spec)
            .select("fetch_id", "series_id", "feed", "fetched_at", "landed_at",
                    F.col("reason").isNull().alias("valid"), "reason")
            .dropDuplicates(["fetch_id"]))


def dedupe_landed(payloads: DataFrame) -> DataFrame:
    """One row per distinct ``fetch_id``, all columns as landed.

    Copies of a fetch are identical, so any copy is the row. The aggregate
    removes copies map-side before the shuffle.
    """
    return payloads.dropDuplicates(["fetch_id"])


def _raw_entries(feed: Column) -> Column:
    """The body's dated entries as text: ``array<struct<day, open, high, low, close, volume, value>>``.

    Only raw strings are taken inside the lambdas; parsing happens after the
    explode, where expressions are compiled and shared sub-expressions are
    evaluated once.
    """
    none = F.lit(None).cast("string")
    bars = F.transform(
        F.map_entries(F.col("body").getField(BARS_SECTION)),
        lambda e: F.struct(e["key"].alias("day"),
                           *[F.try_element_at(e["value"], F.lit(name)).alias(col) for name, col in BAR_FIELDS],
                           none.alias("value")))
    obs = F.transform(F.col("body").getField(OBSERVATIONS_SECTION),
                      lambda e: F.struct(e["date"].alias("day"), *[none.alias(col) for _, col in BAR_FIELDS],
                                         e["value"].alias("value")))
    ind = F.transform(F.col("body").getField(INDICATOR_SECTION),
                      lambda e: F.struct(e["date"].alias("day"), *[none.alias(col) for _, col in BAR_FIELDS],
                                         e["value"].alias("value")))
    return (F.when(feed == "bars", bars)
            .when(feed == "observations", obs)
            .when(feed == "indicator", ind))


LANDED_COLUMNS = ["fetch_id", "series_id", "feed", "mode", "fetched_at", "landed_at", "reason",
                  "date", "open", "high", "low", "close", "volume", "high_low", "value"]


def decode_landing(payloads: DataFrame, series_spec: DataFrame | None = None, markers: bool = True) -> DataFrame:
    """All landed responses decoded into one long table, parsing each body once.

    One row per dated entry of a usable body, and a marker row with a null
    ``date`` for a body that is unusable (``reason`` says why), usable but
    without entries, or for an observation outside the request window; with
    ``markers=False`` only the dated entries. Bars fill
    ``open`` .. ``high_low``; observations and indicators fill ``value``.
    Landed copies of a fetch are not removed: every consumer either
    aggregates by fetch or drops copies on these narrow rows.
    """
    classified = classify_payloads(payloads, series_spec)
    entries = F.when(F.col("reason").isNull(), _raw_entries(F.col("feed")))
    explode = F.explode_outer if markers else F.explode
    rows = classified.select("fetch_id", "series_id", "feed", "mode", "window_start", "window_end",
                             "fetched_at", "landed_at", "reason", explode(entries).alias("e"))
    numbers = [*[c for _, c in BAR_FIELDS], "value"]
    typed = rows.select("fetch_id", "series_id", "feed", "mode", "window_start", "window_end",
                        "fetched_at", "landed_at", "reason", parse_iso_date(F.col("e.day")).alias("date"),
                        *[decimal_value(F.col(f"e.{c}")).alias(c) for c in numbers])
    # A step of its own, as Spark reads each text twice where one expression names its number twice.
    typed = typed.withColumns({c: finite(F.col(c)) for c in numbers})
    outside = (F.col("date").isNotNull() & (F.col("feed") == "observations")
               & ((F.col("date") < F.col("window_start")) | (F.col("date") > F.col("window_end"))))
    inside = ~F.coalesce(outside, F.lit(False))
    decoded = (typed
               .withColumn("date", F.when(inside, F.col("date")))
               .withColumn("value", F.when(inside, F.col("value")))
               .withColumn("high_low", F.col("high") - F.col("low"))
               .select(*LANDED_COLUMNS))
    return decoded if markers else decoded.where(F.col("date").isNotNull())


def _decoded(payloads: DataFrame, feed: str, columns: list[str], distinct_fetches: bool) -> DataFrame:
    rows = (decode_landing(payloads.where(F.col("feed") == feed), markers=False)
            .select("fetch_id", "series_id", "fetched_at", "date", *columns))
    if distinct_fetches:
        rows = rows.dropDuplicates(["fetch_id", "date"])
    return rows


def decode_bars(payloads: DataFrame, distinct_fetches: bool = True) -> DataFrame:
    """Usable bar bodies as typed daily bars, one row per ``(fetch_id, date)``.

    Columns: ``fetch_id, series_id, fetched_at, date, open, high, low, close,
    volume, high_low``. ``high_low`` is high minus low, null when either is
    missing. The metadata block is a separate top-level object and is never
    read as data.
    """
    return _decoded(payloads, "bars", [c for _, c in BAR_FIELDS] + ["high_low"], distinct_fetches)


def decode_observations(payloads: DataFrame, distinct_fetches: bool = True) -> DataFrame:
    """Usable observation bodies as ``fetch_id, series_id, fetched_at, date, value``.

    Only elements inside the request's inclusive window are kept; a null bound
    does not limit. Missing values ('.', empty, other text) stay as null rows.
    """
    return _decoded(payloads, "observations", ["value"], distinct_fetches)


def decode_indicator(payloads: DataFrame, distinct_fetches: bool = True) -> DataFrame:
    """Usable indicator bodies as ``fetch_id, series_id, fetched_at, date, value``.

    A body is usable only when every element has a real date and a finite
    number, so any bad element rejects the whole response.
    """
    return _decoded(payloads, "indicator", ["value"], distinct_fetches)


def explode_bar_fields(payloads: DataFrame) -> DataFrame:
    """Usable bar bodies as ``fetch_id, series_id, fetched_at, day_key, fields, date``, one row per day."""
    classified = classify_payloads(payloads.where(F.col("feed") == "bars"))
    days = F.when(F.col("reason").isNull(), F.col("body").getField(BARS_SECTION))
    return (classified
            .select("fetch_id", "series_id", "fetched_at", F.explode(days).alias("day_key", "fields"))
            .withColumn("date", parse_iso_date(F.col("day_key"))))


def bar_field_values(payloads: DataFrame) -> DataFrame:
    """Every raw bar field of usable bodies: ``fetch_id, date, field, raw, value``.

    Landed copies are removed on rows that hold a whole day, before its fields become rows of their own.
    """
    days = (explode_bar_fields(payloads)
            .select("fetch_id", "date", *[F.element_at("fields", F.lit(name)).alias(c) for name, c in BAR_FIELDS])
            .dropDuplicates(["fetch_id", "date"]))
    fields = F.array(*[F.struct(F.lit(name).alias("field"), F.col(c).alias("raw")) for name, c in BAR_FIELDS])
    return (days.select("fetch_id", "date", F.explode(fields).alias("f"))
            .select("fetch_id", "date", "f.field", "f.raw", coerce_number(F.col("f.raw")).alias("value")))


def indicator_value_check(payloads: DataFrame) -> DataFrame:
    """Per indicator fetch with a ``data`` array: counts of values and of bad values."""
    parsed = parse_bodies(payloads.where(F.col("feed") == "indicator"))
    data = F.when(F.col("keys").isNotNull(), F.col("body").getField(INDICATOR_SECTION))
    n_bad = F.size(F.filter(data, lambda e: ~is_decimal_text(e["value"])))
    return (parsed
            .select("fetch_id", "series_id",
                    F.when(data.isNotNull(), F.size(data)).cast("bigint").alias("n_values"),
                    n_bad.cast("bigint").alias("n_bad"))
            .dropDuplicates(["fetch_id"])
            .where(F.col("n_values").isNotNull())
            .withColumn("ok", F.col("n_bad") == 0))


def bar_day_keys(payloads: DataFrame) -> DataFrame:
    """Every day key of parsable bar bodies: ``fetch_id, key_text, date, valid, text``."""
    parsed = parse_bodies(payloads.where(F.col("feed") == "bars"))
    section = F.when(F.col("keys").isNotNull(), F.col("body").getField(BARS_SECTION))
    return (parsed
            .select("fetch_id", F.explode(F.map_keys(section)).alias("key_text"))
            .withColumn("date", parse_iso_date(F.col("key_text")))
            .withColumn("valid", F.col("date").isNotNull())
            .withColumn("text", F.date_format("date", "yyyy-MM-dd"))
            .dropDuplicates(["fetch_id", "key_text"]))
