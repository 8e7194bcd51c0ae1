"""Declared schemas of the input tables and of the tables the jobs write.

Inputs are always read under these schemas, never inferred, so a changed
upstream type fails loudly at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SERIES_SPEC = _struct(
    ("series_id", StringType()), ("feed", StringType()), ("symbol", StringType()),
    ("recipe", StringType()), ("prefix", StringType()), ("frequency", StringType()),
    ("lookback", IntegerType()), ("floor_date", DateType()),
    ("floor_before_fill", BooleanType()), ("drop_leading", BooleanType()),
    ("listed_on", DateType()),
)

FEED_PAYLOADS = _struct(
    ("fetch_id", LongType()), ("series_id", StringType()), ("feed", StringType()),
    ("mode", StringType()), ("window_start", DateType()), ("window_end", DateType()),
    ("fetched_at", TimestampType()), ("landed_at", TimestampType()),
    ("payload", StringType()),
)

BAR_VALUE_COLUMNS = ["open", "high", "low", "close", "volume", "high_low"]

BAR_HISTORY = _struct(
    ("series_id", StringType()), ("date", DateType()),
    *[(c, DoubleType()) for c in BAR_VALUE_COLUMNS],
)

SCALAR_HISTORY = _struct(
    ("series_id", StringType()), ("date", DateType()), ("value", DoubleType()),
)

# Landed responses decoded into rows, as a stream keeps them between batches.
LANDED = _struct(
    ("fetch_id", LongType()), ("series_id", StringType()), ("feed", StringType()), ("mode", StringType()),
    ("fetched_at", TimestampType()), ("landed_at", TimestampType()), ("reason", StringType()), ("date", DateType()),
    *[(c, DoubleType()) for c in BAR_VALUE_COLUMNS], ("value", DoubleType()),
)

# Days as a continued refresh stores them, each with the fetch that its values come from.
STORED_DAYS = _struct(
    *[(f.name, f.dataType) for f in BAR_HISTORY.fields], ("value", DoubleType()), ("staged", BooleanType()),
    ("fetched_at", TimestampType()), ("fetch_id", LongType()),
)

# Refreshed daily rows of all series: bars have the bar columns, others a value.
REFRESHED_ROWS = _struct(*[(f.name, f.dataType) for f in BAR_HISTORY.fields], ("value", DoubleType()))

PANEL_MEMBERS = _struct(
    ("panel_id", StringType()), ("series_id", StringType()), ("role", StringType()),
)

PARAM_GRID = _struct(
    ("candidate_id", LongType()), ("stage", IntegerType()), ("max_depth", IntegerType()),
    ("learning_rate", DoubleType()), ("n_estimators", IntegerType()),
    ("subsample", DoubleType()), ("colsample_bytree", DoubleType()),
    ("colsample_bylevel", DoubleType()), ("min_child_weight", IntegerType()),
    ("reg_alpha", DoubleType()), ("reg_lambda", DoubleType()), ("gamma", DoubleType()),
)

# Panels of tuning studies and their finished daily history, apart from the daily refresh.
STUDY_PANELS = PANEL_MEMBERS
STUDY_HISTORY = SCALAR_HISTORY

TABLES = {
    "series_spec": SERIES_SPEC,
    "feed_payloads": FEED_PAYLOADS,
    "bar_history": BAR_HISTORY,
    "scalar_history": SCALAR_HISTORY,
    "panel_members": PANEL_MEMBERS,
    "param_grid": PARAM_GRID,
    "study_panels": STUDY_PANELS,
    "study_history": STUDY_HISTORY,
}

REFRESH_STATUS = _struct(
    ("series_id", StringType()), ("recipe", StringType()), ("ok", BooleanType()),
    ("rows", LongType()), ("first_date", DateType()), ("filled_through", DateType()),
    ("valid_fetches", LongType()), ("failed_fetches", LongType()),
)

QUARANTINE = _struct(
    ("fetch_id", LongType()), ("series_id", StringType()), ("feed", StringType()),
    ("fetched_at", TimestampType()), ("reason", StringType()),
)
