"""Properties of the refresh: compact landing equals full decoding, and refreshing is idempotent."""

from __future__ import annotations

from pyspark.sql import functions as F

from seriesmill.plans import refresh as R
from seriesmill.schemas import TABLES
from seriesmill.sources.payloads import bar_field_values, decode_landing
from seriesmill.sources.snapshots import SnapshotStore
from seriesmill.sources.tables import Tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_reduced_landing_gives_the_same_refresh(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    full = decode_landing(t.feed_payloads, t.series_spec)
    reduced = R.reduce_landed(full)
    assert _rows(R.stage_bar_series(t.series_spec, full, t.bar_history)) == \
        _rows(R.stage_bar_series(t.series_spec, reduced, t.bar_history))
    assert _rows(R.refreshed_scalars(t.series_spec, full, t.scalar_history)) == \
        _rows(R.refreshed_scalars(t.series_spec, reduced, t.scalar_history))
    assert _rows(R.reduce_landed(reduced)) == _rows(reduced)


def test_refresh_is_idempotent(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    landed = R.reduce_landed(decode_landing(t.feed_payloads, t.series_spec)).cache()
    once = R.stage_bar_series(t.series_spec, landed, t.bar_history).cache()
    twice = R.stage_bar_series(t.series_spec, landed, once)
    assert _rows(once) == _rows(twice)


def test_one_series_failing_leaves_others_alone(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    spec = t.series_spec.where(F.col("recipe") == "bars")
    victim = spec.orderBy("series_id").first()["series_id"]
    payloads = t.feed_payloads
    broken = payloads.withColumn("payload", F.when(F.col("series_id") == victim, F.lit("{\"Information\": \"x\"}"))
                                 .otherwise(F.col("payload")))
    good = R.stage_bar_series(spec, decode_landing(payloads, spec), t.bar_history).where(F.col("series_id") != victim)
    bad = R.stage_bar_series(spec, decode_landing(broken, spec), t.bar_history)
    assert _rows(good) == _rows(bad.where(F.col("series_id") != victim))
    kept = t.bar_history.where(F.col("series_id") == victim).dropDuplicates(["series_id", "date"])
    assert _rows(bad.where(F.col("series_id") == victim)) == _rows(kept.select(*bad.columns))


# A response made up for the tests, landed twice.
BODY = '{"Time Series (Daily)": {"2024-01-02": {"1. open": "1.5", "2. high": "n/a"}, "2024-01-03": {"1. open": "1e999"}}}'


def _landed_twice(spark):
    row = {"fetch_id": 1, "series_id": "a", "feed": "bars", "payload": BODY}
    schema = TABLES["feed_payloads"]
    return spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames())] * 2, schema)


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_copies_go_before_a_day_becomes_a_row_for_each_field(spark):
    fields = bar_field_values(_landed_twice(spark))
    assert fields.count() == 10
    assert {(r.field, r.raw, r.value) for r in fields.collect() if r.raw is not None} == {
        ("1. open", "1.5", 1.5), ("2. high", "n/a", None), ("1. open", "1e999", None)}
    plan = _plan(fields)
    assert plan.index("Generate") < plan.index("Aggregate")  # the last step comes first


def test_merged_days_are_computed_once(spark):
    spec = spark.createDataFrame([("a", "bars", None, False)],
                                 "series_id string, recipe string, floor_date date, drop_leading boolean")
    history = spark.createDataFrame([], TABLES["bar_history"])
    bars = R.stage_bar_series(spec, decode_landing(_landed_twice(spark)), history)
    assert "max_by" not in _plan(bars)
    assert [(str(r.date), r.open) for r in bars.orderBy("date").collect()] == [("2024-01-02", 1.5), ("2024-01-03", 1.5)]


def test_several_tables_are_written_in_one_pass(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.write_tables(spark.createDataFrame([(1, "x"), (2, "x")], "id int, table string"), ["x", "y"], "first")
    assert sorted(r.id for r in store.read("x").collect()) == [1, 2]
    assert store.read("y").columns == ["id"] and store.read("y").count() == 0
