"""Which landed responses a refresh still needs, and which can leave the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.operators.replay import usable_entries
from seriesmill.schemas import BAR_VALUE_COLUMNS
from seriesmill.session import checkpoint_root, materialize, new_run_id
from seriesmill.sources.payloads import decode_landing
from seriesmill.sources.snapshots import SnapshotStore
from seriesmill.sources.tables import Tables


def response_uses(decoded: DataFrame, series_spec: DataFrame) -> DataFrame:
    """One row per response: fetch_id, series_id, fetched_at, days_used, decision.

    ``decoded`` is the whole landing table (see ``decode_landing``). A response
    is used for the days on which it is the latest that gives a value, a missing
    one included; a series rebuilt from one response uses only the latest. The
    latest usable response of a series and feed is kept even if unused, as it
    says up to which day the series is filled.
    """
    stamp = F.struct("fetched_at", "fetch_id")
    entries = usable_entries(decoded, series_spec)
    dated, rebuilt = entries.where("date is not null"), F.col("recipe") == "full_reload"
    winners = dated.where(~rebuilt).groupBy("series_id", "date").agg(F.max(stamp).alias("last")).select("last.fetch_id")
    latest = entries.where(rebuilt).groupBy("series_id").agg(F.max(stamp)["fetch_id"].alias("fetch_id")).select("fetch_id")
    whole = dated.where(rebuilt).select("fetch_id", "date").distinct().join(latest, "fetch_id", "left_semi").select("fetch_id")
    used = winners.unionByName(whole).groupBy("fetch_id").agg(F.count(F.lit(1)).alias("days_used"))
    facts = ["series_id", "feed", "fetched_at", "reason"]
    responses = decoded.select("fetch_id", *facts).distinct().groupBy("fetch_id").agg(
        F.any_value(F.struct(*facts)).alias("response")).select("fetch_id", "response.*")
    last = responses.where("reason is null").groupBy("series_id", "feed").agg(
        F.max(stamp)["fetch_id"].alias("fetch_id")).select("fetch_id", F.lit(True).alias("is_last"))
    days = F.coalesce("days_used", F.lit(0)).cast("bigint")
    return responses.join(used, "fetch_id", "left").join(last, "fetch_id", "left").select(
        "fetch_id", "series_id", "fetched_at", days.alias("days_used"),
        F.when(F.col("reason").isNotNull(), F.lit("unusable")).when((days > 0) | F.col("is_last"), F.lit("keep"))
        .otherwise(F.lit("superseded")).alias("decision"))


def decided_landing(payloads: DataFrame, decisions: DataFrame) -> DataFrame:
    """Landed rows, each response once, with its ``decision``.

    Bodies move between tasks once: joining the decisions brings the copies of a response together.
    """
    return payloads.join(decisions.select("fetch_id", "decision"), "fetch_id").dropDuplicates(["fetch_id"])


def split_landing(payloads: DataFrame, decisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed rows to keep and rows to archive, each response once."""
    once, kept = decided_landing(payloads, decisions), F.col("decision") == "keep"
    return once.where(kept).select(*payloads.columns), once.where(~kept).select(*payloads.columns)


def prune_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide for each landed response whether a refresh still needs it, and split the landing table accordingly.

    Written as snapshots: ``feed_payloads``, with which a refresh gives every
    series the same rows as before, and ``feed_payloads_archive`` with all others.
    """
    t = Tables(spark, data_dir)
    decoded = decode_landing(t.feed_payloads, t.series_spec)
    # Which response wins a day depends on its time alone, so no number is read from the texts.
    dates = materialize(decoded.drop(*BAR_VALUE_COLUMNS, "value", "mode"), "dates")
    none = F.lit(None).cast("double")
    decisions = materialize(response_uses(dates.withColumns({"open": none, "value": none}), t.series_spec), "response_uses")
    store = SnapshotStore(spark, f"{checkpoint_root(spark)}/landing")
    table = F.when(F.col("decision") == "keep", "feed_payloads").otherwise("feed_payloads_archive")
    store.write_tables(decided_landing(t.feed_payloads, decisions).withColumn("table", table).drop("decision"),
                       ["feed_payloads", "feed_payloads_archive"], new_run_id())
    return decisions
