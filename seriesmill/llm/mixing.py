"""Training order of documents whose sources follow time-varying weights.

Each source has a weight schedule over the training time 0 to 1. Its integral
is the source's share of all tokens, as far as the source can be repeated. A
document's place in its source's token stream is then turned into a time, by
inverting the source's cumulative demand; sorting by time gives the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesmill.llm.shared import read_table
from seriesmill.session import materialize

MOST_REPEATS = 3
STREAM_PARTS = 4096  # parts of a source's stream, so that no task holds a whole source
#: Weight at the start and at the end of training, dealt to the sources in turn; the means are 5, 2 and 1.
CURRICULUM = ((7.5, 2.5), (2.0, 2.0), (0.5, 1.5))
WORD = r"[^\x20\x09-\x0D]+"


def deal_schedules(sources: DataFrame, curriculum=CURRICULUM) -> DataFrame:
    """``sources`` (source, ...) with ``knots``, the schedules in turn by code point, null last."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(curriculum)
    schedules = F.array(*[F.array(*[
        F.struct(F.lit(i / (len(weights) - 1)).alias("time"), F.lit(float(w)).alias("weight"))
        for i, w in enumerate(weights)]) for weights in curriculum])
    return sources.withColumn("knots", F.get(schedules, turn))


def integrate_schedules(sources: DataFrame) -> DataFrame:
    """``knots`` (time, weight; linear between them) to ``pieces`` and their integral ``weight``."""
    def piece(i: Column) -> Column:
        a, b = F.get("knots", i), F.get("knots", i + 1)
        return F.struct(a["time"].alias("time"), (b["time"] - a["time"]).alias("span"), a["weight"].alias("first"),
                        b["weight"].alias("last"),
                        ((b["time"] - a["time"]) * (a["weight"] + b["weight"]) / 2).alias("area"))

    def total(pieces: Column) -> Column:
        return F.aggregate(pieces, F.lit(0.0), lambda s, p: s + p["area"])

    cut = F.transform(F.sequence(F.lit(0), F.size("knots") - 2), piece)
    before = F.transform("pieces", lambda p, i: p.withField("before", total(F.slice("pieces", F.lit(1), i))))
    return (sources.withColumn("pieces", cut).withColumn("weight", total(F.col("pieces")))
            .withColumn("pieces", before).drop("knots"))


def set_targets(sources: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``sources`` (source, source_size, weight, ...) with ``target`` tokens.

    The sources share the size of all of them by weight. None gets more than
    ``most_repeats`` times its own size; what is over goes to the others by
    weight, until none is above. Sorted by the fill at which they reach their
    limit, that is one running sum over the sources.
    """
    order = Window.orderBy("full_at", "source")
    limit = F.col("source_size") * F.lit(float(most_repeats))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    taken = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - taken) / rest
    return (sources.withColumn("limit", limit).withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("fill", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .withColumn("target", F.least("limit", F.coalesce(F.col("fill") * F.col("weight"), "limit")))
            .drop("limit", "full_at", "level", "fill"))


def time_of(demand: Column, pieces: Column) -> Column:
    """The training time at which a schedule's integral reaches ``demand``."""
    at = F.coalesce(F.get(F.filter(pieces, lambda p: p["before"] + p["area"] >= demand), F.lit(0)),
                    F.element_at(pieces, -1))
    more = demand - at["before"]
    slope = (at["last"] - at["first"]) / at["span"]
    root = F.sqrt(F.greatest(at["first"] * at["first"] + 2 * slope * more, F.lit(0.0)))
    inside = F.coalesce(F.try_divide(2 * more, at["first"] + root), F.lit(0.0))
    return at["time"] + F.least(inside, at["span"])


def mix_sources(rows: DataFrame, curriculum=CURRICULUM, most_repeats: int = MOST_REPEATS,
                stream_parts: int = STREAM_PARTS) -> DataFrame:
    """``rows`` (source, size, key, ...) with source_size, target and ``times``, when each is trained on.

    ``key`` is a hash that fixes the order in a source's stream; rows with the
    same key come in any order. The stream is repeated until the target is
    reached, so a row is taken once per pass that comes to its middle: up to
    ``most_repeats`` times, or never. Rows without tokens are never taken.
    """
    rows = rows.withColumn("part", F.pmod("key", F.lit(stream_parts)).cast("int"))
    parts = materialize(rows.groupBy("source", "part").agg(F.sum("size").alias("part_size")), "stream_parts")
    sources = set_targets(integrate_schedules(deal_schedules(
        parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), curriculum)), most_repeats)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    plan = materialize(
        placed.join(sources, placed["source"].eqNullSafe(sources["source"])).drop(sources["source"])
        .select(F.struct("source", "part").alias("stream"), "part_start", "source_size", "target", "pieces", "weight"),
        "stream_plan")

    running = Window.partitionBy("stream").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("size").over(running), F.lit(0))
    middle = F.col("part_start") + F.col("offset") + F.col("size") / 2
    passes = F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda e: middle + e * F.col("source_size"))
    reached = F.filter(passes, lambda m: (F.col("size") > 0) & (m < F.col("target")))
    times = F.transform(reached, lambda m: time_of(m / F.col("target") * F.col("weight"), F.col("pieces")))
    return (rows.withColumn("stream", F.struct("source", "part")).withColumn("offset", offset)
            .join(plan, "stream").withColumn("times", times)
            .drop("stream", "part", "part_start", "offset", "pieces", "weight"))


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def in_training_order(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with all its columns, sorted by training time; repeated as often as the mix takes each."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), "source", word_count(F.col("text")).alias("size"),
                       F.xxhash64("doc_id", text).alias("key"))
    return (mix_sources(rows, **settings).select("row", F.explode("times").alias("time"))
            .repartitionByRange("time").sortWithinPartitions("time").select("row.*"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its size in words, its source's size and target, and the words the mix takes of it.

    ``first_time`` is when it is first trained on (null: never); rows are sorted
    by it. A repeated row is a document of its own; an empty table gives no rows.
    """
    docs = read_table(spark, data_dir, "documents")
    rows = materialize(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("key")), "mixed_records")
    return (mix_sources(rows).select(
        "doc_id", "size", "source_size", "target", (F.size("times") * F.col("size")).alias("taken"), "source",
        F.get("times", F.lit(0)).alias("first_time"), "key")
        .orderBy(F.col("first_time").asc_nulls_last(), "key").drop("key"))
