"""Shards with near equal bytes, through a fixed set of virtual slots.

Records are hashed into thousands of virtual slots. Only the bytes of each slot
are added up; a small map then says which shard holds which slot. The map is a
versioned table: when a shard is added, an edited copy moves a few slots into
the new shard and every other record stays where it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesmill.llm.shared import read_table
from seriesmill.session import materialize
from seriesmill.sources.snapshots import SnapshotStore

SHARDS = 24
VIRTUAL_SLOTS = 4096
SLOT_PARTS = 64  # rows of a slot are numbered in as many parts, so that a very common text keeps no task busy alone
MAP_TABLE = "slot_map"


def virtual_slot(*key: Column, slots: int = VIRTUAL_SLOTS) -> Column:
    """The slot of a record: a hash of its key columns; nulls are hashed like any value."""
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame) -> DataFrame:
    """Bytes and rows of each virtual slot that holds records (columns virtual_slot, size)."""
    return records.groupBy("virtual_slot").agg(
        F.sum("size").alias("slot_bytes"), F.count(F.lit(1)).alias("slot_rows"))


def build_slot_map(loads: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Version 1 of the slot-to-shard map.

    Slots are taken from the largest to the smallest and each goes to the shard
    that holds the fewest bytes so far (the lowest shard number among equals).
    The map has at most one row per virtual slot, however many records there are.
    """
    def place(state: Column, slot: Column) -> Column:
        emptiest = F.array_position(state["held"], F.array_min(state["held"])).cast("int")
        held = F.transform(state["held"], lambda load, i: F.when(
            i + 1 == emptiest, load + slot["slot_bytes"]).otherwise(load))
        return F.struct(held.alias("held"), F.array_append(state["picks"], emptiest - 1).alias("picks"))

    ordered = loads.groupBy().agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("slot_bytes")).alias("order"), "virtual_slot", "slot_bytes", "slot_rows"))).alias("slots"))
    start = F.struct(F.array_repeat(F.lit(0).cast("bigint"), shards).alias("held"),
                     F.array().cast("array<int>").alias("picks"))
    picked = ordered.select("slots", F.aggregate("slots", start, place)["picks"].alias("picks"))
    return (picked.select(F.inline(F.arrays_zip("slots", "picks")))
            .select("slots.virtual_slot", "slots.slot_bytes", "slots.slot_rows",
                    F.col("picks").alias("shard"), F.lit(1).alias("map_version")))


def add_shard(slot_map: DataFrame, shards: int) -> DataFrame:
    """The next version of a map of ``shards`` shards, with one more shard, number ``shards``.

    Each old shard hands over slots while it holds more than its new fair share;
    no slot moves between old shards.
    """
    held = Window.partitionBy("shard")
    fair = F.sum("slot_bytes").over(Window.partitionBy(F.lit(0))) / (shards + 1)
    left = F.sum("slot_bytes").over(
        held.orderBy("slot_bytes", "virtual_slot").rowsBetween(Window.unboundedPreceding, 0))
    spare = F.sum("slot_bytes").over(held) - F.col("fair")
    return (slot_map.withColumn("fair", fair).withColumn("moves", left <= spare)
            .select("virtual_slot", "slot_bytes", "slot_rows",
                    F.when(F.col("moves"), F.lit(shards)).otherwise(F.col("shard")).cast("int").alias("shard"),
                    (F.col("map_version") + 1).alias("map_version")))


def save_slot_map(store: SnapshotStore, slot_map: DataFrame, version: int = 1) -> DataFrame:
    """Commit a version of the map and return it as stored; a version once stored stays as it is."""
    store.write(MAP_TABLE, slot_map, f"{version:06d}")
    return store.read(MAP_TABLE, snapshot_id=f"{version:06d}")


def save_with_new_shard(store: SnapshotStore, shards: int) -> DataFrame:
    """Add a shard to the latest stored map, which has ``shards`` of them, and commit the result as the next version."""
    latest = store.latest_id(MAP_TABLE)
    if latest is None:
        raise ValueError("no slot map is stored yet; save one with save_slot_map first")
    return save_slot_map(store, add_shard(store.read(MAP_TABLE, snapshot_id=latest), shards), int(latest) + 1)


def place_records(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Each record with its ``shard`` and its gapless position there, from 0.

    ``records`` have a ``part`` of their virtual slot. Positions are counted
    inside a part and shifted by the rows of the shard's earlier parts, so no
    task ever holds a whole shard, nor a whole slot where one text fills it.
    """
    parts = records.groupBy("virtual_slot", "part").agg(F.count(F.lit(1)).alias("part_rows"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot", "part").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = parts.join(slot_map, "virtual_slot").select(
        "virtual_slot", "part", "shard", "map_version",
        F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("virtual_slot", "part").orderBy(*order)) - 1
    return (records.withColumn("inside", inside)
            .join(F.broadcast(placed), ["virtual_slot", "part"])  # at most SLOT_PARTS rows per virtual slot
            .withColumn("position", F.col("first") + F.col("inside")).drop("first", "inside", "part"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes.

    A document weighs its UTF-8 bytes and 8 more; a null text has none of its
    own. Equal texts share a shard, where null counts as empty. A repeated row is placed like any other row, and an empty table gives
    no rows. ``slot`` is the row's position in its shard; ``grown_shard`` is
    always null, because the sizes decide where slots go.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        virtual_slot(text).alias("virtual_slot"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_PARTS)).cast("int").alias("part")), "sharded_records")
    slot_map = materialize(build_slot_map(slot_loads(rows)), "slot_map")
    return place_records(rows, slot_map, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot", "map_version")
