"""Exact duplicates by naming: equal texts get the same integer, different texts never do.

A text is cut into blocks of a fixed size. Distinct blocks are sorted and
numbered; the number is the block's name. Adjacent names are then paired, and
the distinct pairs are sorted and numbered again, until each text has one name.
Names stand for sorted distinct content, so there are no collisions.

Only the first step moves text. A block is looked up by its 64-bit hash, after
all distinct blocks were compared: where one hash stands for several blocks, the
blocks themselves join the key. Later steps move integers only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.llm.shared import read_table
from seriesmill.session import materialize

BLOCK_CHARS = 16384


def number_keys(keys: DataFrame) -> DataFrame:
    """Distinct rows with an integer ``name`` that rises in their sort order.

    The numbered table is written before use, so a lost executor cannot lead to
    other names for the same key.
    """
    distinct = keys.distinct()
    ordered = distinct.repartitionByRange(*distinct.columns).sortWithinPartitions(*distinct.columns)
    return materialize(ordered.withColumn("name", F.monotonically_increasing_id()), "names")


def block_keys(rows: DataFrame, block_chars: int = BLOCK_CHARS, block_hash=F.xxhash64) -> DataFrame:
    """One row per block of each text: row_id, the other columns, at, blocks and its key (left, right).

    Two blocks have the same key exactly when they are equal. Every row gets a
    row_id of its own, also where rows repeat.
    """
    others = [c for c in rows.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    blocks = F.greatest(F.ceil(F.length(text) / block_chars), F.lit(1)).cast("int")
    cut = (rows.withColumn("row_id", F.monotonically_increasing_id())
           .withColumn("text", text).withColumn("blocks", blocks)
           .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("at"))
           .withColumn("block", F.substring("text", F.col("at") * block_chars + 1, F.lit(block_chars)))
           .withColumn("hash", block_hash("block")))
    shared = materialize(
        cut.select("hash", "block").distinct().groupBy("hash").count()
        .where("count > 1").select("hash", F.lit(True).alias("shared")), "shared_hashes")
    return materialize(
        cut.join(shared, "hash", "left").select(
            "row_id", *others, "at", "blocks", F.col("hash").alias("left"),
            F.when(F.col("shared"), F.col("block")).otherwise("").alias("right")), "block_keys")


def name_texts(rows: DataFrame, block_chars: int = BLOCK_CHARS, block_hash=F.xxhash64) -> DataFrame:
    """``rows`` with row_id, depth and name in place of ``text``.

    Texts are equal exactly when depth and name are. A null text counts as
    empty. The number of passes is the logarithm of the longest text's blocks,
    and each pass holds only the texts that are not named yet.
    """
    others = [c for c in rows.columns if c != "text"]
    keyed = block_keys(rows, block_chars, block_hash)
    longest = keyed.agg(F.max("blocks")).first()[0] or 1
    named, depth = [], 0
    while True:
        names = number_keys(keyed.select("left", "right"))
        named.append(keyed.where("blocks = 1").join(names, ["left", "right"])
                     .select("row_id", *others, F.lit(depth).alias("depth"), "name"))
        if longest == 1:
            return reduce(DataFrame.unionByName, named)
        second = F.col("at") % 2 == 1
        keyed = materialize(
            keyed.where("blocks > 1").join(names, ["left", "right"])
            .groupBy("row_id", *others, F.ceil(F.col("blocks") / 2).cast("int").alias("half"),
                     F.floor(F.col("at") / 2).cast("int").alias("pair"))
            .agg(F.max(F.when(~second, F.col("name"))).alias("left"),
                 F.coalesce(F.max(F.when(second, F.col("name"))), F.lit(-1)).alias("right"))
            .withColumnsRenamed({"half": "blocks", "pair": "at"}), "name_pairs")
        longest, depth = -(-longest // 2), depth + 1


def duplicate_groups(rows: DataFrame, block_chars: int = BLOCK_CHARS, block_hash=F.xxhash64) -> DataFrame:
    """``rows`` (doc_id, text, ...) with keep_id, group_size and kept in place of ``text``.

    Of equal texts the row with the largest doc_id stays; a null doc_id loses to
    any other. If that doc_id is listed several times with the text, one of its
    rows stays. A group of any size is counted before its rows are dealt out.
    """
    named = materialize(name_texts(rows, block_chars, block_hash), "named_texts")
    rank = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    groups = materialize(named.groupBy("depth", "name").agg(
        F.max("doc_id").alias("keep_id"), F.max_by("row_id", rank).alias("keep_row"),
        F.count(F.lit(1)).alias("group_size")), "text_groups")
    return (named.join(groups, ["depth", "name"])
            .withColumn("kept", F.col("row_id") == F.col("keep_row"))
            .drop("depth", "name", "row_id", "keep_row"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, one row for each distinct text."""
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    kept = duplicate_groups(docs.select("doc_id", "text", key.alias("text_hash"))).where("kept")
    kept = materialize(kept.select(F.col("doc_id").alias("keep_id"), "text_hash"), "kept_texts")
    same = docs["doc_id"].eqNullSafe(kept["keep_id"]) & (
        F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == kept["text_hash"])
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the row of its text that stays, and the text's SHA-256.

    Texts are compared as they are; null counts as empty. An empty table gives
    no rows, and other columns of the table are not read.
    """
    docs = read_table(spark, data_dir, "documents")
    sha = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    groups = duplicate_groups(docs.select("doc_id", "text", sha.alias("text_sha256")))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
