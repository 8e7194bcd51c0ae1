"""Near duplicates by SimHash: 64-bit fingerprints linked at a few differing bits.

Two fingerprints within the radius agree in at least two of radius + 2 bit
ranges, so each fingerprint is filed once under every pair of ranges and only
compared with those filed alike. That loses no link. Comparisons run on vertical
bit planes (see ``bitslices``); each bucket passes on one link per fingerprint,
never its pairs, and Spark joins the links of all buckets to components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.llm import bitslices
from seriesmill.llm.components import connected_components
from seriesmill.llm.shared import read_table, ship_by_value
from seriesmill.session import materialize

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
BUCKET_ROWS = 2048  # a fuller bucket is compared in parts of about this size
HASHES_AT_ONCE = 1 << 16

ship_by_value(__name__)
ship_by_value(bitslices.__name__)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: bit b is 1 if it is set in over half of the shingle hashes.

    A-Z are lower-cased and words are split at ASCII white space. A text with
    fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = zip(*(words[i:] for i in range(width)))
    counts, total, at_once = np.zeros(64, np.int64), len(words) - width + 1, HASHES_AT_ONCE
    for first in range(0, total, at_once):
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for _, s in
                              zip(range(min(at_once, total - first)), shingles)), "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``fingerprint`` (a long with the 64 bits) in place of ``text``."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
                         .view(np.int64))

    return docs.withColumn("fingerprint", simhash("text")).drop("text")


def _range_masks(radius: int) -> list[int]:
    """Signed masks, each keeping two of radius + 2 nearly equal bit ranges."""
    ends = [64 * i // (radius + 2) for i in range(radius + 3)]
    ranges = [(1 << b) - (1 << a) for a, b in zip(ends, ends[1:])]
    masks = [a | b for a, b in combinations(ranges, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(prints: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (node, other) that connect distinct ``prints`` exactly as all pairs within the radius would.

    A bucket with many fingerprints is cut into parts, and every two parts meet
    in a task of their own, so that no task holds a whole crowded bucket.
    """
    filed = prints.select("fingerprint", F.inline(F.array(*[
        F.struct(F.lit(i).alias("ranges"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
        for i, mask in enumerate(_range_masks(radius))])))
    shared = materialize(filed.groupBy("ranges", "bits").count().where("count > 1").select(
        "ranges", "bits", F.ceil(F.col("count") / bucket_rows).cast("int").alias("parts")), "shared_buckets")
    part = F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")
    dealt = (filed.join(shared, ["ranges", "bits"]).withColumn("part", part)
             .withColumn("meets", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("ranges", "bits", F.least("part", "meets").alias("low"),
                     F.greatest("part", "meets").alias("high"), "fingerprint"))
    keys = ["ranges", "bits", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            rows = pd.concat([*held, batch], ignore_index=True) if held else batch
            group = (rows[keys] != rows[keys].shift()).any(axis=1).cumsum().to_numpy()
            whole = int(np.searchsorted(group, group[-1])) if len(group) else 0  # the last group may go on
            yield star(rows["fingerprint"].to_numpy()[:whole], group[:whole])
            held = [rows.iloc[whole:]]
        for rows in held:
            yield star(rows["fingerprint"].to_numpy(), np.zeros(len(rows), np.int64))

    def star(values: np.ndarray, group: np.ndarray) -> pd.DataFrame:
        root = bitslices.connect_near(values.view(np.uint64), group, radius)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"node": values[linked], "other": values[root[linked]]})

    return (dealt.repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(compare, "node long, other long").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` (doc_id, text, ...) with fingerprint and component_id in place of ``text``.

    Documents are in one group if a chain of links within the radius joins them;
    component_id is the group's smallest doc_id, or null if it has none.
    """
    marked = materialize(with_fingerprints(docs, shingle_words), "fingerprints")
    prints = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_prints")
    roots = connected_components(near_links(prints, radius))
    grouped = materialize(
        prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .withColumn("component", F.coalesce("component", "fingerprint")), "print_groups")
    first = materialize(grouped.groupBy("component").agg(F.min("first_id").alias("component_id")), "group_ids")
    named = materialize(grouped.join(first, "component").select("fingerprint", "component_id"), "print_ids")
    return marked.join(named, "fingerprint")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with all its columns, only the document with the smallest doc_id of each group.

    Rows that share a doc_id count as one document. Rows without a doc_id stay
    only where nothing else is in their group.
    """
    groups = near_duplicate_groups(docs.select("doc_id", "text"), shingle_words, radius)
    kept = materialize(groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
                       .select("component_id").distinct(), "kept_ids")
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["component_id"]), "left_semi")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal digits and the smallest doc_id of its group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")
