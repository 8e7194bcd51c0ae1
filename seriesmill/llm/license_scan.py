"""License notices in texts, found by votes for diagonals.

Every group of consecutive words that a text shares with a license phrase votes
for the diagonal it lies on: its place in the text less its place in the phrase.
A phrase that stands in the text word for word has all its votes on one
diagonal. Words put in or left out spread them over neighbouring ones, which are
merged before the share of the phrase that was found is checked. DataFrame
operations only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesmill.llm.shared import read_table
from seriesmill.session import materialize

#: Phrases that name a license, with its label.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Longer names and the openings of license texts, which may differ in some words.
NOTICES = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "apache license version 2 0": "apache-2",
    "mozilla public license": "mpl",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
}
GROUP = 2  # words per vote, as many as the shortest phrase has
DRIFT = 3  # words put in or left out between two votes for the same notice
LEAST_SHARE = 0.85  # of a phrase's votes

#: What stands between words, with A-Z still in place.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, A-Z in lower case; none for null."""
    # The Kelvin sign is the one other character whose lower case is a letter from a to z.
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u0138")))
    return F.array_remove(F.split(plain, BETWEEN_WORDS), "")


def word_groups(words: Column) -> Column:
    """Per word, that word and those after it that make a group with it; null beyond the last word."""
    return F.arrays_zip(*[F.slice(words, 1 + i, F.greatest(F.size(words) - i, F.lit(0))) for i in range(GROUP)])


def phrase_groups(spark: SparkSession, phrases: dict[str, str]) -> DataFrame:
    """One row per word group of each phrase: phrase, votes (groups it has), group, place."""
    words = words_of(F.col("phrase"))
    return (spark.range(1).select(F.explode(F.array(*map(F.lit, phrases))).alias("phrase"))
            .select("phrase", (F.size(words) - GROUP + 1).alias("votes"), F.posexplode(word_groups(words)).alias("place", "group"))
            .where(F.col("place") < F.col("votes")))


def shared_groups(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """``docs`` (doc_id, text) with the word groups that they share with phrases, as a written table.

    Rows have row (a number of the document's row), doc_id, n_words, at (place
    in the text), phrase, votes and place. Each document has at least the row
    of its first group, where ``phrase`` may be null.
    """
    words = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of(F.col("text")).alias("words"))
    groups = words.select("row", "doc_id", F.size("words").alias("n_words"),
                          F.posexplode_outer(word_groups(F.col("words"))).alias("at", "group"))
    known = phrase_groups(docs.sparkSession, phrases).withColumnRenamed("group", "known")
    # The phrases are an argument of the caller's, so their table is small.
    found = groups.join(F.broadcast(known), (F.xxhash64("group") == F.xxhash64("known")) & (F.col("group") == F.col("known")), "left")
    return materialize(found.where("phrase is not null or coalesce(at, 0) = 0").select(
        "row", "doc_id", "n_words", "at", "phrase", "votes", "place"), "shared_word_groups")


def matched_spans(shared: DataFrame, drift: int = DRIFT, least_share: float = LEAST_SHARE) -> DataFrame:
    """The spans of texts that hold a phrase: row, phrase, start, length, share, exact.

    A phrase with all its votes on one diagonal is there word for word
    (``exact``). Other diagonals are merged with those at most ``drift`` words
    away; together they must hold ``least_share`` of the votes, no farther apart
    than the phrase is long and ``drift``.
    """
    diagonals = (shared.where("phrase is not null").groupBy(
        "row", "phrase", "votes", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.collect_set("place").alias("places")).withColumn("exact", F.size("places") == F.col("votes")))
    exact = diagonals.where("exact").select(
        "row", "phrase", F.col("diagonal").alias("start"), (F.col("votes") + GROUP - 1).alias("length"),
        F.lit(1.0).alias("share"), "exact")
    by_diagonal = Window.partitionBy("row", "phrase").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > drift
    at = F.col("diagonal") + F.col("place")
    merged = (diagonals.where("not exact").withColumn("apart", apart)
              .withColumn("band", F.count_if("apart").over(by_diagonal))
              .withColumn("place", F.explode("places")).groupBy("row", "phrase", "votes", "band")
              .agg(F.count_distinct("place").alias("given"), F.min(at).alias("start"), F.max(at).alias("end"))
              .select("row", "phrase", "start", (F.col("end") + GROUP - F.col("start")).alias("length"),
                      (F.col("given") / F.col("votes")).alias("share"), F.lit(False).alias("exact"), "votes"))
    return exact.unionByName(merged.where(
        (F.col("share") >= least_share) & (F.col("length") < F.col("votes") + GROUP + drift)).drop("votes"))


def scan_licenses(docs: DataFrame, names: dict[str, str] = NAMES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """``docs`` (doc_id, text) with the licenses that they name or quote.

    Returns doc_id, n_words and ``spans``: label, start and length in words,
    share of the phrase found, and ``named``, which is true for ``names``. These
    must stand word for word; ``notices`` may differ in a few words. Null and
    empty texts have no words and no spans, a repeated row is scanned on its own, and an
    empty table gives no rows.
    """
    shared = shared_groups(docs, names | notices)
    label = F.create_map(*[F.lit(part) for pair in (names | notices).items() for part in pair])[F.col("phrase")]
    named = F.col("phrase").isin(list(names))
    spans = (matched_spans(shared).withColumn("named", named).where("exact or not named")
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                 "start", "length", label.alias("label"), "share", "named"))).alias("spans")))
    rows = shared.where("coalesce(at, 0) = 0").select("row", "doc_id", "n_words").distinct()
    return rows.join(spans, "row", "left").select(
        "doc_id", "n_words", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses each document names (``base_labels``) or names or quotes (``labels``), and where.

    ``n_base`` counts the places where a license is named; ``first_word`` and
    ``last_word`` are the first and the last of them. ``score`` is the largest
    share of a phrase that was found, 0 without any.
    """
    named = F.filter("spans", lambda s: s["named"])
    starts = F.transform(named, lambda s: s["start"].cast("long"))

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))
