"""Languages of a text and their proportions, as a mixture of n-gram models.

Each language is a distribution over hashed letter trigrams. Expectation-
maximisation finds the proportions under which a text's trigrams are most
likely. Languages join the set in the order of their proportions as long as the
likelihood gains more than a penalty for each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.llm.shared import read_table, ship_by_value

BINS = 1 << 15
DOCS_PER_LANGUAGE = 4000  # labelled documents to learn a language from, about
SMOOTHING = 0.5
ROUNDS = 12
PENALTY = 4.0  # times the logarithm of the trigram count, for each further language
CHARS_AT_ONCE = 1 << 20
UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")

ship_by_value(__name__)


def trigram_counts(text: str) -> np.ndarray:
    """How often each bin of trigrams occurs; white space, digits and ASCII marks count as one separator."""
    counts = np.zeros(BINS, np.int64)
    text = " " + text.lower() + " "
    for first in range(0, len(text) - 2, CHARS_AT_ONCE):
        codes = np.frombuffer(text[first:first + CHARS_AT_ONCE + 2].encode("utf-32-le"), "<u4")
        codes = np.where((codes < 97) | (codes > 122) & (codes < 170), 0, codes)
        mixed = (codes[:-2] * np.uint32(961) + codes[1:-1] * np.uint32(31) + codes[2:]) * np.uint32(2654435761)
        counts += np.bincount(mixed[codes[1:-1] > 0] >> np.uint32(17), minlength=BINS)
    return counts


def mixture(chances: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions of the columns of ``chances`` and the log-likelihood, by expectation-maximisation."""
    parts = np.full(chances.shape[1], 1 / chances.shape[1])
    for _ in range(ROUNDS if len(parts) > 1 else 0):
        parts = parts * ((counts / (chances @ parts)) @ chances) / counts.sum()
    return parts, float(counts @ np.log(chances @ parts))


def infer_languages(text: str | None, model: np.ndarray) -> dict[int, float]:
    """Proportions by column of ``model`` (bins x languages), the largest first; empty without a letter."""
    if not text or not model.shape[1] or not LETTER.search(text):
        return {}
    counts = trigram_counts(text)
    seen = np.flatnonzero(counts)
    if not len(seen):
        return {}
    chances, counts = model[seen], counts[seen].astype(float)
    order = np.argsort(-mixture(chances, counts)[0], kind="stable")
    price = PENALTY * np.log(counts.sum() + 1)
    chosen, (parts, likelihood) = order[:1], mixture(chances[:, order[:1]], counts)
    for size in range(2, len(order) + 1):
        more, gained = mixture(chances[:, order[:size]], counts)
        if gained - likelihood <= price:
            break
        chosen, parts, likelihood = order[:size], more, gained
    return {int(chosen[i]): float(parts[i]) for i in np.argsort(-parts, kind="stable")}


def learn_languages(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """The languages of ``labelled`` (doc_id, text, lang) and their trigram chances (bins x languages).

    Each language is learned from about ``docs_per_language`` documents in a
    hash order, or all it has. What reaches the driver is one count per language
    and bin.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return [], np.empty((BINS, 0))
    share = F.create_map(*[F.lit(x) for n in names for x in (n, min(1.0, docs_per_language / sizes[n]))])
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20))
                           < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = sum(map(trigram_counts, texts))
                seen = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "bin": seen, "n": total[seen]})

    counted = (drawn.select("lang", "text").mapInPandas(count, "lang string, bin int, n long")
               .groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas())
    table = np.full((BINS, len(names)), SMOOTHING)
    table[counted["bin"], np.searchsorted(names, counted["lang"])] += counted["n"]
    return names, table / table.sum(axis=0)


def predict_languages(docs: DataFrame, names: list[str], model: np.ndarray) -> DataFrame:
    """``docs`` with ``languages``, an array of (lang, share) with the largest share first."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # bins x languages, whatever the corpus size

    @F.pandas_udf("array<struct<lang string, share double>>")
    def infer(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"lang": names[i], "share": s} for i, s in infer_languages(t, sent.value).items()]
                          for t in texts])

    return docs.withColumn("languages", infer("text"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learned from three quarters of the labelled ones.

    The rest is held out, by a checksum of doc_id; without a doc_id a document
    is neither learned from nor held out. Texts without a letter, and all texts
    if no document has a language, are undetermined with score 0.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    names, model = learn_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), names, model)
    first = F.get("languages", F.lit(0))
    return found.select(
        "doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"),
        F.coalesce(first["lang"], F.lit(UNDETERMINED)).alias("lang_pred"),
        F.least(F.coalesce(first["share"], F.lit(0.0)), F.lit(1.0)).alias("score"),
        "languages")
