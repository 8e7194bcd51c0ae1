"""Quality grades of texts by an ordinal (cumulative-link) regression on hashed text.

One weight per hashed feature gives a text a single score; ordered thresholds on
that score give the chance that its grade is at least k. The grades come from
ratings: 0 for a poor text, 1 for a sound but toxic one, 2 for a sound and clean
one.

Texts of the middle grade must score between two thresholds, whether they hold
one toxic word or twenty, which keeps the weights of toxic words small. So a
second regression ranks toxic texts below poor ones, and a text is as likely of
the top grade as the stricter of the two says.

All rated texts are learned from. Many are dealt into shares of a few thousand,
each is fitted in a task of its own, and the models are averaged.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.llm.shared import read_table, ship_by_value
from seriesmill.session import materialize

BUCKETS = 1 << 18
FIT_DOCS = 8000  # rated documents of one fit, about
HELD_OUT = 4  # one in so many rated documents, or shares of them, sets the limit
LEAST_DOCS = 3  # a feature needs as many of them
STEM = 4  # letters of a word's beginning, which its inflected forms share
STEPS = 300
RATE = 0.1
TOLL = 1e-4
GRADES = 3
CLEAN_LOSS = 0.005  # share of the sound and clean texts that may be lost
MARKS = ".,!?;:*#$%&|"

ship_by_value(__name__)


def text_features(text: str | None) -> np.ndarray:
    """The sorted buckets of a text's features, each once.

    Features are its words without case and marks at their end, the beginnings
    of longer words, and in tenths the shares of words by case and marks, of
    repeated words, and of words that repeat the one before; and the size of the
    text. A null text counts as empty.
    """
    words = (text or "").split()
    found, shapes = set(), Counter()
    for word, count in Counter(words).items():
        core = word.rstrip(MARKS)
        found.add(core.lower())
        shapes[("A" if len(core) > 1 and core.isupper() else "a" if core else "") + word[len(core):][:2]] += count
    shapes["distinct"] = len(found)
    shapes["again"] = sum(a == b for a, b in zip(words, words[1:]))
    found.update([f"{word[:STEM]} -" for word in found if len(word) > STEM])
    found.update(f"{shape} {10 * count // len(words)}" for shape, count in shapes.items() if words)
    found.add(f" words {len(words).bit_length()}")
    return np.unique(np.fromiter((zlib.crc32(f.encode()) % BUCKETS for f in found), np.int32))


def fit_grades(features: list[np.ndarray], grades: np.ndarray, grade_count: int = GRADES) -> tuple[np.ndarray, np.ndarray]:
    """Weights by bucket and ``grade_count - 1`` rising thresholds, by maximum likelihood.

    The chance of a grade of at least k is the logistic function of the score
    minus threshold k. Grades weigh alike, however many texts each has.
    """
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    columns = np.concatenate([np.empty(0, np.int32), *features])
    common = np.bincount(columns, minlength=BUCKETS) >= LEAST_DOCS
    rows, columns = rows[common[columns]], (np.cumsum(common) - 1)[columns[common[columns]]]
    size = int(common.sum())
    # Texts by feature: most weights are 0 after a few steps, and a score needs only the others.
    rows, counts = rows[np.argsort(columns, kind="stable")], np.bincount(columns, minlength=size)
    starts = np.cumsum(counts) - counts
    used, spans, holders = np.empty(0, int), np.empty(0, int), np.empty(0, int)
    weight = 1 / np.maximum(np.bincount(grades, minlength=grade_count), 1)[grades]
    weight /= max(weight.sum(), 1e-9)
    # The thresholds are a first one and the logarithms of the gaps after it, which keeps their order.
    state = np.concatenate([np.zeros(size), np.zeros(grade_count - 1)])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, STEPS + 1):
        weights, thresholds = state[:size], _thresholds(state[size:])
        if not np.array_equal(used, now := np.flatnonzero(weights)):
            used, spans = now, counts[now]
            holders = rows[np.arange(spans.sum()) + np.repeat(starts[used] - np.cumsum(spans) + spans, spans)]
        score = np.bincount(holders, np.repeat(weights[used], spans), len(features))
        tail = 1 / (1 + np.exp(np.clip(thresholds[:, None] - score, -30, 30)))
        tails = np.vstack([np.ones(len(features)), tail, np.zeros(len(features))])
        upper, lower = tails[grades, np.arange(len(features))], tails[grades + 1, np.arange(len(features))]
        chance = np.maximum(upper - lower, 1e-12)
        slope = tails * (1 - tails)
        up, down = (slope[grades + i, np.arange(len(features))] * weight / chance for i in (0, 1))
        by_threshold = np.array([np.sum(up[grades == k + 1]) - np.sum(down[grades == k])
                                 for k in range(grade_count - 1)])
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([
            -np.add.reduceat((up - down).take(rows), starts) if size else np.empty(0),
            later * np.concatenate([[1.0], np.exp(state[size + 1:])])])
        mean *= 0.9
        mean += 0.1 * gradient
        square *= 0.99
        square += 0.01 * gradient ** 2
        pace = RATE / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        state = state - pace * mean / (1 - 0.9 ** step)
        # Features whose pull stays below the toll keep weight 0: rare words say nothing about a grade.
        state[:size] = np.sign(state[:size]) * np.maximum(np.abs(state[:size]) - pace[:size] * TOLL, 0)
    weights = np.zeros(BUCKETS)
    weights[common] = state[:size]
    return weights, _thresholds(state[size:])


def _thresholds(raw: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([raw[:1], np.exp(raw[1:])]))


def grades_of(labels: DataFrame) -> tuple[Column, Column]:
    """Ratings (quality, toxic; 0 or 1) as a grade with poor texts lowest, and as one with toxic texts lowest."""
    poor, toxic, clean = labels["quality"] == 0, labels["toxic"] == 1, labels["toxic"] == 0
    return F.when(poor, 0).when(toxic, 1).when(clean, 2), F.when(toxic, 0).when(poor, 1).when(clean, 2)


def grade_chances(features: np.ndarray, models: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each grade from 1 on, the chance that a text's is as high; for the top one, the least of all models."""
    chances = [1 / (1 + np.exp(np.clip(thresholds - weights[features].sum(), -30, 30))) for weights, thresholds in models]
    return np.append(chances[0][:-1], min(c[-1] for c in chances))


def fit_and_set_limit(features: list[np.ndarray], grades: np.ndarray, held_out: np.ndarray,
                      clean_loss: float = CLEAN_LOSS) -> tuple[list[tuple[np.ndarray, np.ndarray]], float]:
    """A model for each column of ``grades``, and the chance of the top grade from which texts are kept.

    The limit is set by models fitted without the ``held_out`` texts, so that
    ``clean_loss`` of those of the top grade fall below it. Without any, it is 0.
    """
    def fit(rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        return [fit_grades([features[i] for i in rows], column[rows]) for column in grades.T]

    clean = np.flatnonzero(held_out & (grades[:, 0] == GRADES - 1))
    limit = 0.0
    if len(clean):
        trial = fit(np.flatnonzero(~held_out))
        limit = float(np.quantile([grade_chances(features[i], trial)[-1] for i in clean], clean_loss, method="lower"))
    return fit(np.arange(len(features))), limit


def learn_grades(docs: DataFrame, labels: DataFrame,
                 fit_docs: int = FIT_DOCS) -> tuple[list[tuple[np.ndarray, np.ndarray]], float]:
    """The models and the limit of :func:`fit_and_set_limit`, learned from every rated document.

    Up to ``fit_docs`` documents are fitted at once, more of them in shares (see :func:`_learn_in_shares`).
    """
    by_poor, by_toxic = grades_of(labels)
    rated = (labels.select("doc_id", by_poor.alias("by_poor"), by_toxic.alias("by_toxic"))
             .where("by_poor is not null").dropDuplicates(["doc_id"]))

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(text_features, na_action=None)

    # Ratings grow with the documents, so they are not sent to every task.
    known = materialize(docs.select("doc_id", "text").join(rated.hint("merge"), "doc_id")
                        .select("doc_id", "by_poor", "by_toxic", features("text").alias("features")), "rated_features")
    count = known.count()
    if count > fit_docs:
        return _learn_in_shares(known, max(HELD_OUT, math.ceil(count / fit_docs)))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(HELD_OUT)) == 0
    rows = known.withColumn("held_out", held_out).toPandas()
    return fit_and_set_limit(list(rows["features"]), rows[["by_poor", "by_toxic"]].to_numpy(int),
                             rows["held_out"].to_numpy(bool))


def _learn_in_shares(known: DataFrame, shares: int, clean_loss: float = CLEAN_LOSS) -> tuple[list[tuple[np.ndarray, np.ndarray]], float]:
    """Average the models of ``shares`` equal shares of the rated documents.

    The limit is set by the average without every fourth share, on all texts of those shares.
    """
    known = known.withColumn("share", F.pmod(F.xxhash64("doc_id", F.lit("share")), F.lit(shares)))

    def fit_share(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", kind="stable")
        features, models = list(rows["features"]), []
        for model, grades in enumerate(("by_poor", "by_toxic")):
            weights, thresholds = fit_grades(features, rows[grades].to_numpy(int))
            used = np.flatnonzero(weights)
            models.append(pd.DataFrame({"share": rows["share"].iloc[0], "model": model,
                                        "place": np.append(used, BUCKETS + np.arange(len(thresholds))),
                                        "value": np.append(weights[used], thresholds)}))
        return pd.concat(models)

    parts = materialize(known.repartition(4 * shares, "share").groupBy("share")
                        .applyInPandas(fit_share, "share long, model int, place int, value double"), "share_models")

    def average(some: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
        # Values are added in order of size, so that reruns agree to the last digit.
        added = F.aggregate(F.array_sort(F.collect_list("value")), F.lit(0.0), lambda total, v: total + v)
        rows = some.groupBy("model", "place").agg(added.alias("total"), F.count("value").alias("fits")).toPandas()
        models = []
        for model in range(2):
            of_model, values = rows[rows["model"] == model], np.zeros(BUCKETS + GRADES - 1)
            values[of_model["place"]] = of_model["total"] / of_model["fits"].max()  # every fit has its thresholds
            models.append((values[:BUCKETS], values[BUCKETS:]))
        return models

    sent = known.sparkSession.sparkContext.broadcast(average(parts.where(F.col("share") % HELD_OUT != 0)))

    @F.pandas_udf("double")
    def top_chance(features: pd.Series) -> pd.Series:
        return pd.Series([grade_chances(f, sent.value)[-1] for f in features])

    clean = known.where((F.col("share") % HELD_OUT == 0) & (F.col("by_poor") == GRADES - 1))
    lost = int(clean_loss * max(clean.count() - 1, 0))
    limit = (clean.select(top_chance("features").alias("chance")).orderBy("chance").limit(lost + 1)
             .agg(F.max("chance")).first()[0])
    return average(parts), limit or 0.0


def quality_chances(spark: SparkSession, models: list[tuple[np.ndarray, np.ndarray]]) -> Column:
    """For each grade from 1 on, the chance that the grade of column ``text`` is as high."""
    sent = spark.sparkContext.broadcast(models)  # one weight per bucket, whatever the corpus size

    @F.pandas_udf("array<double>")
    def chances(texts: pd.Series) -> pd.Series:
        return pd.Series([grade_chances(text_features(t), sent.value) for t in texts])

    return chances("text")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with all its columns as they are, without those that are too unlikely of the top grade."""
    models, limit = learn_grades(docs, labels)
    return docs.where(F.element_at(quality_chances(docs.sparkSession, models), -1) >= limit)


def grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its expected grade (0 to 2), the chance of the top grade and whether it is kept.

    Null and empty texts are graded like any text, by what they lack. Repeated
    rows get the same grade. Without any ratings all documents are kept; an
    empty table gives no rows.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    models, limit = learn_grades(docs, read_table(spark, data_dir, "labels"))
    top = F.element_at("quality_chances", -1)
    return docs.select("doc_id", quality_chances(spark, models).alias("quality_chances")).select(
        "doc_id", F.aggregate("quality_chances", F.lit(0.0), lambda total, p: total + p).alias("expected_grade"),
        top.alias("top_chance"), (top >= limit).alias("kept"))
