"""Replace personal data in texts by surrogates that stay distinct and consistent over the corpus.

Each entity gets a keyed surrogate of its own kind and format (see
``surrogates``). One table over all texts makes sure that no two entities share
a surrogate and that none is another entity's real value; whoever loses draws
again. So the same person or address has the same surrogate in every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesmill.llm import surrogates
from seriesmill.llm.shared import read_table, ship_by_value
from seriesmill.session import materialize

KEY = b"replace this key by your own"

ship_by_value(__name__)
ship_by_value(surrogates.__name__)


def entities_in(texts: DataFrame) -> DataFrame:
    """``texts`` (text_hash, text) to one row per text and distinct entity: text_hash, kind, value."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = {(key, kind, value) for key, text in zip(batch["text_hash"], batch["text"])
                    for _, _, kind, value in surrogates.find_entities(text)}
            yield pd.DataFrame(list(rows), columns=["text_hash", "kind", "value"])

    return texts.mapInPandas(scan, "text_hash long, kind string, value string").distinct()


def assign_surrogates(entities: DataFrame, key: bytes = KEY) -> DataFrame:
    """Distinct ``entities`` (kind, value) with a ``surrogate`` that no other row and no real value has."""
    @F.pandas_udf("string")
    def draw(kinds: pd.Series, values: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([surrogates.surrogate(k, v, a, key) for k, v, a in zip(kinds, values, attempts)], dtype=object)

    real = entities.select(F.col("value").alias("surrogate"), F.lit(True).alias("used")).distinct()
    waiting, settled = entities.withColumn("attempt", F.lit(0)), None
    while True:
        drawn = materialize(waiting.withColumn("surrogate", draw("kind", "value", "attempt")), "drawn")
        used = real if settled is None else real.unionByName(settled.select("surrogate", F.lit(True).alias("used")))
        turn = F.row_number().over(Window.partitionBy("surrogate").orderBy("kind", "value"))
        checked = materialize(drawn.withColumn("turn", turn).join(used, "surrogate", "left").withColumn(
            "free", F.col("used").isNull() & (F.col("turn") == 1)), "checked")
        free = checked.where("free").select("kind", "value", "surrogate")
        settled = free if settled is None else settled.unionByName(free)
        waiting = checked.where("not free").select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        if waiting.isEmpty():
            return settled


def replace_personal_data(docs: DataFrame, key: bytes = KEY) -> DataFrame:
    """``docs`` with new ``text`` and ``replaced``, an array of (kind, start, surrogate) in the new text.

    Only texts that may hold an entity are moved between tasks. Null texts stay
    null, and texts without an entity stay as they are. If ``docs`` has a column
    ``replaced`` it stays, and the new one is called ``replaced_``.
    """
    suspect = F.coalesce(F.col("text").rlike(surrogates.SUSPECT), F.lit(False))
    text_hash = F.xxhash64("text")
    found = materialize(entities_in(docs.where(suspect).select(text_hash.alias("text_hash"), "text")), "entities")
    named = assign_surrogates(found.select("kind", "value").distinct(), key)
    by_text = materialize(found.join(named, ["kind", "value"]).groupBy("text_hash").agg(
        F.collect_list(F.struct("kind", "value", "surrogate")).alias("surrogates")), "surrogates_by_text")

    replaced_type = "array<struct<kind string, start int, surrogate string>>"

    @F.pandas_udf(f"text string, replaced {replaced_type}")
    def rewrite(texts: pd.Series, known: pd.Series) -> pd.DataFrame:
        rows = []
        for text, names in zip(texts, known):
            names = {(n["kind"], n["value"]): n["surrogate"] for n in ([] if names is None else names)}
            parts, marks, at, length = [], [], 0, 0
            for start, end, kind, value in surrogates.find_entities(text):
                parts += [text[at:start], names[kind, value]]
                length += start - at
                marks.append({"kind": kind, "start": length, "surrogate": parts[-1]})
                length, at = length + len(parts[-1]), end
            rows.append(("".join([*parts, text[at:]]), marks))
        return pd.DataFrame(rows, columns=["text", "replaced"])

    row = docs.withColumn("row", F.struct("*"))
    clean = row.where(~suspect).select("row", "text", F.array().cast(replaced_type).alias("replaced"))
    keyed = row.where(suspect).select("row", "text", text_hash.alias("key"))
    new = (keyed.join(by_text, keyed["key"] == by_text["text_hash"], "left")
           .select("row", rewrite("text", "surrogates").alias("new")).select("row", "new.text", "new.replaced"))
    name = "replaced"
    while name in docs.columns:
        name += "_"
    return clean.unionByName(new).select(
        F.col("row").withField("text", F.col("text")).alias("row"), "replaced").select("row.*", F.col("replaced").alias(name))


def replace_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with its personal data and secrets replaced, and where the surrogates are.

    Repeated rows get equal texts; an empty table gives no rows.
    """
    return replace_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
