"""Merging revisions: latest fetch wins, new rows replace history whole.

Both merges are a single ``groupBy`` with ``max_by`` over an ordering struct.
``max_by`` aggregates partially, so each map task keeps only its own winner
per key before the shuffle; a hot series that is fetched many times a day
sends one row per date and task, not every copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   values: list[str]) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row greatest by ``order``.

    The winner's whole row is taken, nulls included; values of other rows
    never fill its gaps.
    """
    winner = F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order]))
    return (df.groupBy(*keys).agg(winner.alias("_w"))
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in values]))


def keep_latest_fetch(decoded: DataFrame, values: list[str],
                      keys: list[str] | None = None) -> DataFrame:
    """Per ``(series_id, date)`` the decoded row of the latest ``fetched_at``; ties to the larger ``fetch_id``.

    Landing order is irrelevant, so a late-landed older fetch never wins.
    ``fetch_id`` names the winner.
    """
    keys = keys or ["series_id", "date"]
    return latest_per_key(decoded, keys, ["fetched_at", "fetch_id"], ["fetch_id", *values])


def upsert_new_wins(history: DataFrame, new: DataFrame, values: list[str],
                    keys: list[str] | None = None) -> DataFrame:
    """Merge ``new`` into ``history`` by key; a key in ``new`` takes its whole row.

    Returns ``keys.., values.., source`` with source ``new`` or ``history``.
    History copies of a key collapse to one row. Applying the same ``new``
    twice gives the same table.
    """
    keys = keys or ["series_id", "date"]
    tagged_hist = history.select(*keys, *values, F.lit(0).alias("_prio"), F.lit("history").alias("source"))
    tagged_new = new.select(*keys, *values, F.lit(1).alias("_prio"), F.lit("new").alias("source"))
    both = tagged_hist.unionByName(tagged_new)
    order = F.struct(F.col("_prio"), *[F.col(c) for c in values])
    winner = F.max_by(F.struct(*[F.col(c) for c in values], F.col("source")), order)
    return (both.groupBy(*keys).agg(winner.alias("_w"))
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in values], F.col("_w.source").alias("source")))


def union_tagged(history: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Append ``new`` to ``history`` by column name, tagging rows; nothing is removed."""
    return (history.select(*columns, F.lit("history").alias("tag"))
            .unionByName(new.select(*columns, F.lit("new").alias("tag"))))
