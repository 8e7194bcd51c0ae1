"""Exact nearest vectors by inner product, with a table of distances to pivots.

For vectors q and x, |q - x| is at least the difference of their distances to
any pivot, so the largest such difference bounds the score q.x from above.
Candidates are scored in the order of that bound, and a query is done as soon as
the next bound is below its worst kept score. Queries meet candidates in blocks
of a fixed size, one task per pair of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesmill.llm.shared import read_table, ship_by_value
from seriesmill.session import materialize

PIVOTS = 32
TOP = 5
CANDIDATES_PER_BLOCK = 2048
QUERIES_PER_BLOCK = 512
SCORED_AT_ONCE = 256
NO_ID = (1 << 63) - 1  # stands for a null id, which loses every tie

ship_by_value(__name__)


def search_block(queries: np.ndarray, query_pivots: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray,
                 pivots: np.ndarray, ids: np.ndarray, rows: np.ndarray, top: int) -> Iterator[tuple]:
    """For each query its ``top`` best candidates: (query position, candidate positions, scores).

    Components are whole numbers; pivots are distances to each pivot. A query
    never meets the candidate with its own row number.
    """
    squares = np.einsum("ij,ij->i", vectors, vectors)
    for i, query in enumerate(queries):
        apart = np.abs(pivots - query_pivots[i]).max(axis=1) if pivots.shape[1] else np.zeros(len(vectors))
        bounds = (query @ query + squares - apart * apart) / 2
        order = np.argsort(-bounds)
        order = order[rows[order] != query_rows[i]]
        # Scores are whole numbers, so half a point covers the rounding of distances.
        slack = 0.5 + 1e-9 * (query @ query + squares.max(initial=0))
        best, scores = np.empty(0, int), np.empty(0)
        for first in range(0, len(order), SCORED_AT_ONCE):
            if len(best) == top and bounds[order[first]] + slack < scores[-1]:
                break
            more = order[first:first + SCORED_AT_ONCE]
            best, scores = np.append(best, more), np.append(scores, vectors[more] @ query)
            kept = np.lexsort((ids[best], -scores))[:top]
            best, scores = best[kept], scores[kept]
        yield i, best, scores


def pivot_table(vectors: DataFrame, pivots: int = PIVOTS) -> DataFrame:
    """``vectors`` (id, vector, ...) with row, dim and ``to_pivots``, each vector's distances to the pivots.

    The pivots are the vectors whose ids come first in a hash order, at most
    ``pivots`` of them; a pivot of another length counts as the origin.
    """
    chosen = [np.array(r.vector) for r in
              vectors.orderBy(F.xxhash64("id"), "id").select("vector").limit(pivots).collect()]

    @F.pandas_udf("array<double>")
    def distances(column: pd.Series) -> pd.Series:
        tables = {size: np.array([p if len(p) == size else np.zeros(size) for p in chosen])
                  for size in set(map(len, column))}
        return pd.Series([np.linalg.norm(tables[len(v)] - v, axis=1) for v in column])

    return materialize(vectors.withColumn("row", F.monotonically_increasing_id()).withColumn(
        "dim", F.size("vector")).withColumn("to_pivots", distances("vector")), "pivot_table")


def top_matches(vectors: DataFrame, is_query, top: int = TOP, pivots: int = PIVOTS) -> DataFrame:
    """The ``top`` highest scores of each query row: query_id, rank, id, score.

    ``vectors`` has an id and a vector of whole numbers; ``is_query`` is a
    condition on them. All other rows of the same length are candidates. Ties
    go to the smaller id.
    """
    table = pivot_table(vectors.withColumn("is_query", F.coalesce(is_query, F.lit(False))), pivots)
    rows, queries = table.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    blocks, query_blocks = -(-rows // CANDIDATES_PER_BLOCK) or 1, -(-queries // QUERIES_PER_BLOCK) or 1

    def dealt(side: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return (side.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    keys = ["dim", "block", "query_block"]
    candidates = dealt(table, "block", blocks, "query_block", query_blocks).groupBy(*keys)
    # A table of its own, as Spark would prune the columns of one side of the cogroup by what the other needs.
    asked = dealt(materialize(table.where("is_query"), "queries"), "query_block", query_blocks, "block", blocks).groupBy(*keys)

    def search(found: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(wanted):
            ids = found["id"].to_numpy()
            for i, best, scores in search_block(
                    np.stack(wanted["vector"]), np.stack(wanted["to_pivots"]), wanted["row"].to_numpy(),
                    np.stack(found["vector"]), np.stack(found["to_pivots"]), ids, found["row"].to_numpy(), top):
                out += [(wanted["row"].iat[i], wanted["id"].iat[i], ids[b], int(s)) for b, s in zip(best, scores)]
        return pd.DataFrame(out, columns=["row", "query_id", "id", "score"])

    found = candidates.cogroup(asked).applyInPandas(search, "row long, query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "query_id", "rank", F.nullif("id", F.lit(NO_ID)).alias("id"), "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every embedding whose vec_id is divisible by 50.

    Each component x counts as floor(256 x). Vectors that are null, or hold a
    null or a value that isn't finite, take no part; a repeated row is a
    candidate of its own. Scores beyond 2^53 would be rounded.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, data_dir, "embeddings").where(finite).select(
        F.coalesce("vec_id", F.lit(NO_ID)).alias("id"), whole.alias("vector"))
    found = top_matches(vectors, (F.col("id") % 50 == 0) & (F.col("id") != NO_ID))
    return found.withColumnRenamed("id", "vec_id")
