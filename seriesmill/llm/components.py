"""Connected components of a link table that may be as large as the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.session import materialize


def _to_least_neighbour(links: DataFrame, name: str) -> DataFrame:
    """``links`` (node, other) with ``least``, the smallest of a node and its neighbours.

    The least neighbours are written first, so that the join deals both sides
    anew and can split a node with very many links over several tasks.
    """
    least = links.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return links.join(materialize(least, name), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """Distinct links (node, other) to (node, component) for each node that isn't its component's smallest.

    Alternates two steps until nothing changes: link every larger neighbour, then
    every smaller one, to the smallest neighbour. Each round is written to the
    shared folder, and only a row count and a checksum reach the driver.
    """
    # Orient every link from the larger node to the smaller one.
    links = materialize(links.where("node != other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select("node", F.col("other").alias("component"))
        seen = state
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = materialize(
            _to_least_neighbour(both, "least_all").where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct(), "links_up")
        near = _to_least_neighbour(larger, "least_down")
        links = materialize(
            near.select("node", F.col("least").alias("other"))
            .unionByName(near.where("other != least").select(F.col("other").alias("node"),
                                                             F.col("least").alias("other")))
            .distinct(), "links_down")
