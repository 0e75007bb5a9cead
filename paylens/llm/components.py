"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.storage import pinned


def smallest_reachable(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Rows (node, smallest): the smallest node that links lead to.

    ``links`` has two columns of nodes. Nodes that are the smallest of their
    component, or have no link, get no row. Every round hangs each node's
    neighbours on the smallest of them, first the larger ones, then the
    smaller ones, until each component is a star around its smallest node.
    Only minima and links are shuffled, so no component has to fit in a task.
    """
    a, b = links.columns
    stars = pinned(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("smallest")).distinct())
    state = _state(stars)
    for _ in range(max_rounds):
        both = stars.union(stars.select("smallest", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("smallest")).alias("least"))
        larger = (both.where("smallest > node").join(least, "node")
                  .select(F.col("smallest").alias("node"), F.col("least").alias("smallest")).distinct())
        least = larger.groupBy("node").agg(F.min("smallest").alias("least"))
        smaller = (larger.join(least, "node")
                   .select(F.explode(F.array(F.struct("node", "least"),
                                             F.struct(F.col("smallest").alias("node"), "least"))).alias("s"))
                   .select("s.node", F.col("s.least").alias("smallest"))
                   .where("node != smallest").distinct())
        stars, before = pinned(smaller), state
        state = _state(stars)
        if state == before:
            return stars
    raise RuntimeError(f"components were not found in {max_rounds} rounds")


def _state(stars: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    hashed = F.xxhash64("node", "smallest")
    return tuple(stars.agg(F.count("*"), F.bit_xor(hashed), F.sum(hashed.cast("decimal(20,0)"))).first())
