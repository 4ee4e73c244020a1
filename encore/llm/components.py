"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node's neighbours together with the lowest of them and itself; sums are merged before the shuffle."""
    low = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return edges.join(low, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes of `links` (a, b) with the lowest node of their component: node, component.

    Alternates two steps until nothing changes: hang a node's larger neighbours on its lowest
    neighbour, then its smaller neighbours. The rounds grow with the logarithm of the graph's
    size, and no step gathers a component in one place. Nodes that only link to themselves and
    links with a null end are left out.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        state = now
        both = edges.union(edges.select("b", "a"))
        larger = _lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller = _lowest(larger)
        hung = smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smaller.select("a", "low"))
        edges = stored(hung.where("a <> b").distinct(), "components")
