"""K-means over embedding vectors in whole numbers.

Components are scaled and rounded down to integers, so distances and centroids are exact and do not
depend on how rows are spread over tasks. The centroids, a few arrays, go into the plan as literals: one
pass over the vectors finds the nearest centroid of each and adds up the components by cluster inside the
tasks. A pass moves one row of sums per task and cluster, however large a cluster is.

Defined results: vectors of another length, or with a null, NaN or infinite component, are left out. Rows
that repeat a vector or an id are clustered one by one; a null id comes last among the starting vectors.
Scaled components beyond +-2^27 count as that limit, so distances always fit a long. With fewer vectors than
clusters, each vector starts one. No vectors give no rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.storage import read_table, stored

SCALE = 1024
LARGEST = 1 << 27
_MAX_LONG = (1 << 63) - 1


def whole_vectors(embeddings: DataFrame, dimensions: int, scale: int = SCALE) -> DataFrame:
    """Usable vectors of `embeddings` (vec_id, embedding) in whole numbers: vec_id, vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    scaled = F.transform(
        "embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
    )
    return embeddings.where((F.size("embedding") == dimensions) & finite).select("vec_id", scaled.alias("vector"))


def _literal(numbers: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{x}L' for x in numbers)})")


def _distance(centroid: list[int]) -> Column:
    """Squared distance of `vector` from a centroid."""
    squares = F.zip_with("vector", _literal(centroid), lambda x, y: (x - y) * (x - y))
    return F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x)


def nearest(centroids: list[list[int]]) -> Column:
    """The nearest centroid of `vector` as (distance, cluster); of equally near ones, the first."""
    return F.array_min(
        F.array(*[F.struct(_distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)])
    )


def starting_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes, in the order of the hashes."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [row.vector for row in vectors.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()]


def cluster(embeddings: DataFrame, dimensions: int, clusters: int = 8, rounds: int = 10, seed: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """Cluster the vectors of `embeddings`; a centroid without vectors stays where it is.

    Returns one row per vector (vec_id, cluster, distance) and the final centroids.
    """
    vectors = stored(whole_vectors(embeddings, dimensions), "clustering")
    centroids = starting_centroids(vectors, clusters, seed) or [[0] * dimensions]
    sums = [F.sum(F.col("vector")[i]) for i in range(dimensions)]
    for _ in range(rounds):
        assigned = vectors.select("vector", nearest(centroids)["cluster"].alias("cluster"))
        for row in assigned.groupBy("cluster").agg(F.count("*"), *sums).collect():
            number, count, *totals = row
            centroids[number] = [total // count for total in totals]
    return vectors.select("vec_id", nearest(centroids).alias("near")).select("vec_id", "near.cluster", "near.distance"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the 64-component embeddings, with the distances summed over each cluster and over all."""
    found, centroids = cluster(read_table(spark, data_dir, "embeddings"), dimensions=64)
    found = stored(found, "clustering")
    sums = dict(found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    inertia = [int(sums.get(i, 0)) for i in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return found.select(
        "*",
        _literal([min(x, _MAX_LONG) for x in inertia])[F.col("cluster")].alias("cluster_inertia"),
        F.lit(min(sum(inertia), _MAX_LONG)).cast("long").alias("inertia"),
        F.lit(digests)[F.col("cluster")].alias("centroid_sha256"),
    )
