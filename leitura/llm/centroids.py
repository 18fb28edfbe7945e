"""Group vectors around centroids, in whole numbers and without Python workers.

Every round is one aggregation: expressions find each vector's nearest centroid
among arrays written into the plan, and one sum per component and group gives the
new centroids. Only these sums, one row for each group, reach the Spark driver.
Since all sums are exact, the result doesn't depend on how rows are partitioned.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leitura.llm.vectors import to_whole, usable
from leitura.sources.workspace import materialize


@dataclass
class Clustering:
    """``rows`` (vec_id, cluster, distance) and the centroids they belong to."""

    rows: DataFrame
    centroids: list[list[int]]


def _distance(vector: Column, centroid: list[int]) -> Column:
    """Squared distance to a centroid."""
    literal = F.expr(f"array({', '.join(f'{x}L' for x in centroid)})")
    return F.aggregate(F.zip_with(vector, literal, lambda a, b: (a - b) * (a - b)), F.lit(0).cast("long"), lambda total, x: total + x)


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """The least (distance, cluster): among equal distances the smaller number."""
    return F.array_min(F.array(*[F.struct(_distance(vector, c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]))


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, seed: str = "3", dimensions: int = 64, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> Clustering:
    """Lloyd's algorithm on the vectors times ``scale``, rounded down.

    The first centroids are the ``k`` vectors with the smallest SHA-256 of
    ``seed:id``, in that order. A round assigns every vector to the nearest
    centroid, then moves each centroid to the mean of its vectors, rounded down;
    one without vectors stays. It ends early once nothing moves, which changes
    no result.

    Vectors that are missing, have another number of components, or have a
    missing or non-finite one are left out. Rows that repeat an id or a vector
    count each. With fewer than ``k`` vectors there are as many centroids as
    vectors; with none, no rows. Other columns are not read.
    """
    v = F.col(vector_col)
    whole = vectors.where(usable(v, dimensions)).select(F.col(id_col).alias("vec_id"), to_whole(v, scale).alias("v"))
    whole = materialize(whole, "whole-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = [r.v for r in whole.orderBy(drawn.asc_nulls_last(), "v").limit(k).collect()]
    if not centroids:
        return Clustering(whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), [])
    sums = [F.sum(F.get("v", F.lit(i))).alias(f"s{i}") for i in range(dimensions)]
    for _ in range(rounds):
        moved = list(centroids)
        for row in whole.select("v", nearest(F.col("v"), centroids)["cluster"].alias("cluster")).groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
            moved[row.cluster] = [row[f"s{i}"] // row.n for i in range(dimensions)]
        if moved == centroids:
            break
        centroids = moved
    found = whole.select("vec_id", nearest(F.col("v"), centroids).alias("best"))
    return Clustering(found.select("vec_id", "best.cluster", "best.distance"), centroids)


def cluster_report(spark: SparkSession, root: str) -> DataFrame:
    """The group of every embedding under ``root``, its distance to the centroid,
    the sum of distances of its group and of all, and a digest of the centroid."""
    found = cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    per_cluster = {r.cluster: r.total for r in found.rows.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    clusters = range(max(len(found.centroids), 1))
    totals = F.array(*[F.lit(per_cluster.get(i, 0)).cast("long") for i in clusters])
    digests = F.array(*[F.lit(hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for c in found.centroids or [[]]])
    return found.rows.select(
        "vec_id", "cluster", "distance", F.get(totals, "cluster").alias("cluster_inertia"),
        F.lit(sum(per_cluster.values())).cast("long").alias("inertia"), F.get(digests, "cluster").alias("centroid_sha256"),
    )
