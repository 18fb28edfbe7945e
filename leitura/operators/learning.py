"""Learning operators on small, one-row-per-unit tables: standardization,
k-means profiles polished to a fixed point of Lloyd's algorithm, and a
held-out split rule. The heavy feature building happens before, as ordinary
partial + final aggregates; these steps see one row per unit.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def standardize(df: DataFrame, columns: list[str]) -> DataFrame:
    """(x - mean) / population standard deviation, over all rows; a
    constant column becomes 0. The statistics are scalar subqueries."""
    out = df
    for c in columns:
        stats = df.agg(F.avg(c).alias("m"), F.stddev_pop(c).alias("s"))
        m = stats.select("m").scalar()
        s = stats.select("s").scalar()
        out = out.withColumn(f"z_{c}", F.when(s > F.lit(0.0), (F.col(c) - m) / s).otherwise(F.lit(0.0)))
    return out


def _sq_dist(cols: list[str], center: list[float]) -> Column:
    d = None
    for c, v in zip(cols, center):
        t = (F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
        d = t if d is None else d + t
    return d


def _assign(df: DataFrame, cols: list[str], centers: list[list[float]], out: str) -> DataFrame:
    """Nearest center by squared Euclidean distance (lowest index on ties),
    as a column expression."""
    dists = [_sq_dist(cols, c) for c in centers]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    expr = None
    for i, d in enumerate(dists):
        expr = F.when(d == best, F.lit(i)) if expr is None else expr.when(d == best, F.lit(i))
    return df.withColumn(out, expr.cast("int"))


def lloyd_fixed_point(
    df: DataFrame, cols: list[str], centers: list[list[float]], out: str = "grupo", max_rounds: int = 100
) -> DataFrame:
    """Polish a k-means solution until every row's nearest group mean is its
    own group's mean (a fixed point of Lloyd's algorithm), keeping every
    group non-empty. Each iteration collects only the k means to the Spark
    driver. Raises if rows still change group after ``max_rounds``."""
    k = len(centers)
    for _ in range(max_rounds):
        assigned = _assign(df, cols, centers, out)
        stats = {
            r[out]: r
            for r in assigned.groupBy(out).agg(*[F.avg(c).alias(c) for c in cols], F.count(F.lit(1)).alias("__n")).collect()
        }
        new = []
        for i in range(k):
            if i in stats:
                new.append([float(stats[i][c]) for c in cols])
            else:
                # An emptied group restarts at the row farthest from its mean.
                far = (
                    _assign(df, cols, centers, out)
                    .withColumn("__d", F.least(*[_sq_dist(cols, c) for c in centers]))
                    .orderBy(F.col("__d").desc(), *[F.col(c) for c in cols])
                    .select(*cols)
                    .first()
                )
                new.append([float(far[c]) for c in cols])
        if _assign(assigned, cols, new, "__next").where(F.col("__next") != F.col(out)).isEmpty():
            return assigned
        centers = new
    raise RuntimeError(f"groups did not settle in {max_rounds} rounds")


def cluster_profiles(points: DataFrame, cols: list[str], k: int = 5, seed: int = 7) -> DataFrame:
    """k-means groups (``grupo`` in 0..k-1) of ``points`` on ``cols``; k is
    lowered to the number of distinct points when there are fewer."""
    distinct = points.select(*cols).distinct().count()
    k = max(1, min(int(k), int(distinct)))
    if k == 1:
        return points.withColumn("grupo", F.lit(0))
    vec = VectorAssembler(inputCols=cols, outputCol="__features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="__features").fit(vec)
    centers = [[float(x) for x in c] for c in model.clusterCenters()]
    return lloyd_fixed_point(points, cols, centers, "grupo")


def held_out(id_col: str, digits: tuple[str, ...] = ("0", "1", "2")) -> Column:
    """Test split: units whose code ends in one of ``digits``."""
    return F.substring(F.col(id_col), -1, 1).isin(*digits)
