"""K-means hotspots with a fully converged assignment.

Spark ML's ``KMeans`` (k-means|| seeding, distributed Lloyd steps) gives the starting centres. The result is
then refined with Lloyd steps run as DataFrame aggregations until no point would change its cluster, so every
centre is the mean of its members and no point is nearer another centre. Clusters left empty are re-seeded with
different points, the farthest from their centres. Only the ``k`` centres travel to the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _assign(points: DataFrame, centres: list[tuple[float, float]], x: str, y: str) -> DataFrame:
    """Nearest centre per point (ties to the lowest cluster number)."""
    dists = [F.struct(((F.col(x) - F.lit(cx)) ** 2 + (F.col(y) - F.lit(cy)) ** 2).alias("d"), F.lit(i).alias("c"))
             for i, (cx, cy) in enumerate(centres)]
    return points.withColumn("cluster", F.least(*dists)["c"]) if len(dists) > 1 else points.withColumn(
        "cluster", F.lit(0))


def _distance(x: str, y: str, centres: list[tuple[float, float]], cluster: str) -> Column:
    """Squared distance to the centre of the given cluster."""
    cx, cy = (F.element_at(F.array(*[F.lit(c[i]) for c in centres]), F.col(cluster) + 1) for i in (0, 1))
    return (F.col(x) - cx) ** 2 + (F.col(y) - cy) ** 2


def _spread_seeds(points: DataFrame, x: str, y: str, centres: list[tuple[float, float]], n: int) -> list[tuple[float, float]]:
    """``n`` different points, the farthest from their nearest centres first."""
    near = _assign(points.select(x, y).distinct(), centres, x, y)
    rows = near.withColumn("_d", _distance(x, y, centres, "cluster")).orderBy(F.desc("_d"), x, y).limit(n).collect()
    return [(float(r[x]), float(r[y])) for r in rows]


def cluster_points(points: DataFrame, x: str, y: str, k: int = 8, seed: int = 7, margin: float = 1e-9) -> DataFrame:
    """Points with ``cluster``, ``centre_x``, ``centre_y`` and ``size``; min(k, distinct points) clusters.

    Steps go on until no point is nearer to another centre than to its own by more than ``margin``, relative to
    the squared distance. Points without coordinates are left out; without any point the result is empty.
    """
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    few = [(float(r[x]), float(r[y])) for r in pts.select(x, y).distinct().limit(k + 1).collect()]
    if len(few) <= k:  # every distinct point is a cluster
        centres = sorted(few) or [(0.0, 0.0)]
    else:
        vec = VectorAssembler(inputCols=[x, y], outputCol="_v").transform(pts.select(x, y))
        model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=50, tol=0.0).fit(vec) if k > 1 else None
        centres = sorted({(float(c[0]), float(c[1])) for c in model.clusterCenters()}) if model else few[:1]
        if len(centres) < k:
            centres += _spread_seeds(pts, x, y, centres, k - len(centres))
    while True:
        assigned = _assign(pts, centres, x, y)
        means = {r["cluster"]: (r["mx"], r["my"]) for r in
                 assigned.groupBy("cluster").agg(F.avg(x).alias("mx"), F.avg(y).alias("my")).collect()}
        if not means or len(few) <= k:
            break
        empty = [i for i in range(len(centres)) if i not in means]
        if empty:
            means |= dict(zip(empty, _spread_seeds(pts, x, y, list(means.values()), len(empty))))
            centres = [means[i] for i in range(len(centres))]
            continue
        new = [means[i] for i in range(len(centres))]
        best = _assign(assigned.withColumnRenamed("cluster", "_own"), new, x, y)
        if best.where(_distance(x, y, new, "_own") > (1 + margin) * _distance(x, y, new, "cluster")).isEmpty():
            centres = new
            break
        centres = new
    # The centres are the means of this assignment, not those that led to it.
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    cx = F.element_at(F.array(*[F.lit(c[0]) for c in centres]), F.col("cluster") + 1)
    cy = F.element_at(F.array(*[F.lit(c[1]) for c in centres]), F.col("cluster") + 1)
    return assigned.join(sizes, "cluster").withColumns({"centre_x": cx, "centre_y": cy})
