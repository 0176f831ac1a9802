"""Clusters of integer vectors around centroids, in Spark's own expressions.

Components are scaled to integers, so distances, sums and centroids are exact and
the same on every run, however the rows are dealt out. The centroids travel as a
literal array in the plan: ``zip_with`` and ``aggregate`` compute a vector's
squared distance to each of them, and ``array_min`` picks the nearest. New
centroids come from one sum per component, combined in every task before the
shuffle, so a cluster with most of the rows costs no more than a small one. The
driver holds the centroids alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIMIT = 2**19       # components from here on have no exact distance in 64 bits


def integer_vector(vector: Column, dims: int, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component, as an array of long.

    Null for anything but ``dims`` finite components: null vectors, null, NaN and
    infinite components, other lengths, and components of ``LIMIT`` or more.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < LIMIT))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when((F.size(vector) == dims) & usable, scaled)


def first_centroids(points: DataFrame, k: int, order: Column, vector: str = "point") -> list[list[int]]:
    """The ``k`` vectors that come first by ``order``, ties by the vector itself."""
    rows = points.select(order.alias("o"), F.col(vector).alias("p"))
    return [list(r["p"]) for r in rows.orderBy(F.asc_nulls_last("o"), "p").limit(k).collect()]


def nearest_centroid(vector: str, centroids: list[list[int]]) -> Column:
    """A struct (distance, cluster): the smallest squared Euclidean distance and
    the number of the centroid, the smaller one of equally near centroids."""
    table = ", ".join(f"struct({i} AS i, array({', '.join(f'{x}L' for x in c)}) AS c)"
                      for i, c in enumerate(centroids))
    return F.expr(f"""array_min(transform(array({table}), t -> struct(
        aggregate(zip_with({vector}, t.c, (x, y) -> (x - y) * (x - y)), 0L, (s, d) -> s + d) AS distance,
        t.i AS cluster)))""")


def move_centroids(points: DataFrame, centroids: list[list[int]], vector: str = "point") -> list[list[int]]:
    """Replace every centroid by the floor of its vectors' mean; those without
    vectors stay where they are."""
    sums = [F.sum(F.col(vector)[i]).alias(f"s{i}") for i in range(len(centroids[0]))]
    found = (points.select(vector, nearest_centroid(vector, centroids).alias("nearest"))
             .groupBy(F.col("nearest.cluster").alias("cluster")).agg(F.count(F.lit(1)).alias("n"), *sums))
    moved = [list(c) for c in centroids]
    for r in found.collect():
        moved[r["cluster"]] = [total // r["n"] for total in r[2:]]
    return moved


def fit_centroids(points: DataFrame, centroids: list[list[int]], rounds: int,
                  vector: str = "point") -> list[list[int]]:
    """``rounds`` times, assign all ``points`` and move the centroids. Reads
    ``points`` once a round, so pass a written table. Without centroids (an empty
    table) there are none to move."""
    for _ in range(rounds if centroids else 0):
        centroids = move_centroids(points, centroids, vector)
    return centroids


def assign_clusters(points: DataFrame, centroids: list[list[int]], id_column: str = "vec_id",
                    vector: str = "point") -> DataFrame:
    """(id, cluster, distance) of every row of ``points``: the number of its nearest
    centroid and the squared distance to it. Repeated rows are assigned one by one."""
    if not centroids:
        return points.limit(0).select(id_column, F.lit(0).alias("cluster"),
                                      F.lit(0).cast("long").alias("distance"))
    return (points.select(id_column, nearest_centroid(vector, centroids).alias("nearest"))
            .select(id_column, "nearest.cluster", "nearest.distance"))
