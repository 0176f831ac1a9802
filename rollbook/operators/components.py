"""Connected components over a node-key membership table.

Nodes that share a key are linked; components are the transitive closure. A key
never yields the pairs of its nodes: each node is linked to the smallest node of
the key, so a key held by a third of all nodes gives one edge per node.

The edges are then rewired in two alternating steps until they stop changing:
the larger neighbours of every node move to its smallest neighbour, then the
smaller ones do. Every component ends as a star around its smallest node, after
a number of rounds that grows with the logarithm of the longest chain. Each
round's edges are written to the session's shared folder, so lineage stays
short, a lost executor only repeats the current round, and Spark knows how large
the edges are when it picks the next round's joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.session import stored

PARTS = 64      # tasks over which the rows of one key are spread


def with_smallest(rows: DataFrame, key: str, value: str, into: str) -> DataFrame:
    """Add to every row the smallest ``value`` among the rows with its ``key``.

    The rows of a key are dealt by value over up to ``PARTS`` tasks. Only the smallest
    value of each part meets the others, so a key of any size fills no single task.
    """
    parted = rows.withColumn("__part", F.pmod(F.hash(value), F.lit(PARTS)))
    smallest = (parted.groupBy(key, "__part").agg(F.min(value).alias(into))
                .withColumn(into, F.min(into).over(Window.partitionBy(key))))
    return parted.join(smallest, [key, "__part"]).drop("__part")


def _move_to_smallest(neighbours: DataFrame) -> DataFrame:
    """Add to every (u, v) the smallest of u and all its neighbours, as m."""
    return with_smallest(neighbours, "u", "v", "m").withColumn("m", F.least("u", "m"))


def _settled(edges: DataFrame) -> bool:
    """Whether every node (a) has one neighbour (b), which has none itself."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e"))
    nodes = ends.groupBy("e.node").agg(F.sum("e.up").alias("up"), F.max("e.down").alias("down"))
    return nodes.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def star_edges(edges: DataFrame) -> DataFrame:
    """Rewire undirected ``edges`` (a, b) into (a, b) with b the smallest node
    of a's component; smallest nodes themselves have no row."""
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "components")
    while not _settled(edges):
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        large = _move_to_smallest(both).where("v > u")
        down = large.select(F.greatest("v", "m").alias("u"), F.least("v", "m").alias("v"))
        moved = _move_to_smallest(down)
        edges = stored(moved.select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
                       .where("a != b").distinct(), "components")
    return edges


def connected_components(memberships: DataFrame, node: str, key: str) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``memberships`` has one row per (node, key); ``node`` and ``key`` name
    columns of any orderable type (structs included). Nodes without keys are
    not in the input and so not in the output. Returns (node, component).
    """
    members = stored(memberships.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct(), "components")
    stars = star_edges(with_smallest(members, "k", "n", "b").select(F.col("n").alias("a"), "b").distinct())
    return (members.select("n").distinct()
            .join(stars.select(F.col("a").alias("n"), "b"), "n", "left")
            .select(F.col("n").alias(node), F.coalesce("b", "n").alias("component")))
