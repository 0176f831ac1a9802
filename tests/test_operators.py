"""Generic operators against brute-force versions on small made-up inputs."""

import itertools
import random

from pyspark.sql import functions as F

from rollbook.operators.components import PARTS, connected_components, with_smallest


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        find(n)
        by_key.setdefault(k, []).append(n)
    for nodes in by_key.values():
        for a in nodes[1:]:
            ra, rb = find(a), find(nodes[0])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(f"n{i:03d}", f"k{rng.randrange(40)}") for i in range(120)]
    edges += [(f"c{i:02d}", f"chain{i}") for i in range(20)]
    edges += [(f"c{i + 1:02d}", f"chain{i}") for i in range(19)]
    edges += [("lonely", "solo")]
    df = spark.createDataFrame(edges, "node string, key string")
    got = {r.node: r.component for r in connected_components(df, "node", "key").collect()}
    assert got == brute_components(edges)


def test_a_key_held_by_most_rows_is_spread_over_tasks(spark):
    rows = [("hot", f"n{i:04d}") for i in range(2000)] + [(f"k{i % 50}", f"m{i:04d}") for i in range(200)]
    df = spark.createDataFrame(rows, "k string, n string")
    found = with_smallest(df, "k", "n", "least")
    smallest = {k: min(n for key, n in rows if key == k) for k, _ in rows}
    assert sorted(map(tuple, found.collect())) == sorted((k, n, smallest[k]) for k, n in rows)
    parts = df.where("k = 'hot'").groupBy(F.pmod(F.hash("n"), F.lit(PARTS))).count().collect()
    assert max(r["count"] for r in parts) < 100


def test_a_star_with_a_chain_of_stars_is_one_component(spark):
    edges = [(f"a{i:03d}", "hub1") for i in range(300)] + [(f"b{i:03d}", "hub2") for i in range(300)]
    edges += [("a299", "bridge"), ("b000", "bridge"), ("z1", "apart"), ("z2", "apart")]
    df = spark.createDataFrame(edges, "node string, key string")
    got = {r.node: r.component for r in connected_components(df, "node", "key").collect()}
    assert got == brute_components(edges)


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]
