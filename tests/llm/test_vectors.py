"""Vector clusters and nearest neighbours against brute-force versions."""

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from rollbook.llm import clustering, jobs, multi_index
from tests import compare


def write_vectors(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, distance string").repartition(3) \
        .write.parquet(f"{folder}/embeddings.parquet")


def odd_vectors(dims, n, seed=4):
    """Made-up vectors in a few clumps, with repeats and rows that can't be used."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, dims))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 5] + rng.normal(size=dims) * 0.6], "own")
            for i in range(n)]
    rows += [(n + i, rows[3][1], "copy") for i in range(60)] + [rows[8], rows[8]]
    hole = [None] + [0.5] * (dims - 1)
    rows += [(9000, None, None), (9020, [], None), (9040, hole, None), (9060, [math.nan] + hole[1:], None),
             (9080, [math.inf] + hole[1:], None)]
    return rows


def brute_clusters(rows, k, rounds):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [v for _, v in start]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for j, members in groups.items():
            centroids[j] = [sum(column) // len(members) for column in zip(*members)]
    return sorted((i, *reversed(nearest(v))) for i, v in kept), centroids


def test_clusters_match_brute_force(spark, tmp_path):
    rows = odd_vectors(64, 150)
    write_vectors(spark, tmp_path, rows)
    want, centroids = brute_clusters(rows, 40, 5)
    got = jobs.vector_clusters(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == want
    for r in got:
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.inertia == sum(d for _, _, d in want)
        text = ",".join(map(str, centroids[r.cluster]))
        assert r.centroid_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_clusters_of_few_or_no_vectors(spark, tmp_path):
    write_vectors(spark, tmp_path / "none", [(1, None, "x")])
    assert jobs.vector_clusters(spark, str(tmp_path / "none")).count() == 0
    write_vectors(spark, tmp_path / "few", [(i, [float(i)] * 64, "x") for i in (1, 2, 1)])
    got = jobs.vector_clusters(spark, str(tmp_path / "few")).collect()
    assert sorted((r.vec_id, r.distance) for r in got) == [(1, 0), (1, 0), (2, 0)]


def test_empty_clusters_keep_their_centroid(spark):
    points = spark.createDataFrame([(1, [0, 0]), (2, [-1, 0]), (3, [0, -2])], "vec_id long, point array<long>")
    assert clustering.move_centroids(points, [[0, 0], [50, 50]]) == [[-1, -1], [50, 50]]
    tied = clustering.assign_clusters(points.where("vec_id = 1"), [[3, 0], [0, 3], [-3, 0]])
    assert tuple(tied.first()) == (1, 0, 9)
    huge = spark.range(1).select(F.array(F.lit(2.0**19), F.lit(0.0)).alias("v"))
    assert huge.select(clustering.integer_vector(F.col("v"), 2)).first()[0] is None


def brute_neighbours(rows, dims, n):
    """{query: [(vec_id, score)]} over usable rows, equal products by id."""
    usable = {(i, tuple(v)) for i, v, _ in rows if v and len(v) == dims and any(v)
              and all(x is not None and math.isfinite(x) for x in v)}
    found = {}
    for q, v in usable:
        if q % 20 == 0:
            near = found.setdefault(q, {})
            for i, w in usable:
                if i != q:
                    near[i] = max(near.get(i, -math.inf), float((np.array(v) * np.array(w)).sum()))
    return {q: sorted(near.items(), key=lambda p: (-p[1], p[0]))[:n] for q, near in found.items()}


def test_neighbours_are_ranked_like_brute_force(spark):
    rows = odd_vectors(6, 900) + [(9100, [0.0] * 6, None), (9120, [1.0] * 7, None), (40, [3.0] * 6, "again")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string").repartition(4)
    want = brute_neighbours(rows, 6, 20)
    everything = multi_index.nearest_neighbours(df, F.col("vec_id") % 20 == 0, dims=6, recall=1.0).collect()
    got = {}
    for r in sorted(everything, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    assert set(got) == set(want)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.97 * sum(map(len, want.values()))
    for q, found in got.items():
        exact = dict(brute_neighbours([r for r in rows if r[0] == q or r[0] in dict(found)], 6, 20)[q])
        assert found == sorted(exact.items(), key=lambda p: (-p[1], p[0]))


def test_neighbours_of_few_vectors(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "SHELF", 3)
    monkeypatch.setattr(multi_index, "GROUP", 2)
    rows = [(i, [float(i % 4), 1.0], "x") for i in range(0, 200, 10)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string")
    got = multi_index.nearest_neighbours(df, F.col("vec_id") % 20 == 0, neighbours=30, dims=2, recall=1.0).collect()
    want = brute_neighbours(rows, 2, 30)
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in got} == {
        (q, n, i, s) for q, near in want.items() for n, (i, s) in enumerate(near, 1)}
    assert multi_index.nearest_neighbours(df.limit(0), F.lit(True), dims=2).count() == 0


def test_recall_on_the_given_vectors(spark):
    root = compare.data_root("sf0.1")
    rows = [(r.vec_id, r.embedding, None) for r in jobs.read(spark, root, "embeddings").collect()]
    want = brute_neighbours(rows, 64, 20)
    got = jobs.vector_neighbours(spark, root).collect()
    hits = sum(r.vec_id in dict(want[r.query_id]) for r in got)
    assert len(got) == sum(map(len, want.values())) and hits >= 0.9 * len(got)


def test_cells_come_in_order_of_summed_distance():
    rng = np.random.default_rng(5)
    first, second = rng.random(7), rng.random(5)
    cells = list(multi_index.cells_by_distance(first, second))
    sums = [first[c // 5] + second[c % 5] for c in cells]
    assert sorted(cells) == list(range(35)) and sums == sorted(sums)
