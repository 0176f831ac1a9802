"""Nearest neighbours by inner product with an inverted multi-index.

Both halves of a vector are quantised by their own codebook, so a few centroids a
half give their product in cells. A query visits cells in order of the summed
distance of its halves to the two centroids, with a heap over centroid pairs, until
it has seen enough entries; these are then ranked by their exact inner product. How
many are enough is measured: a few vectors are compared with all entries, and the
depth is chosen at which the wanted share of their true neighbours has been seen.

All rows are indexed. Equal vectors are one entry that keeps the smallest ids, as
many as a result can hold, so no crowd of copies fills a cell. Cells are gathered
in shelves of bounded size; queries are sent to the shelves that hold their cells,
in groups of bounded size, and compared there as matrices.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.common import stored

SAMPLE = 20_000         # entries that the codebooks are fitted on
MOST_CENTROIDS = 256    # centroids a half, so cells and their sizes stay few
PROBES = 100            # vectors that measure how deep a search has to go
SHELF = 20_000          # entries compared by one task at a time
GROUP = 4_000           # queries compared by one task at a time
FOUND = pa.schema([("query", pa.int64()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())])


class Index(NamedTuple):
    """Codebooks of both halves, entries per cell, and the entries a query visits."""

    books: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray
    depth: int


def usable(vector: Column) -> Column:
    """True for vectors with a non-zero component and none null or non-finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def distinct_entries(vectors: DataFrame, keep: int, id_column: str, vector: str) -> DataFrame:
    """(entry, ids, vector): every distinct vector with its ``keep`` smallest ids.
    Each task passes on that many ids of a vector at most, however common it is."""
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    return (vectors.select(F.col(id_column).alias("id"), F.col(vector).alias("vector"))
            .where(F.col("id").isNotNull()).withColumn("place", place).where(F.col("place") <= keep)
            .groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))
            .select(F.col("ids")[0].alias("entry"), "ids", "vector"))


def fit_book(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """``k`` centroids of the sample's rows."""
    centroids = points[:k].copy()
    for _ in range(rounds):
        nearest = nearest_row(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        n = np.bincount(nearest, minlength=len(centroids))
        centroids[n > 0] = sums[n > 0] / n[n > 0, None]
    return centroids


def nearest_row(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def halves(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = (points.shape[1] + 1) // 2
    return points[:, :middle], points[:, middle:]


def cell_of(points: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The number of the centroid pair nearest to each row."""
    first, second = (nearest_row(part, book) for part, book in zip(halves(points), books))
    return first * len(books[1]) + second


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[int]:
    """All centroid pairs in order of the sum of their two distances."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    near, far, rows, columns = first[a].tolist(), second[b].tolist(), a.tolist(), b.tolist()
    heap = [(near[0] + far[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield rows[i] * len(columns) + columns[j]
        if j + 1 < len(far):
            heapq.heappush(heap, (near[i] + far[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(near):
            heapq.heappush(heap, (near[i + 1] + far[0], i + 1, 0))


def visited_cells(points: np.ndarray, index: Index) -> Iterator[list[int]]:
    """For each row, the occupied cells to search, nearest first. A half is the
    nearer to a centroid, the larger their inner product."""
    sizes = index.sizes.tolist()
    distances = [-(part @ book.T) for part, book in zip(halves(points), index.books)]
    for first, second in zip(*distances):
        cells, seen = [], 0
        for cell in cells_by_distance(first, second):
            if sizes[cell]:
                cells.append(cell)
                seen += sizes[cell]
                if seen >= index.depth:
                    break
        yield cells


def best(scores: np.ndarray, queries: np.ndarray, entries: np.ndarray, order: np.ndarray,
         keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``keep`` highest scores of each row as (row, column, score), ties by ``order``.

    The matrix of scores only selects; what it selects is summed again in a fixed
    order, so that equal products are equal wherever they were computed.
    """
    keep = min(keep, scores.shape[1])
    least = np.partition(scores, -keep, axis=1)[:, -keep]
    slack = 1e-9 * np.abs(np.where(np.isfinite(least), least, 0)) + 1e-12
    row, column = np.nonzero((scores >= (least - slack)[:, None]) & np.isfinite(scores))
    exact = np.concatenate([(queries[row[i:i + GROUP]] * entries[column[i:i + GROUP]]).sum(axis=1)
                            for i in range(0, max(1, len(row)), GROUP)])
    ranked = np.lexsort((order[column], -exact, row))
    row, column, exact = row[ranked], column[ranked], exact[ranked]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < keep
    return row[kept], column[kept], exact[kept]


def fit_index(entries: DataFrame, neighbours: int, recall: float) -> tuple[Index, DataFrame]:
    """Fit codebooks on ``SAMPLE`` entries, give every entry its cell, and measure the
    search depth that finds the share ``recall`` of ``PROBES`` vectors' neighbours."""
    sample = entries.orderBy(F.xxhash64("entry"), "entry").limit(SAMPLE).select("vector").toArrow()
    points = matrix(sample["vector"])
    k = min(len(points), MOST_CENTROIDS, max(4, round(math.sqrt(entries.count()) / 8)))
    books = tuple(fit_book(part, k) for part in halves(points))

    @F.arrow_udf("int")
    def cell(vectors: pa.Array) -> pa.Array:
        return pa.array(cell_of(matrix(vectors), books).astype("int32"))

    placed = stored(entries.withColumn("cell", cell("vector")), "index-entries")
    sizes = np.zeros(k * k, dtype=np.int64)
    for r in placed.groupBy("cell").count().collect():
        sizes[r["cell"]] = r["count"]
    probes = points[:PROBES]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = matrix(batch["vector"])
            row, column, score = best(probes @ found.T, probes, found, np.arange(len(found)), neighbours + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row), batch["cell"].take(pa.array(column)), pa.array(score)], ["probe", "cell", "score"])

    place = F.row_number().over(Window.partitionBy("probe").orderBy(F.desc("score"), "cell"))
    nearest = (placed.select("vector", "cell").mapInArrow(compare, "probe long, cell int, score double")
               .withColumn("place", place).where(F.col("place") <= neighbours + 1).select("probe", "cell").collect())
    whole = Index(books, sizes, int(sizes.sum()))
    needed = []
    for probe, cells in enumerate(visited_cells(probes, whole)):
        seen = dict(zip(cells, np.cumsum(sizes[cells]).tolist()))
        needed += [seen[r["cell"]] for r in nearest if r["probe"] == probe]
    return whole._replace(depth=int(np.quantile(needed, recall, method="higher"))), placed


def shelves(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per cell its first shelf and the number of shelves it is spread over.
    Neighbouring cells share a shelf until it is full."""
    first, spread, shelf, used = np.zeros(len(sizes), int), np.ones(len(sizes), int), 0, 0
    for cell, n in enumerate(sizes.tolist()):
        if used and used + n > SHELF:
            shelf, used = shelf + 1, 0
        first[cell], spread[cell] = shelf, max(1, math.ceil(n / SHELF))
        if spread[cell] > 1:
            shelf, used = shelf + int(spread[cell]), 0
        else:
            used += n
    return first, spread


def search_group(neighbours: int):
    """Compares one group of queries with one shelf, cell by cell."""
    def search(key: tuple, queries: pa.Table, entries: pa.Table) -> pa.Table:
        if not len(queries):
            return FOUND.empty_table()
        entries = entries.sort_by("cell")
        found, cells = matrix(entries["vector"]), entries["cell"].to_numpy()
        order, points, rows = entries["entry"].to_numpy(), matrix(queries["vector"]), []
        local, start = np.unique(cells, return_index=True)
        bounds = list(zip(local.tolist(), start.tolist(), [*start[1:].tolist(), len(cells)]))
        wanted = [set(c) for c in queries["cells"].to_pylist()]
        for at in range(0, len(points), 256):
            part, want = points[at:at + 256], wanted[at:at + 256]
            scores = np.full((len(part), len(found)), -np.inf)
            for cell, low, high in bounds:
                visitors = [i for i, w in enumerate(want) if cell in w]
                scores[visitors, low:high] = part[visitors] @ found[low:high].T
            row, column, score = best(scores, part, found, order, neighbours + 1)
            rows.append(pa.table({"query": queries["query"].take(pa.array(row + at)),
                                  "ids": entries["ids"].take(pa.array(column)), "score": score}))
        return pa.concat_tables(rows)

    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, neighbours: int = 20, dims: int = 64,
                       recall: float = 0.95, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for every row where ``is_query`` holds, the
    ``neighbours`` rows found with the largest inner product, without its own id.

    Equal products rank by the smaller id. Null, zero and non-finite vectors, those
    without ``dims`` components and rows without an id take no part. Repeated rows
    count once; an id with several vectors is as near as the nearest of them. With
    fewer candidates all are returned. ``recall`` is the share of true neighbours
    that the search depth is chosen for.
    """
    rows = vectors.where(usable(F.col(vector)) & (F.size(vector) == dims))
    entries = stored(distinct_entries(rows, neighbours + 1, id_column, vector), "index-distinct")
    if entries.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index, placed = fit_index(entries, neighbours, recall)
    first, spread = shelves(index.sizes)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            visits = []
            for query, point, cells in zip(batch["query"], batch["vector"],
                                           visited_cells(np.stack(batch["vector"]).astype(float), index)):
                shelved: dict[int, list[int]] = {}
                for cell in cells:
                    for shelf in range(first[cell], first[cell] + spread[cell]):
                        shelved.setdefault(shelf, []).append(cell)
                visits += [(query, point, shelf, found) for shelf, found in shelved.items()]
            yield pd.DataFrame(visits, columns=["query", "vector", "shelf", "cells"])

    @F.arrow_udf("long")
    def shelf(cell: pa.Array, entry: pa.Array) -> pa.Array:
        at = cell.to_numpy()
        return pa.array(first[at] + entry.to_numpy() % spread[at])

    kind = rows.schema[vector].dataType.simpleString()
    visits = stored(
        rows.where(is_query).select(F.col(id_column).cast("long").alias("query"), F.col(vector).alias("vector"))
        .where("query is not null").distinct()
        .mapInPandas(visit, f"query long, vector {kind}, shelf long, cells array<int>"), "index-visits")
    groups = visits.groupBy("shelf").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("groups"))
    asked = visits.join(groups, "shelf").withColumn("group", F.pmod(F.xxhash64("query"), "groups")).drop("groups")
    kept = (placed.withColumn("shelf", shelf("cell", "entry")).join(groups, "shelf")
            .withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1))).drop("groups"))
    found = (asked.groupBy("shelf", "group").cogroup(kept.groupBy("shelf", "group"))
             .applyInArrow(search_group(neighbours), "query long, ids array<long>, score double"))
    pairs = (found.select("query", "score", F.explode("ids").alias("id")).where("id != query")
             .groupBy("query", "id").agg(F.max("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return (pairs.withColumn("rank", rank).where(F.col("rank") <= neighbours)
            .select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score"))
