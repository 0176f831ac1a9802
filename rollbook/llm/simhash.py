"""Near-duplicate texts by SimHash and covering locality-sensitive hashing.

A fingerprint has 64 bits; two texts are linked if their fingerprints differ in
at most ``radius`` bits. Bit ``i`` is given a small binary vector; table ``v``
keeps the bits whose vector has an odd product with ``v``. Any ``radius``
vectors leave some non-zero ``v`` orthogonal to them all, so for every linked
pair there is a table that drops exactly the bits in which they differ, and the
pair meets in it. No linked pair is missed.

Only distinct fingerprints are compared, so thousands of equal copies count as
one. A bucket with more than ``CROWDED`` fingerprints is not paired up: it is
split again by a second, third and fourth family of masks over the bits that
are still free, which keeps the guarantee and leaves so few free bits that a
bucket cannot hold many distinct fingerprints.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.common import stored
from rollbook.operators.components import star_edges

CROWDED = 64
LEVELS = 4
BLOCK = 1 << 14
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer.

    ASCII letters are lower-cased; a shingle is ``shingle_words`` words joined by
    a space, repeats included. A shorter text is one shingle; a text without
    words (or null) has fingerprint 0. A bit is 1 if over half the hashes set it.
    """
    tokens = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, BLOCK):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(tokens[i:i + shingle_words]), 42)
             for i in range(at, min(n, at + BLOCK))), dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 3,
                     into: str = "fp") -> DataFrame:
    """Add the fingerprint of column ``text`` as a long column."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(into, fingerprint(F.col(text)))


def covering_masks(radius: int, level: int = 0) -> list[int]:
    """Bit masks (signed) such that any ``radius`` bits are all outside one of them."""
    tables = 2 ** (radius + 1) - 1

    def vector(bit: int) -> int:
        column, row = bit % tables, bit // tables
        return 1 + (column if level == 0 else (level - 1) * column + row) % tables

    masks = [sum(1 << i for i in range(64) if (vector(i) & v).bit_count() % 2)
             for v in range(1, tables + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_pairs(fingerprints: DataFrame, radius: int = 2) -> DataFrame:
    """All pairs (a, b), a < b, of distinct fingerprints within ``radius`` bits.

    ``fingerprints`` has one long column ``fp`` without repeats.
    """
    found = None
    rows = fingerprints.select("fp", F.lit(0).cast("long").alias("mask"))
    for level in range(LEVELS):
        masks = F.array(*[F.lit(m).cast("long") for m in covering_masks(radius, level)])
        rows = (rows.select("fp", F.explode(masks).alias("m"), "mask")
                .select("fp", F.col("mask").bitwiseOR(F.col("m")).alias("mask"))
                .select("fp", "mask", F.col("fp").bitwiseAND(F.col("mask")).alias("kept")))
        rows = rows.distinct() if level else rows
        sizes = rows.groupBy("mask", "kept").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        rows = stored(rows.join(sizes, ["mask", "kept"]), "simhash-buckets")
        last = level == LEVELS - 1
        paired = rows if last else rows.where(F.col("n") <= CROWDED)
        left, right = (paired.select("mask", "kept", F.col("fp").alias(c)) for c in "ab")
        near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius
        pairs = (left.join(right, ["mask", "kept"]).where((F.col("a") < F.col("b")) & near)
                 .select("a", "b"))
        found = pairs if found is None else found.union(pairs)
        rows = rows.where(F.col("n") > CROWDED).select("fp", "mask")
        if last or rows.isEmpty():
            break
    return found.distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                    shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row per input row: (id, fp, component_id).

    ``component_id`` is the smallest id reachable over links between
    fingerprints, the row's own id included. Null and blank texts share
    fingerprint 0 and are linked like any other. Repeated ids keep their rows.
    An empty table gives an empty table; other columns are not read.
    """
    prints = stored(with_fingerprint(docs.select(F.col(id_column), F.col(text).alias("__text")),
                                     "__text", shingle_words).select(id_column, "fp"),
                    "simhash-prints")
    firsts = stored(prints.groupBy("fp").agg(F.min(id_column).alias("first_id")),
                    "simhash-distinct")
    stars = star_edges(near_pairs(firsts.select("fp"), radius))
    heads = firsts.join(stars.select(F.col("a").alias("fp"), "b"), "fp", "left").select(
        "fp", "first_id", F.coalesce("b", "fp").alias("head"))
    smallest = heads.groupBy("head").agg(F.min("first_id").alias("component_id"))
    labels = heads.join(smallest, "head").select("fp", "component_id")
    return prints.join(labels, "fp").select(id_column, "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                         shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Keep, of every component, the document with the smallest id.

    Rows repeated under one id count as one document and stay or go together.
    All columns are kept as they are.
    """
    groups = near_duplicates(docs, id_column, text, shingle_words, radius)
    dropped = stored(groups.where(F.col(id_column) != F.col("component_id"))
                     .select(id_column).distinct(), "simhash-dropped")
    return docs.join(dropped, id_column, "left_anti")
