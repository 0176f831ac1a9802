"""Find benchmark items inside documents: MinHash containment search.

A short item inside a long document has almost no Jaccard similarity with it, so
items are partitioned by size and searched by containment: how much of the item
lies in the document. Each item is represented by the smallest hashes of its
word shingles, a share of them that depends on its size class: small items keep
all, larger ones about ``SKETCH`` to twice as many. A document that holds at
least the threshold of an item shares some of these hashes, but for a chance of
about (1 - threshold) ** SKETCH. Every candidate is then verified by the exact
share of the item's shingles that occur in the whole document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.common import let, stored, words

SKETCH = 16
LEAST_WORDS = 8         # words an item needs for a document to be dropped for it


def shingles(text: Column, size: int = 5) -> Column:
    """The word shingles of a lower-cased text, joined by spaces. A text with
    fewer words has one shingle, its words; a blank text has none."""
    return let(words(F.lower(text)), lambda w: F.when(F.size(w) == 0, F.array().cast("array<string>"))
               .otherwise(F.transform(
                   F.sequence(F.lit(1), F.greatest(F.size(w) - (size - 1), F.lit(1))),
                   lambda i: F.array_join(F.slice(w, i, size), " "))))


def document_shingles(text: Column, size: int, short: list[int]) -> Column:
    """A document's shingles, with those of the lengths ``short`` that shorter items have."""
    def of_length(k: int) -> Column:
        return let(words(F.lower(text)), lambda w: F.when(F.size(w) < k, F.array().cast("array<string>"))
                   .otherwise(F.transform(F.sequence(F.lit(1), F.size(w) - (k - 1)),
                                          lambda i: F.array_join(F.slice(w, i, k), " "))))

    return F.concat(shingles(text, size), *[of_length(k) for k in short])


def shingle_hashes(text: Column, size: int = 5) -> Column:
    return F.transform(shingles(text, size), lambda s: F.xxhash64(s))


def item_sketches(items: DataFrame, item_id: str = "item_id", text: str = "text",
                  size: int = 5) -> DataFrame:
    """(item_id, hash): the smallest hashes of each item's shingles.

    An item of n shingles is in size class floor(log2(n / SKETCH)); class c keeps
    the hashes of the lowest 1 / 2^c of the hash range, and at least the SKETCH
    smallest.
    """
    hashed = items.select(F.col(item_id).alias("item_id"), F.sort_array(
        F.array_distinct(shingle_hashes(F.col(text), size))).alias("hashes"))
    part = F.greatest(F.floor(F.log2(F.size("hashes") / F.lit(float(SKETCH)))), F.lit(0))
    limit = F.lit(float(-2**63)) + F.lit(float(2**64)) / F.pow(F.lit(2.0), part)
    low = F.size(F.filter("hashes", lambda h: h.cast("double") <= F.col("limit")))
    return (hashed.where(F.size("hashes") > 0).withColumn("limit", limit)
            .select("item_id", F.explode(F.slice("hashes", F.lit(1), F.greatest(low, F.lit(SKETCH))))
                    .alias("hash")))


def find_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", size: int = 5,
               threshold: float = 0.8) -> DataFrame:
    """Pairs (doc_id, item_id, containment) with at least ``threshold`` of the
    item's distinct word shingles in the document.

    An item of fewer than ``size`` words is found wherever its words stand in a row.
    Null and blank texts match nothing. Texts repeated under one id count as one
    document. An empty table on either side gives no rows.
    """
    sketches = stored(item_sketches(items, item_id, item_text, size), "leak-sketches")
    n_words = F.size(words(F.col(item_text)))
    short = sorted(r["n"] for r in items.select(n_words.alias("n")).where(
        (F.col("n") > 0) & (F.col("n") < size)).distinct().collect())
    bodies = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("body"))
    hashed = bodies.select("doc_id", F.explode(F.transform(
        document_shingles(F.col("body"), size, short), lambda s: F.xxhash64(s))).alias("hash"))
    candidates = stored(hashed.join(sketches, "hash").select("doc_id", "item_id").distinct(),
                        "leak-candidates")
    wanted = (items.select(F.col(item_id).alias("item_id"),
                           F.array_distinct(shingles(F.col(item_text), size)).alias("wanted"))
              .select("item_id", F.size("wanted").alias("n"), F.explode("wanted").alias("shingle")))
    texts = bodies.join(candidates.select("doc_id").distinct(), "doc_id")
    have = texts.select("doc_id", F.explode(F.array_distinct(document_shingles(F.col("body"), size, short)))
                        .alias("shingle"))
    shared = (have.join(wanted, "shingle").join(candidates, ["doc_id", "item_id"])
              .groupBy("doc_id", "item_id", "n").agg(F.count_distinct("shingle").alias("shared")))
    return (shared.select(F.col("doc_id").alias(id_column), F.col("item_id").alias(item_id),
                          (F.col("shared") / F.col("n")).alias("containment"))
            .where(F.col("containment") >= threshold))


def drop_leaking(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                 text: str = "text", item_text: str = "text", least_words: int = LEAST_WORDS,
                 **options) -> DataFrame:
    """The documents, all columns as they are, that hold no benchmark item.

    Items of fewer than ``least_words`` words are ordinary phrases that clean documents
    hold too; ``find_leaks`` reports them, but no document is dropped for them.
    """
    telling = items.where(F.size(words(F.col(item_text))) >= least_words)
    leaking = stored(find_leaks(docs, telling, id_column, text, item_text=item_text, **options)
                     .select(id_column).distinct(), "leak-documents")
    return docs.join(leaking, id_column, "left_anti")
