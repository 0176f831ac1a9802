"""Shards of near-equal bytes, tokens and rows by vector bin packing.

Documents with equal texts form a group and share a shard. Packing every group
one by one would need them all in one place, so groups are packed in units:
small groups are bundled by a hash of their text into ``BUNDLES`` units per
shard, and a group that weighs over 1 / ``PIECES`` of a shard is a unit of its
own. Only a group that outweighs a whole shard is split, by document id, into
pieces below that share. The number of units is thus bounded by the number of
shards alone. Units are placed in order of weight, each into the shard
where the dot product of its (bytes, tokens, rows) with the shard's residual
capacity, weighted by ``WEIGHTS``, is highest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.common import stored, word_count

BUNDLES = 256
PIECES = 8
MEASURES = ["bytes", "tokens", "rows"]
WEIGHTS = np.array([10.0, 1.0, 1.0])    # unequal bytes cost most: they are the sizes of the files
ROW_BYTES = 16


def document_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) and a fixed cost per row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def place_units(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unit; ``sizes`` has a row per unit, a column per measure."""
    share = sizes / np.maximum(sizes.sum(axis=0), 1) * shards
    residual = np.ones((shards, sizes.shape[1]))
    placed = np.zeros(len(sizes), dtype=np.int64)
    for unit in np.argsort(-share.max(axis=1), kind="stable"):
        placed[unit] = best = int((residual @ (WEIGHTS * share[unit])).argmax())
        residual[best] -= share[unit]
    return placed


def with_shards(docs: DataFrame, shards: int, id_column: str = "doc_id",
                text: str = "text", into: str = "shard") -> DataFrame:
    """Add the shard (0 to shards - 1) to every row, as column ``into``.

    Two more columns, ``__unit`` and ``__unit_start``, tell where in its shard a row
    lies: a unit's rows lie together from position ``__unit_start``. Null and empty
    texts are one group. All rows are kept, repeated ones too, with all their other
    columns; name a free column (``free_name``) if the table may have a ``shard``.
    """
    spark = docs.sparkSession
    group = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    measured = stored(docs.select(
        F.col(id_column).alias("id"), group.alias("group"), document_bytes(F.col(text)).alias("bytes"),
        word_count(F.col(text)).alias("tokens"), F.lit(1).cast("long").alias("rows")), "shard-sizes")
    sums = [F.sum(c).alias(c) for c in MEASURES]
    total = measured.agg(*sums).first()
    weight = F.greatest(*[F.col(c) / F.lit(max(total[c] or 0, 1) / shards) for c in MEASURES])
    # At most shards * PIECES groups per measure can weigh this much.
    heavy = stored(measured.groupBy("group").agg(*sums).withColumn("weight", weight)
                   .where(F.col("weight") > 1 / PIECES)
                   .select("group", F.when(F.col("weight") > 1, F.ceil(F.col("weight") * PIECES)).otherwise(1).alias("pieces")),
                   "shard-heavy")
    pieces = {r["group"]: r["pieces"] for r in heavy.collect()}

    def unit(g: Column, doc_id: Column) -> Column:
        bundle = F.pmod(g, F.lit(shards * BUNDLES))
        if not pieces:
            return bundle
        table = F.create_map(*[F.lit(x).cast("long") for pair in pieces.items() for x in pair])
        split = F.xxhash64(g, F.pmod(F.xxhash64(doc_id), F.element_at(table, g)))
        return F.when(g.isin(list(pieces)), split).otherwise(bundle)

    units = (measured.groupBy(unit(F.col("group"), F.col("id")).alias("unit")).agg(*sums)
             .orderBy("unit").collect())
    sizes = np.array([[u[c] for c in MEASURES] for u in units], dtype=float).reshape(-1, len(MEASURES))
    placed, filled, rows = place_units(sizes, shards), [0] * shards, []
    for u, shard in zip(units, placed.tolist()):
        rows.append((u["unit"], shard, filled[shard]))
        filled[shard] += u["rows"]
    places = spark.createDataFrame(rows, f"__unit long, `{into}` int, __unit_start long")
    return (docs.withColumn("__unit", unit(group, F.col(id_column)))
            .join(F.broadcast(places), "__unit"))


def with_slots(sharded: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Number each shard's rows from 0 without gaps, as ``slot``. Rows are counted
    within their unit, so no task holds a whole shard. Rows that share an id follow
    each other in order of their other simple columns."""
    others = [f.name for f in sharded.schema if f.dataType.typeName() in ("string", "long", "integer")]
    order = Window.partitionBy("__unit").orderBy(id_column, *others)
    return sharded.withColumn("slot", F.col("__unit_start") + F.row_number().over(order) - 1)
