"""Frequent itemsets: which items often occur together.

Sets grow by one item a round. Only sets that are frequent themselves are extended,
since no larger set can occur more often, and a set is extended by later items only,
so each is built once. Baskets with the same items are one row with a weight. Counts
are combined in every task before the shuffle; each round is written out, so a lost
executor repeats one round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.session import stored


def frequent_sets(baskets: DataFrame, scope: Sequence[str], items: str, percent: int) -> DataFrame:
    """All sets of two or more items in at least ``percent`` of the baskets of a scope.

    ``baskets`` has one row per basket with an array of distinct ``items``. Returns
    the scope, ``items`` in order, ``n`` (baskets that hold them all), ``share`` of
    the scope's baskets, and ``lift``: the share over what it would be if the items
    were taken independently.
    """
    spark = baskets.sparkSession
    alike = stored(baskets.select(*scope, F.sort_array(items).alias("all"))
                   .groupBy(*scope, "all").agg(F.count(F.lit(1)).alias("weight")), "itemsets")
    totals = alike.groupBy(*scope).agg(F.sum("weight").alias("total"))
    singles = (alike.select(*scope, "weight", F.explode("all").alias("item"))
               .groupBy(*scope, "item").agg(F.sum("weight").alias("n")).join(totals, list(scope))
               .where(F.col("n") * 100 >= F.col("total") * percent)
               .select(*scope, "total", F.struct("item", (F.col("n") / F.col("total")).alias("share")).alias("single")))
    # A basket's row: the set reached so far, the later items it may take in, and
    # the share expected of the set.
    common = singles.groupBy(*scope, "total").agg(F.sort_array(F.collect_list("single")).alias("common"))
    rows = alike.join(common, list(scope)).select(
        *scope, "total", "weight", F.array().cast("array<string>").alias("items"), F.lit(1.0).alias("expected"),
        F.filter("common", lambda c: F.array_contains("all", c["item"])).alias("later"))
    found = None
    size = 0
    while True:
        size += 1
        longer = rows.select(*scope, "total", "weight", "items", "expected", "later",
                             F.posexplode("later").alias("at", "new")).select(
            *scope, "total", "weight", F.concat("items", F.array("new.item")).alias("items"),
            (F.col("expected") * F.col("new.share")).alias("expected"),
            F.slice("later", F.col("at") + 2, F.greatest(F.size("later"), F.lit(1))).alias("later"))
        if size == 1:
            rows = longer
            continue
        longer = stored(longer, "itemsets")
        counts = stored(longer.groupBy(*scope, "items").agg(
            F.sum("weight").alias("n"), F.any_value("total").alias("total"), F.any_value("expected").alias("expected"))
            .where(F.col("n") * 100 >= F.col("total") * percent), "itemsets")
        found = counts if found is None else found.union(counts)
        if counts.isEmpty():
            break
        rows = longer.where(F.size("later") > 0).join(counts.select(*scope, "items"), [*scope, "items"], "left_semi")
    share = F.col("n") / F.col("total")
    return found.select(*scope, "items", "n", share.alias("share"), (share / F.col("expected")).alias("lift"))
