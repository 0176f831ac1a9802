"""Probabilistic record linkage with weights learned from the records themselves.

Pairs of records that agree on a key (a name, say) are judged by how they compare on
other attributes. Each comparison gives a level, such as ``same`` or ``other``. Two
sets of shares are learned: how often a level occurs among pairs that are certainly
different (random pairs with different keys) and, by expectation maximisation, among
pairs that are the same. Their ratio is the level's weight.

A pair's chance before any comparison depends on how many records hold its key: the
expected ``partners`` of a record are shared by all of them. A key held by so many
that even the best comparison leaves a pair unlikely can give no link, so its pairs
are never formed. That bounds the pairs of a record at any size of the input.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARN_FROM = 50     # weights are learned from keys held by at most this many records
MOST_WEIGHT = 50.0  # no single comparison multiplies or divides the odds by more
STEPS = 100


@dataclass(frozen=True)
class Weights:
    """Expected partners per record and, per comparison and level, the factor on the odds."""
    partners: float
    factors: dict[str, dict[str, float]]

    def largest_group(self, least: float) -> int:
        """The most records that may hold a key for a pair to still reach ``least``."""
        best = math.prod(max([1.0, *levels.values()]) for levels in self.factors.values())
        odds = least / (1 - least)
        # The chance before comparing is partners / (n - 1), so its odds are partners / (n - 1 - partners).
        return math.floor(1 + self.partners + self.partners * best / odds)

    def probability(self, holders: Column) -> Column:
        """The chance that a pair is the same, from its levels and its key's holders."""
        chance = F.least(F.lit(self.partners) / (holders - 1), F.lit(0.99))
        odds = chance / (1 - chance)
        for name, levels in self.factors.items():
            factor = F.lit(1.0)
            for level, value in sorted(levels.items()):
                factor = F.when(F.col(name) == level, F.lit(value)).otherwise(factor)
            odds = odds * factor
        return odds / (1 + odds)


def learn_weights(pairs: list[tuple[int, tuple[str, ...], int]],
                  different: list[tuple[tuple[str, ...], int]], names: list[str]) -> Weights:
    """Weights from counted patterns: ``pairs`` lists (holders of the key, levels, number
    of pairs), ``different`` (levels, number of pairs). Without any pairs nothing is linked."""
    total = sum(n for _, n in different)
    levels = [{p[1][i] for p in pairs} | {d[0][i] for d in different} for i in range(len(names))]
    apart = []
    for i, known in enumerate(levels):
        counts = defaultdict(int)
        for found, n in different:
            counts[found[i]] += n
        apart.append({v: (counts[v] + 1) / (total + len(known)) for v in known})
    same = [{v: u * (4 if v == "same" else 1) for v, u in shares.items()} for shares in apart]
    same = [{v: m / sum(shares.values()) for v, m in shares.items()} for shares in same]
    # A key with h holders has about h (h - 1) / 2 pairs, so each pair stands for 2 / (h - 1) records.
    records = sum(2 * n / (h - 1) for h, _, n in pairs)
    partners = 0.1 if pairs else 0.0

    def factor(i: int, level: str) -> float:
        return min(max(same[i][level] / apart[i][level], 1 / MOST_WEIGHT), MOST_WEIGHT)

    for _ in range(STEPS if pairs else 0):
        found, sums = 0.0, [defaultdict(float) for _ in names]
        for holders, pattern, n in pairs:
            chance = min(partners / (holders - 1), 0.99)
            odds = chance / (1 - chance) * math.prod(factor(i, v) for i, v in enumerate(pattern))
            weight = n * odds / (1 + odds)
            found += weight
            for i, v in enumerate(pattern):
                sums[i][v] += weight
        same = [{v: (sums[i][v] + apart[i][v]) / (found + 1) for v in apart[i]} for i in range(len(names))]
        partners = min(2 * found / records, 1.0)
    return Weights(partners, {name: {v: factor(i, v) for v in apart[i]} for i, name in enumerate(names)})


def _compared(left: DataFrame, right: DataFrame, on: Column, levels: dict[str, Column]) -> DataFrame:
    return left.alias("a").join(right.alias("b"), on).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.col("a.holders").alias("holders"),
        *[level.alias(name) for name, level in levels.items()])


def linked_pairs(records: DataFrame, apart: str, levels: dict[str, Column], least: float = 0.5) -> DataFrame:
    """Pairs (a, b, probability) of records with equal ``key`` that are likely the same.

    ``records`` has a unique ``id``, a ``key`` (null: never linked), the column ``apart``, in
    which linked records must differ, and what ``levels`` compares: columns over the aliases
    ``a`` and ``b`` that give a level as text. The table is read several times: store it first.
    """
    keyed = records.where(F.col("key").isNotNull())
    held = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    elsewhere = (F.col("a.key") == F.col("b.key")) & (F.col(f"a.{apart}") < F.col(f"b.{apart}"))

    def same_key(most: int) -> DataFrame:
        rows = keyed.join(held.where(F.col("holders") <= most), "key")
        return _compared(rows, rows, elsewhere, levels)

    # Every record meets about one random other: its first slot is another's second slot.
    slots = max(keyed.count(), 1)
    dealt = keyed.withColumn("holders", F.lit(0)).withColumn("slot", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(slots)))
    other = keyed.withColumn("slot", F.pmod(F.xxhash64("id", F.lit(2)), F.lit(slots)))
    random_pairs = _compared(dealt, other, (F.col("a.slot") == F.col("b.slot")) & (F.col("a.key") != F.col("b.key"))
                             & (F.col(f"a.{apart}") != F.col(f"b.{apart}")), levels)
    names = list(levels)
    counted = same_key(LEARN_FROM).groupBy("holders", *names).count().collect()
    weights = learn_weights([(r["holders"], tuple(r[n] for n in names), r["count"]) for r in counted],
                            [(tuple(r[n] for n in names), r["count"])
                             for r in random_pairs.groupBy(*names).count().collect()], names)
    return (same_key(weights.largest_group(least))
            .select("a", "b", weights.probability(F.col("holders")).alias("probability"))
            .where(F.col("probability") >= least))
