"""Order-aware operator: keep the first row of a group by explicit ordinals.

Source documents are ordered arrays and the export's values depend on that
order, so rows carry explicit ordinals (array positions) and this operator
uses them instead of any physical row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys`` group: the first by ``order`` (ascending, nulls
    first). Null keys form their own group. Spark plans ``row_number() = 1`` as
    a group limit ahead of the shuffle, so each task ships at most one row per
    group it sees."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))
