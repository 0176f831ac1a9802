"""As-of join: to each event the state that was in force when it happened."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(events: DataFrame, states: DataFrame, scope: Sequence[str], event_time: str,
               state_time: str) -> DataFrame:
    """The rows of ``events`` with ``state`` and ``last_change``.

    ``state`` is a struct of the columns of ``states`` from the row of the same
    ``scope`` with the latest ``state_time`` not after ``event_time`` (null if there
    is none); ``last_change`` is the latest ``state_time`` of the scope, later ones
    included. ``states`` has one row per scope and time. Null scopes have no state.

    Both tables meet in one shuffle on the scope and are read once in order of time,
    where a join on an inequality would pair every event with every earlier state.
    """
    both = (events.select(*scope, F.struct("*").alias("event"), F.lit(None).cast(
                states.select(F.struct("*")).schema[0].dataType).alias("state"),
                F.col(event_time).alias("at"), F.lit(1).alias("after"))
            .unionByName(states.dropna(subset=list(scope)).select(
                *scope, F.lit(None).cast(events.select(F.struct("*")).schema[0].dataType).alias("event"),
                F.struct("*").alias("state"), F.col(state_time).alias("at"), F.lit(0).alias("after"))))
    scoped = Window.partitionBy(*scope)
    so_far = scoped.orderBy("at", "after").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (both.withColumn("last_change", F.max(f"state.{state_time}").over(scoped))
            .withColumn("state", F.last("state", ignorenulls=True).over(so_far))
            .where("event is not null").select("event.*", "state", "last_change"))
