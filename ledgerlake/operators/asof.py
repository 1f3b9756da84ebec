"""As-of join: what held at a moment, found by one sort instead of a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(moments: DataFrame, states: DataFrame, keys: Sequence[str], part: Column,
                  order: Sequence[str] = ()) -> DataFrame:
    """Add ``state`` to every row of ``moments``: the state of its key with the latest ``at`` not after its own.

    Both sides have the columns ``keys`` and ``at``; ``states`` has ``state`` too, and of equal times
    the one with the highest ``order`` columns holds.  NULL keys match nothing.  ``state`` is NULL where
    none holds yet.

    ``part``, a function of ``at`` that never falls as time goes on, such as its day, cuts each key
    into parts.  Both sides are sorted together inside a part, and parts hand on their last state, so a key
    with very many rows is spread over tasks.
    """
    known = F.struct(F.col("state").alias("state"))
    own = [name for name in moments.columns if name not in (*keys, "at")]
    left = moments.select(*keys, "at", F.struct(*own).alias("_row") if own else F.struct(F.lit(0)).alias("_row"),
                          F.lit(None).cast(states.select(known.alias("s")).schema["s"].dataType).alias("_state"), F.lit(1).alias("_side"))
    ranks = F.struct(*order) if order else F.struct(F.lit(0))
    right = states.dropna(subset=list(keys)).select(*keys, "at", F.lit(None).cast(left.schema["_row"].dataType).alias("_row"), known.alias("_state"),
                          F.lit(0).alias("_side"), ranks.alias("_rank"))
    both = left.withColumn("_rank", F.lit(None).cast(right.schema["_rank"].dataType)).unionByName(right).withColumn("_part", part)

    in_part = Window.partitionBy(*keys, "_part").orderBy("at", "_side", "_rank")
    last = F.max_by("_state", F.when(F.col("_side") == 0, F.struct("at", "_rank")))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = both.groupBy(*keys, "_part").agg(last.alias("_last")).select(
        *keys, "_part", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    found = both.withColumn("_inside", F.last("_state", ignorenulls=True).over(in_part)).where("_side = 1")
    return found.join(handed_on, [*keys, "_part"], "left").select(
        *keys, "at", *[F.col("_row")[name].alias(name) for name in own], F.coalesce("_inside", "_before")["state"].alias("state"))
