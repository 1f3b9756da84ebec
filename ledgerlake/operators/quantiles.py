"""Exact order statistics per group without gathering a group in one task.

The value at rank ``ceil(q * n)`` of a group is found from a global range
partitioned sort.  Range partitioning on ``(group, value, tiebreak)`` spreads
even a group holding a third of all rows over many tasks.  Each row gets a
stable index inside its sorted partition; a small table of per-partition,
per-group counts gives every group's size and running offset, from which the
index of each wanted rank follows.  The wanted rows are then fetched by index
with an equi-join.  Memory per task is that of a sort with spill, whatever the
skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_dir


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, tiebreak: str,
                    quantiles: Mapping[str, float]) -> DataFrame:
    """Per group of ``keys``: the ``value`` at rank ``ceil(q * n)`` ascending for each quantile.

    ``keys`` must be orderable (no maps); groups with a NULL key are left out.
    Returns ``keys`` plus one column per entry of ``quantiles``.
    """
    keys = list(keys)
    names = list(quantiles)
    base = df.select(*keys, F.col(value).alias("_v"), F.col(tiebreak).alias("_t"))
    ranks = F.array(*[F.struct(F.lit(name).alias("_q"), F.lit(float(q)).alias("_p"))
                      for name, q in quantiles.items()])
    checkpoint_dir(df.sparkSession)
    layout = (base.repartitionByRange(*keys, "_v", "_t")
              .sortWithinPartitions(*keys, "_v", "_t")
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    blocks = (layout.where(reduce(and_, (F.col(key).isNotNull() for key in keys)))
              .groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_c"), F.min("_idx").alias("_first")))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumns({"_before": F.coalesce(F.sum("_c").over(earlier), F.lit(0)),
                                 "_n": F.sum("_c").over(group)})
    rank = F.greatest(F.ceil(F.col("_p") * F.col("_n")), F.lit(1)).cast("bigint")
    hits = (blocks.select("*", F.inline(ranks)).withColumn("_r", rank)
            .where((F.col("_r") > F.col("_before")) & (F.col("_r") <= F.col("_before") + F.col("_c")))
            .select(*keys, "_q", (F.col("_first") + F.col("_r") - F.col("_before") - 1).alias("_idx")))
    found = hits.join(layout.select("_idx", "_v"), "_idx")
    return found.groupBy(*keys).agg(*[F.max(F.when(F.col("_q") == name, F.col("_v"))).alias(name) for name in names])
