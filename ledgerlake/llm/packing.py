"""Packing of texts into padded batches with as little padding as can be.

Texts of similar length share a bucket, and every text of a bucket is padded to the
bucket's longest length.  Dynamic programming over the histogram of all lengths finds the
bucket bounds with the least padding.  Inside a bucket, batches hold as many texts as a
budget of tokens allows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_dir

BUCKETS = 16
TOKENS_PER_BATCH = 65_536
#: Lengths are known to this many leading bits, so the histogram has at most a few
#: thousand bars however long texts get.
LENGTH_BITS = 8
#: Rows of a bucket that one task numbers, about.
ROWS_PER_PART = 100_000


def rounded_up(length: Column, bits: int = LENGTH_BITS) -> Column:
    """The least number not under `length` with only `bits` leading binary digits set."""
    step = F.pow(F.lit(2.0), F.greatest(F.length(F.bin(length)) - bits, F.lit(0)))
    return (F.ceil(length / step) * step).cast("long")


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """Upper bounds of at most `buckets` buckets that pad the given texts least.

    `lengths` ascend and differ; `counts` says how many texts have each.  The cost of
    one more bucket follows from the best costs with one bucket fewer.
    """
    size = len(lengths)
    if not size:
        return []
    texts = np.concatenate([[0], np.cumsum(counts, dtype=float)])
    best = lengths * texts[1:]
    chosen = []
    for _ in range(min(buckets, size) - 1):
        new, origin = best.copy(), np.full(size, -1)
        for last in range(1, size):
            costs = best[:last] + lengths[last] * (texts[last + 1] - texts[1 : last + 1])
            first = int(np.argmin(costs))
            if costs[first] < new[last]:
                new[last], origin[last] = costs[first], first
        best = new
        chosen.append(origin)
    bounds, last = [], size - 1
    for origin in reversed(chosen):
        if origin[last] >= 0:
            bounds.append(int(lengths[last]))
            last = int(origin[last])
    return sorted([*bounds, int(lengths[last])])


def pack_batches(texts: DataFrame, buckets: int = BUCKETS, tokens_per_batch: int = TOKENS_PER_BATCH) -> DataFrame:
    """Give each row of `texts` (key, length) a place in a batch.

    Adds padded_length, batch, which names the bucket and a number, and place, from 0.
    Any other columns are left out.  `length` counts tokens; null or no tokens take the
    room of one.  A text longer than the budget is a batch of its own and stays whole.
    Equal rows each get a place.  All batches of a bucket but its last are as full as the
    budget allows.

    Only the histogram comes to the driver.  A bucket is numbered in parts: rows go to a
    part by the hash of their key, and the number of rows in earlier parts is added, so
    no task holds a whole bucket.
    """
    checkpoint_dir(texts.sparkSession)
    bar = rounded_up(F.greatest(F.coalesce("length", F.lit(0)), F.lit(1)).cast("long"))
    texts = texts.select("key", "length", bar.alias("bar")).checkpoint()
    histogram = texts.groupBy("bar").agg(F.count("*").alias("n")).orderBy("bar").collect()
    bounds = bucket_bounds(np.array([r.bar for r in histogram]), np.array([r.n for r in histogram]), buckets)
    parts = max(1, math.ceil(sum(r.n for r in histogram) / ROWS_PER_PART))

    fitting = F.filter(F.lit(bounds or [1]), lambda bound: bound >= F.col("bar"))
    texts = texts.select(
        "key", "length", F.array_min(fitting).cast("long").alias("padded_length"),
        F.pmod(F.xxhash64("key"), F.lit(parts)).alias("part"))
    earlier = Window.partitionBy("padded_length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        texts.groupBy("padded_length", "part").agg(F.count("*").alias("n"))
        .select("padded_length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    )
    inside = Window.partitionBy("padded_length", "part").orderBy("key", "length")
    per_batch = F.greatest(F.floor(F.lit(tokens_per_batch) / F.col("padded_length")), F.lit(1))
    return (
        texts.withColumn("number", F.row_number().over(inside) - 1).join(offsets, ["padded_length", "part"])
        .withColumn("number", F.col("number") + F.col("offset"))
        .select("key", "length", "padded_length",
                F.concat_ws("-", "padded_length", F.floor(F.col("number") / per_batch)).alias("batch"),
                F.pmod("number", per_batch).cast("int").alias("place"))
    )
