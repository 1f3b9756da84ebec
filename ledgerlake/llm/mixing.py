"""Mixing of sources to target weights by balanced sampling.

Every source gets a target share of all tokens, by weight, but never more than a few
times what it has.  A text is then taken so many whole times, and once more with the
probability that is left over.  The cube method draws these last copies: it moves the
probabilities of a few texts at a time along a direction that changes neither the
expected tokens nor the expected number of texts, until nearly all are 0 or 1 (Deville
and Tille, 2004).  What cannot be settled so, at most two texts in a block, is passed on
to a next round; at last they land, with a few other texts of their source, where they
fit the target best.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_dir

#: No text is taken more often than this.
MOST_REPEATS = 3
#: Texts whose probabilities one call moves together.
BLOCK_TEXTS = 2_000
#: Texts of a source that the landing decides, besides the two at most left open.
LANDING_TEXTS = 14
_NEAR = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add target, the tokens each source should give, to one row for each source.

    `sizes` has source and source_size.  Sources in order of their code points, null last,
    get `weights` in turn.  All targets together equal all sizes together.  A source gets
    its share by weight, at most `most_repeats` times its size; what that leaves is shared
    anew by weight among the others.  Sources reach their limit in the order of limit per
    weight, so running sums over that order tell at once who does.
    """
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(weights)))
    earlier = everything.orderBy("full_at", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    return (
        sizes.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), turn))
        .withColumn("limit", F.col("source_size") * most_repeats)
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("level", left / weight_left)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least(F.col("limit").cast("double"), F.col("weight") * F.coalesce("level", F.lit(0.0))))
        .drop("weight", "limit", "full_at", "level")
    )


def settle(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Move chances to 0 or 1, keeping their sum and their sum weighted by size.

    Three texts at a time have a direction that keeps both sums; going along it to the
    first that reaches 0 or 1 settles at least one.  At most two chances stay between.
    The way to go is drawn with a generator seeded by the block itself, so that each
    text's expected chance stays what it was and a rerun agrees.
    """
    chances = chances.copy()
    draw = np.random.default_rng([len(chances), int(sizes.sum()) & 0xFFFFFFFF]).random(len(chances) + 3)
    open_ones: list[int] = []
    for new in range(len(chances)):
        if not _NEAR < chances[new] < 1 - _NEAR:
            chances[new] = round(chances[new])
            continue
        open_ones.append(new)
        if len(open_ones) < 3:
            continue
        a, b, c = open_ones
        x, y, z = float(sizes[a]), float(sizes[b]), float(sizes[c])
        way = (z - y, x - z, y - x)
        if way == (0.0, 0.0, 0.0):
            way = (1.0, -1.0, 0.0)
        up = min(((1 - chances[i]) / w if w > 0 else chances[i] / -w) for i, w in zip(open_ones, way, strict=True) if w)
        down = min((chances[i] / w if w > 0 else (1 - chances[i]) / -w) for i, w in zip(open_ones, way, strict=True) if w)
        step = up if draw[new] * (up + down) < down else -down
        for i, w in zip(open_ones, way, strict=True):
            chances[i] = min(1.0, max(0.0, chances[i] + step * w))
        for i in open_ones:
            if not _NEAR < chances[i] < 1 - _NEAR:
                chances[i] = round(chances[i])
        open_ones = [i for i in open_ones if 0 < chances[i] < 1]
    return chances


def land(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Settle the few chances still open so that the tokens drawn come nearest to those expected.

    Every way to take or leave them is tried; of equally near ones, the one with the
    nearest number of texts wins.
    """
    open_ones = np.flatnonzero((chances > 0) & (chances < 1))
    ways = (np.arange(1 << len(open_ones))[:, None] >> np.arange(len(open_ones))) & 1
    tokens_off = np.abs(ways @ sizes[open_ones] - chances[open_ones] @ sizes[open_ones])
    texts_off = np.abs(ways.sum(axis=1) - chances[open_ones].sum())
    chances = chances.copy()
    chances[open_ones] = ways[np.lexsort((texts_off, np.round(tokens_off)))[0]]
    return chances


def _draw(last: bool) -> Callable[[pa.Table], pa.Table]:
    """A function that settles one block; in the last round nothing stays open.

    Large texts go first.  The last round leaves a few texts of all sizes to the landing,
    which can then fit the target closely.
    """
    def draw(table: pa.Table) -> pa.Table:
        table = table.select(_COLUMNS).sort_by([("size", "descending"), ("luck", "ascending"), ("key", "ascending")])
        sizes = table.column("size").to_numpy().astype(float)
        chances = table.column("chance").to_numpy().copy()
        moving = np.ones(len(chances), dtype=bool)
        if last:
            moving[np.linspace(0, len(chances) - 1, LANDING_TEXTS).astype(int)] = False
        chances[moving] = settle(chances[moving], sizes[moving])
        return table.set_column(_COLUMNS.index("chance"), "chance", pa.array(land(chances, sizes) if last else chances))
    return draw


_COLUMNS = ["key", "source", "size", "source_size", "target", "whole", "chance", "luck"]
_SCHEMA = "key long, source string, size long, source_size long, target double, whole long, chance double, luck long"


def mix_sources(texts: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Say how often a mix of all sources takes each text: adds source_size, target and copies.

    `texts` has key, source and size (tokens, null counting as 0), and one row comes back
    for each of its rows with just these columns.  Targets are those of `source_targets`.
    A text is taken as often as its source's target holds its source's size, rounded up or
    down by the balanced draw, so each source's tokens come near its target and no text is
    taken more than `most_repeats` times.  Null is a source like others; a source without
    tokens gives no text.  Reruns draw the same texts.

    A source is split into blocks by a hash of the key, so no task holds a large source.
    """
    checkpoint_dir(texts.sparkSession)
    size = F.greatest(F.coalesce("size", F.lit(0)), F.lit(0)).cast("long")
    texts = texts.select(F.col("key").cast("long").alias("key"), "source", size.alias("size")).checkpoint()
    sizes = texts.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("texts"))
    targets = source_targets(sizes, weights, most_repeats).withColumnRenamed("source", "of").checkpoint()
    blocks = (targets.agg(F.max("texts")).first()[0] or 0) // BLOCK_TEXTS + 1

    times = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rows = (
        texts.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("whole", F.floor(times + _NEAR)).withColumn("chance", F.greatest(times - F.col("whole"), F.lit(0.0)))
        .withColumn("luck", F.xxhash64("key")).select(_COLUMNS)
    )
    settled = []
    while blocks > 1:
        done = rows.groupBy("source", F.pmod("luck", F.lit(blocks))).applyInArrow(_draw(last=False), _SCHEMA).checkpoint()
        settled.append(done.where("chance IN (0, 1)"))
        rows = done.where("chance NOT IN (0, 1)")
        blocks = 2 * blocks // BLOCK_TEXTS + 1
    last = rows.groupBy("source").applyInArrow(_draw(last=True), _SCHEMA)
    return reduce(DataFrame.unionByName, settled, last).select(
        "key", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("long").alias("copies"))
