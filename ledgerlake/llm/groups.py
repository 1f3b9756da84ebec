"""Work on groups of rows that may be large: in blocks of bounded size, and over links between rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def by_group(batches: Iterator[pa.RecordBatch], names: list[str], work: Callable[[pa.Table], pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply `work` to each run of rows with equal values in the columns `names`."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        values = np.stack([table.column(name).to_numpy() for name in names])
        ends = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        done = []
        for start, end in zip([0, *ends[:-1]], ends, strict=False):
            done.append(work(table.slice(start, end - start)))
        if done:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()
        rest = table.slice(ends[-1] if len(ends) else 0)
    if rest is not None and rest.num_rows:
        yield work(rest)


def in_blocks(rows: DataFrame, group: str, size: str, block: int) -> DataFrame:
    """Deal the rows of each group to tasks so that any two meet in one: adds one, other and own.

    A group with more than `block` rows is cut into blocks by the hash of the key, and each
    pair of blocks is a piece of work of its own.
    """
    blocks = F.ceil(F.col(size) / block).cast("int")
    own = F.pmod(F.xxhash64("key"), blocks).cast("int")
    rows = rows.withColumn("own", own).withColumn("met", F.explode(F.sequence(F.lit(0), blocks - 1)))
    rows = rows.withColumns({"one": F.least("own", "met"), "other": F.greatest("own", "met")}).drop("met")
    return rows.repartition(F.col(group), F.col("one"), F.col("other")).sortWithinPartitions(group, "one", "other")


def connected(links: DataFrame) -> DataFrame:
    """Name each key of `links` (key, root) by the lowest key it is linked to over any steps.

    Every round a key takes the lowest name among its neighbours, then the name of that
    name, so long chains shorten fast.  Rounds are written to the checkpoint folder.
    """
    links = links.where("key != root").distinct().checkpoint()
    both = links.unionByName(links.select(F.col("root").alias("key"), F.col("key").alias("root")))
    names = both.groupBy("key").agg(F.least("key", F.min("root")).alias("name")).checkpoint()
    while True:
        near = (
            both.join(names.select(F.col("key").alias("root"), F.col("name").alias("near")), "root")
            .groupBy("key").agg(F.min("near").alias("near"))
        )
        closer = names.join(near, "key").select("key", "name", F.least("name", "near").alias("new"))
        jump = names.select(F.col("key").alias("new"), F.col("name").alias("jump"))
        closer = closer.join(jump, "new", "left").select("key", "name", F.least("new", "jump").alias("new")).checkpoint()
        names = closer.select("key", F.col("new").alias("name"))
        if closer.where("name != new").isEmpty():
            return names
