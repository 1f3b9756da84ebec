"""Keep one whole row per key, chosen deterministically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_one(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` (NULL is a value): the smallest by ``order``.

    ``order`` defaults to every other column in column order; each sorts
    ascending with NULLs last, so fully equal rows collapse to one.  The
    rank-one filter becomes a window group limit that also runs before the
    shuffle, so a hot key reaches the exchange as one row per map task.
    """
    rest = list(order) if order is not None else [c for c in df.columns if c not in keys]
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in rest])
    return (df.withColumn("_keep_rank", F.row_number().over(window))
            .where(F.col("_keep_rank") == 1).drop("_keep_rank"))
