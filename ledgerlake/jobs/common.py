"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.gold import build_gold
from ledgerlake.operators.silver import SILVER_SCHEMA, silver_of_files
from ledgerlake.session import scratch_path
from ledgerlake.sources.bronze import current_files, envelope_records, replaced_rows
from ledgerlake.sources.tables import read_table


def envelopes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sales_envelopes")


def live_files(spark: SparkSession, root: str) -> DataFrame:
    """Live rows of the envelope table, found without moving file bodies.

    The positions of the few replaced rows are stored first, so Spark knows their size when it
    plans to leave them out: up to its broadcast threshold, no body is shuffled for it.  Only a
    table that Spark reads in fewer parts than there are cores is dealt out anew, so that all
    cores parse; such a table is small, as parts have a bounded size.
    """
    position = ["_file", "_row"]
    rows = envelopes(spark, root).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    path = scratch_path(spark, "replaced")
    replaced_rows(rows, position).write.parquet(path)
    live = rows.join(spark.read.schema("_file string, _row long").parquet(path), position, "left_anti").drop(*position)
    cores = spark.sparkContext.defaultParallelism
    return live.repartition(cores, "path") if rows.rdd.getNumPartitions() < cores else live


def live_paths(spark: SparkSession, root: str) -> DataFrame:
    """Live rows of the envelope table without their bodies."""
    return current_files(envelopes(spark, root).drop("body"))


def records(spark: SparkSession, root: str, outer: bool = False) -> DataFrame:
    return envelope_records(live_files(spark, root), outer=outer)


def silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of every live bronze record (not stored)."""
    return silver_of_files(live_files(spark, root))


def stored_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver written once, for jobs that build several tables from it."""
    path = scratch_path(spark, "silver")
    silver(spark, root).write.parquet(path)
    return spark.read.schema(SILVER_SCHEMA).parquet(path)


def gold(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five gold tables over silver that is parsed once."""
    return build_gold(stored_silver(spark, root))


def silver_with_position(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows that still carry the ``file_id`` and ``position`` of their record."""
    return silver_of_files(live_files(spark, root), extra=["file_id", "position"])


def latest_day(df: DataFrame) -> tuple[int, int, int] | None:
    """The latest non-NULL (year, month, day) of ``df``: one aggregated row reaches the driver."""
    row = (df.where(F.col("year").isNotNull() & F.col("month").isNotNull()
                    & F.col("day").isNotNull())
           .agg(F.max(F.struct("year", "month", "day")).alias("d")).first())
    if row is None or row["d"] is None:
        return None
    return row["d"]["year"], row["d"]["month"], row["d"]["day"]
