"""Metrics jobs: map statsd samples to series, roll them up and publish them."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import metrics as ops
from ledgerlake.session import scratch_path
from ledgerlake.sources.tables import read_table


def mapped_samples(spark: SparkSession, root: str,
                   use: Callable[[DataFrame, list[ops.Rule]], DataFrame] = ops.map_series) -> DataFrame:
    """Every sample once with its series, or what ``use`` makes of the samples and the rules."""
    rules = ops.load_rules(read_table(spark, root, "metric_rules"))
    samples = ops.distinct_samples(read_table(spark, root, "metric_samples"))
    return use(samples, rules)


def metric_map(spark: SparkSession, root: str) -> DataFrame:
    return mapped_samples(spark, root).select("sample_id", "series", "labels", "kind", "matched")


def stored_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Mapped samples written once, so that several steps read them instead of repeating all rules."""
    path = scratch_path(spark, "mapped-samples")
    mapped = mapped_samples(spark, root).select("sample_id", "sent_at", "series", "labels", "kind", "matched", "value")
    mapped.write.parquet(path)
    return spark.read.schema(mapped.schema).parquet(path)


def metric_rollup(spark: SparkSession, root: str) -> DataFrame:
    return ops.rollup(stored_mapping(spark, root))


def daily_timer_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles of every timer series and day, merged from stored hourly sketches."""
    path = scratch_path(spark, "timer-sketches")
    sketches = ops.timer_sketches(mapped_samples(spark, root))
    sketches.write.parquet(path)
    daily = ops.merged_quantiles(spark.read.schema(sketches.schema).parquet(path), F.to_date("hour"))
    return daily.withColumnRenamed("period", "day")


def run_start_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Open slots, queued and running tasks and import errors when each hourly run started."""
    return ops.run_conditions(read_table(spark, root, "hourly_runs"), stored_mapping(spark, root))


def unmapped_metric_names(spark: SparkSession, root: str) -> DataFrame:
    return ops.unmapped_names(mapped_samples(spark, root))


def metric_timer_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.timer_quantiles(mapped_samples(spark, root))


def publish_metrics(spark: SparkSession, samples: DataFrame, rules: list[ops.Rule], out: str) -> DataFrame:
    """Write the hourly series table (partitioned by day) and the unmapped-names report.

    Only the columns that these need are kept of the samples, which are held as both tables read them.
    """
    samples = samples.select("sample_id", "sent_at", "name", "metric_type", "value").persist()
    mapped = ops.map_by_name(samples, rules, f"{out}/names")
    hourly = ops.hourly_rollup(mapped)
    day = {"year": F.year("hour"), "month": F.month("hour"), "day": F.dayofmonth("hour")}
    (hourly.withColumns(day).hint("rebalance", "year", "month", "day")
     .write.mode("overwrite").partitionBy("year", "month", "day").parquet(f"{out}/series_hourly"))
    ops.unmapped_names(mapped).write.mode("overwrite").parquet(f"{out}/unmapped_names")
    samples.unpersist()
    stored = spark.read.schema(hourly.schema).parquet(f"{out}/series_hourly")
    return stored.select("hour", "series", "labels", "kind", "samples", "value_sum",
                         "last_value", "q50", "q90", "q99")


def metrics_export(spark: SparkSession, root: str) -> DataFrame:
    """The whole metrics job: hourly per-series table plus unmapped names, both stored."""
    return mapped_samples(spark, root, partial(publish_metrics, spark, out=scratch_path(spark, "metrics")))


def task_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Starts, outcomes and run times of every orchestrated task per day."""
    return ops.task_health(stored_mapping(spark, root))
