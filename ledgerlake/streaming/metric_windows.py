"""Per-minute metric windows over a stream of statsd samples.

Samples that reached the relay over ten minutes after they were sent are dropped.  So once the
relay's clock, the latest ``received_at`` seen, is eleven minutes past the start of a window,
no sample can fall in it any more: the window is closed, written once and never touched again.
Samples of the windows still open are all that is kept between micro-batches.

Micro-batches must follow ``received_at``: what comes in later for a closed window is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.metrics import Rule, label_key, map_series
from ledgerlake.plans.storage import read_or_empty

WINDOW = "1 minute"
LATENESS = "INTERVAL '10' MINUTE"
#: How far the relay's clock is past the start of a window when it closes: the lateness and the window itself.
CLOSES_AFTER = "INTERVAL '11' MINUTE"
KEYS = ["window_start", "series", "label_list", "kind"]


def accepted_samples(samples: DataFrame, rules: list[Rule]) -> DataFrame:
    """Counter and timer samples in time, with their series and window; timers in seconds."""
    kept = samples.where(F.expr(f"received_at - sent_at <= {LATENESS}"))
    mapped = map_series(kept, rules).where(F.col("kind").isin("counter", "observer"))
    value = F.when(F.col("kind") == "observer", F.col("value") / 1000.0).otherwise(F.col("value"))
    return mapped.select("sample_id", "received_at", F.window("sent_at", WINDOW)["start"].cast("timestamp_ntz").alias("window_start"),
                         "series", label_key().alias("label_list"), "kind", value.alias("value"))


def _windows(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("samples"), F.sum(F.when(~F.isnan("value"), F.col("value"))).alias("value_sum"))


class WindowRollup:
    """The window table of one stream: closed windows by day and micro-batch, and the samples of open ones.

    Two folders take turns in holding the open samples.  A micro-batch reads the one that the
    micro-batch before it wrote and writes the other, so it can be repeated.
    """

    def __init__(self, spark: SparkSession, rules: list[Rule], samples_schema: T.StructType, out_dir: str):
        self.spark = spark
        self.rules = rules
        self.closed = f"{out_dir}/windows"
        self.open = f"{out_dir}/open"
        self.schema = accepted_samples(spark.createDataFrame([], samples_schema), rules).schema

    def _open_samples(self, turn: int) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("batch", T.LongType())])
        return read_or_empty(self.spark, f"{self.open}/{turn % 2}", schema)

    def process(self, batch: DataFrame, number: int) -> None:
        """Close the windows that this micro-batch moves the relay's clock past."""
        before = self._open_samples(number - 1).drop("batch")
        clock = before.agg(F.max("received_at")).first()[0]
        new = accepted_samples(batch, self.rules)
        if clock is not None:
            new = new.where(F.col("window_start") + F.expr(CLOSES_AFTER) > F.lit(clock))
        rows = before.unionByName(new).dropDuplicates(["sample_id"]).persist()
        clock = rows.agg(F.max("received_at")).first()[0]
        over = F.col("window_start") + F.expr(CLOSES_AFTER) <= F.lit(clock)
        closed = _windows(rows.where(over)).withColumns({"day": F.to_date("window_start"), "batch": F.lit(number)})
        (closed.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch").parquet(self.closed))
        rows.where(~over).withColumn("batch", F.lit(number).cast("long")).write.mode("overwrite").parquet(f"{self.open}/{number % 2}")
        rows.unpersist()

    def run(self, samples: DataFrame, checkpoint: str) -> None:
        """Take in everything that has arrived in the stream since the last run, then stop."""
        query = (samples.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def closed_windows(self) -> DataFrame:
        """Windows that can't change any more."""
        schema = _windows(self.spark.createDataFrame([], self.schema)).schema
        return read_or_empty(self.spark, self.closed, schema).select(*schema.names)

    def windows(self) -> DataFrame:
        """Every window so far: the closed ones, and open ones with the samples they have by now."""
        both = self._open_samples(0).unionByName(self._open_samples(1))
        last = both.agg(F.max("batch")).first()[0]
        return self.closed_windows().unionByName(_windows(both.where(F.col("batch") == F.lit(last)))).select(
            "window_start", "series", F.map_from_entries("label_list").alias("labels"), "kind", "samples", "value_sum")
