"""Crew-list jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import crew
from ledgerlake.sources.tables import read_table


def payload_fallback(spark: SparkSession, root: str) -> DataFrame:
    out = crew.with_fallback(read_table(spark, root, "crew_payloads"))
    return out.select("payload_id", "used_default", "number",
                      F.size("people").cast("int").alias("people"))


def fanout_format(spark: SparkSession, root: str) -> DataFrame:
    read = crew.read_payloads(read_table(spark, root, "crew_payloads")).where(F.col("usable"))
    lines = crew.fan_out(read.select("payload_id", F.col("body_people").alias("people")))
    return lines.select("payload_id", "position", "name", "craft", "line")


def crew_listing(spark: SparkSession, root: str) -> DataFrame:
    lines = crew.fan_out(crew.with_fallback(read_table(spark, root, "crew_payloads")))
    return lines.select("payload_id", "used_default", "position", "name", "craft", "line")
