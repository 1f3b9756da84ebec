"""Erasure of people who stopped buying, from every layer of a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.gold import BUILDERS, GOLD_TABLES
from ledgerlake.operators.silver import SILVER_COLUMNS, silver_of_files
from ledgerlake.plans.layout import Warehouse
from ledgerlake.plans.runs import staged
from ledgerlake.plans.storage import replace_days
from ledgerlake.sources.bronze import without_records

DAY = ["year", "month", "day"]


def inactive_users(silver: DataFrame, days: int) -> DataFrame:
    """Users whose latest event day lies more than ``days`` before the latest one of all: user_id.

    Users without an event day are never inactive.
    """
    latest = silver.agg(F.max("event_ts").alias("latest"))
    last = silver.where("user_id IS NOT NULL").groupBy("user_id").agg(F.max("event_ts").alias("last"))
    return last.join(F.broadcast(latest), F.date_diff("latest", "last") > days).select("user_id")


def erase_inactive(spark: SparkSession, files: DataFrame, warehouse: Warehouse, days: int) -> DataFrame:
    """Erase all records of inactive users from the warehouse, whose tables were built from ``files``.

    ``files`` are the live bronze files.  Bronze is written anew as a table of the same columns, with
    one file a path; it takes the place of the old bronze, which the caller deletes.  Only silver and
    gold partitions of days that lose rows are replaced.  Returns one row for each of these days, with
    the users erased and the silver and fact rows before and after.  Rows without a day form one day,
    of which gold holds nothing.
    """
    rows = silver_of_files(files, extra=["file_id", "position"])
    rows = staged(rows, warehouse)
    users = staged(inactive_users(rows, days), warehouse).withColumn("erased", F.lit(True))
    rows = rows.join(users, "user_id", "left").withColumn("erased", F.col("erased").isNotNull())

    places = rows.where("erased").groupBy("file_id").agg(F.collect_set("position").alias("positions"))
    (files.join(places, "file_id", "left").withColumn("body", without_records(F.col("body"), F.col("positions")))
     .select(*files.columns).write.parquet(warehouse.bronze))

    lost = staged(rows.groupBy(*DAY).agg(
        F.countDistinct(F.when(F.col("erased"), F.col("user_id"))).alias("users_erased"),
        F.count("*").alias("silver_before"), F.count_if(~F.col("erased")).alias("silver_after")).where("users_erased > 0"), warehouse)
    touched = [tuple(day) for day in lost.select(*DAY).collect()]
    same_day = [F.col(f"rows.{part}").eqNullSafe(F.col(f"lost.{part}")) for part in DAY]
    day_rows = staged(rows.alias("rows").join(lost.alias("lost"), same_day, "left_semi").select(*SILVER_COLUMNS, "erased"), warehouse)
    kept = day_rows.where("NOT erased").drop("erased")
    filled = {tuple(day) for day in lost.where("silver_after > 0").select(*DAY).collect()}
    replace_days(kept, warehouse.silver, touched, filled)
    dated = [day for day in touched if None not in day]
    for name in GOLD_TABLES:
        replace_days(BUILDERS[name](kept), warehouse.gold(name), dated, filled)

    fact = BUILDERS["gold_sales_fact"]
    for when, table in (("before", day_rows.drop("erased")), ("after", kept)):
        lost = lost.join(fact(table).groupBy(*DAY).agg(F.count("*").alias(f"fact_{when}")), DAY, "left").fillna(0, [f"fact_{when}"])
    return lost.select(*DAY, "users_erased", "silver_before", "silver_after", "fact_before", "fact_after")
