"""Whole-flow jobs: hourly run, day backfill, append replay, serving catalog, gold load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.jobs import common
from ledgerlake.jobs.bronze import land_responses
from ledgerlake.operators.gold import build_gold
from ledgerlake.operators.silver import SILVER_SCHEMA, silver_of_files
from ledgerlake.plans import runs, serving
from ledgerlake.plans.erasure import erase_inactive
from ledgerlake.plans.layout import Warehouse
from ledgerlake.plans.storage import read_or_empty, write_days
from ledgerlake.session import scratch_path
from ledgerlake.sources.bronze import landed_files, with_path_parts
from ledgerlake.sources.tables import read_table


def _latest_path_hour(files: DataFrame) -> dt.datetime | None:
    parts = with_path_parts(files.select("path"))
    row = parts.agg(F.max(F.struct("year", "month", "day", "hour")).alias("h")).first()
    if row is None or row["h"] is None:
        return None
    h = row["h"]
    return dt.datetime(h["year"], h["month"], h["day"], h["hour"])


def hourly_sales_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the hourly flow for the latest landed hour into a fresh warehouse."""
    files = common.live_files(spark, root)
    hour = _latest_path_hour(files) or dt.datetime(1970, 1, 1)
    return runs.hourly_run(spark, files, hour, Warehouse(scratch_path(spark, "warehouse")))


def day_backfill_replace(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild silver and gold for every event day present, replacing those partitions."""
    return runs.backfill_days(spark, common.live_files(spark, root), None, None,
                              Warehouse(scratch_path(spark, "warehouse")))


def append_mode_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay the run log in append mode; per event day: runs, silver rows and fact rows."""
    return runs.append_replay(spark, common.live_files(spark, root),
                              read_table(spark, root, "hourly_runs"),
                              Warehouse(scratch_path(spark, "warehouse")))


def serving_catalog_register(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the five gold tables, then register them in the analytics database."""
    warehouse = Warehouse(scratch_path(spark, "warehouse"))
    for name, table in common.gold(spark, root).items():
        write_days(table, warehouse.gold(name), mode="replace")
    return serving.register_gold(spark, warehouse)


def gold_load(spark: SparkSession, root: str) -> DataFrame:
    """Store silver, then load the latest day's sales fact through a caller-supplied SQL query."""
    warehouse = Warehouse(scratch_path(spark, "warehouse"))
    write_days(common.silver(spark, root), warehouse.silver, mode="replace")
    stored = read_or_empty(spark, warehouse.silver, SILVER_SCHEMA)
    day = common.latest_day(stored) or (1970, 1, 1)
    return serving.load_gold(spark, warehouse.silver, *day, DAILY_REVENUE_SQL,
                             warehouse.gold("gold_daily_product_revenue"))


# A caller's gold query: revenue per product over one silver day.
DAILY_REVENUE_SQL = """
SELECT product_id, count(*) AS sales, sum(quantity) AS units,
       sum(unit_price * quantity) AS revenue, year, month, day
FROM {src}
GROUP BY product_id, year, month, day
"""


def missed_hours_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """Load what covered files give, then catch up on the files that no successful run took in."""
    warehouse = Warehouse(scratch_path(spark, "warehouse"))
    files, log = common.live_files(spark, root), read_table(spark, root, "hourly_runs")
    rows = runs.covered_rows(files, log, warehouse)
    runs.load_files(spark, runs.with_coverage(files, log).where("covered"), warehouse, rows.where("covered"))
    return runs.catch_up(spark, files, log, warehouse, rows)


def inactive_user_erasure(spark: SparkSession, root: str, days: int = 60) -> DataFrame:
    """Store silver and gold, then erase users who have bought nothing for ``days`` days from every layer."""
    warehouse = Warehouse(scratch_path(spark, "warehouse"))
    files = common.live_files(spark, root)
    write_days(silver_of_files(files), warehouse.silver)
    for name, table in build_gold(read_or_empty(spark, warehouse.silver, SILVER_SCHEMA)).items():
        write_days(table, warehouse.gold(name))
    return erase_inactive(spark, files, warehouse, days)


def api_to_star_run(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Land captured API responses, read the landed files back and load them up to the star schema."""
    warehouse = Warehouse(scratch_path(spark, "warehouse"), fmt)
    land_responses(spark, root, warehouse.bronze)
    return runs.load_files(spark, landed_files(spark, warehouse.bronze), warehouse)
