"""Silver, gold and serving jobs over the landed sales envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.jobs import common
from ledgerlake.operators import analytics, buyers, gold as gold_ops
from ledgerlake.operators.dedup import keep_one
from ledgerlake.operators.silver import SILVER_COLUMNS, SILVER_SCHEMA, projected_files, silver_difference, typed_dates
from ledgerlake.operators.star import revenue_cube as cube_of
from ledgerlake.operators.star import revenue_by_country_product as revenue_rollup
from ledgerlake.operators.star import star_join as join_star
from ledgerlake.operators.star import star_revenue as revenue_by
from ledgerlake.plans.storage import write_days
from ledgerlake.session import scratch_path
from ledgerlake.sources.bronze import current_files

DAY = ["year", "month", "day"]


def silver_build(spark: SparkSession, root: str) -> DataFrame:
    """Build silver from every live bronze record, store it by event day and read it back."""
    path = scratch_path(spark, "silver")
    write_days(common.silver(spark, root), path, mode="replace")
    return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*SILVER_COLUMNS)


def record_project(spark: SparkSession, root: str) -> DataFrame:
    """The 18 silver fields of each record, raw, with everything personal dropped."""
    return projected_files(common.live_files(spark, root))


def cast_dates(spark: SparkSession, root: str) -> DataFrame:
    recs = common.records(spark, root).where(F.col("rec").isNotNull())
    dates = typed_dates()
    return recs.select("file_id", "position", dates["date_of_birth"].alias("date_of_birth"),
                       dates["event_date"].alias("event_date"))


def date_parts(spark: SparkSession, root: str) -> DataFrame:
    recs = common.records(spark, root).where(F.col("rec").isNotNull())
    event = typed_dates()["event_date"]
    return recs.select("file_id", "position", F.year(event).alias("year"),
                       F.month(event).alias("month"), F.dayofmonth(event).alias("day"))


def location_key(spark: SparkSession, root: str) -> DataFrame:
    cols = ["address", "street_address", "postal_code", "city", "state", "country"]
    return common.silver(spark, root).select(*cols, "location_id").distinct()


def date_key(spark: SparkSession, root: str) -> DataFrame:
    return (common.silver(spark, root).where(F.col("year").isNotNull())
            .select(*DAY, "date_id").distinct())


def line_amount(spark: SparkSession, root: str) -> DataFrame:
    rows = common.silver_with_position(spark, root)
    return rows.select("file_id", "position", "unit_price", "quantity",
                       gold_ops.line_amount().alias("amount_spent"))


def _stored_gold(spark: SparkSession, root: str, name: str) -> DataFrame:
    table = gold_ops.BUILDERS[name](common.silver(spark, root))
    path = scratch_path(spark, name)
    write_days(table, path, mode="replace")
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


def gold_user_dim(spark: SparkSession, root: str) -> DataFrame:
    return _stored_gold(spark, root, "gold_user_dim")


def gold_location_dim(spark: SparkSession, root: str) -> DataFrame:
    return _stored_gold(spark, root, "gold_location_dim")


def gold_date_dim(spark: SparkSession, root: str) -> DataFrame:
    return _stored_gold(spark, root, "gold_date_dim")


def gold_product_dim(spark: SparkSession, root: str) -> DataFrame:
    return _stored_gold(spark, root, "gold_product_dim")


def gold_sales_fact(spark: SparkSession, root: str) -> DataFrame:
    return _stored_gold(spark, root, "gold_sales_fact")


def dedup_keep_one(spark: SparkSession, root: str) -> DataFrame:
    """One whole silver row per user and day, the smallest by the other columns."""
    return keep_one(common.silver(spark, root), ["user_id", *DAY])


def star(spark: SparkSession, root: str) -> DataFrame:
    g = common.gold(spark, root)
    return join_star(g["gold_sales_fact"], g["gold_user_dim"], g["gold_location_dim"],
                     g["gold_product_dim"], g["gold_date_dim"])


def star_join(spark: SparkSession, root: str) -> DataFrame:
    return star(spark, root)


def star_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by(star(spark, root), ["country", "gender"])


def revenue_by_country_product(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per country and product over all days."""
    return revenue_rollup(star(spark, root))


def daily_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_sales_summary(gold_ops.sales_fact(common.silver(spark, root)))


def top_products_per_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_products_per_day(gold_ops.sales_fact(common.silver(spark, root)), 3)


def user_spend_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.user_spend_summary(gold_ops.sales_fact(common.silver(spark, root)))


def gold_silver_revenue_gap(spark: SparkSession, root: str) -> DataFrame:
    silver = common.stored_silver(spark, root)
    return analytics.revenue_gap(silver, gold_ops.sales_fact(silver))


def fact_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    g = common.gold(spark, root)
    return analytics.fact_orphan_keys(g["gold_sales_fact"], g["gold_user_dim"],
                                      g["gold_location_dim"], g["gold_product_dim"],
                                      g["gold_date_dim"])


def user_attribute_changes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.user_attribute_changes(gold_ops.user_dim(common.silver(spark, root)))


def approx_daily_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_daily_distinct_users(common.silver(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_amount_quantiles(star(spark, root), "country")


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that the same users bought, and how much more often than chance."""
    return analytics.products_bought_together(gold_ops.sales_fact(common.silver(spark, root)))


def user_history_dim(spark: SparkSession, root: str) -> DataFrame:
    """Periods of unchanged attributes of every user, from the daily user snapshots."""
    return analytics.user_history(gold_ops.user_dim(common.silver(spark, root)))


def revenue_then_and_now(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by the job that users had when they bought, and by the one they have now."""
    silver = common.stored_silver(spark, root)
    return buyers.revenue_then_and_now(gold_ops.sales_fact(silver), analytics.user_history(gold_ops.user_dim(silver)))


def revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales and revenue by month, country and product with all subtotals."""
    return cube_of(star(spark, root))


def active_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Buyers of the last 1, 7 and 30 days for every sales day, from stored daily sketches."""
    path = scratch_path(spark, "buyer-sketches")
    sketches = buyers.buyer_sketches(common.silver(spark, root))
    sketches.write.parquet(path)
    return buyers.active_buyers(spark.read.schema(sketches.schema).parquet(path))


def shopping_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Purchases of each user grouped into sessions that a pause of over six hours ends."""
    return buyers.shopping_sessions(common.records(spark, root))


def silver_version_diff(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows that came in or vanished since the start of the month of the latest write."""
    rows = common.envelopes(spark, root)
    closed = F.date_trunc("month", F.lit(rows.agg(F.max("written_at")).first()[0]))
    before, after = (current_files(files.drop("body")) for files in (rows.where(F.col("written_at") < closed), rows))
    return silver_difference(rows, before, after)
