"""Reports over silver and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import exact_total
from ledgerlake.operators.silver import with_day

DAY = ["year", "month", "day"]

# Attributes of the user dimension compared between consecutive active days, in order.
USER_ATTRIBUTES = ["firstname", "lastname", "gender", "job", "ip_address", "date_of_birth"]


def _day_date():
    return F.make_date("year", "month", "day")


def daily_sales_summary(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units"),
        F.sum("amount_spent").alias("revenue"),
        F.countDistinct("user_id").alias("users"), F.countDistinct("product_id").alias("products")))


def top_products_per_day(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the highest revenue per day (NULL revenue last, ties by id)."""
    per_product = (fact.where(F.col("product_id").isNotNull())
                   .groupBy(*DAY, "product_id")
                   .agg(exact_total("amount_spent").alias("revenue"), F.sum("quantity").alias("units")))
    order = Window.partitionBy(*DAY).orderBy(F.col("revenue").desc_nulls_last(),
                                             F.col("product_id").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(*DAY, F.col("rank").cast("int"), "product_id", "revenue", "units")


def user_spend_summary(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("user_id").isNotNull())
            .withColumn("_day", _day_date())
            .groupBy("user_id").agg(
                F.countDistinct("_day").alias("days"), F.count(F.lit(1)).alias("purchases"),
                F.sum("quantity").alias("units"), F.sum("amount_spent").alias("revenue"),
                F.min("_day").alias("first_day"), F.max("_day").alias("last_day")))


def revenue_gap(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Per day, silver revenue against gold revenue; the gap is what repeated purchases drop."""
    s = with_day(silver).groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("silver_rows"), exact_total(F.col("unit_price") * F.col("quantity")).alias("silver_revenue"))
    g = fact.groupBy(*DAY).agg(F.count(F.lit(1)).alias("fact_rows"), exact_total("amount_spent").alias("gold_revenue"))
    joined = s.join(g, DAY, "full").fillna(0, subset=["silver_rows", "fact_rows"])
    gap = F.coalesce("silver_revenue", F.lit(0.0)) - F.coalesce("gold_revenue", F.lit(0.0))
    return joined.select(*DAY, "silver_rows", "fact_rows", "silver_revenue", "gold_revenue", gap.alias("gap"))


def fact_orphan_keys(fact: DataFrame, users: DataFrame, locations: DataFrame,
                     products: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact rows whose key finds no dimension row of the same day, per dimension and day."""
    checks = [("user", "user_id", users), ("location", "location_id", locations),
              ("product", "product_id", products), ("date", "date_id", dates)]
    parts = []
    for name, key, dim in checks:
        keys = dim.select(key, *DAY).distinct()
        orphans = fact.select(key, *DAY).join(keys, [key, *DAY], "left_anti")
        parts.append(orphans.groupBy(*DAY).agg(F.count(F.lit(1)).alias("orphans"))
                     .select(F.lit(name).alias("dimension"), *DAY, "orphans"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def user_attribute_changes(users: DataFrame) -> DataFrame:
    """Consecutive active days of a user whose dimension attributes differ."""
    rows = users.where(F.col("user_id").isNotNull()).withColumn("to_day", _day_date())
    order = Window.partitionBy("user_id").orderBy("to_day")
    prev = {c: F.lag(c).over(order) for c in USER_ATTRIBUTES}
    rows = rows.select("user_id", "to_day", F.lag("to_day").over(order).alias("from_day"),
                       *USER_ATTRIBUTES, *[prev[c].alias(f"_prev_{c}") for c in USER_ATTRIBUTES])
    changed = F.array_compact(F.array(*[
        F.when(~F.equal_null(F.col(c), F.col(f"_prev_{c}")), F.lit(c)) for c in USER_ATTRIBUTES]))
    return (rows.where(F.col("from_day").isNotNull())
            .withColumn("changed", changed)
            .where(F.size("changed") > 0)
            .select("user_id", "from_day", "to_day", "changed"))


def approx_daily_distinct_users(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying users per day (relative std. error ``rsd``)."""
    return (with_day(silver).groupBy(*DAY)
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")))


def approx_amount_quantiles(star: DataFrame, group: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of ``amount_spent`` per group, at rank error n/accuracy.

    Each estimate is a value of the group; groups below ``accuracy / 2`` rows
    are answered exactly (rank ``ceil(q * n)``).  Memory per group is bounded
    by the sketch, not by the group's size.
    """
    amount = F.col("amount_spent")
    rows = star.where(amount.isNotNull() & ~F.isnan(amount))
    qs = F.percentile_approx("amount_spent", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return out.select(group, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Per pair of products with common buyers: how many, and the lift over independent purchases.

    Users with the same set of products count as one basket with a weight, so pairs are made
    once per distinct basket, however many users share it.
    """
    bought = fact.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    baskets = (bought.groupBy("user_id").agg(F.array_sort(F.collect_set("product_id")).alias("basket"))
               .groupBy("basket").agg(F.count(F.lit(1)).alias("users")))
    items = baskets.select("basket", "users", F.posexplode("basket").alias("place", "product_a"))
    buyers = items.groupBy(F.col("product_a").alias("product")).agg(F.sum("users").alias("n"))
    later = F.slice("basket", F.col("place") + 2, F.size("basket"))
    pairs = (items.select("users", "product_a", F.explode(later).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("users").alias("buyers")))
    everyone = baskets.agg(F.sum("users")).scalar()
    lift = F.col("buyers").cast("double") * everyone / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    return (pairs.join(buyers.select(F.col("product").alias("product_a"), F.col("n").alias("buyers_a")), "product_a")
            .join(buyers.select(F.col("product").alias("product_b"), F.col("n").alias("buyers_b")), "product_b")
            .select("product_a", "product_b", "buyers", "buyers_a", "buyers_b", lift.alias("lift")))


def user_history(users: DataFrame) -> DataFrame:
    """One row per user and period of equal attributes on successive active days.

    A period lasts until the day before the next one starts; the last has no end.
    """
    by_day = Window.partitionBy("user_id").orderBy("_day")
    state = F.struct(*USER_ATTRIBUTES)
    rows = users.where(F.col("user_id").isNotNull()).withColumns({"_day": _day_date(), "_state": state})
    starts = (~F.equal_null(F.col("_state"), F.lag("_state").over(by_day))).cast("int")
    rows = rows.withColumn("_starts", starts).withColumn("_period", F.sum("_starts").over(by_day))
    periods = rows.groupBy("user_id", "_period").agg(
        F.min_by("_state", "_day").alias("_state"), F.min("_day").alias("valid_from"),
        F.count(F.lit(1)).alias("active_days"))
    following = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("valid_from"))
    return (periods.withColumn("valid_to", F.date_sub(following, 1))
            .select("user_id", "_state.*", "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), "active_days"))
