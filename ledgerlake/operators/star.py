"""Serving queries over the star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import exact_total
from ledgerlake.operators.gold import SALES_FACT

DAY = ["year", "month", "day"]

STAR_COLUMNS = [*SALES_FACT, "firstname", "lastname", "gender", "job", "city", "state",
                "country", "product_name", "date_found"]


def star_join(fact: DataFrame, users: DataFrame, locations: DataFrame, products: DataFrame,
              dates: DataFrame) -> DataFrame:
    """Resolve each fact row against the four dimensions of the same day.

    Left joins on ``[key, year, month, day]``: the dimensions are unique on
    that grain, so there is no fan-out, and a fact whose key is NULL or
    unknown keeps NULL attributes.  Join strategies are left to Spark, whose
    size-checked broadcast threshold and adaptive execution pick a broadcast
    for the small date and product dimensions and a shuffle for the rest.
    """
    u = users.select("user_id", *DAY, "firstname", "lastname", "gender", "job")
    loc = locations.select("location_id", *DAY, "city", "state", "country")
    p = products.select("product_id", *DAY, "product_name")
    d = dates.select("date_id", *DAY).distinct().withColumn("date_found", F.lit(True))
    joined = (fact.join(u, ["user_id", *DAY], "left")
              .join(loc, ["location_id", *DAY], "left")
              .join(p, ["product_id", *DAY], "left")
              .join(d, ["date_id", *DAY], "left"))
    return joined.withColumn("date_found", F.coalesce(F.col("date_found"), F.lit(False))) \
        .select(*STAR_COLUMNS)


def revenue_measures():
    return [F.count(F.lit(1)).alias("sales"),
            F.sum("quantity").alias("units"),
            F.sum("amount_spent").alias("revenue")]


def star_revenue(star: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Sales count, units and revenue per distinct combination of ``attributes`` (NULL is a value)."""
    return star.groupBy(*attributes).agg(*revenue_measures())


def revenue_by_country_product(star: DataFrame) -> DataFrame:
    """Revenue per country and product over all days, with the product's name."""
    return (star.groupBy("country", "product_id")
            .agg(F.min("product_name").alias("product_name"), *revenue_measures())
            .select("country", "product_id", "product_name", "sales", "units", "revenue"))


def revenue_cube(star: DataFrame) -> DataFrame:
    """Sales by month, country and product with every subtotal and the grand total.

    ``all_months``, ``all_countries`` and ``all_products`` tell a total from a NULL value.  Rows are
    added up per buyer first, so the eight levels are made from those sums and not from all sales.
    """
    dimensions = {"all_months": "_month", "all_countries": "country", "all_products": "product_id"}
    per_buyer = star.groupBy(F.struct("year", "month").alias("_month"), "country", "product_id", "user_id").agg(
        F.count("*").alias("sales"), F.sum("quantity").alias("units"), exact_total("amount_spent").alias("revenue"))
    cube = per_buyer.cube(*dimensions.values()).agg(
        *[(F.grouping(column) == 1).alias(name) for name, column in dimensions.items()], F.sum("sales").alias("sales"),
        F.sum("units").alias("units"), exact_total("revenue").alias("revenue"), F.countDistinct("user_id").alias("buyers"))
    return cube.where("sales > 0").select(
        *dimensions, "_month.year", "_month.month", "country", "product_id", "sales", "units", "revenue", "buyers")
