"""Gold: a daily star schema built from silver.

Each dimension is a daily snapshot: a key that appears on three days has
three rows, and every gold grain includes ``year, month, day``.  Within a
day, one whole row per key survives, the smallest by the remaining columns
(ascending, NULLs last), so a multi-day build equals the union of daily
builds.  The fact keeps one purchase per user, product, date key and
location per day: a repeated purchase is dropped, not summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.dedup import keep_one
from ledgerlake.operators.silver import with_day

DAY = ["year", "month", "day"]

USER_DIM = ["user_id", "firstname", "lastname", "gender", "job", "ip_address", "date_of_birth", *DAY]
LOCATION_DIM = ["location_id", "address", "street_address", "city", "state", "country",
                "postal_code", *DAY]
DATE_DIM = ["date_id", *DAY]
PRODUCT_DIM = ["product_id", "product_name", "unit_price", *DAY]
FACT_KEYS = ["user_id", "product_id", "date_id", "location_id"]
SALES_FACT = [*FACT_KEYS, "quantity", "unit_price", "amount_spent", *DAY]

GOLD_TABLES = ("gold_user_dim", "gold_location_dim", "gold_date_dim", "gold_product_dim",
               "gold_sales_fact")


def line_amount(unit_price: str = "unit_price", quantity: str = "quantity"):
    """Amount spent on a line: unrounded, NULL if either input is NULL."""
    return F.col(unit_price) * F.col(quantity)


def user_dim(silver: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    return keep_one(with_day(silver).select(*per, *USER_DIM), [*per, "user_id", *DAY])


def location_dim(silver: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    return keep_one(with_day(silver).select(*per, *LOCATION_DIM), [*per, "location_id", *DAY])


def date_dim(silver: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    return with_day(silver).select(*per, *DATE_DIM).distinct()


def product_dim(silver: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    return keep_one(with_day(silver).select(*per, *PRODUCT_DIM), [*per, "product_id", *DAY])


def sales_fact(silver: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    rows = with_day(silver).select(*per, *FACT_KEYS, "quantity", "unit_price", *DAY)
    kept = keep_one(rows, [*per, *FACT_KEYS, *DAY], order=["quantity", "unit_price"])
    return kept.withColumn("amount_spent", line_amount()).select(*per, *SALES_FACT)


#: Each table is built on its own for every value of the further columns ``per``, such as a run.
BUILDERS = {
    "gold_user_dim": user_dim,
    "gold_location_dim": location_dim,
    "gold_date_dim": date_dim,
    "gold_product_dim": product_dim,
    "gold_sales_fact": sales_fact,
}


def build_gold(silver: DataFrame) -> dict[str, DataFrame]:
    """All five gold tables of the given silver rows."""
    return {name: build(silver) for name, build in BUILDERS.items()}
