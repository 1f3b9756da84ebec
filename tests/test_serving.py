"""Stored tables, the serving catalog and revenue over the star schema, on rows made up for the tests."""

import tempfile

import pytest

from ledgerlake.operators.gold import build_gold
from ledgerlake.operators.silver import SILVER_SCHEMA, silver_of_files
from ledgerlake.operators.star import star_revenue
from ledgerlake.plans.layout import Warehouse
from ledgerlake.plans.serving import register_gold
from ledgerlake.plans.storage import read_or_empty, write_days
from tests.builders import envelope, envelopes, path, record, ts


def _silver(spark):
    items = [record(), record(), record(product_id="P2", unit_price=2.5)]
    return silver_of_files(envelopes(spark, [(1, "s", path("s", 2024, 1, 11, 10), ts("2024-01-11"), envelope(items))]))


def test_appending_never_replaces_rows(spark):
    folder = tempfile.mkdtemp(prefix="append-") + "/silver"
    for _ in range(2):
        write_days(_silver(spark), folder, mode="append")
    assert read_or_empty(spark, folder, SILVER_SCHEMA).count() == 6


def test_registering_gives_way_only_to_external_tables(spark):
    warehouse = Warehouse(tempfile.mkdtemp(prefix="wh-"))
    for name, table in build_gold(_silver(spark)).items():
        write_days(table, warehouse.gold(name))
    for _ in range(2):
        found = {r.table_name: r.row_count for r in register_gold(spark, warehouse, "serving_test").collect()}
    assert found == {"user_dim": 1, "location_dim": 1, "date_dim": 1, "product_dim": 2, "sales_fact": 2}
    spark.sql("DROP TABLE serving_test.user_dim")
    location = tempfile.mkdtemp(prefix="managed-")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS managed_test LOCATION '{location}'")
    spark.sql("CREATE TABLE managed_test.user_dim USING parquet AS SELECT 1 AS kept")
    with pytest.raises(ValueError, match="not an external table"):
        register_gold(spark, warehouse, "managed_test")
    assert spark.table("managed_test.user_dim").first().kept == 1


def test_star_revenue_adds_up_each_combination(spark):
    star = spark.createDataFrame(
        [("A", "f", 1, 2.0), ("A", "f", 2, None), ("A", None, 1, 1.0), (None, None, None, None)],
        "country string, gender string, quantity long, amount_spent double")
    assert {tuple(r) for r in star_revenue(star, ["country", "gender"]).collect()} == {
        ("A", "f", 2, 3, 2.0), ("A", None, 1, 1, 1.0), (None, None, 1, None, None)}
