"""Jobs over small stored tables; every row is made up for the tests."""

import json

import pytest

from ledgerlake.jobs import bronze, runs
from ledgerlake.operators.gold import location_dim, product_dim
from ledgerlake.operators.silver import silver_of_files
from tests.builders import envelope, envelopes, path, record, ts


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    early = [record(), record(unit_price=9.0, city="Aville"), record(id="u2", product_id="P002", unit_price=5.0, quantity=3)]
    files = [(1, "s1", path("s1", 2024, 1, 11, 9), ts("2024-01-11 09:00:00"), envelope(early)),
             (2, "s1", path("s1", 2024, 1, 11, 10), ts("2024-01-11 10:00:00"), envelope([record()])),
             (3, "s1", path("s1", 2024, 1, 11, 10), ts("2024-01-11 11:00:00"), envelope([record(id="u3"), 7])),
             (4, "s1", path("s1", 2024, 1, 10, 10), ts("2024-01-10 10:00:00"), envelope([record(event_ts="2024-01-10 10:00:00")]))]
    tables = {
        "sales_envelopes": envelopes(spark, files),
        "api_responses": spark.createDataFrame(
            [(1, ts("2024-01-11 09:00:00"), 200, json.dumps([{"id": "u1", "age": 4}, 5])), (2, ts("2024-01-11 10:00:00"), 503, "busy")],
            "response_id long, requested_at timestamp, http_status int, body string"),
        "batch_draws": spark.createDataFrame(
            [(1, "P001", 2, ts("2024-01-11 09:00:00")), (1, "P002", 4, ts("2024-01-11 09:01:00"))],
            "response_id long, product_id string, quantity long, drawn_at timestamp"),
        "product_catalog": spark.createDataFrame(
            [("P001", "Lamp", 10.0), ("P002", "Desk", 99.5)], "product_id string, product_name string, unit_price double"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_responses_are_parsed_element_by_element(spark, root):
    out = bronze.api_response_parse(spark, root)
    assert _rows(out, "response_id", "position", "parsed", "is_object", "n_keys", "user_id") == [
        (1, 0, True, True, 2, "u1"), (1, 1, True, False, None, None), (2, None, False, None, None, None)]


def test_records_of_a_batch_get_the_last_draw_and_its_price(spark, root):
    out = bronze.catalog_enrich(spark, root)
    assert _rows(out, "position", "user_id", "product_id", "quantity", "product_name", "unit_price") == [
        (0, "u1", "P002", 4, "Desk", 99.5), (1, None, "P002", 4, "Desk", 99.5)]


def test_live_bronze_is_written_and_read_by_hour_and_day(spark, root):
    assert _rows(bronze.bronze_write(spark, root), "file_id", "n_records") == [(1, 3), (3, 2), (4, 1)]
    assert bronze.bronze_read_hour(spark, root).count() == 2
    assert bronze.bronze_scan_day(spark, root).count() == 5


def test_dimensions_keep_the_smallest_row_of_a_key(spark, root):
    silver = silver_of_files(spark.read.parquet(f"{root}/sales_envelopes.parquet").where("file_id = 1"))
    assert _rows(product_dim(silver), "product_id", "unit_price") == [("P001", 9.0), ("P002", 5.0)]
    assert _rows(location_dim(silver), "address", "city", "day") == [("1 Main St, Town", "Aville", 11), ("1 Main St, Town", "Town", 11)]


def test_a_query_over_the_last_day_is_loaded_as_gold(spark, root):
    out = runs.gold_load(spark, root)
    assert _rows(out, "product_id", "sales", "units", "revenue") == [("P001", 3, 6, 58.0), ("P002", 1, 3, 15.0)]
