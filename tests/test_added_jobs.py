"""Clean builds, catch-up, masking, baskets, user history and task health on rows made up for the tests."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from ledgerlake.jobs.runs import missed_hours_catch_up
from ledgerlake.operators.analytics import products_bought_together, user_history
from ledgerlake.operators.metrics import Rule, map_series, task_health
from ledgerlake.operators.silver import projected_files, silver_of_files
from ledgerlake.plans.layout import Warehouse
from ledgerlake.sources.bronze import mask_secrets, parse_envelopes
from tests.builders import envelope, envelopes, path, record, ts


def _file(file_id, hour, body):
    return (file_id, "s1", path("s1", 2024, 1, 11, hour), ts(f"2024-01-11 {hour:02}:00:00"), body)


def _warehouse(fmt="parquet"):
    return Warehouse(tempfile.mkdtemp(prefix="wh-"), fmt)


def test_numbers_keep_their_characters(spark):
    body = envelope([record(id=501, city="said \"id\": 7.0, then left")])
    for old, new in (('"id": 501', '"id": 501.0'), ('"unit_price": 10.0', '"unit_price": 25.50')):
        body = body.replace(old, new)
    files = envelopes(spark, [_file(1, 10, body)])
    raw = projected_files(files).first()
    assert (raw.user_id, raw.unit_price, raw.quantity) == ("501.0", "25.50", "2")
    row = silver_of_files(files).first()
    assert (row.user_id, row.unit_price, row.city) == ("501.0", 25.5, 'said "id": 7.0, then left')


def test_numbers_inside_objects_and_arrays_stay_numbers(spark):
    body = envelope([record(address={"city": 7}, state=[{"id": 2.5}], city=7)])
    raw = projected_files(envelopes(spark, [_file(1, 10, body)])).first()
    assert (raw.address, raw.state, raw.city) == ('{"city":7}', '[{"id":2.5}]', "7")


def test_secrets_are_masked_and_the_rest_stays(spark):
    body = json.dumps({"sales_data": [{"ssn": "1", "iban": None, "password": {"a": 1}, "inner": {"ssn": "2"}}, "ssn", None]})
    parsed = parse_envelopes(envelopes(spark, [_file(1, 5, body)]))
    out = json.loads(parsed.select(mask_secrets(F.col("items"), ["ssn", "iban", "password"])).first()[0])
    assert out == {"sales_data": [{"ssn": "***", "iban": None, "password": "***", "inner": {"ssn": "2"}}, "ssn", None]}


def test_products_bought_together(spark):
    sales = [("u1", "a"), ("u1", "b"), ("u1", "b"), ("u2", "a"), ("u2", "b"), ("u3", "a"), ("u4", "c"), (None, "c"), ("u4", None)]
    out = products_bought_together(spark.createDataFrame(sales, "user_id string, product_id string"))
    assert [tuple(r) for r in out.collect()] == [("a", "b", 2, 3, 2, 2 * 4 / 6)]


def test_user_history_starts_a_period_at_each_change(spark):
    jobs = [(1, "Pilot"), (3, "Pilot"), (4, None), (5, None), (9, "Pilot")]
    rows = [("u", "F", "L", "x", job, "ip", None, 2024, 1, day) for day, job in jobs]
    users = spark.createDataFrame(rows, "user_id string, firstname string, lastname string, gender string, job string, "
                                        "ip_address string, date_of_birth date, year int, month int, day int")
    out = user_history(users).orderBy("valid_from").select("job", F.dayofmonth("valid_from"), F.dayofmonth("valid_to"),
                                                           "is_current", "active_days").collect()
    assert [tuple(r) for r in out] == [("Pilot", 1, 3, False, 2), (None, 4, 8, False, 2), ("Pilot", 9, None, True, 1)]


def test_task_health(spark):
    rules = [Rule(1, r"^finish\.([^.]+)\.([^.]+)\z", "counter", "orch_task_finish", (("state", "$2"), ("task_id", "$1"))),
             Rule(2, r"^time\.([^.]+)\z", "observer", "orch_task_duration", (("task_id", "$1"),))]
    at = dt.datetime(2024, 1, 11, 5)
    samples = [("finish.t.success", "c", 3.0), ("finish.t.failed", "c", 1.0), ("finish.t.skipped", "c", 9.0),
               ("time.t", "ms", 1000.0), ("time.t", "ms", 4000.0), ("time.t", "ms", float("nan")),
               ("time.n", "ms", float("nan")), ("orch_task_finish", "c", 5.0)]
    rows = [(i, name, kind, value, at) for i, (name, kind, value) in enumerate(samples)]
    df = spark.createDataFrame(rows, "sample_id bigint, name string, metric_type string, value double, sent_at timestamp")
    out = {r.task_id: tuple(r)[4:] for r in task_health(map_series(df, rules)).collect()}
    assert out == {"t": (0.0, 3.0, 1.0, 0.0, 0.25, 1.0, 4.0), "n": (0.0, 0.0, 0.0, 0.0, None, None, None)}
