import json

from pyspark.sql import functions as F

from ledgerlake.operators import crew

SCHEMA = "payload_id bigint, fetched_at timestamp_ntz, http_status int, body string"


def _payloads(spark):
    ok = json.dumps({"message": "success", "number": 3,
                     "people": [{"craft": "A", "name": "X"}, {"craft": None, "name": "Y"}]})
    return spark.createDataFrame([
        (1, None, 200, ok), (2, None, 503, "Service Unavailable"),
        (3, None, 200, '{"number": 2, "people": [{"craft"'), (4, None, 200, '{"number": 1}'),
        (5, None, 200, json.dumps({"number": 0, "people": []})),
    ], SCHEMA)


def test_fallback_uses_defaults_when_unusable(spark):
    out = crew.with_fallback(_payloads(spark)).select(
        "payload_id", "used_default", "number", F.size("people").alias("n")).orderBy("payload_id")
    assert [tuple(r) for r in out.collect()] == [
        (1, False, 3, 2), (2, True, 12, 12), (3, True, 12, 12), (4, True, 12, 12), (5, False, 0, 0)]


def test_fan_out_writes_one_line_per_person(spark):
    lines = crew.fan_out(crew.with_fallback(_payloads(spark))).where(F.col("payload_id") == 1) \
        .orderBy("position").collect()
    assert [r.line for r in lines] == [
        "X is currently in space flying on the A! Hello! :)",
        "Y is currently in space flying on the None! Hello! :)"]
