"""Small hand-made inputs for the tests. Every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.contract import CONTRACT_FIELDS

ENVELOPE_SCHEMA = "file_id bigint, source string, path string, written_at timestamp_ntz, body string"


def record(**overrides) -> dict:
    """A record that passes every contract rule (fake person on example.com), with overrides."""
    base = {name: f"v-{name}" for name in CONTRACT_FIELDS}
    base.update({
        "id": "00000000-0000-4000-8000-000000000001",
        "uuid": "00000000000040008000000000000001",
        "email": "jane.doe@example.com", "company_email": None,
        "prefix": None, "suffix": None, "cell": None,
        "latitude": 12.5, "longitude": -3.25, "age": 41, "dob": "1980-02-29",
        "ipv4": "10.0.0.1", "ipv6": "2001:db8::1",
        "url": "https://example.com/a", "picture": "http://example.com/p.png",
        "avatar": "https://example.com/a.png",
        "first_name": "Jane", "last_name": "Doe", "gender": "female", "job": "Pilot",
        "address": "1 Main St, Town", "street_address": "1 Main St", "city": "Town",
        "state": "North", "postal_code": "00501", "country": "Nowhere",
        "quantity": 2, "product_id": "P001", "product_name": "Widget", "unit_price": 10.0,
        "event_ts": "2024-01-11 10:00:00.123456",
    })
    for key, value in overrides.items():
        if value is DROP:
            base.pop(key, None)
        else:
            base[key] = value
    return base


DROP = object()


def envelope(records) -> str:
    return json.dumps({"sales_data": records})


def path(source: str, y: int, m: int, d: int, h: int) -> str:
    return f"sales_data/source={source}/year={y}/month={m}/day={d}/hour={h}.json"


def envelopes(spark: SparkSession, rows) -> DataFrame:
    """rows: (file_id, source, path, written_at, body)."""
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
