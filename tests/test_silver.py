import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.operators.silver import SILVER_COLUMNS, build_silver
from ledgerlake.sources.bronze import envelope_records
from tests.builders import DROP, envelope, envelopes, path, record, ts

EMPTY_MD5 = "d41d8cd98f00b204e9800998ecf8427e"


def _silver(spark, records):
    rows = [(1, "s1", path("s1", 2024, 1, 11, 10), ts("2024-01-11 10:00:00"), envelope(records))]
    return build_silver(envelope_records(envelopes(spark, rows)))


def test_silver_has_23_columns_and_drops_personal_fields(spark):
    out = _silver(spark, [record()])
    assert out.columns == SILVER_COLUMNS
    assert "password" not in out.columns and "ssn" not in out.columns


def test_text_numbers_wrong_types_and_missing_keys(spark):
    recs = [record(postal_code=501), record(job=True), record(city=DROP),
            record(postal_code="00501", job=" Pilot ")]
    out = _silver(spark, recs).select("postal_code", "job", "city").collect()
    assert out[0].postal_code == "501"
    assert out[1].job is None
    assert out[2].city is None
    assert out[3].postal_code == "00501" and out[3].job == " Pilot "


def test_event_dates_with_and_without_fraction_and_junk(spark):
    recs = [record(event_ts="2024-11-01 23:59:59"), record(event_ts="2024-11-01 23:59:59.5"),
            record(event_ts="junk"), record(event_ts="2024-02-30 10:00:00"),
            record(dob="2023-02-30"), record(dob="1987")]
    out = _silver(spark, recs).select("event_ts", "year", "month", "day", "date_of_birth").collect()
    assert out[0].event_ts == dt.date(2024, 11, 1) == out[1].event_ts
    assert (out[0].year, out[0].month, out[0].day) == (2024, 11, 1)
    assert out[2].event_ts is None and out[2].year is None
    assert out[3].event_ts is None
    assert out[4].date_of_birth is None and out[5].date_of_birth is None
    assert out[0].date_of_birth == dt.date(1980, 2, 29)


def test_location_and_date_keys_collide_as_stored(spark):
    none = dict(address=None, street_address=None, postal_code=None, city=None, state=None,
                country=None)
    recs = [record(**none), record(city="ab", state="c"), record(city="a", state="bc"),
            record(event_ts="2024-01-11 01:00:00"), record(event_ts="2024-11-01 01:00:00")]
    out = _silver(spark, recs).select("location_id", "date_id").collect()
    assert out[0].location_id == EMPTY_MD5
    assert out[1].location_id == out[2].location_id
    assert out[3].date_id == out[4].date_id
    import hashlib
    assert out[3].date_id == hashlib.md5(b"2024111").hexdigest()


def test_prices_and_quantities_are_typed(spark):
    recs = [record(unit_price=24.99, quantity=3), record(unit_price="24.99", quantity=2.0),
            record(unit_price=None, quantity=2.5)]
    out = _silver(spark, recs).select("unit_price", "quantity").collect()
    assert (out[0].unit_price, out[0].quantity) == (24.99, 3)
    assert (out[1].unit_price, out[1].quantity) == (None, 2)
    assert (out[2].unit_price, out[2].quantity) == (None, None)


def test_non_objects_give_no_silver_rows(spark):
    assert _silver(spark, [record(), 5, "x", None]).count() == 1
    assert _silver(spark, []).where(F.lit(True)).count() == 0
