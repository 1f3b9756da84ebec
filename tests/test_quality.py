from ledgerlake.operators import quality
from ledgerlake.operators.silver import SILVER_SCHEMA


def _silver(spark, prices):
    rows = []
    for i, price in enumerate(prices):
        row = [None] * len(SILVER_SCHEMA.fields)
        values = {"user_id": f"u{i}", "product_id": "P1", "date_id": "k", "unit_price": price,
                  "year": 2024, "month": 1, "day": 1}
        for j, f in enumerate(SILVER_SCHEMA.fields):
            row[j] = values.get(f.name)
        rows.append(row)
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def test_only_negative_prices_fail_the_range_rule(spark):
    df = _silver(spark, [0.0, None, float("nan"), -0.01])
    got = {(r.expectation, r.column_name): (r.unexpected, r.success)
           for r in quality.daily_checks(df).collect()}
    assert got[("between", "unit_price")] == (1, False)
    assert got[("not_null", "event_ts")] == (4, False)
    assert got[("not_null", "user_id")] == (0, True)


def test_suite_on_empty_day_passes(spark):
    out = quality.suite(_silver(spark, [])).collect()
    assert len(out) == 5 and all(r.success and r.unexpected == 0 for r in out)


def test_alerts_carry_no_values(spark):
    alerts = quality.quality_alerts(quality.daily_checks(_silver(spark, [-1.0])))
    assert set(alerts.columns) == {"alert_type", "year", "month", "day", "expectation",
                                   "column_name", "file_id"}
    assert alerts.count() == 2
