import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from ledgerlake.operators import analytics
from ledgerlake.operators.dedup import keep_one
from ledgerlake.operators.gold import build_gold
from ledgerlake.operators.silver import build_silver
from ledgerlake.operators.star import revenue_by_country_product, star_join
from ledgerlake.sources.bronze import envelope_records
from tests.builders import envelope, envelopes, path, record, ts


def _gold(spark, records):
    rows = [(1, "s1", path("s1", 2024, 1, 11, 10), ts("2024-01-11 10:00:00"), envelope(records))]
    return build_gold(build_silver(envelope_records(envelopes(spark, rows))))


def test_keep_one_takes_smallest_with_nulls_last(spark):
    df = spark.createDataFrame([("u", None), ("u", "b"), ("u", "a"), (None, "z"), (None, "y")],
                               "k string, v string")
    out = {r.k: r.v for r in keep_one(df, ["k"]).collect()}
    assert out == {"u": "a", None: "y"}


def test_user_on_two_days_gives_two_rows_and_one_per_day(spark):
    recs = [record(event_ts="2024-01-11 10:00:00", job="b"),
            record(event_ts="2024-01-11 11:00:00", job="a"),
            record(event_ts="2024-01-12 00:10:00", job="c")]
    users = _gold(spark, recs)["gold_user_dim"].orderBy("day").collect()
    assert [(u.day, u.job) for u in users] == [(11, "a"), (12, "c")]


def test_repeat_purchase_is_dropped_not_summed(spark):
    recs = [record(quantity=5, unit_price=10.0), record(quantity=2, unit_price=10.0)]
    fact = _gold(spark, recs)["gold_sales_fact"].collect()
    assert len(fact) == 1
    assert (fact[0].quantity, fact[0].amount_spent) == (2, 20.0)


def test_colliding_date_keys_stay_two_days_without_fan_out(spark):
    recs = [record(event_ts="2024-01-11 10:00:00"), record(event_ts="2024-11-01 10:00:00")]
    g = _gold(spark, recs)
    assert g["gold_date_dim"].count() == 2
    star = star_join(g["gold_sales_fact"], g["gold_user_dim"], g["gold_location_dim"],
                     g["gold_product_dim"], g["gold_date_dim"])
    rows = star.collect()
    assert len(rows) == 2 and all(r.date_found for r in rows)


def test_null_user_keeps_fact_with_null_attributes(spark):
    recs = [record(id=None), record()]
    g = _gold(spark, recs)
    star = star_join(g["gold_sales_fact"], g["gold_user_dim"], g["gold_location_dim"],
                     g["gold_product_dim"], g["gold_date_dim"])
    rows = {r.user_id: r for r in star.collect()}
    assert rows[None].firstname is None and rows[None].country == "Nowhere"
    assert rows["00000000-0000-4000-8000-000000000001"].firstname == "Jane"


def test_revenue_by_country_product_matches_pandas(spark):
    recs = []
    for i in range(30):
        recs.append(record(id=f"00000000-0000-4000-8000-{i % 7:012d}", country=["A", "B", None][i % 3],
                           product_id=f"P{i % 4:03d}", product_name=[None, "n1", "n2"][i % 3],
                           quantity=1 + i % 5, unit_price=float(10 + i % 3),
                           event_ts=f"2024-01-{10 + i % 2} 10:00:00"))
    g = _gold(spark, recs)
    star = star_join(g["gold_sales_fact"], g["gold_user_dim"], g["gold_location_dim"],
                     g["gold_product_dim"], g["gold_date_dim"])
    got = revenue_by_country_product(star).toPandas()
    pdf = star.toPandas()
    want = (pdf.groupby(["country", "product_id"], dropna=False)
            .agg(product_name=("product_name", "min"), sales=("quantity", "size"),
                 units=("quantity", "sum"), revenue=("amount_spent", "sum")).reset_index())
    merged = got.merge(want, on=["country", "product_id"], how="outer", suffixes=("", "_w"))
    assert len(merged) == len(got) == len(want)
    assert (merged["sales"] == merged["sales_w"]).all()
    assert (merged["units"] == merged["units_w"]).all()
    assert ((merged["revenue"] - merged["revenue_w"]).abs() < 1e-6).all()


def test_user_attribute_changes_between_active_days(spark):
    users = spark.createDataFrame(
        [("u", "A", "B", "f", "x", "1.1.1.1", dt.date(1990, 1, 1), 2024, 1, 1),
         ("u", "A", "B", "f", "y", "1.1.1.1", dt.date(1990, 1, 1), 2024, 1, 3),
         ("u", "A", "B", "f", "y", "1.1.1.1", dt.date(1990, 1, 1), 2024, 1, 4),
         (None, "A", "B", "f", "y", None, None, 2024, 1, 4)],
        "user_id string, firstname string, lastname string, gender string, job string, "
        "ip_address string, date_of_birth date, year int, month int, day int")
    out = analytics.user_attribute_changes(users).collect()
    assert [(r.from_day, r.to_day, r.changed) for r in out] == [
        (dt.date(2024, 1, 1), dt.date(2024, 1, 3), ["job"])]


def test_top_products_rank_nulls_last_and_ties_by_id(spark):
    fact = spark.createDataFrame(
        [("P2", 5.0, 1), ("P1", 5.0, 1), ("P3", None, 1), ("P4", 1.0, 1), (None, 99.0, 1)],
        "product_id string, amount_spent double, quantity long") \
        .withColumns({"year": F.lit(2024), "month": F.lit(1), "day": F.lit(1)})
    out = analytics.top_products_per_day(fact, 3).orderBy("rank").collect()
    assert [r.product_id for r in out] == ["P1", "P2", "P4"]


def test_revenue_gap_is_what_the_fact_drops(spark):
    recs = [record(quantity=5, unit_price=10.0), record(quantity=2, unit_price=10.0)]
    rows = [(1, "s1", path("s1", 2024, 1, 11, 10), ts("2024-01-11 10:00:00"), envelope(recs))]
    silver = build_silver(envelope_records(envelopes(spark, rows)))
    out = analytics.revenue_gap(silver, build_gold(silver)["gold_sales_fact"]).first()
    assert (out.silver_revenue, out.gold_revenue, out.gap) == (70.0, 20.0, 50.0)
    assert isinstance(pd.Series([out.gap]).iloc[0], float)
