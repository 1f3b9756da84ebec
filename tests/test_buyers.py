"""As-of joins, sessions, stored sketches, cubes and version differences against plain Python; all rows are made up."""

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerlake.functions.money import exact_total
from ledgerlake.operators.asof import latest_before
from ledgerlake.operators.metrics import Rule, map_series, merged_quantiles, run_conditions, timer_sketches
from ledgerlake.operators.silver import SILVER_COLUMNS, silver_difference, silver_of_files
from ledgerlake.operators.star import revenue_cube
from ledgerlake.sources.bronze import current_files, envelope_records
from tests.builders import envelope, envelopes, path, record, ts


def test_latest_before_equals_a_plain_search(spark):
    pick = random.Random(4)
    start = dt.datetime(2024, 1, 30)
    states = [(pick.choice(["a", "b", None]), start + dt.timedelta(hours=pick.randrange(900)), n, pick.choice([None, "x", "y", str(n)])) for n in range(60)]
    moments = [(pick.choice(["a", "b", "c", None]), start + dt.timedelta(hours=pick.randrange(-20, 1000)), n) for n in range(200)]
    found = latest_before(
        spark.createDataFrame(moments, "k string, at timestamp_ntz, n int"),
        spark.createDataFrame(states, "k string, at timestamp_ntz, turn int, state string"), ["k"], F.to_date("at"), ["turn"])
    expected = {}
    for key, at, n in moments:
        before = [s for s in states if key is not None and s[0] == key and s[1] <= at]
        expected[n] = max(before, key=lambda s: (s[1], s[2]))[3] if before else None
    assert {r.n: r.state for r in found.collect()} == expected


def test_sums_do_not_depend_on_order_and_keep_huge_amounts(spark):
    amounts = spark.createDataFrame([(1, 0.1)] * 10 + [(2, 1e30), (2, 0.5), (3, None)], "k int, amount double")
    found = {r.k: r.total for r in amounts.groupBy("k").agg(exact_total("amount").alias("total")).collect()}
    assert found == {1: 1.0, 2: 1e30, 3: None}


def test_each_level_of_the_cube_equals_its_own_sum(spark):
    pick = random.Random(6)
    rows = [(f"u{pick.randrange(5)}", pick.choice(["P1", None]), pick.choice(["A", "B", None]), 2024, pick.choice([1, 2]), 2, 0.1) for _ in range(80)]
    star = spark.createDataFrame(rows, "user_id string, product_id string, country string, year int, month int, quantity long, amount_spent double")
    expected = defaultdict(list)
    for user, product, country, year, month, _, _ in rows:
        for total in range(8):
            months, countries, products = total & 1 > 0, total & 2 > 0, total & 4 > 0
            key = (months, countries, products, None if months else year, None if months else month,
                   None if countries else country, None if products else product)
            expected[key].append(user)
    found = {tuple(r)[:7]: tuple(r)[7:] for r in revenue_cube(star).collect()}
    assert found == {k: (len(u), 2 * len(u), round(len(u) * 0.1, 9), len(set(u))) for k, u in expected.items()}
    assert revenue_cube(star.limit(0)).collect() == []


def test_difference_turns_one_version_into_the_other(spark):
    place = path("s", 2024, 1, 10, 1)
    rows = envelopes(spark, [
        (1, "s", place, ts("2024-01-10"), envelope([record(), record(), record(job="old")])),
        (2, "s", path("s", 2024, 1, 10, 2), ts("2024-01-10"), envelope([record(job="same")])),
        (3, "s", place, ts("2024-02-03"), envelope([record(), record(job="new"), record(job="new")])),
        (3, "s", place, ts("2024-02-03"), envelope([record(), record(job="new"), record(job="new")]))])
    before, after = current_files(rows.where("written_at < '2024-02-01'")), current_files(rows)
    found = silver_difference(rows, before, after).collect()
    assert {(r.job, r.change, r.copies) for r in found} == {("Pilot", "removed", 1), ("old", "removed", 1), ("new", "added", 2)}
    held = Counter(tuple(r) for r in silver_of_files(before).collect())
    held.update({tuple(r[c] for c in SILVER_COLUMNS): r.copies * (1 if r.change == "added" else -1) for r in found})
    assert +held == Counter(tuple(r) for r in silver_of_files(after).collect())


SAMPLES = "sample_id bigint, sent_at timestamp_ntz, name string, metric_type string, value double"


def test_merged_sketches_stay_within_the_stated_rank_error(spark):
    pick = random.Random(2)
    values = [pick.expovariate(1) for _ in range(20_000)]
    rows = [(n, ts("2024-01-10") + dt.timedelta(hours=n % 24), "t", "ms", 1000 * v) for n, v in enumerate(values)]
    sketches = timer_sketches(map_series(spark.createDataFrame(rows, SAMPLES), []))
    assert sketches.count() == 24
    row = merged_quantiles(sketches, F.to_date("hour")).first()
    assert row.samples == len(values)
    for name, q in (("q50", 0.5), ("q90", 0.9), ("q99", 0.99)):
        assert abs(sum(v <= row[name] + 1e-9 for v in values) / len(values) - q) <= 0.005


def test_runs_see_the_gauges_of_their_start(spark):
    rules = [Rule(1, r"^orch\.open\z", "gauge", "orch_executor_open_slots", (("env", "orch"),))]
    samples = [(1, ts("2024-01-01 10:00"), "orch.open", "g", 5.0), (2, ts("2024-01-03 10:00"), "orch.open", "g", 7.0),
               (3, ts("2024-01-03 10:00"), "orch.open", "g", 8.0), (4, ts("2024-01-03 11:00"), "orch.open", "g", float("nan"))]
    runs = [(n, "s", ts("2024-01-01"), ts(at), None) for n, at in enumerate(["2024-01-01 09:00", "2024-01-02 09:00", "2024-01-03 10:00", "2024-01-03 12:00"])]
    found = run_conditions(spark.createDataFrame([*runs, runs[0]], "run_id bigint, source string, logical_ts timestamp_ntz, started_at timestamp_ntz, state string"),
                           map_series(spark.createDataFrame(samples, SAMPLES), rules))
    assert sorted((r.run_id, r.open_slots, r.import_errors) for r in found.collect()) == [(0, None, None), (1, 5.0, None), (2, 8.0, None), (3, 8.0, None)]
