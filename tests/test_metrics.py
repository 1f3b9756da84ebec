import datetime as dt
import math
import random
import tempfile

from pyspark.sql import functions as F

from ledgerlake.jobs.metrics import publish_metrics
from ledgerlake.operators import metrics
from ledgerlake.operators.quantiles import exact_quantiles

RULES_SCHEMA = ("rule_no int, match string, match_type string, match_metric_type string, "
                "name string, labels map<string,string>")
SAMPLE_SCHEMA = ("sample_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, host string, "
                 "name string, metric_type string, value double")


def _rules(spark):
    return metrics.load_rules(spark.createDataFrame([
        (1, "*.ti.start.*.*", "glob", "counter", "task_start", {"env": "$1", "dag": "$2", "task": "$3"}),
        (2, "(.+)\\.ti\\.start\\.(.+)", "regex", "counter", "regex_start", {"env": "$1"}),
        (3, "*.pool.*", "glob", "gauge", "pool", {"env": "$1", "pool": "$2"}),
        (4, "*.dag.*.duration", "glob", "observer", "duration", {"env": "$1", "dag": "$2"}),
    ], RULES_SCHEMA))


def _samples(spark, rows):
    t0 = dt.datetime(2024, 11, 1, 0, 0, 0)
    full = [(i, t0 + dt.timedelta(seconds=i), t0 + dt.timedelta(seconds=i), "h", n, t, v)
            for i, (n, t, v) in enumerate(rows)]
    return spark.createDataFrame(full, SAMPLE_SCHEMA)


def test_glob_wins_over_regex_and_unmatched_passes_through(spark):
    rules = _rules(spark)
    df = _samples(spark, [("orch.ti.start.d1.t1", "c", 1.0), ("orch.ti.start.d1.t1.x", "c", 1.0),
                          ("orch.ti.start.d1.t1", "g", 1.0), ("orch.pool.default", "x", 1.0),
                          ("orch-stage.weird name", "c", 1.0)])
    out = metrics.map_series(df, rules).orderBy("sample_id").collect()
    assert (out[0].series, out[0].labels) == ("task_start", {"env": "orch", "dag": "d1", "task": "t1"})
    assert (out[1].series, out[1].labels) == ("regex_start", {"env": "orch"})
    assert (out[2].matched, out[2].series) == (False, "orch_ti_start_d1_t1")
    assert (out[3].kind, out[3].matched) == (None, False)
    assert out[4].series == "orch_stage_weird_name" and out[4].labels == {}


def test_rollup_sums_latest_gauge_and_timer_seconds(spark):
    rules = _rules(spark)
    df = _samples(spark, [("e.pool.p", "g", 3.0), ("e.pool.p", "g", 7.0),
                          ("e.dag.d.duration", "ms", 1000.0), ("e.dag.d.duration", "h", 3000.0),
                          ("e.dag.d.duration", "ms", float("nan")),
                          ("e.ti.start.d.t", "c", 2.0), ("e.ti.start.d.t", "c", 5.0)])
    out = {r.series: r for r in metrics.rollup(metrics.map_series(df, rules)).collect()}
    assert out["pool"].last_value == 7.0 and out["pool"].value_sum is None
    assert (out["duration"].samples, out["duration"].value_sum) == (2, 4.0)
    assert (out["duration"].q50, out["duration"].q90, out["duration"].q99) == (1.0, 3.0, 3.0)
    assert out["task_start"].value_sum == 7.0 and out["task_start"].q50 is None


def test_exact_quantiles_match_brute_force_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 else f"g{i % 11}"
        rows.append((group, float(rng.randint(0, 500)), i))
    rows += [("solo", 1.5, 10_000)]
    df = spark.createDataFrame(rows, "g string, v double, t long").repartition(7)
    qs = {"q50": 0.5, "q90": 0.9, "q99": 0.99}
    got = {r.g: (r.q50, r.q90, r.q99) for r in exact_quantiles(df, ["g"], "v", "t", qs).collect()}
    by_group = {}
    for g, v, _ in rows:
        by_group.setdefault(g, []).append(v)
    for g, values in by_group.items():
        values.sort()
        want = tuple(values[max(math.ceil(q * len(values)), 1) - 1] for q in qs.values())
        assert got[g] == want, g


def test_exact_quantiles_use_only_the_sorted_rows_and_leave_out_null_keys(spark):
    folder = tempfile.mkdtemp(prefix="values-") + "/t"
    rows = [("a", 1, 5.0, 1), ("a", 1, None, 2), ("a", 1, 7.0, 3), ("a", 1, 7.0, 3), ("b", 1, None, 4), (None, 1, 2.0, 5), ("a", None, 3.0, 6)]
    spark.createDataFrame(rows, "g string, h int, v double, t long").write.parquet(folder)
    got = exact_quantiles(spark.read.parquet(folder), ["g", "h"], "v", "t", {"low": 0.25, "mid": 0.5, "top": 1.0})
    assert "FileScan" not in got._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, got.collect())) == [("a", 1, None, 5.0, 7.0), ("b", 1, None, None, None)]


def test_timer_quantiles_are_sample_values_within_rank_error(spark):
    rules = _rules(spark)
    rows = [("e.dag.d.duration", "ms", float(v)) for v in range(1, 401)]
    out = metrics.timer_quantiles(metrics.map_series(_samples(spark, rows), rules)).first()
    assert out.n == 400
    for q, value in ((0.5, out.q50), (0.9, out.q90), (0.99, out.q99)):
        rank = round(value * 1000)
        assert abs(rank - math.ceil(q * 400)) <= 0.01 * 400


def test_unmapped_names_report(spark):
    rules = _rules(spark)
    df = _samples(spark, [("a.b", "c", 1.0), ("a.b", "c", 1.0), ("e.pool.p", "g", 1.0)])
    out = metrics.unmapped_names(metrics.map_series(df, rules)).collect()
    assert [(r.name, r.series, r.samples) for r in out] == [("a.b", "a_b", 2)]


def _odd_samples(spark):
    return _samples(spark, [
        ("e.pool.p", "g", 3.0), ("e.pool.p", "g", 7.0), ("e.pool.p", "c", 1.0), (None, "c", 1.0), (None, "c", 2.0),
        ("e.pool.p", None, 1.0), (None, None, 1.0), ("", "ms", 5.0), ("e.dag.d.duration", "ms", 1000.0),
        ("e.dag.d.duration", "h", None), ("e.dag.d.duration", "h", float("nan")), ("e.ti.start.d.t", "x", 2.0)])


def test_mapping_by_name_gives_every_sample_what_the_rules_give_it(spark):
    samples, rules = _odd_samples(spark), _rules(spark)
    samples = samples.unionByName(samples)
    want = metrics.map_series(samples, rules)
    folder = tempfile.mkdtemp(prefix="names-")
    got = metrics.map_by_name(samples, rules, folder).select(*want.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert spark.read.parquet(folder).count() == samples.select("name", "metric_type").distinct().count() == 9


def test_published_tables_equal_those_of_samples_mapped_one_by_one(spark):
    samples, rules, out = _odd_samples(spark), _rules(spark), tempfile.mkdtemp(prefix="metrics-")
    got = publish_metrics(spark, samples, rules, out)
    mapped = metrics.map_series(samples, rules)
    assert sorted(map(str, got.collect())) == sorted(map(str, metrics.hourly_rollup(mapped).collect()))
    unmapped = metrics.unmapped_names(mapped)
    assert sorted(map(str, spark.read.parquet(f"{out}/unmapped_names").collect())) == sorted(map(str, unmapped.collect()))
