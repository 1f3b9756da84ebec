"""Physical plans: pruning, partial window limits and no Python in the hot path."""

import tempfile

from ledgerlake.operators.gold import sales_fact
from ledgerlake.operators.silver import build_silver
from ledgerlake.plans.storage import scan_day, write_days
from ledgerlake.sources.bronze import current_files, envelope_records
from tests.builders import envelope, envelopes, path, record, ts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _silver(spark):
    rows = [(1, "s1", path("s1", 2024, 1, 11, 10), ts("2024-01-11 10:00:00"), envelope([record()]))]
    return build_silver(envelope_records(current_files(envelopes(spark, rows))))


def test_live_file_choice_limits_rows_before_the_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(_silver(spark))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("WindowGroupLimit") >= 2
    assert "Partial" in plan and "Final" in plan


def test_no_python_evaluation_in_silver_and_gold(spark):
    plan = _plan(sales_fact(_silver(spark)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_day_scan_prunes_partitions(spark):
    target = tempfile.mkdtemp(prefix="days-") + "/silver"
    write_days(_silver(spark), target)
    df = scan_day(spark, target, 2024, 1, 11)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert df.count() == 1
