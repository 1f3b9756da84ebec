"""Metric windows that close once; all samples are made up."""

import os
import tempfile

from ledgerlake.operators.metrics import Rule
from ledgerlake.streaming.metric_windows import WindowRollup
from tests.builders import ts

SCHEMA = "sample_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, host string, name string, metric_type string, value double"
RULES = [Rule(1, r"^task\.([^.]+)\z", "counter", "task_total", (("task", "$1"),))]


def _sample(number, sent, received, value=1.0, kind="c"):
    return number, ts(f"2024-05-01 {sent}"), ts(f"2024-05-01 {received}"), "h", "task.load", kind, value


def _run(spark, rollup, feed, checkpoint, rows, number):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{feed}/a={number}")
    rollup.run(spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(feed), checkpoint)


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_windows_are_written_once_when_no_sample_can_come(spark):
    feed, out, checkpoint = (tempfile.mkdtemp(prefix=name) for name in ("feed-", "out-", "ck-"))
    schema = spark.createDataFrame([], SCHEMA).schema
    rollup = WindowRollup(spark, RULES, schema, out)
    first, late = _sample(1, "10:00:30", "10:00:31"), _sample(2, "10:00:00", "10:10:00.000001")
    _run(spark, rollup, feed, checkpoint, [first, first, late, _sample(3, "10:01:00", "10:10:59.999999")], 0)
    assert rollup.closed_windows().count() == 0
    assert {(r.window_start.minute, r.samples) for r in rollup.windows().collect()} == {(0, 1), (1, 1)}

    rollup = WindowRollup(spark, RULES, schema, out)
    _run(spark, rollup, feed, checkpoint, [_sample(4, "10:01:00", "10:11:00", 5.0), _sample(5, "10:11:00", "10:11:00", float("nan"), "ms")], 1)
    assert [(r.window_start.minute, r.samples) for r in rollup.closed_windows().collect()] == [(0, 1)]
    before = _files(f"{out}/windows")
    _run(spark, rollup, feed, checkpoint, [_sample(1, "10:00:30", "10:00:31"), _sample(6, "10:30:00", "10:30:00")], 2)
    assert before.items() <= _files(f"{out}/windows").items()
    found = {(r.window_start.minute, r.series, r.samples, r.value_sum) for r in rollup.windows().collect()}
    assert found == {(0, "task_total", 1, 1.0), (1, "task_total", 2, 6.0), (11, "task_load", 1, None), (30, "task_total", 1, 1.0)}


def test_a_repeated_micro_batch_changes_nothing(spark):
    rollup = WindowRollup(spark, RULES, spark.createDataFrame([], SCHEMA).schema, tempfile.mkdtemp(prefix="out-"))
    batches = [[_sample(1, "10:00:00", "10:00:00")], [_sample(2, "10:00:10", "10:05:00"), _sample(3, "10:20:00", "10:20:00")]]
    for number, rows in [(0, batches[0]), (1, batches[1]), (1, batches[1])]:
        rollup.process(spark.createDataFrame(rows, SCHEMA), number)
    assert {(r.window_start.minute, r.samples) for r in rollup.windows().collect()} == {(0, 2), (20, 1)}
    assert rollup.closed_windows().count() == 1
