import os
import re
import tempfile

import pytest

from ledgerlake.operators.silver import SILVER_COLUMNS, build_silver
from ledgerlake.plans.layout import Warehouse
from ledgerlake.sources.bronze import current_files, envelope_records
from ledgerlake.streaming.envelopes import SilverRefresher, validate_arrivals
from ledgerlake.operators.validation import file_verdict
from tests.builders import envelope, envelopes, path, record, ts


def _rows():
    p1, p2 = path("s1", 2024, 1, 11, 23), path("s1", 2024, 1, 12, 1)
    first = envelope([record(event_ts="2024-01-11 23:10:00"), record(event_ts="2024-01-12 00:05:00")])
    rewrite = envelope([record(event_ts="2024-01-11 23:20:00", job="b")])
    return [
        (1, "s1", p1, ts("2024-01-11 23:10:00"), first),
        (1, "s1", p1, ts("2024-01-11 23:10:00"), first),          # copy of a file row
        (2, "s1", p2, ts("2024-01-12 01:00:00"), envelope([record(event_ts="2024-01-12 01:00:00")])),
        (3, "s1", p1, ts("2024-01-12 02:00:00"), rewrite),        # later rewrite of p1
        (4, "s1", p2, ts("2024-01-12 03:00:00"), "{not json"),
    ]


def _sorted(df):
    return sorted(tuple(r) for r in df.select(*SILVER_COLUMNS).collect())


def test_refresh_after_restart_equals_batch_silver(spark):
    rows = _rows()
    feed = tempfile.mkdtemp(prefix="feed-")
    envelopes(spark, rows[:2]).write.mode("append").parquet(f"{feed}/a=0")
    refresher = SilverRefresher(spark, Warehouse(tempfile.mkdtemp(prefix="wh-")))
    checkpoint = tempfile.mkdtemp(prefix="ck-")
    refresher.run(feed, checkpoint)
    assert refresher.silver_table().count() == 2
    envelopes(spark, rows[2:4]).write.mode("append").parquet(f"{feed}/a=1")
    envelopes(spark, rows[4:]).write.mode("append").parquet(f"{feed}/a=2")
    SilverRefresher(spark, refresher.warehouse).run(feed, checkpoint)
    want = build_silver(envelope_records(current_files(envelopes(spark, rows))))
    assert _sorted(refresher.silver_table()) == _sorted(want)
    counts = {(r.day, r.silver_rows, r.fact_rows) for r in refresher.day_counts().collect()}
    assert counts == {(11, 1, 1)}  # the unparsable rewrite of the second path left day 12 empty


def test_stream_verdicts_once_per_file(spark):
    rows = _rows()
    feed = tempfile.mkdtemp(prefix="feed-")
    envelopes(spark, rows).write.mode("append").parquet(f"{feed}/a=0")
    out = validate_arrivals(spark, feed, tempfile.mkdtemp(prefix="v-"), tempfile.mkdtemp(prefix="ck-"))
    got = sorted((r.file_id, r.records, r.valid) for r in out.collect())
    want = sorted((r.file_id, r.records, r.valid) for r in
                  file_verdict(envelopes(spark, rows).dropDuplicates(["file_id"])).collect())
    assert got == want and len(got) == 4


def test_late_file_gets_its_verdict_and_a_restart_adds_none(spark):
    rows = _rows()
    late = (9, "s1", path("s1", 2024, 1, 1, 1), ts("2024-01-01 01:00:00"), envelope([record()]))
    feed, out, checkpoint = (tempfile.mkdtemp(prefix=name) for name in ("feed-", "v-", "ck-"))
    envelopes(spark, rows).write.mode("append").parquet(f"{feed}/a=0")
    validate_arrivals(spark, feed, out, checkpoint)
    envelopes(spark, [late, rows[0]]).write.mode("append").parquet(f"{feed}/a=1")
    validate_arrivals(spark, feed, out, checkpoint)
    got = validate_arrivals(spark, feed, out, checkpoint)
    assert sorted(r.file_id for r in got.collect()) == [1, 2, 3, 4, 9]


def test_rewrite_without_dated_records_empties_the_dateless_day(spark):
    place = path("s1", 2024, 1, 11, 23)
    feed, checkpoint = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="ck-")
    refresher = SilverRefresher(spark, Warehouse(tempfile.mkdtemp(prefix="wh-")))
    undated = envelope([record(event_ts="no date"), record(event_ts="2024-01-11 23:10:00")])
    envelopes(spark, [(1, "s1", place, ts("2024-01-11 23:10:00"), undated)]).write.parquet(f"{feed}/a=0")
    refresher.run(feed, checkpoint)
    assert refresher.silver_table().count() == 2
    dated = envelope([record(event_ts="2024-01-11 23:20:00")])
    envelopes(spark, [(2, "s1", place, ts("2024-01-12 01:00:00"), dated)]).write.parquet(f"{feed}/a=1")
    refresher.run(feed, checkpoint)
    assert refresher.silver_table().count() == 1


def test_refresh_reads_only_the_days_that_files_touch(spark):
    days = [(i, "s1", path("s1", 2024, 1, i, 5), ts(f"2024-01-{i:02d} 06:00:00"),
             envelope([record(event_ts=f"2024-01-{i:02d} 05:10:00")])) for i in range(1, 6)]
    refresher = SilverRefresher(spark, Warehouse(tempfile.mkdtemp(prefix="wh-")))
    refresher.process(envelopes(spark, days), 0)
    rewrite = (9, "s1", days[2][2], ts("2024-02-01 00:00:00"), envelope([record(event_ts="2024-01-04 05:20:00")]))
    refresher.process(envelopes(spark, [rewrite, days[0]]), 1)
    refresher.process(envelopes(spark, [rewrite, days[0]]), 1)  # repeated
    assert {(r.day, r.silver_rows) for r in refresher.day_counts().collect()} == {(1, 1), (2, 1), (4, 2), (5, 1)}
    plan = refresher.live_rows(["2024-01-04"])._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"PartitionFilters: \[[^\]]*event_day#\d+ = 2024-01-04", plan)) == plan.count("PartitionFilters") == 2


def test_many_small_files_are_one_micro_batch(spark):
    rows = [(hour, "s1", path("s1", 2024, 1, 11, hour), ts(f"2024-01-11 {hour:02}:10:00"), envelope([record()]))
            for hour in range(1, 11)]
    feed, checkpoint = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="ck-")
    envelopes(spark, rows).coalesce(1).write.option("maxRecordsPerFile", 1).parquet(f"{feed}/a=0")
    refresher = SilverRefresher(spark, Warehouse(tempfile.mkdtemp(prefix="wh-")))
    refresher.run(feed, checkpoint)
    assert refresher.silver_table().count() == 10
    assert [name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()] == ["0"]


def test_new_rows_are_not_read_back_and_a_stopped_micro_batch_can_be_repeated(spark, monkeypatch):
    rows = _rows()
    refresher = SilverRefresher(spark, Warehouse(tempfile.mkdtemp(prefix="wh-")))
    refresher.process(envelopes(spark, rows[:2]), 0)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(refresher, "_add", stop)
        refresher.process(envelopes(spark, rows[2:4]), 1)
    want = _sorted(build_silver(envelope_records(current_files(envelopes(spark, rows[:4])))))
    assert _sorted(refresher.silver_table()) == want  # rebuilt before the new rows were stored
    refresher.process(envelopes(spark, rows[2:4]), 1)
    assert _sorted(refresher.silver_table()) == want
    assert _sorted(refresher.live_rows(["2024-01-11", "2024-01-12"])) == want
