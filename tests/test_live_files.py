"""Live files of a stored envelope table, on rows made up for the tests."""

from ledgerlake.jobs import checks, common
from tests.builders import envelope, envelopes, path, record, ts


def _store(spark, folder, files):
    """An envelope table of 20 live files, with one row listed twice and one path written again."""
    body = envelope([record(), record(id="no uuid")])
    rows = [(i, "s1", path("s1", 2024, 1, 11, i), ts("2024-01-11 12:00:00"), body) for i in range(20)]
    rows += [rows[3], (50, "s1", path("s1", 2024, 1, 11, 4), ts("2024-01-11 13:00:00"), envelope([]))]
    envelopes(spark, rows).repartition(files).write.parquet(f"{folder}/sales_envelopes.parquet")
    return str(folder)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_row_per_path_with_the_latest_body(spark, tmp_path):
    root = _store(spark, tmp_path, 1)
    live = {r.file_id: r.body for r in common.live_files(spark, root).collect()}
    assert sorted(live) == [0, 1, 2, 3, *range(5, 20), 50] and live[50] == envelope([])
    assert common.live_files(spark, root).count() == common.live_paths(spark, root).count() == 20


def test_no_body_is_shuffled_in_a_table_of_many_files(spark, tmp_path):
    plan = _plan(common.live_files(spark, _store(spark, tmp_path, 16)))
    assert "Exchange hashpartitioning" not in plan and "LeftAnti" in plan


def test_validation_parses_bodies_once(spark, tmp_path):
    root = _store(spark, tmp_path, 16)
    verdict = checks.batch_verdict(spark, root)
    assert _plan(verdict).count("parseJson") <= 2  # the list, and the status of the same step
    assert {(r.records, r.bad_records, r.valid) for r in verdict.collect()} == {(2, 1, False), (0, 0, False)}
