from pyspark.sql import functions as F

from ledgerlake.sources.bronze import current_files, envelope_records, parse_envelopes, with_path_parts
from tests.builders import envelope, envelopes, path, record, ts


def test_current_files_collapse_copies_and_keep_latest_write(spark):
    p1, p2 = path("s1", 2024, 1, 11, 10), path("s1", 2024, 1, 11, 11)
    body = envelope([record()])
    rows = [
        (1, "s1", p1, ts("2024-01-11 10:00:01"), body),
        (1, "s1", p1, ts("2024-01-11 10:00:01"), body),   # a copy of the same file row
        (2, "s1", p1, ts("2024-01-11 12:00:00"), body),   # later rewrite of the path
        (3, "s1", p2, ts("2024-01-11 11:00:00"), body),
        (4, "s1", p2, ts("2024-01-11 11:00:00"), body),   # tie on written_at: larger id wins
    ]
    live = current_files(envelopes(spark, rows)).select("file_id").collect()
    assert sorted(r.file_id for r in live) == [2, 4]


def test_parse_status_for_each_envelope_shape(spark):
    p = path("s1", 2024, 1, 11, 10)
    rows = [
        (1, "s1", p, ts("2024-01-11 10:00:00"), envelope([record(), 5])),
        (2, "s1", p, ts("2024-01-11 10:00:00"), envelope([])),
        (3, "s1", p, ts("2024-01-11 10:00:00"), '{"other": []}'),
        (4, "s1", p, ts("2024-01-11 10:00:00"), '{"sales_data": 7}'),
        (5, "s1", p, ts("2024-01-11 10:00:00"), '{"sales_data": [{"id": 1'),
    ]
    status = {r.file_id: r.status for r in parse_envelopes(envelopes(spark, rows)).collect()}
    assert status == {1: None, 2: "empty", 3: "no_list", 4: "no_list", 5: "unparsable"}


def test_records_keep_positions_repeats_and_non_objects(spark):
    p = path("s1", 2024, 1, 11, 10)
    rec = record()
    rows = [(1, "s1", p, ts("2024-01-11 10:00:00"), envelope([rec, rec, "x"]))]
    out = envelope_records(envelopes(spark, rows)).select(
        "position", F.col("rec").isNotNull().alias("obj")).orderBy("position").collect()
    assert [(r.position, r.obj) for r in out] == [(0, True), (1, True), (2, False)]


def test_path_numbers_are_unpadded_ints(spark):
    df = spark.createDataFrame([(path("s9", 2024, 1, 2, 3),)], "path string")
    row = with_path_parts(df).first()
    assert (row.year, row.month, row.day, row.hour) == (2024, 1, 2, 3)


def test_records_as_structs_hold_the_values_of_the_map(spark):
    body = '{"sales_data": [{"id": "a", "age": null, "city": 5}, 7, {}]}'
    files = spark.createDataFrame([(1, "p", body), (2, "q", "no json")], "file_id long, path string, body string")
    names = ["id", "age", "city", "state"]
    found = [envelope_records(files, outer=True, fields=fields).select(
        "file_id", "position", F.col("rec").isNull(), *[F.to_json(F.col("rec").getItem(name)) for name in names]).collect()
        for fields in ([], names)]
    assert sorted(map(str, map(tuple, found[0]))) == sorted(map(str, map(tuple, found[1]))) and len(found[0]) == 4
