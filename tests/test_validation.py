from ledgerlake.operators import validation
from ledgerlake.sources.bronze import envelope_records
from tests.builders import DROP, envelope, envelopes, path, record, ts


def _violations(spark, records, rules=validation.ALL_RULES):
    rows = [(1, "s1", path("s1", 2024, 1, 11, 10), ts("2024-01-11 10:00:00"), envelope(records))]
    found = validation.violations(envelope_records(envelopes(spark, rows)), rules).collect()
    return sorted((r.position, r.field, r.rule) for r in found)


def test_clean_record_has_no_violation(spark):
    assert _violations(spark, [record()]) == []


def test_field_rules_follow_lenient_number_parsing(spark):
    recs = [record(age="41"), record(age=41.0), record(age=41.5), record(postal_code=501),
            record(prefix=None), record(prefix=DROP), record(nickname="extra"),
            record(latitude="12.5"), record(latitude=True), record(id=None)]
    assert _violations(spark, recs, ["fields"]) == [
        (2, "age", "type"), (3, "postal_code", "type"), (5, "prefix", "missing"),
        (8, "latitude", "type"), (9, "id", "null")]


def test_non_object_element_is_one_violation(spark):
    assert _violations(spark, [7], ["fields"]) == [(0, None, "not_object")]


def test_format_rules(spark):
    recs = [record(id="xyz"), record(email="a@"), record(url="ftp://example.com"),
            record(dob="2023-02-30"), record(ipv4="::1"), record(ipv4="256.1.1.1"),
            record(ipv6="10.0.0.1"), record(uuid="{00000000-0000-4000-8000-000000000001}"),
            record(email="a..b@example.com"), record(company_email="x@example.com"),
            record(avatar="HTTPS://example.com:8080/x?y#z"), record(picture="http://")]
    assert _violations(spark, recs) == [
        (0, "id", "uuid"), (1, "email", "email"), (2, "url", "url"), (3, "dob", "date"),
        (5, "ipv4", "ip"), (7, "uuid", "uuid"), (8, "email", "email"), (11, "picture", "url")]


def test_verdicts_and_row_level_verdicts_agree(spark):
    p = path("s1", 2024, 1, 11, 10)
    rows = [(1, "s1", p, ts("2024-01-11 10:00:00"), envelope([record(), record(id="xyz"), 5])),
            (2, "s1", p, ts("2024-01-11 10:00:00"), envelope([record()])),
            (3, "s1", p, ts("2024-01-11 10:00:00"), envelope([])),
            (4, "s1", p, ts("2024-01-11 10:00:00"), "{bad"),
            (5, "s1", p, ts("2024-01-11 10:00:00"), '{"x": 1}')]
    files = envelopes(spark, rows)
    verdict = validation.verdicts(validation.judge_records(files))
    got = {r.file_id: (r.records, r.bad_records, r.reason, r.valid) for r in verdict.collect()}
    assert got == {1: (3, 2, "bad_records", False), 2: (1, 0, None, True),
                   3: (0, 0, "empty", False), 4: (0, 0, "unparsable", False),
                   5: (0, 0, "no_list", False)}
    fast = {r.file_id: (r.records, r.bad_records, r.valid)
            for r in validation.file_verdict(files).collect()}
    assert fast == {k: (v[0], v[1], v[3]) for k, v in got.items()}


def test_schema_drift_counts_records_per_day(spark):
    p = path("s1", 2024, 1, 11, 10)
    rows = [(1, "s1", p, ts("2024-01-11 10:00:00"),
             envelope([record(nickname="n"), record(nickname="m", job=DROP), record()]))]
    out = validation.schema_drift(envelope_records(envelopes(spark, rows))) \
        .select("field", "kind", "records").collect()
    assert sorted(tuple(r) for r in out) == [("job", "missing", 1), ("nickname", "extra", 2)]
