"""Persons behind records with broken or changed ids, on people made up for the tests."""

import random

from ledgerlake.operators.persons import linked_groups, resolve_persons
from ledgerlake.sources.bronze import envelope_records
from tests.builders import DROP, envelope, envelopes, path, record, ts

A, B, C = (f"{digit}0000000-0000-4000-8000-000000000000" for digit in "abc")


def _plain_groups(links):
    lowest = {mark: mark for link in links for mark in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return {mark: low for mark, low in lowest.items() if mark != low}


def test_groups_equal_a_plain_search(spark):
    rng = random.Random(5)
    scattered = [(f"n{rng.randrange(60):02}", f"n{rng.randrange(60):02}") for _ in range(45)]
    order = rng.sample(range(100, 140), 40)
    chain = [(f"c{a}", f"c{b}") for a, b in zip(order, order[1:])]
    hub = [("h50", f"h{i}") for i in range(10, 90)]
    links = scattered + chain + hub + chain[:3]
    found = linked_groups(spark.createDataFrame([*links, (None, "x"), ("x", None)], "mark string, lowest string")).collect()
    assert len(found) == len({row.mark for row in found})
    assert {row.mark: row.lowest for row in found} == _plain_groups(links)


def test_records_chain_over_ids_and_emails(spark):
    first = [record(id=B, email="one@example.com"), record(id="broken", email="ONE@example.com"), 5,
             record(id=None, email="no address"), record(id=DROP, email=7)]
    second = [record(id=A.upper().replace("-", ""), email="One@Example.com"), record(id=A, email=None),
              record(id="broken", email="Alone@example.com"), record(id=C, email=DROP)]
    rows = [(n, "s", path("s", 2024, 1, 11, n), ts("2024-01-11 05:00:00"), envelope(records)) for n, records in ((1, first), (2, second))]
    out = {(r.file_id, r.position): tuple(r)[2:] for r in resolve_persons(envelope_records(envelopes(spark, rows))).collect()}
    a, c = (mark.replace("-", "") for mark in (A, C))
    assert out == {
        (1, 0): (a, 4, 2), (1, 1): (a, 4, 2), (2, 0): (a, 4, 2), (2, 1): (a, 4, 2),
        (1, 3): (None, 1, 0), (1, 4): (None, 1, 0), (2, 2): ("alone@example.com", 1, 0), (2, 3): (c, 1, 1)}


def test_no_records(spark):
    assert resolve_persons(envelope_records(envelopes(spark, []))).isEmpty()
