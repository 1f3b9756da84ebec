"""Stages of the corpus pipeline and the text reports on small made-up documents, beside plain versions."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm import jobs, packing
from ledgerlake.llm.main_text import main_text

ENGLISH = "the man and the woman went to the house with their dog because it was raining in the old town".split()
GERMAN = "der mann und die frau gingen mit dem hund in das haus weil es in der alten stadt regnete".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(pick, words, n=60):
    return " ".join(pick.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(11)
    found = []
    for number in range(240):
        lang, words = (("en", ENGLISH), ("de", GERMAN))[number % 2]
        curse = ["vile", "idiots", "scum"] if number % 6 == 0 else []
        found.append((number, _text(pick, words + 6 * curse), lang, f"s{number % 3}", 1))
    return [*found, (300, None, None, None, None), (301, "", "en", "s1", 0), (302, "12 34 %", None, "s1", 7)]


@pytest.fixture(scope="module")
def root(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(n, 1, int(n % 6 == 0)) for n in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _by_id(df):
    return {row.doc_id: row for row in df.collect()}


def _part(number, folds):
    return zlib.crc32(str(number).encode()) % folds


def test_language_report_learns_from_other_documents(spark, root, rows):
    found = _by_id(jobs.language_report(spark, root))
    assert {n: r.held_out for n, r in found.items()} == {row[0]: _part(row[0], 4) == 2 for row in rows}
    assert all(found[row[0]].lang_pred == row[2] for row in rows[:240])
    assert {found[n].lang_pred for n in (300, 301, 302)} == {"und"}


def test_toxicity_report_finds_held_out_documents(spark, root, rows):
    found = _by_id(jobs.toxicity_report(spark, root))
    held_out = [n for n in range(240) if _part(n, 5) == 0]
    assert sorted(n for n, r in found.items() if r.held_out) == sorted(n for n in found if _part(n, 5) == 0)
    assert all(found[n].predicted == (n % 6 == 0) for n in held_out)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())


def test_quality_report_combines_both_verdicts(spark, root, rows):
    for number, row in _by_id(jobs.quality_report(spark, root)).items():
        words = (dict((r[0], r[1]) for r in rows)[number] or "").split()
        assert row.base_failed == (len(words) < 50 or 100 * row.n_repeat_words > 50 * len(words))
        assert row.kept == (not row.base_failed and not row.broken_rules)


def test_mix_takes_each_source_near_its_target(spark, root, rows):
    found = jobs.source_mix_report(spark, root).collect()
    sizes = {s: sum(len((r[1] or "").split()) for r in rows if r[3] == s) for s in ("s0", "s1", "s2")}
    source = {r[0]: r[3] for r in rows}
    total = sum(sizes.values())
    for weight, name in enumerate(("s0", "s1", "s2"), 1):
        own = [r for r in found if source[r.doc_id] == name]
        assert {r.source_size for r in own} == {sizes[name]}
        assert all(abs(r.target - total * weight / 6) < 1 for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 120
    assert all(r.taken <= 3 * r.size for r in found)


def test_bucket_bounds_equal_the_best_of_all_choices():
    rng = np.random.default_rng(4)
    for _ in range(20):
        lengths = np.sort(rng.choice(np.arange(1, 60), 8, replace=False))
        counts = rng.integers(1, 9, 8)

        def padded(bounds):
            return sum(n * min(b for b in bounds if b >= length) for length, n in zip(lengths, counts, strict=True))

        best = min(padded([*chosen, lengths[-1]]) for chosen in combinations(lengths[:-1], 2))
        assert padded(packing.bucket_bounds(lengths, counts, 3)) == best


def test_stages_drop_what_they_should_and_keep_the_rest(spark, root, rows):
    docs = spark.createDataFrame(rows, DOCS)
    known = corpus_pipeline.keep_known_languages(spark, docs, root)
    assert {r.doc_id for r in known.collect()} == set(range(240)) and known.columns == docs.columns
    clean = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs.where("doc_id < 240"), root).collect()}
    assert clean == {n for n in range(240) if n % 6}
    mixed = corpus_pipeline.mix_to_weights(spark, docs.where("doc_id < 240"), root)
    assert mixed.columns == docs.columns and mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3


def test_different_texts_under_one_id_are_judged_apart(spark, root):
    pick = random.Random(5)
    one, other = _text(pick, ENGLISH), _text(pick, GERMAN)
    rows = [(1, one), (1, other), (2, one), (2, one), (None, one + " x"), (3, None), (4, "")]
    docs = spark.createDataFrame([(*r, "en", "s", 1) for r in rows], DOCS)
    kept = corpus_pipeline.drop_near_copies(spark, docs, root).collect()
    assert sorted((r.text or "")[:3] for r in kept) == sorted(["", "", one[:3], other[:3]])


def test_deep_and_long_pages_keep_only_the_article():
    story = ("A long story about the old town. " * 12).strip()
    page = "<div>" * 600 + f"<nav>Site menu</nav><script>var code = 1</script><article><p>{story}</article>"
    assert main_text(page) == story
    comments = "<div class=comment><p>A reader says something here</p></div>" * 20_000
    assert main_text(f"<article><p>{story}</article>{comments}") == story
