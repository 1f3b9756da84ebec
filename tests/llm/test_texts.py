"""Small made-up texts, and results worked out by hand or by a plain version of each method."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlake.llm import (
    fingerprints,
    jobs,
    language_model,
    languages,
    mixing,
    near_duplicates,
    packing,
    quality,
    token_counts,
    toxicity,
)
from ledgerlake.llm.main_text import main_text
from ledgerlake.llm.words import mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
STORY = " ".join(f"word{i} tells more" for i in range(40))
ODD = [None, "", "  \n\t ", "one", "é ß 漢字 😀", "a\nb\na\n\nb", STORY, STORY, STORY.replace("word7 ", "other ")]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, "x", 1.0) for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, score double")


def _keyed(docs):
    return docs.select(F.col("doc_id").alias("key"), "text")


def test_main_text_keeps_the_article_alone():
    page = (
        "<html><head><title>T</title><script>var a='<p>x</p>'</script></head><body><header>Site</header>"
        "<nav><a href=/>Home</a></nav><div class='ad banner'>A long advert that has more words than the story</div>"
        "<article><h1>Head &amp; line</h1><p>First   <b>bo</b>ld\nwords.<p>Short.<form>Mail <input></form></article>"
        "<section id=comments><p>A long reader comment with many more words than the story has</p></section></body></html>"
    )
    assert main_text(page) == "Head & line First bold words. Short."
    assert main_text(None) == main_text("") == main_text("<nav>Home</nav>") == ""


def test_main_text_keeps_every_region_of_the_content():
    first, second = "A long first story about the old town. " * 6, "A second story about the river. " * 5
    page = f"<nav><a>Home</a></nav><main><article><p>{first}</article><article><p>{second}</article></main><footer>F</footer>"
    assert main_text(page) == f"{first}{second}".strip()
    blocks = f"<div><a>Home</a></div><div><div><p>{first * 12}</div><div><p>{second}</div></div>"
    assert second.strip() in main_text(blocks)


def test_main_text_looks_into_marked_wrappers():
    story = ("A long story about the old town. " * 6).strip()
    page = (
        f"<div class='layout has-sidebar'><article><header class='entry-header'><h1>Title</h1></header><p>{story}</article>"
        "<div class=sidebar><p>Other news of the day and the week</div></div>"
    )
    assert main_text(page) == f"Title {story}"
    assert main_text(f"<div class=has-sidebar><p>{story}</p><div class=sidebar>Other news</div></div>") == story


def test_quality_counts_equal_a_plain_count(odd):
    for row in quality.apply_rules(quality.measure_quality(odd)).collect():
        text = ODD[row.doc_id] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert ("word_count" in row.broken_rules) == (len(words) < 50)


def test_repeated_runs_cover_overlapping_words(spark):
    docs = spark.createDataFrame([("a b c d x a b c d",), ("a a a a",)], "text string")
    assert [r.n_repeat_words for r in quality.measure_quality(docs).collect()] == [8, 4]


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, odd):
    edits = [STORY.replace(f"word{i} ", "edit ") for i in range(12)]
    rows = [*enumerate(ODD), *enumerate(edits, 100), (200, "quite another text about nothing at all")]
    docs = spark.createDataFrame(rows, "key long, text string")
    runs = {}
    for key, text in rows:
        words = WORD.findall(text or "")
        if words:
            runs[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
    links = {a: {b for b in runs if a != b and len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b])} for a in runs}
    for row in near_duplicates.near_duplicates(docs).collect():
        members, new = {row.key}, {row.key}
        while new:
            new = {b for a in new for b in links.get(a, ())} - members
            members |= new
        assert (row.class_id, row.n_links) == (min(members), len(links.get(row.key, ())))


def test_near_duplicates_of_no_rows(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "key long, text string")).count() == 0


def test_word_model_base_score_is_exact_and_follows_known_pairs(spark, odd):
    docs = _keyed(odd)
    model = language_model.learn_words(docs, 1000)
    tokens = {i: [*WORD.findall(text or ""), None] for i, text in enumerate(ODD)}
    counts = Counter(t for found in tokens.values() for t in found)
    norm = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for row in language_model.score_texts(docs, model, 1000).collect():
        base = sum(math.log10((counts[t] + 0.5) / norm) for t in tokens[row.key])
        assert row.base_score == pytest.approx(base) and row.n_known == row.n_tokens == len(tokens[row.key])
        if row.key >= 6:
            assert row.score > row.base_score


def test_word_model_keeps_its_filter_out_of_the_driver(spark, odd):
    docs = _keyed(odd)
    model = language_model.learn_words(docs, 200 << 20)
    assert all(isinstance(part, int | DataFrame) for part in model)
    assert model.ranges.count() > 4
    few = {row.key: row for row in language_model.score_texts(docs, language_model.learn_words(docs, 1000), 1000).collect()}
    for row in language_model.score_texts(docs, model, 200 << 20).collect():
        assert row.base_score == pytest.approx(few[row.key].base_score) and row.score == pytest.approx(few[row.key].score)


def test_filter_gives_counts_back_within_their_level():
    pairs, counts = mix(np.arange(1, 2001, dtype=np.uint64)) >> np.uint64(2), np.tile([1, 2, 10, 500], 500)
    entered = np.arange(2000) % 5 > 0
    bits = language_model.filter_segment((pairs[entered] >> np.uint64(30)).astype(np.uint32), counts[entered])
    found = language_model.pair_counts(pairs, bits, np.zeros(1, np.int64), np.array([8 * len(bits)]), 2)
    assert (found[~entered] > 0).mean() < 0.01
    ratio = found[entered] / counts[entered]
    assert ((ratio > 0.6) & (ratio < 1.6)).mean() > 0.99
    assert (ratio[counts[entered] <= 2] == 1).mean() > 0.99


def test_toxic_words_are_learned(spark):
    # Made-up training texts: "grobnik" stands for an insult.
    rows = [(i, f"text {i} about houses and gardens" + (" you grobnik" if i % 3 == 0 else "")) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.learn_toxicity(docs, labels)
    new = spark.createDataFrame([("what a grobnik",), ("what a garden",), (None,), ("",)], "text string")
    scores = [r.score for r in toxicity.score_toxicity(new, model).collect()]
    assert scores[0] > 0.5 > max(scores[1:]) and scores[2] == scores[3]


def test_languages_by_profile(spark, odd):
    rows = [("the house and the garden with the tree", "en"), ("das haus und der garten mit dem baum", "de"), (None, "fr")]
    profiles = languages.learn_profiles(spark.createDataFrame(rows, "text string, lang string"))
    assert profiles.languages == ["de", "en"]
    new = spark.createDataFrame([("the tree",), ("der baum",), ("123 !",), (None,)], "text string")
    assert [r.lang_pred for r in languages.identify_languages(new, profiles).collect()] == ["en", "de", "und", "und"]


def test_token_counts_equal_those_of_whole_texts(odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(odd, path).collect():
        assert row.n_tokens == len(tokenizer.encode(ODD[row.doc_id] or "", add_special_tokens=False))


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, ["a", "b", None][i % 3], 50 + i * 7 % 90) for i in range(600)]
    texts = spark.createDataFrame([*rows, (900, "empty", None)], "key long, source string, size long")
    found = mixing.mix_sources(texts).collect()
    assert found and sorted(map(tuple, found), key=str) == sorted(map(tuple, mixing.mix_sources(texts).collect()), key=str)
    assert len(found) == 601 and max(r.copies for r in found) <= 3
    for source in ("a", "b", None):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 2
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(sum(r[2] for r in rows))


def test_bucket_bounds_pad_least_and_batches_fill(spark):
    lengths, counts = np.array([1, 2, 9, 10, 30]), np.array([5, 5, 3, 3, 1])
    assert packing.bucket_bounds(lengths, counts, 3) == [2, 10, 30]
    rows = [(i, length) for i, length in enumerate([*range(1, 40), None, 0, 500])]
    packed = packing.pack_batches(spark.createDataFrame(rows, "key long, length long"), 4, 100).collect()
    assert len({(r.batch, r.place) for r in packed}) == len(packed) == len(rows)
    assert all((r.length or 0) <= r.padded_length for r in packed)
    assert all((r.place + 1) * r.padded_length <= 100 or r.place == 0 for r in packed)


def test_batches_are_packed_by_tokens(spark, odd, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = odd.select("doc_id", "text").union(spark.createDataFrame([(50, "unbroken-" * 300)], "doc_id long, text string"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    texts = dict(enumerate(ODD)) | {50: "unbroken-" * 300}
    for packed in (jobs.packing_report(spark, str(tmp_path)), corpus_pipeline.pack(spark, docs, str(tmp_path))):
        found = {r.doc_id: r for r in packed.collect()}
        assert found.keys() == texts.keys()
        for key, text in texts.items():
            assert found[key].n_tokens == len(tokenizer.encode(text or "", add_special_tokens=False)) <= found[key].padded_length


def test_fingerprints_and_next_rows(spark, odd):
    docs = fingerprints.with_next(fingerprints.with_anchors(odd, "text", "anchors"), "doc_id", {"text": "after", "anchors": "others"})
    rows = {r.doc_id: r for r in docs.withColumn("near", fingerprints.likeness("anchors", "others")).collect()}
    assert [rows[i].after for i in range(len(ODD))] == [*ODD[1:], ODD[0]]
    assert rows[6].near == 1.0 and 0.7 < rows[7].near < 1.0 and rows[8].near == 0.0


def test_fingerprints_keep_a_passage_that_long_texts_share(spark):
    passage = " ".join(f"shared{i}" for i in range(50))
    one, other = (" ".join(f"{name}{i}" for i in range(3000)) for name in ("left", "right"))
    rows = [(f"{one} {passage}", f"{passage} {other}"), (one, other), (f"{one} {other}", f"{other} {one} {passage}"),
            ("a b c d e " * 40, "a b c d e " * 20)]
    docs = spark.createDataFrame(rows, "one string, other string")
    docs = fingerprints.with_anchors(fingerprints.with_anchors(docs, "one", "a"), "other", "b")
    shared, apart, swapped, repeated = docs.withColumn("near", fingerprints.likeness("a", "b")).collect()
    common = {a >> 32 for a in shared.a} & {b >> 32 for b in shared.b}
    assert len(shared.a) > 1000 and len(common) > 10
    assert shared.near == pytest.approx(len(common) / (len(shared.a) + len(shared.b) - len(common)))
    assert {a & 0xFFFFFFFF for a in shared.a if a >> 32 in common} <= set(range(3000, 3047))
    assert apart.near == 0.0 and 0.3 < swapped.near < 0.4
    assert repeated.near == pytest.approx(0.5, abs=0.02)


def test_likeness_equals_a_plain_search_for_the_longest_common_order(spark):
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(40):
        parts = [" ".join(f"p{part}w{i}" for i in range(12)) for part in range(7)]
        rows.append(tuple(" ".join(parts[i] for i in rng.permutation(7)[:5]) for _ in range(2)))
    docs = spark.createDataFrame(rows, "one string, other string")
    docs = fingerprints.with_anchors(fingerprints.with_anchors(docs, "one", "a"), "other", "b")
    for row in docs.withColumn("near", fingerprints.likeness("a", "b")).collect():
        one, other = ([a >> 32 for a in sorted(found, key=lambda a: a & 0xFFFFFFFF)] for found in (row.a, row.b))
        best = [0] * (len(other) + 1)
        for a in one:
            best = [0, *(np.maximum.accumulate([max(best[j + 1], best[j] + (a == b)) for j, b in enumerate(other)]))]
        assert row.near == pytest.approx(best[-1] / (len(one) + len(other) - best[-1]))


def test_every_text_with_words_has_an_anchor(spark):
    docs = spark.createDataFrame([(" ".join(f"w{i}x{k}" for k in range(3 + i % 4)),) for i in range(80)], "text string")
    found = [tuple(r.a) for r in fingerprints.with_anchors(docs, "text", "a").collect()]
    assert all(found) and len(set(found)) == len(found)
