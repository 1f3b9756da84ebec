"""Components of near copies against a comparison of all pairs; all texts are made up."""

import random
import re

import numpy as np

from ledgerlake.llm import odd_sketches

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sets(texts):
    for text in texts:
        words = WORD.findall((text or "").lower())
        yield {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _plain_components(keys, sets):
    name = list(keys)
    for _ in keys:
        for i, one in enumerate(sets):
            for j, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= 85 * len(one | other):
                    name[i] = name[j] = min(name[i], name[j])
    return name


def test_components_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "one", "ONE", "one two", "é 漢字 b c d e"]
    for _ in range(12):
        first = pick.choices(words, k=pick.choice([5, 60, 300]))
        texts.append(" ".join(first))
        for changes in (0, 1, 2, 4, 9):
            copy = list(first)
            for at in pick.sample(range(len(copy)), min(changes, len(copy))):
                copy[at] = pick.choice(words)
            texts.append(" ".join(copy).upper())
    keys = list(range(len(texts)))[::-1]
    docs = spark.createDataFrame([(k, t, "x") for k, t in zip(keys, texts)], "key long, text string, component_id string")
    sets = list(_sets(texts))
    found = {r.key: (r.n_shingles, r.component_id) for r in odd_sketches.near_copies(docs).collect()}
    assert found == {k: (len(s), c) for k, s, c in zip(keys, sets, _plain_components(keys, sets))}


def test_groups_larger_than_a_block_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(odd_sketches, "BUCKET_BLOCK", 7)
    monkeypatch.setattr(odd_sketches, "GROUP_BLOCK", 5)
    story = [f"s{i}" for i in range(200)]
    texts = [" ".join([*story[:k], "x", *story[k + 1 :]]) for k in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts, 3)), "key long, text string")
    assert {r.component_id for r in odd_sketches.near_copies(docs).collect()} == {3}


def test_repeated_and_missing_keys_go_by_their_text(spark):
    story, other = " ".join(f"a{i}" for i in range(30)), " ".join(f"b{i}" for i in range(30))
    rows = [(4, story), (4, story), (2, story), (None, story), (None, other), (7, None), (7, other)]
    found = odd_sketches.near_copies(spark.createDataFrame(rows, "key long, text string"))
    assert sorted((r.key or 0, r.n_shingles, r.component_id) for r in found.collect()) == [
        (0, 26, 2), (0, 26, 7), (2, 26, 2), (4, 26, 2), (4, 26, 2), (7, 0, 7), (7, 26, 7)]
    empty = odd_sketches.near_copies(spark.createDataFrame([], "key long, text string"))
    assert (empty.columns, empty.collect()) == (["key", "n_shingles", "component_id"], [])


def test_odd_bits_follow_the_similarity():
    rng = np.random.default_rng(5)
    least = rng.integers(0, 1 << 32, (2000, odd_sketches.VALUES), dtype=np.uint32)
    close = least.copy()
    changed = rng.random(least.shape) < 0.15
    close[changed] = rng.integers(0, 1 << 32, int(changed.sum()), dtype=np.uint32)
    bits = np.bitwise_count(odd_sketches.odd_sketches(least) ^ odd_sketches.odd_sketches(close)).sum(axis=1)
    expected = odd_sketches.BITS / 2 * (1 - np.exp(-4 * odd_sketches.VALUES * 0.15 / odd_sketches.BITS))
    assert abs(bits.mean() - expected) < 1
    assert bits.max() <= odd_sketches.most_odd_bits() < 100
