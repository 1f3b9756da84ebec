"""Differences of sources against a plain count; all texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlake.llm import source_divergence
from ledgerlake.llm.source_divergence import LEAF, add_distances, square

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _plain(rows, least_docs, top):
    docs, groups = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        docs[lang or ""].update(set(terms))
        groups[lang or "", source or ""].update(terms)
    for lang, texts in docs.items():
        kept = [t for t, n in texts.items() if n >= least_docs]

        def parts(count):
            return {t: 1 + 10**9 * (count[t] + 5) // (sum(count[k] for k in kept) + 5 * len(kept)) for t in kept}

        counts = {source: c for (one, source), c in groups.items() if one == lang}
        whole = parts(sum(counts.values(), Counter()))
        for source, count in counts.items():
            p = parts(count)
            pairs = [(-sum(abs(p[t] - q) for t, q in parts(c).items()), other.encode()) for other, c in counts.items() if other != source]
            terms = [(whole[t] - p[t], t.encode()) for t in kept if count[t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                yield from ((lang, source, part, item.decode(), -value, n + 1) for n, (value, item) in enumerate(found))


@pytest.mark.parametrize("block", [128, 3])
def test_results_equal_a_plain_count(spark, monkeypatch, block):
    monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", block)
    monkeypatch.setattr(source_divergence, "TILE_TERMS", 20)
    pick = random.Random(1)
    words = ["a", "A", "é", "É", "漢字", "x-y", "b2c", "Zu", *(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))]
    rows = [(" ".join(pick.choices(words[pick.randrange(40) :], k=12)), pick.choice(["de", "en", None]), f"s{pick.randrange(8)}") for _ in range(300)]
    rows += [(None, "en", "null text"), ("", "en", None), ("12 34", "only", "one"), ("rare", "two", "a"), (None, "two", "b"), *rows[:20]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int")
    found = sorted(map(tuple, source_divergence.compare_sources(docs, 3, 7).collect()))
    assert found == sorted(_plain(rows, 3, 7))
    assert source_divergence.compare_sources(docs.limit(0)).collect() == []


def test_tree_distances_equal_dense_ones():
    rng = np.random.default_rng(2)
    matrix = np.where(rng.random((70, 300)) < 0.02, rng.integers(1, 99, (70, 300)), 0)
    matrix[:, 150:] = 0
    zero = rng.integers(1, 9, 70)
    row, column = np.nonzero(matrix)
    tree = square(row, column, matrix[row, column], LEAF * 16)
    total = np.zeros((70, 70), np.int64)
    add_distances(tree, tree, LEAF * 16, zero, zero, 300, total)
    dense = np.where(matrix > 0, matrix, zero[:, None])
    assert (total == np.abs(dense[:, None] - dense[None]).sum(axis=2)).all()
