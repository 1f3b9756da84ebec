"""Probability of texts under a smoothed word model with counts in a log-frequency Bloom filter.

The filter keeps, for every pair of neighbouring words, the logarithm of its count: a pair
of level q is entered q times, once with each number up to q.  Asking for 1, 2 and so on
until one is missing gives the level back (Talbot and Osborne, 2007).  The filter lies in
segments beside exact counts of single words.  No task or driver holds all of it: blocks of
text ask the segments for just their own pairs and words.

Words are the runs of anything but ASCII white space, with A-Z read as a-z, and each text
ends with an end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import mix, slices, words
from ledgerlake.session import scratch_path

#: Counts are kept to within this factor.
LEVEL_FACTOR = 1.5
#: Bits set for each entry; a missing entry is taken for present with a probability of 2**-PROBES.
PROBES = 10
#: Weight of what follows a word in the mixture with the word's own frequency.
PAIR_WEIGHT = 0.1
#: Counts of pairs that a task gathers, at 12 bytes each.
HELD = 1 << 21
#: Bytes of text whose words are looked up together.
BLOCK_BYTES = 24 << 20

_U = np.uint64
END = mix(np.array([1], dtype=np.uint64))[0]
START = mix(np.array([2], dtype=np.uint64))[0]


class WordModel(NamedTuple):
    """A table of ranges, by the leading bits of a word or pair: exact counts of words and a segment of the filter."""

    range_bits: int
    tokens: int
    distinct: int
    ranges: DataFrame


def _packed(values: np.ndarray) -> bytes:
    """The bytes of whole numbers, those of one place after those of another, as small numbers then compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(rows: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """The numbers that each row has packed."""
    size = np.dtype(kind).itemsize
    return [np.ascontiguousarray(np.frombuffer(row, np.uint8).reshape(size, -1).T).view(kind).ravel() for row in rows.to_pylist()]


def _packed_keys(keys: np.ndarray) -> bytes:
    """Ascending hashes, packed as the steps between them."""
    return _packed(np.diff(keys, prepend=keys.dtype.type(0)))


def _unpacked_keys(rows: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.cumsum(steps, dtype=kind) for steps in _unpacked(rows, kind)]


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *parts])


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token of a run of texts, the one before it, and the number of its text."""
    found = words(column, lower=True)
    text = np.repeat(np.arange(len(column)), found.counts + 1)
    tokens = np.full(len(text), END, dtype=np.uint64)
    ends = np.cumsum(found.counts + 1) - 1
    inside = np.ones(len(text), dtype=bool)
    inside[ends] = False
    tokens[inside] = found.hashes
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[np.append(0, ends[:-1] + 1)] = START
    return tokens, before, text


def _pairs(tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
    return mix(before * _U(0x9E3779B97F4A7C15) + tokens)


def _ranges(hashes: np.ndarray, bits: int) -> list[slice]:
    """Where each range of leading bits lies among ascending hashes."""
    heads = (hashes >> _U(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)
    ends = np.searchsorted(heads, np.arange(1, (1 << bits) + 1))
    return [slice(start, end) for start, end in zip([0, *ends[:-1]], ends, strict=True)]


def _short(pairs: np.ndarray, bits: int) -> np.ndarray:
    """The 32 bits that follow the leading ones; with these they tell pairs apart."""
    return (pairs >> _U(32 - bits)).astype(np.uint32)


def _added_up(keys: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Ascending different keys with their counts over all arrays."""
    joined = np.concatenate(keys)
    order = np.argsort(joined)
    joined = joined[order]
    first = np.flatnonzero(np.append(True, joined[1:] != joined[:-1]))
    return joined[first], np.add.reduceat(np.concatenate(times)[order], first, dtype=np.uint32)


class _Counts:
    """Counts of hashes, gathered from slice to slice."""

    def __init__(self) -> None:
        self.keys: list[np.ndarray] = []
        self.times: list[np.ndarray] = []

    def add(self, hashes: np.ndarray) -> None:
        different, times = np.unique(hashes, return_counts=True)
        self.keys.append(different)
        self.times.append(times.astype(np.uint32))

    def size(self) -> int:
        return sum(map(len, self.keys))

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """All counts so far, which are then held once for each hash."""
        keys, times = _added_up(self.keys, self.times)
        self.keys, self.times = [keys], [times]
        return keys, times


def _count(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Counts of words and pairs, packed by range; a task gathers at most HELD of them before it passes them on."""
    def packed(single: _Counts, pairs: _Counts) -> pa.RecordBatch:
        (words_, words_n), (pairs_, pairs_n) = single.merge(), pairs.merge()
        rows = [(number, _packed_keys(words_[w]), _packed(words_n[w]), _packed_keys(_short(pairs_[p], bits)), _packed(pairs_n[p]))
                for number, (w, p) in enumerate(zip(_ranges(words_, bits), _ranges(pairs_, bits), strict=True))]
        columns = [pa.array(column) for column in zip(*rows, strict=True)]
        return pa.RecordBatch.from_arrays([columns[0].cast(pa.int32()), *columns[1:]], names=["range", "w", "wn", "p", "pn"])

    single, pairs = _Counts(), _Counts()
    for batch in batches:
        for part in slices(batch, "text"):
            tokens, before, _ = _tokens(part.column("text"))
            single.add(tokens)
            pairs.add(_pairs(tokens, before))
            if pairs.size() > HELD:
                single.merge()
                if len(pairs.merge()[0]) > HELD // 2:
                    yield packed(single, pairs)
                    single, pairs = _Counts(), _Counts()
    if pairs.keys:
        yield packed(single, pairs)


def _total(table: pa.Table, name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Sum the packed counts of all rows."""
    keys = _joined(_unpacked_keys(table.column(name), kind), kind)
    times = _joined(_unpacked(table.column(f"{name}n"), np.uint32), np.uint32)
    different, where = np.unique(keys, return_inverse=True)
    return different, np.bincount(where, times, len(different)).astype(np.int64)


def _places(pairs: np.ndarray, level: np.ndarray | int, probe: int, sizes: np.ndarray | int) -> np.ndarray:
    """The bit in a segment that stands for one probe of a pair's entry for a level."""
    entry = pairs.astype(np.uint64) + (np.asarray(level).astype(np.uint64) << _U(40)) + (_U(probe) << _U(52))
    return (mix(mix(entry)) % np.asarray(sizes).astype(np.uint64)).astype(np.int64)


def filter_segment(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bits of one segment for pairs, as 32-bit hashes, with the given counts."""
    levels = 1 + np.floor(np.log(counts) / np.log(LEVEL_FACTOR) + 1e-9).astype(np.int64)
    entries = np.repeat(pairs, levels)
    numbers = np.arange(len(entries)) - np.repeat(np.cumsum(levels) - levels, levels) + 1
    bits = np.zeros(8 * (1 + int(len(entries) * PROBES / np.log(2)) // 8), dtype=bool)
    for probe in range(PROBES):
        bits[_places(entries, numbers, probe, len(bits))] = True
    return np.packbits(bits)


def _merge(table: pa.Table) -> pa.Table:
    """All counts of one range, and its segment of the filter."""
    single, single_times = _total(table, "w", np.uint64)
    segment = filter_segment(*_total(table, "p", np.uint32))
    return pa.table({
        "range": pa.array([table.column("range")[0].as_py()], pa.int32()), "words": [_packed_keys(single)],
        "counts": [_packed(single_times)], "segment": [segment.tobytes()], "tokens": [int(single_times.sum())],
        "distinct": [len(single)]})


_RANGES = "range int, words binary, counts binary, segment binary, tokens long, distinct long"


def learn_words(docs: DataFrame, text_bytes: int) -> WordModel:
    """Count the words and pairs of all texts of `docs` (text); null texts count as empty ones.

    `text_bytes` is about the size of all texts and decides into how many ranges the
    counts are split, so that a range fits a task.  The ranges are stored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "word-model")
    bits = min(20, max(2, (text_bytes // BLOCK_BYTES).bit_length() + 1))
    (docs.select("text").mapInArrow(partial(_count, bits=bits), "range int, w binary, wn binary, p binary, pn binary")
     .groupBy("range").applyInArrow(_merge, _RANGES).write.parquet(path))
    ranges = spark.read.schema(_RANGES).parquet(path)
    tokens, distinct = ranges.agg(F.sum("tokens"), F.sum("distinct")).first()
    return WordModel(bits, tokens or 0, distinct or 0, ranges.select("range", "words", "counts", "segment"))


def pair_counts(pairs: np.ndarray, bits: np.ndarray, starts: np.ndarray, sizes: np.ndarray, range_bits: int) -> np.ndarray:
    """About how often each pair occurs, by probing the filter level after level; 0 if never."""
    owner = (pairs >> _U(64 - range_bits)).astype(np.int64)
    short = _short(pairs, range_bits)
    levels = np.zeros(len(pairs), dtype=np.int64)
    left = np.arange(len(pairs))
    level = 0
    while len(left):
        level += 1
        for probe in range(PROBES):
            place = starts[owner[left]] + _places(short[left], level, probe, sizes[owner[left]])
            left = left[(bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1]
        levels[left] = level
    return np.where(levels > 0, np.rint(LEVEL_FACTOR ** (levels - 0.5)), 0.0)


def score_texts(docs: DataFrame, model: WordModel, text_bytes: int) -> DataFrame:
    """Score every row of `docs` (key, text): returns key, n_tokens, n_known, base_score and score.

    base_score is the log10 probability of the text if words were independent, from exact
    counts with half a count added to each known word and one for all others.  score mixes
    each word's probability with that of following the word before it.  n_known counts
    tokens that the model has seen.  A null text is an empty one, which is just its end.

    Texts are dealt to blocks by the hash of their key.  A block asks for the counts of
    its different words and pairs, range by range, and is scored with the answers.
    """
    blocks = max(1, text_bytes // BLOCK_BYTES)
    block: Column = F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int")
    docs = docs.select("key", "text", block.alias("block"))
    bits = model.range_bits
    total, distinct = model.tokens, model.distinct

    def different(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        found = [_tokens(part.column("text"))[:2] for batch in texts.to_batches() for part in slices(batch, "text")]
        pairs = _different([_pairs(tokens, before) for tokens, before in found])
        return _different([tokens for tokens, _ in found]), pairs

    def ask(table: pa.Table) -> pa.Table:
        needed, pairs = different(table)
        number = table.column("block")[0].as_py()
        return pa.table({
            "block": pa.array([number] * (1 << bits), pa.int32()), "range": pa.array(range(1 << bits), pa.int32()),
            "words": [_packed_keys(needed[s]) for s in _ranges(needed, bits)],
            "pairs": [_packed_keys(_short(pairs[s], bits)) for s in _ranges(pairs, bits)]})

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        def split(counts: np.ndarray, parts: list[np.ndarray]) -> pa.Array:
            ends = np.cumsum([len(part) for part in parts], dtype=np.int64)[:-1]
            return pa.array([_packed(part) for part in np.split(counts.astype(np.int64), ends)][: len(parts)], pa.binary())

        needed, pairs = _unpacked_keys(asked.column("words"), np.uint64), _unpacked_keys(asked.column("pairs"), np.uint32)
        keys = _joined(_unpacked_keys(known.column("words"), np.uint64), np.uint64)
        times = _joined(_unpacked(known.column("counts"), np.int64), np.int64)
        segment = np.frombuffer(known.column("segment")[0].as_py() if known.num_rows else b"\0", np.uint8)
        inside = _joined(pairs, np.uint32).astype(np.uint64) << _U(32 - bits)  # the segment is the only one here
        together = pair_counts(inside, segment, np.zeros(1, np.int64), np.array([8 * len(segment)]), bits)
        return pa.table({"block": asked.column("block"), "range": asked.column("range"),
                         "words": split(_look_up(_joined(needed, np.uint64), keys, times), needed), "pairs": split(together, pairs)})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("range")
        keys, pairs = different(texts)
        times = _joined(_unpacked(answers.column("words"), np.int64), np.int64)
        pair_times = _joined(_unpacked(answers.column("pairs"), np.int64), np.int64)
        starts_of_text = _look_up(np.array([END]), keys, times)[0]
        done = []
        for batch in texts.to_batches():
            for part in slices(batch, "text"):
                tokens, before, text = _tokens(part.column("text"))
                count = _look_up(tokens, keys, times)
                alone = (count + 0.5) / (total + 0.5 * (distinct + 1))
                context = np.where(before == START, starts_of_text, np.append(0, count[:-1]))
                own, which = np.unique(_pairs(tokens, before), return_inverse=True)
                together = np.minimum(_look_up(own, pairs, pair_times)[which], np.minimum(context, count))
                follows = together / np.maximum(context, 1)
                mixed = np.where(context > 0, (1 - PAIR_WEIGHT) * alone + PAIR_WEIGHT * follows, alone)
                size = part.num_rows
                done.append(pa.record_batch({
                    "key": part.column("key"), "n_tokens": np.bincount(text, minlength=size).astype(np.int64),
                    "n_known": np.bincount(text[count > 0], minlength=size).astype(np.int64),
                    "base_score": np.bincount(text, np.log10(alone), size),
                    "score": np.bincount(text, np.log10(mixed), size)}))
        return pa.Table.from_batches(done, _SCORES)

    asks = "block int, range int, words binary, pairs binary"
    asked = docs.groupBy("block").applyInArrow(ask, asks)
    answers = asked.groupBy("range").cogroup(model.ranges.groupBy("range")).applyInArrow(answer, asks)
    return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "key long, n_tokens long, n_known long, base_score double, score double")


def _different(hashes: list[np.ndarray]) -> np.ndarray:
    """The different ones of some hashes, ascending."""
    joined = np.sort(_joined(hashes, np.uint64))
    return joined[np.append(True, joined[1:] != joined[:-1])[: len(joined)]]


def _look_up(wanted: np.ndarray, keys: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Counts of the wanted hashes among ascending keys; 0 where one is missing."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, times[at], 0)


_SCORES = pa.schema([
    ("key", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
