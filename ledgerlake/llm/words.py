"""Vectorised word and character access to Arrow text columns.

Everything here runs inside Spark tasks on one Arrow batch at a time.  Texts are
handled in slices of bounded size, so memory does not follow the batch or the
partition.  Words are the maximal runs of characters other than the six ASCII white
space characters; as those are single bytes in UTF-8, words are found on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_BASE_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII but letters.
NO_LETTER = np.arange(256) < 0x80
NO_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = False


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    values = (values ^ (values >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U(27))) * _U(0x94D049BB133111EB)
    return values ^ (values >> _U(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTE_CODE_LOWER = _BYTE_CODE.copy()
_BYTE_CODE_LOWER[ord("A") : ord("Z") + 1] = _BYTE_CODE[ord("a") : ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: np.uint64, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64, kept for the usual slice size."""
    known = _powers.get(int(base))
    if known is None or len(known) < count:
        steps = np.full(max(count, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if count <= 4 * SLICE_BYTES:
            _powers[int(base)] = known
    return known[:count]


def schema_with(docs: DataFrame, added: str) -> T.StructType:
    """The schema of `docs` followed by the columns that `added` declares as DDL."""
    return T.StructType([*docs.schema.fields, *T.StructType.fromDDL(added).fields])


class Words(NamedTuple):
    """Words of a run of texts: 64-bit hash of each, and how many each text has."""

    hashes: np.ndarray
    counts: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """Position of each text's first word."""
        return np.cumsum(self.counts) - self.counts


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `limit` bytes of text; a longer text is alone."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each starts (one more than texts).

    A null text counts as an empty one.
    """
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    joined = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return joined[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(column: pa.Array, lower: bool = False) -> Words:
    """Hash every word of every text; `lower` reads A-Z as a-z."""
    return word_bounds(column, lower)[0]


def word_bounds(column: pa.Array, lower: bool = False, between: np.ndarray = _SPACE) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of every text, with each one's first and last byte among all texts' bytes.

    `between` marks the bytes that separate words.
    """
    data, offsets = text_bytes(column)
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), np.zeros(len(column), np.int64)), none, none
    space = between[data]
    before, after = np.empty_like(space), np.empty_like(space)
    before[0], before[1:] = True, space[:-1]
    after[-1], after[:-1] = True, space[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner] = True
    after[inner - 1] = True
    first = np.flatnonzero(~space & before)
    last = np.flatnonzero(~space & after)
    codes = (_BYTE_CODE_LOWER if lower else _BYTE_CODE)[data]
    sums = np.cumsum(codes * _powers_of(_BASE, len(data)), dtype=np.uint64)
    totals = sums[last] - sums[first] + codes[first] * _powers_of(_BASE, len(data))[first]
    hashes = mix(totals * _powers_of(_BASE_INVERSE, len(data))[first])
    return Words(hashes, np.diff(np.searchsorted(first, offsets))), first, last


def shingles(found: Words, width: int) -> Words:
    """Hash every run of `width` words of each text; a shorter text with words has one run."""
    hashes, counts = found
    if not len(hashes):
        return found
    runs = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), runs)
    place = found.starts[text] + np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    end = (found.starts + counts)[text]
    total = np.zeros(len(text), dtype=np.uint64)
    for step in range(width):
        at = place + step
        inside = at < end
        total = total * _BASE + np.where(inside, hashes[np.minimum(at, len(hashes) - 1)], _U(0))
    return Words(mix(total), runs)


def distinct_per_text(found: Words) -> Words:
    """Each text's different hashes, ascending."""
    hashes = found.hashes.copy()
    new = np.ones(len(hashes), dtype=bool)
    for start, count in zip(found.starts, found.counts, strict=True):
        own = hashes[start : start + count]
        own.sort()
        new[start + 1 : start + count] = own[1:] != own[:-1]
    text = np.repeat(np.arange(len(found.counts)), found.counts)
    return Words(hashes[new], np.bincount(text[new], minlength=len(found.counts)))


def least_hashes(sets: Words, count: int) -> np.ndarray:
    """MinHash values: for each text, the least of its hashes under each of `count` orders, as 32 bits.

    Two texts agree in a value with a probability of their sets' Jaccard similarity.  A text
    without hashes gets the highest value everywhere.
    """
    least = np.full((len(sets.counts), count), 0xFFFFFFFF, dtype=np.uint32)
    filled = np.flatnonzero(sets.counts)
    if len(filled):
        for number, factor in enumerate(mix(np.arange(1, count + 1, dtype=np.uint64)) | _U(1)):
            least[filled, number] = np.minimum.reduceat((sets.hashes * factor) >> _U(32), sets.starts[filled])
    return least


def band_hashes(least: np.ndarray, bands: int, width: int) -> np.ndarray:
    """Hash the MinHash values of each text in bands of `width`: texts of one band value agree in all of them."""
    found = np.zeros((len(least), bands), dtype=np.uint64)
    for value in range(width):
        found = mix(found ^ least[:, value : bands * width : width])
    return mix(found ^ np.arange(bands, dtype=np.uint64)).view(np.int64)
