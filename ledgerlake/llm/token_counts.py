"""Token counts of texts, as a tokenizer file gives them.

Texts are cut at white space, where the tokenizer itself always cuts, so no token is
split.  New pieces of a slice of text are encoded in one batch call, of which only the lengths
are used.  Lengths of pieces are remembered in a table of fixed size, as most pieces come again.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerlake.llm.words import schema_with, slices, text_bytes, word_bounds

#: Pieces whose lengths a Python process remembers, at 12 bytes each.
REMEMBERED = 1 << 21


class _Lengths:
    """Token numbers of pieces by their hash; a new piece takes the place of one with the same last bits."""

    def __init__(self) -> None:
        self.hashes = np.zeros(REMEMBERED, dtype=np.uint64)
        self.hashes[0] = 1  # so that no free place looks taken: this hash belongs elsewhere
        self.sizes = np.zeros(REMEMBERED, dtype=np.int32)

    def of(self, hashes: np.ndarray, count: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Lengths of pieces; `count` gives those of the new ones, of which it gets one example each."""
        places = (hashes & np.uint64(REMEMBERED - 1)).astype(np.int64)
        sizes = self.sizes[places]
        new = np.flatnonzero(self.hashes[places] != hashes)
        if len(new):
            _, example, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            found = count(new[example])
            sizes[new] = found[which]
            places = places[new[example]]
            self.hashes[places], self.sizes[places] = hashes[new[example]], found
        return sizes


@cache
def _tokenizer(path: str) -> tuple[Tokenizer, _Lengths]:
    """The tokenizer of a file and the lengths it gave, once for each Python process, using the task's own core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, _Lengths()


def _lengths(column: pa.Array, path: str) -> np.ndarray:
    """Number of tokens of each text."""
    found, first, last = word_bounds(column)
    if not len(found.hashes):
        return np.zeros(len(column), dtype=np.int64)
    data = text_bytes(column)[0]
    tokenizer, known = _tokenizer(path)

    def count(new: np.ndarray) -> np.ndarray:
        pieces = [data[first[i] : last[i] + 1].tobytes().decode("utf-8") for i in new]
        encoded = tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return np.fromiter((len(e) for e in encoded), dtype=np.int32, count=len(encoded))

    text = np.repeat(np.arange(len(column)), found.counts)
    return np.bincount(text, known.of(found.hashes, count), len(column)).astype(np.int64)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add n_tokens to the columns of `docs` (text and any others).

    `tokenizer_path` names a file of the `tokenizers` library that every executor can
    open, for a tokenizer that never joins characters across white space.  Whole texts
    count, without begin, end or padding tokens; a null text has none.  A column named
    n_tokens that `docs` already has is replaced.
    """
    docs = docs.drop("n_tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                lengths = pa.array(_lengths(part.column("text"), tokenizer_path))
                yield pa.RecordBatch.from_arrays([*part.columns, lengths], names=[*part.schema.names, "n_tokens"])

    return docs.mapInArrow(count, schema_with(docs, "n_tokens long"))
