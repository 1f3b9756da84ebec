"""Toxicity of texts by a linear classifier over character n-grams.

Each n-gram counts once for a text that has it, scaled by its naive Bayes log-count
ratio: how much likelier toxic texts have it than others.  A logistic regression weighs
the scaled n-grams (Wang and Manning, 2012).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.letters import EDGE, letters
from ledgerlake.llm.words import mix, schema_with, slices
from ledgerlake.session import checkpoint_dir

#: Lengths of n-grams in letters; the edge of a word counts as one.
GRAM_SIZES = (5, 7, 9)
#: n-grams are known by this many bits of their hash.
HASH_BITS = 22
#: Texts to learn from at most, taken by the hash of their id.
TRAINING_TEXTS = 20_000
#: n-grams that the regression weighs at most, the most telling ones.
FEATURES = 20_000
#: An n-gram must occur in so many training texts.
LEAST_TEXTS = 5
#: Cells of the training matrix that one step of a sum takes.
CELLS = 1 << 20


class ToxicityModel(NamedTuple):
    """Hashed n-grams, ascending, what each adds to the log-odds, and where these begin."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of a run of texts, and the number of each one's text.

    An n-gram lies in one word, its edges included.
    """
    found, places = letters(column)
    codes = mix(found.astype(np.uint64))
    text = np.repeat(np.arange(len(places)), np.append(np.diff(places), 1))
    inner_edges = np.cumsum(found == EDGE)
    grams, owners = [], []
    for size in GRAM_SIZES:
        if len(found) < size:
            continue
        last = len(found) - size + 1
        total = np.zeros(last, dtype=np.uint64)
        for step in range(size):
            total = total * np.uint64(0x9E3779B97F4A7C15) + codes[step : step + last]
        whole = inner_edges[size - 2 : size - 2 + last] == inner_edges[:last]
        grams.append((mix(total[whole]) >> np.uint64(64 - HASH_BITS)).astype(np.int64))
        owners.append(text[:last][whole])
    if not grams:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(grams), np.concatenate(owners)


def _in_texts(column: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of each text, and the numbers of their texts, ascending.

    `wanted` tells for each n-gram whether it counts; by default all do.
    """
    grams, owners = _grams(column)
    if wanted is not None:
        known = wanted[grams]
        grams, owners = grams[known], owners[known]
    pairs = np.unique(owners << HASH_BITS | grams)
    return pairs & ((1 << HASH_BITS) - 1), pairs >> HASH_BITS


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each n-gram, how many texts of a partition have it, and how many of these are toxic."""
    texts = np.zeros(1 << HASH_BITS, dtype=np.int32)
    toxic_texts = np.zeros_like(texts)
    for batch in batches:
        for part in slices(batch, "text"):
            grams, owners = _in_texts(part.column("text"))
            toxic = part.column("toxic").to_numpy(zero_copy_only=False)[owners] == 1
            np.add.at(texts, grams, 1)
            np.add.at(toxic_texts, grams[toxic], 1)
    found = np.flatnonzero(texts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(found.astype(np.int32)), pa.array(texts[found]), pa.array(toxic_texts[found])],
        names=["gram", "n", "toxic_n"],
    )


class _Matrix:
    """Which n-grams each training text has; sums over it take a bounded number of cells at a time."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int) -> None:
        self.cells = [(rows[at : at + CELLS], columns[at : at + CELLS]) for at in range(0, len(rows), CELLS)]
        self.n_rows, self.n_columns = n_rows, n_columns

    def by_text(self, of_grams: np.ndarray) -> np.ndarray:
        """For each text, the sum of what its n-grams have."""
        return sum((np.bincount(r, of_grams[c], self.n_rows) for r, c in self.cells), np.zeros(self.n_rows))

    def by_gram(self, of_texts: np.ndarray) -> np.ndarray:
        """For each n-gram, the sum of what its texts have."""
        return sum((np.bincount(c, of_texts[r], self.n_columns) for r, c in self.cells), np.zeros(self.n_columns))


def _regression(matrix: _Matrix, ratios: np.ndarray, toxic: np.ndarray, penalty: float = 1.0, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge-penalised logistic regression, by accelerated gradient steps.

    Where a text has an n-gram, its feature is the n-gram's ratio.
    """
    weights = ahead = np.zeros(len(ratios))
    bias = bias_ahead = float(np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1)))
    rate = 1.0 / (penalty + 0.25 * max(1.0, _largest(matrix, ratios)))
    bias_rate = 4.0 / max(1, len(toxic))
    for step in range(steps):
        score = bias_ahead + matrix.by_text(ratios * ahead)
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic
        new = ahead - rate * (ratios * matrix.by_gram(error) + penalty * ahead)
        new_bias = bias_ahead - bias_rate * error.sum()
        momentum = step / (step + 3)
        ahead, bias_ahead = new + momentum * (new - weights), new_bias + momentum * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def _largest(matrix: _Matrix, ratios: np.ndarray) -> float:
    """The largest eigenvalue of the feature matrix times itself, by power iteration."""
    vector = np.ones(len(ratios))
    size = 0.0
    for _ in range(20):
        vector = ratios * matrix.by_gram(matrix.by_text(ratios * vector))
        size = float(np.linalg.norm(vector))
        if not size:
            return 0.0
        vector /= size
    return size * 1.1


def learn_toxicity(docs: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Learn from the texts of `docs` (doc_id, text) that `labels` (doc_id, toxic) marks 0 or 1.

    At most `training_texts` labelled rows are used, those whose id has the lowest hash;
    this bounds what is sent to the tasks and what the driver fits.  Labels that are null,
    and labelled ids without a text, teach nothing; without any row of both kinds the
    model gives every text the share of toxic rows.
    """
    sample = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_texts)
    )
    checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(sample), "doc_id").checkpoint()
    size = {row.toxic: row.n for row in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic_texts, other_texts = size.get(1, 0), size.get(0, 0)
    if not toxic_texts or not other_texts:
        bias = float(np.log((toxic_texts + 0.5) / (other_texts + 0.5)))
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), bias)

    having, others = F.col("toxic_n"), F.col("n") - F.col("toxic_n")
    ratio = F.log((having + 1) / (toxic_texts + 2)) - F.log((others + 1) / (other_texts + 2))
    telling = (
        texts.mapInArrow(_count_texts, "gram int, n int, toxic_n int")
        .groupBy("gram").agg(F.sum("n").alias("n"), F.sum("toxic_n").alias("toxic_n"))
        .where(F.col("n") >= LEAST_TEXTS).withColumn("ratio", ratio)
        .orderBy(F.desc(F.abs("ratio") * F.sqrt("n")), "gram").limit(FEATURES)
    )
    chosen = sorted((row.gram, row.ratio) for row in telling.select("gram", "ratio").collect())
    grams = np.array([gram for gram, _ in chosen], dtype=np.int64)
    wanted = np.zeros(1 << HASH_BITS, dtype=bool)
    wanted[grams] = True
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, owners = _in_texts(part.column("text"), shared.value)
                ends = np.searchsorted(owners, np.arange(part.num_rows + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("toxic"), lists], names=["doc_id", "toxic", "grams"])

    cells = texts.mapInArrow(select, "doc_id long, toxic int, grams array<int>").orderBy("doc_id").toArrow()
    lists = cells.column("grams").combine_chunks()
    rows = np.repeat(np.arange(len(lists), dtype=np.int32), lists.value_lengths().to_numpy(zero_copy_only=False))
    places = np.zeros(1 << HASH_BITS, dtype=np.int32)
    places[grams] = np.arange(len(grams))
    matrix = _Matrix(rows, places[lists.flatten().to_numpy(zero_copy_only=False)], len(lists), len(grams))
    ratios = np.array([ratio for _, ratio in chosen])
    weights, bias = _regression(matrix, ratios, cells.column("toxic").to_numpy().astype(float))
    return ToxicityModel(grams, weights * ratios, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add score, the probability that a text is toxic, to the columns of `docs` (text and others).

    The whole text counts; a null or empty text gets the score of a text without any
    n-gram.  A column named score that `docs` already has is replaced.
    """
    docs = docs.drop("score")
    weights = np.zeros(1 << HASH_BITS, dtype=np.float32)
    weights[model.grams] = model.weights
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    bias = model.bias

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, owners = _in_texts(part.column("text"), shared.value != 0)
                odds = bias + np.bincount(owners, shared.value[grams], part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))],
                    names=[*part.schema.names, "score"],
                )

    return docs.mapInArrow(score, schema_with(docs, "score double"))
