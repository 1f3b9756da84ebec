"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams, best first.  A text is
given the language whose profile its own list resembles most: the sum, over the text's
n-grams, of how far each is out of place, an n-gram missing from the profile counting
as far as can be (Cavnar and Trenkle, 1994).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.letters import EDGE, letters
from ledgerlake.llm.words import schema_with, slices

PROFILE_SIZE = 400
UNKNOWN = "und"
_BITS = np.uint64(21)


class Profiles(NamedTuple):
    """n-grams of all profiles, ascending, and the rank each has in each language."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def _grams(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """n-grams of one to three letters, one array for each length, by their first place.

    The edge of a word takes part as a letter, though never alone or inside an n-gram;
    places where no n-gram starts hold zero.
    """
    found, places = letters(column)
    wide = found.astype(np.uint64)
    letter = found != EDGE
    one = np.where(letter, wide, np.uint64(0))
    two = np.zeros_like(one)
    two[:-1] = np.where(letter[:-1] | letter[1:], wide[:-1] | wide[1:] << _BITS, np.uint64(0))
    three = np.zeros_like(one)
    three[:-2] = np.where(letter[1:-1], two[:-2] | wide[2:] << (_BITS + _BITS), np.uint64(0))
    return [one, two, three], places


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """n-gram counts of each language in each batch."""
    for batch in batches:
        counted: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        for part in slices(batch, "text"):
            grams, places = _grams(part.column("text"))
            names, which = np.unique(np.array(part.column("lang").to_pylist(), dtype=object), return_inverse=True)
            owner = np.repeat(np.append(which, -1), np.append(np.diff(places), 1))
            for number, name in enumerate(names):
                own = np.concatenate([g[(owner == number) & (g > 0)] for g in grams])
                counted[name].append(np.unique(own, return_counts=True))
        for name, parts in counted.items():
            grams, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            totals = np.bincount(where, np.concatenate([p[1] for p in parts]), len(grams))
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(totals.astype(np.int64))],
                names=["lang", "gram", "n"],
            )


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Rank the n-grams of every language over all texts of `docs` (text, lang).

    Rows without text or language teach nothing.  Counting happens in the tasks; what
    comes to the driver is `size` n-grams for each language.  Equal counts rank by the
    n-gram's code, so a rerun gives the same profiles.
    """
    labelled = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = (
        labelled.mapInArrow(_count_by_language, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = counts.withColumn("rank", F.row_number().over(best) - 1).where(F.col("rank") < size).collect()
    languages = sorted({row.lang for row in rows})
    grams = np.unique(np.array([row.gram for row in rows], dtype=np.uint64))
    ranks = np.full((len(languages), len(grams)), -1, dtype=np.int64)
    for row in rows:
        ranks[languages.index(row.lang), np.searchsorted(grams, np.uint64(row.gram))] = row.rank
    return Profiles(languages, grams, ranks, size)


def _closest(grams: np.ndarray, profiles: Profiles) -> tuple[str, float]:
    """Language of one text and its likeness to that profile, from 0 to 1."""
    if not len(grams) or not profiles.languages:
        return UNKNOWN, 0.0
    found, counts = np.unique(grams, return_counts=True)
    own = found[np.argsort(-counts, kind="stable")[: profiles.size]]
    at = np.minimum(np.searchsorted(profiles.grams, own), len(profiles.grams) - 1)
    ranks = np.where(profiles.grams[at] == own, profiles.ranks[:, at], -1)
    away = np.where(ranks >= 0, np.abs(ranks - np.arange(len(own))), profiles.size)
    distance = away.sum(axis=1)
    best = int(np.argmin(distance))
    return profiles.languages[best], 1.0 - float(distance[best]) / (profiles.size * len(own))


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add lang_pred and score to the columns of `docs` (text and any others).

    The whole text counts.  A text that is null or has no letter is `und` with score 0,
    and so is every text when there are no profiles.  Of two equally close languages the
    first by name wins.  Columns of those two names that `docs` already has are replaced.
    """
    docs = docs.drop("lang_pred", "score")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, places = _grams(part.column("text"))
                named = []
                for start, end in zip(places[:-1], places[1:], strict=True):
                    own = np.concatenate([g[start:end] for g in grams])
                    named.append(_closest(own[own > 0], profiles))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([n for n, _ in named], pa.string()),
                     pa.array([s for _, s in named], pa.float64())],
                    names=[*part.schema.names, "lang_pred", "score"],
                )

    return docs.mapInArrow(identify, schema_with(docs, "lang_pred string, score double"))
