"""Near copies among texts: a join on the Jaccard similarity of their runs of five words.

Texts that share a band of MinHash values are compared further value by value, and a pair
is dropped as soon as it is improbable, given the values seen, that its similarity
reaches the threshold (Satuluri and Parthasarathy, 2012).  Pairs that remain join texts to
candidate groups; inside a group every pair is then verified exactly.

No list of pairs is ever made.  Texts with the same runs are treated as one.  Tasks work
on blocks of a group and return, for each text, how many partners it has and one link
that holds the group together, so the output grows with the texts even in large groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.groups import by_group, connected, in_blocks
from ledgerlake.llm.words import band_hashes, distinct_per_text, least_hashes, mix, shingles, slices, words
from ledgerlake.session import checkpoint_dir

RUN_WORDS = 5
THRESHOLD = 0.8
#: A pair as similar as the threshold shares no band with a probability of 0.00005.
BANDS, BAND_VALUES = 25, 5
VALUES = 128
#: Values compared before each decision, and the probability under which a pair is dropped.
STEP, TOLERANCE = 16, 0.001
#: Texts of a bucket or group in one block; tasks get two blocks at most.
BUCKET_BLOCK, GROUP_BLOCK = 1024, 512


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text with words: two numbers that name its set of runs, MinHash values and bands."""
    for batch in batches:
        for part in slices(batch, "text"):
            runs = distinct_per_text(shingles(words(part.column("text")), RUN_WORDS))
            filled = np.flatnonzero(runs.counts)
            if not len(filled):
                continue
            starts = runs.starts[filled]
            least = least_hashes(runs, VALUES)[filled]
            bands = band_hashes(least, BANDS, BAND_VALUES)
            yield pa.RecordBatch.from_arrays(
                [part.column("key").take(pa.array(filled)),
                 pa.array(np.add.reduceat(runs.hashes, starts).view(np.int64)),
                 pa.array(np.add.reduceat(mix(runs.hashes), starts).view(np.int64)),
                 pa.array(map(bytes, least.astype(np.uint8)), pa.binary()),
                 pa.ListArray.from_arrays(np.arange(len(filled) + 1, dtype=np.int32) * BANDS, bands.ravel())],
                names=["key", "set_a", "set_b", "sketch", "bands"],
            )


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> np.ndarray:
    """For 1 to VALUES compared values, the fewest equal ones with which a pair stays.

    With m of n values equal and no knowledge before, the similarity follows the density
    s**m * (1-s)**(n-m); a pair stays while at least `tolerance` of it lies above `threshold`.
    """
    similarity = (np.arange(4000) + 0.5) / 4000
    least = np.zeros(VALUES + 1, dtype=np.int64)
    for n in range(1, VALUES + 1):
        equal = np.arange(n + 1)[:, None]
        density = equal * np.log(similarity) + (n - equal) * np.log1p(-similarity)
        density = np.exp(density - density.max(axis=1, keepdims=True))
        above = density[:, similarity >= threshold].sum(axis=1) / density.sum(axis=1)
        least[n] = int(np.argmax(above >= tolerance))
    return least


def _survivors(sketches: np.ndarray, pivot: int, least: np.ndarray) -> np.ndarray:
    """Which texts stay candidates for a text after its values are compared step by step."""
    left = np.arange(len(sketches))
    equal = np.zeros(len(sketches), dtype=np.int64)
    for start in range(0, VALUES, STEP):
        equal = equal + (sketches[left, start : start + STEP] == sketches[pivot, start : start + STEP]).sum(axis=1)
        stay = equal >= least[start + STEP]
        left, equal = left[stay], equal[stay]
    return left


def _merge(root: np.ndarray, members: np.ndarray) -> None:
    """Give all groups that `members` belong to the same, least number."""
    joined = np.unique(root[members])
    if len(joined) > 1:
        root[np.isin(root, joined)] = joined[0]


def _candidates(keys: np.ndarray, sketches: np.ndarray, least: np.ndarray) -> np.ndarray:
    """For each text of a bucket, the lowest key among those that candidate pairs tie it to.

    Texts that the first one reaches are tied already, so pairs among them need no look;
    every other text is compared with all.
    """
    order = np.argsort(keys)
    root = np.arange(len(keys))
    first = _survivors(sketches[order], 0, least)
    _merge(root, first)
    for pivot in np.setdiff1d(np.arange(1, len(keys)), first):
        _merge(root, _survivors(sketches[order], pivot, least))
    tied = np.empty_like(keys)
    tied[order] = keys[order][root]
    return tied


def _verified(runs: list[np.ndarray], first_block: np.ndarray) -> np.ndarray:
    """Which pairs of a group reach the threshold, by the exact similarity of their runs.

    `first_block` marks the texts of the first of two blocks; then only pairs between the
    blocks count.  With one block it is all true.
    """
    sizes = np.array([len(r) for r in runs])
    owner = np.repeat(np.arange(len(runs)), sizes)
    _, which, times = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times > 1)
    column = np.full(len(times), -1)
    column[shared] = np.arange(len(shared))
    column = column[which]
    common = np.zeros((len(runs), len(runs)), dtype=np.float32)
    for start in range(0, len(shared), 4096):
        here = (column >= start) & (column < start + 4096)
        cells = np.zeros((len(runs), 4096), dtype=np.float32)
        cells[owner[here], column[here] - start] = 1
        common += cells @ cells.T
    similar = common >= THRESHOLD * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(similar, False)
    if not first_block.all():
        similar &= first_block[:, None] != first_block[None, :]
    return similar


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Classes of near copies: one row for each row of `docs` (key, text) with key, class_id, n_links.

    Two texts are linked if their sets of five-word runs have a Jaccard similarity of 0.8
    or more; words are cut at white space and compared as they stand, and a text of fewer
    words is one run.  Links over any steps make a class, named by its lowest key.  n_links
    counts the other rows linked to a row, copies included.  A text that is null or has no
    word is alone in its class.  Keys are whole numbers; rows with equal keys share a result.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("key").cast("long").alias("key"), "text")
    sketched = docs.where("text IS NOT NULL AND key IS NOT NULL").mapInArrow(
        _sketches, "key long, set_a long, set_b long, sketch binary, bands array<long>").checkpoint()
    copies = sketched.groupBy("set_a", "set_b").agg(F.min("key").alias("first"), F.count("*").alias("copies")).checkpoint()
    same = ["set_a", "set_b"]
    members = sketched.select("key", *same).join(copies, same).select("key", "first", "copies")

    least = least_matches()
    firsts = sketched.join(copies, same).where("key = first").dropDuplicates(["key"])
    in_bands = firsts.select("key", F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")

    def tie(table: pa.Table) -> pa.RecordBatch:
        keys = table.column("key").to_numpy()
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint8).reshape(-1, VALUES)
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(_candidates(keys, sketches, least))], names=["key", "root"])

    sharing = in_bands.join(shared, "band").join(firsts.select("key", "sketch"), "key")
    buckets = in_blocks(sharing, "band", "size", BUCKET_BLOCK)
    ties = buckets.select("band", "one", "other", "key", "sketch").mapInArrow(
        lambda batches: by_group(batches, ["band", "one", "other"], tie), "key long, root long")
    groups = connected(ties)

    sizes = groups.groupBy("name").agg(F.count("*").alias("size"))
    candidates = groups.join(sizes, "name").join(copies.select(F.col("first").alias("key"), "copies"), "key")
    texts = candidates.join(docs, "key")

    def to_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                runs = distinct_per_text(shingles(words(part.column("text")), RUN_WORDS))
                cut = [r.tobytes() for r in np.split(runs.hashes, np.cumsum(runs.counts)[:-1])]
                columns = [part.column(name) for name in ("key", "name", "size", "copies")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(cut, pa.binary())], names=["key", "name", "size", "copies", "runs"])

    def verify(table: pa.Table) -> pa.RecordBatch:
        keys = table.column("key").to_numpy()
        runs = [np.frombuffer(r, dtype=np.uint64) for r in table.column("runs").to_pylist()]
        similar = _verified(runs, table.column("own").to_numpy() == table.column("one").to_numpy())
        root = np.arange(len(keys))
        for pivot in range(len(keys)):
            _merge(root, np.append(np.flatnonzero(similar[pivot]), pivot))
        return pa.RecordBatch.from_arrays(
            [pa.array(keys), pa.array(keys[root]), pa.array((similar @ table.column("copies").to_numpy()).astype(np.int64))],
            names=["key", "root", "links"])

    runs = texts.select("key", "name", "size", "copies", "text").mapInArrow(
        to_runs, "key long, name long, size long, copies long, runs binary")
    verified = in_blocks(runs, "name", "size", GROUP_BLOCK).mapInArrow(
        lambda batches: by_group(batches, ["name", "one", "other"], verify), "key long, root long, links long").checkpoint()
    classes = connected(verified.select("key", "root"))
    links = verified.groupBy("key").agg(F.sum("links").alias("links"))

    found = (
        members.join(links.withColumnRenamed("key", "first"), "first", "left")
        .join(classes.withColumnRenamed("key", "first"), "first", "left")
        .select("key", F.coalesce("name", "first").alias("class_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
        .dropDuplicates(["key"])
    )
    return docs.select("key").join(found, "key", "left").select(
        "key", F.coalesce("class_id", "key").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
