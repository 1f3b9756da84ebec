"""Near copies among texts, found by bands of MinHash values and judged by odd sketches.

An odd sketch keeps, for every bit, whether an odd number of a text's MinHash values falls on
it (Mitzenmacher, Pagh and Pham, 2014).  Values that two texts share cancel out in the XOR of
their sketches, so few odd bits mean a high similarity.  Texts that share a band are
candidates if their sketches are close; links between them are confirmed on the full sets.

Only what is connected matters, so no list of pairs is made: tasks follow links from text to
text through blocks of bounded size, and a text that is reached is not looked for again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.groups import by_group, connected, in_blocks
from ledgerlake.llm.words import band_hashes, distinct_per_text, least_hashes, mix, shingles, slices, words
from ledgerlake.session import checkpoint_dir

RUN_WORDS = 5
PERCENT = 85
#: A pair as similar as that shares no band with a probability of 0.0000005.
BANDS, BAND_VALUES = 25, 5
VALUES = 128
BITS = 512
#: Probability that the sketches of a pair as similar as the threshold are too far apart.
TOLERANCE = 1e-6
#: Texts of a bucket in one block, and those of a group, where more than so many runs a text count as further texts.
BUCKET_BLOCK, GROUP_BLOCK, RUNS_PER_TEXT = 2048, 512, 4096

_SKETCHED = "key long, text_hash long, n_shingles long, set_a long, set_b long, sketch binary, bands array<long>"


def odd_sketches(least: np.ndarray) -> np.ndarray:
    """The odd sketch of each row of MinHash values, as 64-bit words."""
    bits = mix(least + (np.arange(least.shape[1], dtype=np.uint64) << np.uint64(32))) % np.uint64(BITS)
    places = bits.astype(np.int64) + np.arange(len(least))[:, None] * BITS
    odd = np.bincount(places.ravel(), minlength=len(least) * BITS).astype(np.uint8) & 1
    return np.packbits(odd).view(np.uint64).reshape(-1, BITS // 64)


def most_odd_bits(percent: int = PERCENT, tolerance: float = TOLERANCE) -> int:
    """How many bits of two sketches may differ for texts to stay candidates.

    Each MinHash value in which two texts differ turns one bit of either sketch.  All but
    `tolerance` of the pairs with a similarity of `percent` differ in no more bits.
    """
    values = np.arange(VALUES + 1)
    factorials = np.append(0, np.cumsum(np.log(values[1:])))
    same = percent / 100
    weights = np.exp(
        factorials[-1] - factorials - factorials[::-1] + values * np.log(max(1 - same, 1e-12)) + values[::-1] * np.log(same))
    odd = np.zeros(BITS + 1)
    odd[0] = 1
    total = np.zeros(BITS + 1)
    share = np.arange(BITS + 1) / BITS
    for weight in weights:
        total += weight * odd
        for _ in range(2):
            odd = np.append(0, (odd * (1 - share))[:-1]) + np.append((odd * share)[1:], 0)
    return int(np.searchsorted(np.cumsum(total), 1 - tolerance))


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text: the size of its set of runs, two numbers that name the set, its odd sketch and bands."""
    for batch in batches:
        for part in slices(batch, "text"):
            runs = distinct_per_text(shingles(words(part.column("text"), lower=True), RUN_WORDS))
            least = least_hashes(runs, VALUES)
            sums = [np.append(np.uint64(0), np.cumsum(h, dtype=np.uint64)) for h in (runs.hashes, mix(runs.hashes))]
            names = [s[runs.starts + runs.counts] - s[runs.starts] for s in sums]
            bands = band_hashes(least, BANDS, BAND_VALUES)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), part.column("text_hash"), pa.array(runs.counts.astype(np.int64)),
                 *(pa.array(name.view(np.int64)) for name in names),
                 pa.array([s.tobytes() for s in odd_sketches(least)], pa.binary()),
                 pa.ListArray.from_arrays(np.arange(len(least) + 1, dtype=np.int32) * BANDS, bands.ravel())],
                names=["key", "text_hash", "n_shingles", "set_a", "set_b", "sketch", "bands"])


def follow(size: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Name each of `size` texts by the first one that links lead to.

    `linked` tells which of some texts are linked to one text.  It is asked about texts not
    reached yet, so a group around one text takes a single look.
    """
    name = np.arange(size)
    left = np.arange(size)
    while len(left):
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            found = linked(reached.pop(), left)
            name[left[found]] = first
            reached.extend(left[found])
            left = left[~found]
    return name


def _close(sketches: np.ndarray, one: int, others: np.ndarray, most: int) -> np.ndarray:
    return np.bitwise_count(sketches[others] ^ sketches[one]).sum(axis=1) <= most


def _sketches_of(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint64).reshape(-1, BITS // 64)


def _confirmed(sketches: np.ndarray, runs: list[np.ndarray], most: int, percent: int) -> np.ndarray:
    """Name each text of a block by the first one it is linked to, counting shared runs of close pairs."""
    sizes = np.array([len(r) for r in runs])
    _, numbers = np.unique(np.concatenate(runs), return_inverse=True)
    numbered = np.split(numbers, np.cumsum(sizes)[:-1])
    own = np.zeros(len(numbers), dtype=np.int64)

    def linked(one: int, others: np.ndarray) -> np.ndarray:
        found = _close(sketches, one, others, most)
        near = others[found]
        if len(near):
            own[numbered[one]] = 1
            starts = np.cumsum(sizes[near]) - sizes[near]
            shared = np.add.reduceat(own[np.concatenate([numbered[i] for i in near])], starts)
            own[numbered[one]] = 0
            found[found] = 100 * shared >= percent * (sizes[one] + sizes[near] - shared)
        return found

    return follow(len(runs), linked)


def near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Components of near copies: one row for each row of `docs` (key, text) with key, n_shingles, component_id.

    Two texts are linked if their sets of five-word runs share `percent` of their union or more;
    A-Z are read as a-z, words are cut at white space and a text of fewer words is one run.
    component_id is the lowest key that links lead to over any steps.  A null text or one
    without words has an empty set and is alone.  Keys are whole numbers.  Each row goes by its
    own text, also where keys repeat; one without a key joins the component of rows with equal sets.
    """
    checkpoint_dir(docs.sparkSession)
    most = most_odd_bits(percent)
    docs = docs.select(F.col("key").cast("long").alias("key"), "text", F.xxhash64("text").alias("text_hash"))
    sketched = docs.mapInArrow(_sketched, _SKETCHED).checkpoint()

    same = ["set_a", "set_b"]
    known = sketched.where("n_shingles > 0 AND key IS NOT NULL")
    sets = known.groupBy(*same).agg(F.min_by("text_hash", "key").alias("text_hash"), F.min("key").alias("key"))
    firsts = sets.join(known.drop(*same), ["key", "text_hash"]).dropDuplicates(["key", "text_hash"]).checkpoint()

    in_bands = firsts.select("key", "text_hash", F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    sharing = in_bands.join(shared, "band").join(firsts.select("key", "text_hash", "sketch"), ["key", "text_hash"])

    def tie(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by("key")
        keys, sketches = table.column("key").to_numpy(), _sketches_of(table)
        name = follow(len(keys), lambda one, others: _close(sketches, one, others, most))
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(keys[name])], names=["key", "root"])

    buckets = in_blocks(sharing, "band", "size", BUCKET_BLOCK).select("band", "one", "other", "key", "sketch")
    groups = connected(buckets.mapInArrow(
        lambda batches: by_group(batches, ["band", "one", "other"], tie), "key long, root long"))

    grouped = groups.join(firsts.select("key", "text_hash", "sketch", "n_shingles"), "key")
    room = F.sum(F.greatest(F.lit(1), F.col("n_shingles") / RUNS_PER_TEXT))
    sizes = groups.join(firsts, "key").groupBy("name").agg(room.alias("size"))
    texts = (
        grouped.join(sizes, "name").join(docs, ["key", "text_hash"])
        .dropDuplicates(["key", "text_hash"]).select("key", "name", "size", "sketch", "text")
    )

    def to_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                runs = distinct_per_text(shingles(words(part.column("text"), lower=True), RUN_WORDS))
                cut = [r.tobytes() for r in np.split(runs.hashes, np.cumsum(runs.counts)[:-1])]
                yield part.drop_columns(["text"]).append_column("runs", pa.array(cut, pa.binary()))

    def confirm(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by("key")
        keys = table.column("key").to_numpy()
        runs = [np.frombuffer(r, dtype=np.uint64) for r in table.column("runs").to_pylist()]
        name = _confirmed(_sketches_of(table), runs, most, percent)
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(keys[name])], names=["key", "root"])

    runs = texts.mapInArrow(to_runs, "key long, name long, size double, sketch binary, runs binary")
    components = connected(in_blocks(runs, "name", "size", GROUP_BLOCK).mapInArrow(
        lambda batches: by_group(batches, ["name", "one", "other"], confirm), "key long, root long"))

    first_of = sets.select(*same, F.col("key").alias("first"))
    named = first_of.join(components.withColumnRenamed("key", "first"), "first", "left").select(
        *same, F.coalesce("name", "first").alias("component_id"))
    return sketched.select("key", "n_shingles", *same).join(named, same, "left").select(
        "key", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "key")).otherwise(F.col("key")).alias("component_id"))
