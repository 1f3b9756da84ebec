"""How the sources of a language differ in their use of words.

The counts of terms by source are a sparse matrix, kept in a K²-tree: a square is cut into
K by K smaller ones over and over, and squares without any count are not kept (Brisaboa,
Ladra and Navarro, 2009).  The distance of two sources follows both parts of the tree at
once.  Where neither has a count, every term adds the same, so the whole square is priced
by its width; only squares with counts are opened.

Frequencies are whole numbers, in parts of 10**9, so sums are exact in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.words import NO_LETTER, slices, text_bytes, word_bounds
from ledgerlake.session import checkpoint_dir

LEAST_DOCS = 30
TOP_TERMS = 50
#: Bytes of text whose terms are counted together.
COUNT_BYTES = 4 << 20
#: Each square has so many by so many parts, down to squares of the last size, which are kept whole.
K, LEAF = 4, 32
#: About how many terms and how many sources one task compares; it gets two blocks of sources at most.
TILE_TERMS, BLOCK_SOURCES = 16_384, 128

Square = np.ndarray | list | None


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and texts with it, by language and source."""
    for batch in batches:
        for part in slices(batch, "text", COUNT_BYTES):
            found, first, last = word_bounds(part.column("text"), True, NO_LETTER)
            if not len(found.hashes):
                continue
            lang, source = (part.column(name).dictionary_encode() for name in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            _, example, term = np.unique(found.hashes, return_index=True, return_inverse=True)
            text = np.repeat(np.arange(part.num_rows), found.counts)
            in_text, times = np.unique(text * len(example) + term, return_counts=True)
            cells, cell = np.unique(
                group[in_text // len(example)] * len(example) + in_text % len(example), return_inverse=True)
            data = text_bytes(part.column("text"))[0].tobytes()
            terms = pa.array([data[first[i] : last[i] + 1] for i in example], pa.binary()).cast(pa.string())
            group, term = np.divmod(cells, len(example))
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(group // len(source.dictionary))),
                 source.dictionary.take(pa.array(group % len(source.dictionary))),
                 pc.ascii_lower(terms).take(pa.array(term)),
                 pa.array(np.bincount(cell, times).astype(np.int64)), pa.array(np.bincount(cell).astype(np.int64))],
                names=["lang", "source", "term", "n", "docs"])


def square(row: np.ndarray, column: np.ndarray, value: np.ndarray, side: int) -> Square:
    """The K²-tree of a sparse matrix with `side` rows and columns: None without values, whole if small, else K*K parts."""
    if not len(row):
        return None
    if side <= LEAF:
        whole = np.zeros((side, side), dtype=np.int64)
        whole[row, column] = value
        return whole
    part = side // K
    place = row // part * K + column // part
    order = np.argsort(place, kind="stable")
    bounds = np.searchsorted(place[order], np.arange(K * K + 1))
    return [square(row[o] % part, column[o] % part, value[o], part)
            for o in (order[start:end] for start, end in zip(bounds[:-1], bounds[1:], strict=True))]


def add_distances(one: Square, other: Square, side: int, zero_one: np.ndarray, zero_other: np.ndarray, width: int, total: np.ndarray) -> None:
    """Add to total[i, j] the distance of row i of one square to row j of the other over `width` columns.

    The zeros are the values of each row where it has no count; they also say how many rows there are.
    """
    if width <= 0 or not total.size:
        return
    if one is None and other is None:
        total += width * np.abs(zero_one[:, None] - zero_other[None, :])
    elif side <= LEAF:
        rows = []
        for part, zero in ((one, zero_one), (other, zero_other)):
            held = np.zeros((len(zero), width), np.int64) if part is None else part[: len(zero), :width]
            rows.append(np.where(held > 0, held, zero[:, None]))
        total += np.abs(rows[0][:, None, :] - rows[1][None, :, :]).sum(axis=2)
    else:
        part = side // K
        for i in range(min(K, -(-len(zero_one) // part))):
            for j in range(min(K, -(-len(zero_other) // part))):
                mine, theirs = slice(i * part, (i + 1) * part), slice(j * part, (j + 1) * part)
                for c in range(K):
                    add_distances(
                        one and one[i * K + c], other and other[j * K + c], part, zero_one[mine], zero_other[theirs],
                        min(part, width - c * part), total[mine, theirs])


def _compare(table: pa.Table) -> pa.Table:
    """Distances of all pairs of sources in one tile of terms; rows without a term name the sources.

    Also says over how many terms that is, and the gap that each other term adds: terms that
    only sources outside this table use are not in it.
    """
    table = table.combine_chunks()
    is_source = pc.is_null(table.column("term"))
    sources, cells = table.filter(is_source).sort_by("number"), table.filter(pc.invert(is_source))
    numbers, block = sources.column("number").to_numpy(), sources.column("own").to_numpy()
    zero = sources.column("p").to_numpy()
    term = cells.column("term").combine_chunks().dictionary_encode()
    column = term.indices.to_numpy().astype(np.int64)
    width = len(term.dictionary)
    by_use = np.empty(width, dtype=np.int64)
    by_use[np.argsort(-np.bincount(column, minlength=width), kind="stable")] = np.arange(width)
    column, row, value = by_use[column], np.searchsorted(numbers, cells.column("number").to_numpy()), cells.column("p").to_numpy()

    one = np.flatnonzero(block == block.min())
    other = np.flatnonzero(block == block.max())
    side = LEAF
    while side < max(width, len(one), len(other)):
        side *= K
    trees = []
    for rows in (one, other):
        held = (row >= rows[0]) & (row <= rows[-1])
        trees.append(square(row[held] - rows[0], column[held], value[held], side))
    total = np.zeros((len(one), len(other)), dtype=np.int64)
    add_distances(*trees, side, zero[one], zero[other], width, total)

    i, j = (x.ravel() for x in np.meshgrid(one, other, indexing="ij"))
    different = i != j
    i, j, value = i[different], j[different], total.ravel()[different]
    if block[one[0]] != block[other[0]]:
        i, j, value = np.append(i, j), np.append(j, i), np.append(value, value)
    name = sources.column("source").combine_chunks()
    return pa.table({"lang": sources.column("lang").combine_chunks().take(pa.array(i)), "source": name.take(pa.array(i)),
                     "item": name.take(pa.array(j)), "value": value, "seen": np.full(len(i), width), "gap": np.abs(zero[i] - zero[j])})


def _frequency(count: str, total: str, terms: str) -> Column:
    """Parts of 10**9 that a term has, with 5 added to every count, rounded down, and 1 more."""
    return F.expr(
        f"1 + (1000000000 * (CAST({count} AS DECIMAL(20, 0)) + 5)) DIV (CAST({total} AS DECIMAL(20, 0)) + 5 * {terms})")


def compare_sources(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances of sources, and the terms that each uses more than its language does.

    `docs` has text, lang and source; other columns are left out and null reads as ''.  Terms
    are runs of ASCII letters and characters beyond ASCII, with A-Z read as a-z.  A language
    keeps those that at least `least_docs` of its texts have.  Returns lang, source, part, item,
    value and rank, highest value first and ties by item:

    - part `pair`: item is each other source of the language, value the sum over all kept terms of
      the difference in frequency, 0 if there is none;
    - part `term`: item is a term that the source uses more often than its language, value by how
      much, for the first `top_terms`.

    Repeated rows each count.  A source without terms is compared too.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counts = docs.mapInArrow(_count, "lang string, source string, term string, n long, docs long").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    in_lang = Window.partitionBy("lang", "term")
    cells = counts.select(
        "lang", "source", "term", "n", F.sum("n").over(in_lang).alias("lang_n"), F.sum("docs").over(in_lang).alias("docs")
    ).where(F.col("docs") >= least_docs).drop("docs").checkpoint()

    langs = cells.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    sources = (
        docs.select("lang", "source").distinct()
        .join(cells.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
        .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
        .withColumn("blocks", F.ceil(F.count("*").over(Window.partitionBy("lang")) / BLOCK_SOURCES).cast("int"))
        .withColumn("tiles", F.ceil(F.greatest("terms", F.lit(1)) / TILE_TERMS).cast("int"))
        .withColumn("own", F.floor(F.col("number") / BLOCK_SOURCES).cast("int")).checkpoint()
    )
    used = cells.join(sources, ["lang", "source"]).withColumn("p", _frequency("n", "total", "terms"))

    more = used.withColumn("value", F.col("p") - _frequency("lang_n", "lang_total", "terms")).where("value > 0")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = more.withColumnRenamed("term", "item").withColumn("rank", F.row_number().over(by_value)).where(
        F.col("rank") <= top_terms)

    tile = F.pmod(F.xxhash64("term"), "tiles").cast("int")
    without = F.when(F.col("terms") > 0, _frequency("0", "total", "greatest(terms, 1)")).otherwise(0)
    columns = ["lang", "source", "number", "own", "blocks"]
    rows = used.select(*columns, tile.alias("tile"), "term", "p").unionByName(
        sources.select(*columns, F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
                       F.lit(None).cast("string").alias("term"), without.alias("p")))
    rows = rows.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"one": F.least("own", "met"), "other": F.greatest("own", "met")})
    pairs = (
        rows.groupBy("lang", "tile", "one", "other").applyInArrow(
            _compare, "lang string, source string, item string, value long, seen long, gap long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"), F.first("gap").alias("gap"))
        .join(langs.select("lang", "terms"), "lang", "left")
        .select("lang", "source", "item", (F.col("value") + (F.coalesce("terms", F.lit(0)) - F.col("seen")) * F.col("gap")).alias("value"))
        .withColumn("rank", F.row_number().over(by_value))
    )
    result = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*result).unionByName(
        terms.withColumn("part", F.lit("term")).select(*result))
