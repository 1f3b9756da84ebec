"""Fingerprints of texts from closed syncmers of their words.

A run of words is an anchor when the least of the hashes of its single words lies at one
of its ends.  That depends on the run alone, so an edit moves only the anchors next to
it, and equal passages are anchored alike wherever they stand (Edgar, 2021).  Anchors keep
their places, so two texts can be matched along their lengths.  Everything here is a
Spark SQL expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.quality import SPACE

#: Words of a run, at least four.  With four, one run in two is an anchor.
RUN_WORDS = 4
_LEAST_KEY = -(1 << 63)
_LOW = (1 << 32) - 1
#: Set in the anchors of the second of two texts; places are below it.
_OTHER = 1 << 31


def with_anchors(docs: DataFrame, text: str, name: str, run_words: int = RUN_WORDS) -> DataFrame:
    """Add `name`, all anchors of a text, ascending, to the columns of `docs`.

    An anchor is a 64-bit number: the hash of its words in the upper half, and in the lower
    half its place, the number of words before it.  The words of a text without an
    anchor, as short ones can be, are one together; a text without words, or null, has none.  Columns called `name` with _words or _hashes
    behind it are used on the way and do not remain.
    """
    words, hashes = f"{name}_words", f"{name}_hashes"

    def is_anchor(first: Column, place: Column) -> Column:
        inner = F.least(*(F.get(hashes, place + step) for step in range(1, run_words - 1)))
        return F.least(first, F.get(hashes, place + run_words - 1)) <= inner

    def anchor(run: Column, place: Column) -> Column:
        return F.shiftleft(run.cast("long"), 32) + place

    starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (run_words - 1), F.lit(0)))
    places = F.filter(F.transform(starts, lambda first, place: F.when(is_anchor(first, place), place)), lambda place: place.isNotNull())
    runs = F.transform(places, lambda place: anchor(F.hash(*(F.get(hashes, place + step) for step in range(run_words))), place))
    short = F.filter(F.array(anchor(F.hash(F.col(hashes)), F.lit(0))), lambda _: F.size(hashes) > 0)
    return (
        docs.withColumn(words, F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), ""))
        .withColumn(hashes, F.transform(words, lambda word: F.xxhash64(word)))
        .withColumn(name, F.sort_array(runs))
        .withColumn(name, F.when(F.size(name) == 0, short).otherwise(F.col(name)))
        .drop(words, hashes)
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _upper(number: Column) -> Column:
    return F.shiftright(number, 32)


def _lower(number: Column) -> Column:
    return number.bitwiseAND(F.lit(_LOW))


def _matches(both: Column) -> Column:
    """Anchors that two texts share, along the first text, each with its number along the second.

    `both` has the anchors of the two texts, ascending.  The n-th time that one text has an
    anchor is matched with the n-th time in the other.  The place in the first text is in
    the upper half of a match, and the number in the lower.
    """
    steps = F.filter(F.lit([1 << bit for bit in reversed(range(31))]), lambda step: step <= F.size(both))

    def match(steps: Column) -> Column:
        def first_from(least: Column) -> Column:
            return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(both, at + step - 1) < least, at + step).otherwise(at))

        def partner(own: Column, at: Column) -> Column:
            run = F.shiftleft(_upper(own), 32)
            after = F.get(both, at + 1)
            repeated = (at > 0) & (_upper(F.get(both, at - 1)) == _upper(own))
            nth = F.get(both, first_from(run + _OTHER) + at - first_from(run))
            alone = ~repeated & ((_upper(after) != _upper(own)) | (after.bitwiseAND(F.lit(_OTHER)) != 0))
            found = F.when(alone, after).otherwise(nth)
            return F.when(own.bitwiseAND(F.lit(_OTHER)) == 0, _let(found, lambda other: F.when(
                _upper(other) == _upper(own), F.shiftleft(_lower(other) - _OTHER, 32) + _lower(own))))

        along_other = F.sort_array(F.filter(F.transform(both, partner), lambda pair: pair.isNotNull()))
        return F.sort_array(F.transform(along_other, lambda pair, number: F.shiftleft(_lower(pair), 32) + number))

    return _let(steps, match)


def _in_order(pairs: Column) -> Column:
    """The most matches that follow each other in both texts.

    Matches next to each other in both texts are a passage, and go or stay together.
    Passages are gone through along the first text.  What is kept of the earlier ones is,
    for each end in the second text, the most matches up to there, unless an earlier end
    has as many.
    """

    def begins(pair: Column, at: Column) -> Column:
        return F.when((at == 0) | (_lower(pair) != _lower(F.get(pairs, at - 1)) + 1), at)

    def follow(starts: Column) -> Column:
        def passage(start: Column, number: Column) -> Column:
            after = F.coalesce(F.get(starts, number + 1), F.size(pairs))
            return F.struct(
                _lower(F.get(pairs, start)).alias("begin"), _lower(F.get(pairs, after - 1)).alias("end"),
                (after - start).cast("long").alias("n"))

        def add(ends: Column, new: Column) -> Column:
            limit = F.shiftleft(new["begin"], 32)
            last = F.get(ends, F.size(ends) - 1)
            before = F.when(last < limit, last).otherwise(F.array_max(F.filter(ends, lambda end: end < limit)))
            reached = F.shiftleft(new["end"], 32) + new["n"] + F.coalesce(_lower(before), F.lit(0))

            def put(end: Column) -> Column:
                better = F.exists(ends, lambda old: (_upper(old) <= _upper(end)) & (_lower(old) >= _lower(end)))
                kept = F.filter(ends, lambda old: (_upper(old) < _upper(end)) | (_lower(old) > _lower(end)))
                return (
                    F.when(F.coalesce(last < limit, F.lit(True)), F.concat(ends, F.array(end)))
                    .when(better, ends).otherwise(F.sort_array(F.concat(kept, F.array(end))))
                )

            return _let(reached, put)

        ends = F.aggregate(F.transform(starts, passage), F.array().cast("array<bigint>"), add)
        return _let(ends, lambda ends: F.coalesce(_lower(F.get(ends, F.size(ends) - 1)), F.lit(0)))

    return _let(F.filter(F.transform(pairs, begins), lambda at: at.isNotNull()), follow)


def likeness(one: str, other: str) -> Column:
    """Share of anchors that two texts have in common and in the same order, from 0 to 1; two without any are alike."""
    both = F.sort_array(F.concat(F.col(one), F.transform(other, lambda anchor: anchor + _OTHER)))
    common = _let(_let(both, _matches), _in_order)
    total = F.size(one) + F.size(other)
    return F.when(total == 0, F.lit(1.0)).otherwise(_let(common, lambda common: common / (total - common)))


def as_text(anchors: str) -> Column:
    """Anchors as one string of hexadecimal digits, for each eight of its hash and eight of its place."""
    return F.array_join(F.transform(anchors, lambda anchor: F.lpad(F.hex(anchor), 16, "0")), "")


def compare_texts(docs: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Add the fingerprints of some text columns, and how alike each other text is to the first.

    The new columns are fingerprint, and for each other column <column>_fingerprint and near_<column>.
    """
    anchors = {name: f"{name}_anchors" for name in (text, *others)}
    columns = docs.columns
    for name, found in anchors.items():
        docs = with_anchors(docs, name, found)
    compared = [column for name in others for column in (
        as_text(anchors[name]).alias(f"{name}_fingerprint"), likeness(anchors[text], anchors[name]).alias(f"near_{name}"))]
    return docs.select(*columns, as_text(anchors[text]).alias("fingerprint"), *compared)


def with_next(docs: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Add columns of the next row by ascending `key`; the first row follows the last.

    `columns` maps each column to the name its next value gets.  Null keys come first;
    rows with equal keys follow each other in an order that is not fixed.

    Rows are dealt to ranges of the key of about equal size, each of which also gets the
    first row of the range after it, so rows move once and no task sees more than a range.
    What comes to the driver is one key for each range.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col(key), F.lit(_LEAST_KEY))
    parts = [(i + 1) / ranges for i in range(ranges - 1)]
    bounds = sorted(set(docs.agg(F.percentile_approx(order, parts, 20 * ranges)).first()[0] or []))
    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    known = F.lit(bounds) if bounds else F.array().cast("array<bigint>")
    place = F.aggregate(
        F.array(*map(F.lit, steps or [1])), F.lit(0),
        lambda at, step: F.when(F.get(known, at + step - 1) < order, at + step).otherwise(at))
    firsts = sorted(tuple(r) for r in docs.groupBy(place.alias("range")).agg(F.min(order)).collect())
    first, host = [None] * (len(bounds) + 1), [None] * (len(bounds) + 1)
    for number, (own, least) in enumerate(firsts):
        first[own], host[own] = least, firsts[number - 1][0]

    home = F.struct(F.col("range"), F.lit(False).alias("guest"))
    visit = F.struct(F.get(F.lit(host), F.col("range")).alias("range"), F.lit(True).alias("guest"))
    stays = F.when(F.get(F.lit(first), F.col("range")) == F.col("order"), F.array(home, visit)).otherwise(F.array(home))
    along = Window.partitionBy("stay.range").orderBy("stay.guest", "order")
    return (
        docs.select(F.struct("*").alias("row"), order.alias("order"), place.alias("range"))
        .select("row", "order", F.explode(stays).alias("stay"))
        .select("row", "stay", *(F.lead(F.col("row")[old]).over(along).alias(new) for old, new in columns.items()))
        .where("NOT stay.guest").select("row.*", *columns.values())
    )
