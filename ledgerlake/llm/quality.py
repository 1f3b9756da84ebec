"""Quality rules of a text as one table of thresholds, compiled to Spark expressions.

Nothing here leaves Spark SQL: every measure is a built-in function of the text, and the
table becomes one projection that says which rules a text breaks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of anything but these.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

#: Frequent words of English, French, German and Spanish prose, as running text has them.
STOP_WORDS = (
    "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which "
    "le la les de des du et un une en que qui dans pour par sur au est pas avec il elle ce se ne plus son "
    "der die das und von zu den mit ist im für nicht ein eine auf dem sich des auch es an als wie aus er "
    "el los las del y una por con no para su al lo como más pero sus o si ya muy"
).split()


MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_chars_per_word",
    "n_symbols_per_word", "stop_word_share", "dup_line_share", "repeat_word_share",
)


class Rule(NamedTuple):
    """A measure must lie within both bounds; None leaves that side open."""

    name: str
    measure: str
    least: float | None
    most: float | None


RULES = (
    Rule("word_count", "n_words", 50, None),
    Rule("word_length", "n_chars_per_word", 2.0, 15.0),
    Rule("symbols", "n_symbols_per_word", None, 0.1),
    Rule("stop_words", "stop_word_share", 0.06, None),
    Rule("repeated_lines", "dup_line_share", None, 0.5),
    Rule("repeated_words", "repeat_word_share", None, 0.5),
)


def _same_run(one: Column, other: Column) -> Column:
    """Whether two run numbers have the same hash, whatever their places."""
    return one.bitwiseOR(F.col("_place_bits")) == other.bitwiseOR(F.col("_place_bits"))


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add the counts and shares that quality rules speak of to `docs` (text and others).

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a word
    that equal an earlier line) and n_repeat_words (words in a run of three words that
    the text has twice or more, the first time included) are whole-text counts; the
    shares follow from them.  A null text counts as one without words, and a share of no
    words is 0.  Columns of these names that `docs` already has are replaced.

    To find repeated runs, each run of three words becomes one 64-bit number, the hash
    above and the place below: one sort brings equal runs together and keeps their places.
    The measures leave through `inline`, so that a later filter on one of them is not
    pushed down to repeat all this work inside its condition.
    """
    kept = docs.drop(*MEASURES)
    text = F.coalesce("text", F.lit(""))
    return (
        kept.select(F.struct("*").alias("_row"), "text").withColumn("_words", F.array_remove(F.split(text, SPACE), ""))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("_place_bits", F.expr("shiftleft(1L, length(bin(n_words))) - 1"))
        .withColumn("_runs", F.sort_array(F.transform(
            F.expr("slice(_words, 1, int(greatest(n_words - 2, 0)))"),
            lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2))
            .bitwiseAND(F.bitwise_not("_place_bits")).bitwiseOR(i.cast("long")))))
        .withColumn("_repeated", F.sort_array(F.transform(
            F.filter("_runs", lambda run, i: _same_run(run, F.get("_runs", i - 1))
                     | _same_run(run, F.get("_runs", i + 1))),
            lambda run: run.bitwiseAND(F.col("_place_bits")))))
        .withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
        .withColumns({
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.aggregate(
                F.transform("_repeated", lambda place, i: F.least(
                    F.lit(3), F.coalesce(F.get("_repeated", i + 1) - place, F.lit(3)))),
                F.lit(0).cast("long"), lambda total, step: total + step),
            "_stop_words": F.size(F.filter("_words", lambda word: word.isin(STOP_WORDS))),
        })
        .select(*(F.col("_row")[name].alias(name) for name in kept.columns), F.inline(F.array(F.struct(
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            _share("word_chars", "n_words").alias("n_chars_per_word"),
            _share("n_symbols", "n_words").alias("n_symbols_per_word"),
            _share("_stop_words", "n_words").alias("stop_word_share"),
            _share("n_dup_lines", F.size("_lines")).alias("dup_line_share"),
            _share("n_repeat_words", "n_words").alias("repeat_word_share")))))
    )


def _share(part: str, whole: str | Column) -> Column:
    return F.coalesce(F.try_divide(F.col(part), whole), F.lit(0.0))


def _broken(rule: Rule) -> Column:
    """The rule's name if the text breaks it, else null."""
    bounds = [F.col(rule.measure) < rule.least] if rule.least is not None else []
    bounds += [F.col(rule.measure) > rule.most] if rule.most is not None else []
    return F.when(reduce(Column.__or__, bounds, F.lit(False)), F.lit(rule.name))


def apply_rules(measured: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add broken_rules, the names of the rules that each measured text breaks, in table order."""
    return measured.withColumn(
        "broken_rules", F.array_compact(F.array(*map(_broken, rules))) if rules else F.array().cast("array<string>"))
