"""The text jobs: one function of (spark, tables_root) for each, over the tables of a folder.

Tables are read as <tables_root>/<name>.parquet.  Jobs that learn from rows and report on
all rows leave a part out by a checksum of the id, so that their quality can be measured
on rows they have not seen.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    language_model,
    languages,
    main_text,
    mixing,
    near_duplicates,
    odd_sketches,
    packing,
    quality,
    source_divergence,
    token_counts,
    toxicity,
)
from ledgerlake.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A fixed part, from 0 to folds-1, for each document."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_report(spark: SparkSession, tables_root: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score.

    Profiles come from the documents outside part 2 of 4 that have a language.
    """
    docs = read_table(spark, tables_root, "documents")
    profiles = languages.learn_profiles(docs.where(_fold(4) != 2))
    found = languages.identify_languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def toxicity_report(spark: SparkSession, tables_root: str) -> DataFrame:
    """How likely every document is toxic: doc_id, held_out, score, predicted.

    The classifier learns from labels outside part 0 of 5; predicted is 1 from a score of 0.5.
    """
    docs = read_table(spark, tables_root, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_root, "labels").where(_fold(5) != 0)
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_report(spark: SparkSession, tables_root: str) -> DataFrame:
    """Quality measures of every document and whether it is kept, with the rules it breaks.

    base_failed marks texts under 50 words and those with over half of their words in
    repeated runs of three; kept asks that no other rule is broken either.
    """
    docs = read_table(spark, tables_root, "documents").select("doc_id", "text")
    judged = quality.apply_rules(quality.measure_quality(docs))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules")


def _tokenizer_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_count_report(spark: SparkSession, tables_root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document: doc_id, n_bytes, n_tokens, over_limit (more than 2048 tokens).

    Tokens are those of word_bpe_49k.json in `tokenizer_dir`, by default the folder that
    the environment variable TOKENIZER_DIR names.
    """
    docs = read_table(spark, tables_root, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, _tokenizer_path(tokenizer_dir)).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > 2048).alias("over_limit"))


def main_text_report(spark: SparkSession, tables_root: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    pages = read_table(spark, tables_root, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def _words(text: str) -> Column:
    """Number of words of a text; a null text has none."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), quality.SPACE), "")).cast("long")


def packing_report(spark: SparkSession, tables_root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """A place in a padded batch for every document: doc_id, n_tokens, padded_length, batch, place.

    Tokens are those of token_count_report.
    """
    docs = read_table(spark, tables_root, "documents").select(F.col("doc_id").alias("key"), "text")
    counted = token_counts.count_tokens(docs, _tokenizer_path(tokenizer_dir))
    packed = packing.pack_batches(counted.select("key", F.col("n_tokens").alias("length")))
    return packed.withColumnsRenamed({"key": "doc_id", "length": "n_tokens"})


def source_mix_report(spark: SparkSession, tables_root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes.

    Sources in order of their name, null last, weigh 1, 2, 3 and so on again.  Returns
    doc_id, size (its words), source_size, target (its source's) and taken.
    """
    docs = read_table(spark, tables_root, "documents")
    sizes = docs.select(F.col("doc_id").alias("key"), "source", _words("text").alias("size"))
    return mixing.mix_sources(sizes).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_report(spark: SparkSession, tables_root: str) -> DataFrame:
    """The class of near copies that every document is in: doc_id, class_id, n_links."""
    docs = read_table(spark, tables_root, "documents").select(F.col("doc_id").alias("key"), "text")
    return near_duplicates.near_duplicates(docs).withColumnRenamed("key", "doc_id")


def near_copy_report(spark: SparkSession, tables_root: str) -> DataFrame:
    """The component of near copies of every document: doc_id, n_shingles, component_id, kept.

    Of each component the document with the lowest id is kept.
    """
    docs = read_table(spark, tables_root, "documents").select(F.col("doc_id").alias("key"), "text")
    return odd_sketches.near_copies(docs).select(
        F.col("key").alias("doc_id"), "n_shingles", "component_id", (F.col("key") == F.col("component_id")).alias("kept"))


def source_divergence_report(spark: SparkSession, tables_root: str) -> DataFrame:
    """How the sources of each language differ in their words: lang, source, part, item, value, rank."""
    return source_divergence.compare_sources(read_table(spark, tables_root, "documents"))


def language_model_report(spark: SparkSession, tables_root: str) -> DataFrame:
    """How probable every document is: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from the documents outside part 1 of 5.
    """
    docs = read_table(spark, tables_root, "documents").select(F.col("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    model = language_model.learn_words(docs.where(_fold(5) != 1), size)
    scored = language_model.score_texts(docs.withColumnRenamed("doc_id", "key"), model, size)
    return scored.withColumnRenamed("key", "doc_id").select(
        "doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
