"""From raw documents to padded training batches, in five stages.

Each stage is a function of (spark, docs, tables_root) that returns what it keeps.  `run`
writes the result of each stage as Parquet and gives it to the next, so a stage that fails
can be repeated on its own and no plan grows over several stages.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm import languages, mixing, near_duplicates, packing, token_counts, toxicity
from ledgerlake.llm.quality import SPACE
from ledgerlake.session import scratch_path
from ledgerlake.sources.tables import read_table

#: Texts less like every language profile than this are no running text of any language.
LEAST_LANGUAGE_SCORE = 0.3
TOXIC_SCORE = 0.5


def _n_words(text: str) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")).cast("long")


def _scored(docs: DataFrame, score: Callable[[DataFrame], DataFrame], keep: str) -> DataFrame:
    """The rows of `docs` that meet a condition on the columns that `score` adds to their text.

    Other columns pass through as one, so their names may be those of the new ones.
    """
    others = [name for name in docs.columns if name != "text"]
    scored = score(docs.select(F.struct(*others).alias("others"), "text"))
    return scored.where(keep).select(*("text" if name == "text" else F.col("others")[name].alias(name) for name in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Drop documents without letters and those unlike every language that `docs` has examples of."""
    profiles = languages.learn_profiles(docs)
    keep = f"lang_pred != '{languages.UNKNOWN}' AND score >= {LEAST_LANGUAGE_SCORE}"
    return _scored(docs, lambda texts: languages.identify_languages(texts, profiles), keep)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Drop documents that a classifier trained on the labels table finds toxic."""
    model = toxicity.learn_toxicity(docs, read_table(spark, tables_root, "labels"))
    return _scored(docs, lambda texts: toxicity.score_toxicity(texts, model), f"score < {TOXIC_SCORE}")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Keep one document of each class of near copies.

    Rows go by a hash of their id and text, so different texts that share a doc_id, or lack one,
    are judged each for itself.  A row that repeats another one whole is a copy too.  Documents
    without words have no other copies.
    """
    key = F.xxhash64("doc_id", "text").alias("key")
    found = near_duplicates.near_duplicates(docs.select(key, "text"))
    firsts = found.where("class_id = key").select("key").distinct()
    number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    kept = docs.select(F.struct(*docs.columns).alias("row"), key).join(firsts, "key", "left_semi")
    return kept.withColumn("number", number).where("number = 1").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Take documents as often as the mix of sources says: a document may go, stay or repeat."""
    key = F.xxhash64("doc_id", "text")
    mix = mixing.mix_sources(docs.select(key.alias("key"), "source", _n_words("text").alias("size")))
    copies = mix.where("copies > 0").groupBy("key").agg(F.max("copies").cast("int").alias("copies"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key")).join(copies, "key")
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """A place in a padded batch for every document: doc_id, n_tokens, padded_length, batch, place.

    Tokens are those of word_bpe_49k.json in the folder that the environment variable
    TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = token_counts.count_tokens(docs.select(F.col("doc_id").alias("key"), "text"), path)
    packed = packing.pack_batches(counted.select("key", F.col("n_tokens").alias("length")))
    return packed.withColumnsRenamed({"key": "doc_id", "length": "n_tokens"})


STAGES = [
    ("languages", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, tables_root: str) -> DataFrame:
    """Apply all stages to the documents table; intermediate results go to the session's shared folder."""
    docs = read_table(spark, tables_root, "documents")
    folder = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
