"""From raw documents to packed training sequences.

`STAGES` lists the stages in order.  Each takes the session, the documents its predecessor kept and
the folder of the tables, and returns documents with the same columns; the last returns the pieces
of the packed sequences.  `run` applies them all to the folder's documents and writes each
stage's result to the session's shared folder before the next one reads it.  Further columns of the
documents pass through unchanged, whatever their names, up to the packing.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rosterkit.llm import contamination, language, near_duplicates, packing, personal_data
from rosterkit.llm.jobs import SEQUENCE_LENGTHS
from rosterkit.llm.store import stored, using

#: A text that takes more bits for a byte than this in every learned language is in none of them.
MOST_BITS_PER_BYTE = 12.0


def _key() -> Column:
    """Tells rows apart by doc_id and text, as neither needs to be unique or given."""
    return F.xxhash64(F.coalesce("doc_id", F.lit(-1)), F.coalesce("text", F.lit("")))


@using("doc_id", "text", "lang")
def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter or in no learned language; fill in missing languages."""
    judged = language.identify_language(docs, language.learn_languages(docs))
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("bits_per_byte") <= MOST_BITS_PER_BYTE)
    return judged.where(known).withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


@using("doc_id", "text")
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the least doc_id of every group of near duplicates."""
    grouped = stored(near_duplicates.near_duplicates(docs.select("doc_id", "text", _key().alias("key"))), "groups")
    grouped = grouped.where("group_id is not null")
    least = grouped.groupBy("group_id").agg(F.min(F.struct("doc_id", "key"))["key"].alias("kept"))
    dropped = stored(grouped.join(least, "group_id").where("key <> kept").select("key").distinct(), "dropped")
    repeated = stored(grouped.groupBy("key").count().where("count > 1").select("key"), "repeated")
    left = docs.withColumn("key", _key()).join(dropped, "key", "left_anti")
    once = left.join(repeated, "key", "left_anti")
    return once.unionByName(left.join(repeated, "key", "left_semi").dropDuplicates(["key"])).select(docs.columns)


@using("doc_id", "text")
def drop_test_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a test item, or a whole shorter item."""
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    found = contamination.find_test_passages(docs.select(_key().alias("doc_id"), "text"), items)
    hit = stored(found.where("n_hit > 0").select(F.col("doc_id").alias("key")).distinct(), "with-test-passages")
    return docs.withColumn("key", _key()).join(hit, "key", "left_anti").select(docs.columns)


@using("doc_id", "text", "n_chars")
def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = personal_data.mask_personal_data(personal_data.find_personal_data(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the texts' tokens into sequences, with the byte-level vocabulary in TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_texts(docs.select("doc_id", "text"), vocabulary, SEQUENCE_LENGTHS)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("test passages", drop_test_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Packed sequences of the folder's documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
