"""One function per job: applies an operator, with its production settings, to a folder's tables.

Documents are `documents.parquet` (doc_id, text, lang, source), labels `labels.parquet`
(doc_id, toxic), test items `benchmark.parquet` (item_id, text), web pages `pages.parquet`
(page_id, url, html).  Rows for learning are told from held-out ones by a checksum of doc_id.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rosterkit.llm import byte_pairs, collocations, contamination, language, likelihood, near_duplicates, packing, page_text, personal_data, quality, repeated_text, search, toxicity
from rosterkit.llm.store import stored


def fold(folds: int) -> Column:
    """The checksum of doc_id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    trees = language.learn_languages(docs.where(fold(5) != 0))
    return language.identify_language(docs.select("doc_id", "text"), trees).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score", "bits_per_byte")


def document_likelihoods(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Log10 probability of every document, learned from nine tenths of them.

    `vocabulary` is a sentencepiece file; by default the 32,000-piece one in TOKENIZER_DIR.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", (fold(10) == 0).alias("held_out"), "text")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return likelihood.score_texts(docs, ~F.col("held_out"), path)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang", "source")
    return quality.judge_quality(docs).drop("text", "lang", "source")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document: counts, spans and a digest of the strict patterns' spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    counts = [F.expr(f"cast(size(filter(base_spans, x -> x.kind = '{kind}')) as long) as n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    found = page_text.extract_text(pages, page_text.learn_potentials(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of the documents.

    The labelled texts are stored, as learning reads them several times.  Texts and labels meet by
    doc_id whatever their number, so the disk needed is in proportion to the texts at every size.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", (fold(4) == 2).alias("held_out"), "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic").where("toxic is not null")
    labelled = stored(docs.where("not held_out and text is not null").join(labels.hint("merge"), "doc_id").select("text", "toxic"), "labelled-texts")
    return toxicity.score_toxicity(docs, toxicity.learn_toxicity(labelled)).drop("text")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in passages of test items, and a digest of those items."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = contamination.find_test_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        "near_items")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document, by four-word shingles at 85 % similarity."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs, words=4, percent=85)


#: Permitted sequence lengths; a sequence costs what its length and, a little, its square do.
SEQUENCE_LENGTHS = {length: length * (1 + length / 65_536) for length in (1024, 2048, 4096, 8192)}


def packed_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Training sequences for all documents.

    `vocabulary` is a file of token ranks; by default the byte-level one of 50,000 in TOKENIZER_DIR.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_texts(docs, path, SEQUENCE_LENGTHS)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses to 50-byte strings of earlier documents, and a digest of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return repeated_text.remove_repeated_text(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its token ids and of the bytes they decode to.

    `vocabulary` is a file of token ranks; by default the byte-level one of 50,000 in TOKENIZER_DIR.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode_texts(docs, path)
    return encoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(byte_pairs.token_bytes("tokens"), 256).alias("ids_sha256"),
                          F.sha2(byte_pairs.decoder(spark, path)("tokens"), 256).alias("decoded_sha256"))


def documents_for_test_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each test item's terms best, to see what training data says about it."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return search.search(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language of the documents."""
    return collocations.find_collocations(spark.read.parquet(f"{root}/documents.parquet").select("text", "lang"))
