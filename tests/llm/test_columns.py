"""Operators return what they promise whatever else the documents' columns are called."""

import os

import pytest
from pyspark.sql import functions as F

from rosterkit.llm import language, likelihood, near_duplicates, packing, personal_data, quality, repeated_text, toxicity
from rosterkit.llm.jobs import SEQUENCE_LENGTHS

TOKENIZERS = os.environ["TOKENIZER_DIR"]
#: Names that operators use for their results or on the way to them.
CLASHING = ["label", "key", "tokens", "n_shingles", "n_bytes", "n_tokens", "spans", "kept", "learn", "hash", "start", "end", "_row", "set_id",
            "score", "Count", "n", "place", "a.b", "text_number"]

OPERATORS = {
    "language": lambda docs: language.identify_language(docs, language.learn_languages(docs)),
    "near duplicates": near_duplicates.near_duplicates,
    "likelihood": lambda docs: likelihood.score_texts(docs, F.col("doc_id") > 1, f"{TOKENIZERS}/piece_bpe_32k.model"),
    "toxicity": lambda docs: toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs.select("text", F.lit(0).alias("toxic")))),
    "packing": lambda docs: packing.pack_texts(docs, f"{TOKENIZERS}/byte_bpe_50k.tiktoken", SEQUENCE_LENGTHS),
    "repeated text": repeated_text.remove_repeated_text,
    "personal data": personal_data.find_personal_data,
    "quality": quality.judge_quality,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_clashing_column_names(spark, name):
    text = "one two three four five six seven eight nine ten eleven mail a.b@c.example "
    rows = [(1, text, "en", "s"), (2, text + "more", "en", "s"), (3, None, None, None), (4, text, "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    plain = OPERATORS[name](docs)
    found = OPERATORS[name](docs.select("*", *[F.lit("own").alias(c) for c in CLASHING]))
    assert len({c.lower() for c in found.columns}) == len(found.columns)
    assert set(found.columns) == set(plain.columns) | {c for c in CLASHING if c.lower() not in map(str.lower, plain.columns)}
    both = [sorted(map(str, df.select(*plain.drop("text_number").columns).collect())) for df in (plain, found)]
    assert both[0] == both[1]
    carried = [c for c in CLASHING if c not in plain.columns]
    assert {tuple(row) for row in found.select(*[f"`{c}`" for c in carried]).collect()} == {("own",) * len(carried)}
