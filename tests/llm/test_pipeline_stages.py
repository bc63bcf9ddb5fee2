"""Each stage of the document pipeline on a few texts made up for the test."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, label string, spans string, lang_pred string"
WORDS = "the river ran past old mills and quiet farms while children watched boats drift under stone bridges every summer evening".split()


def prose(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture
def root(spark, workdir):
    items = [("q1", "which gas do plants take from the air to build sugar and wood"), ("q2", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")
    return workdir


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "k", "l", "p", "x") for i, t in texts], SCHEMA)


def kept(stage, spark, docs, root):
    found = stage(spark, docs, root)
    assert found.schema.simpleString() == docs.schema.simpleString()
    rows = found.collect()
    assert {(r.key, r.label, r.spans, r.lang_pred, r.source) for r in rows} <= {("k", "l", "p", "x", "s")}
    return rows


def test_language_drops_texts_without_letters(spark, root):
    docs = documents(spark, [(1, prose(1)), (2, None), (3, "12 34 !"), (4, ""), (5, prose(5))])
    assert sorted(r.doc_id for r in kept(pipeline.keep_known_languages, spark, docs, root)) == [1, 5]


def test_language_is_predicted_once(spark, root):
    found = pipeline.keep_known_languages(spark, documents(spark, [(1, prose(1)), (5, prose(5))]), root)
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_one_of_each_group_stays(spark, root):
    copy = prose(1)
    docs = documents(spark, [(4, copy), (2, copy), (7, copy + " once"), (8, prose(8)), (8, prose(8)), (9, None), (None, prose(10))])
    assert sorted(str(r.doc_id) for r in kept(pipeline.keep_one_of_near_duplicates, spark, docs, root)) == ["2", "8", "9", "None"]


def test_texts_with_test_passages_go(spark, root):
    docs = documents(spark, [(1, prose(1)), (2, prose(2) + " Which gas do plants take from the air to build sugar, and"), (3, None)])
    assert sorted(r.doc_id for r in kept(pipeline.drop_test_passages, spark, docs, root)) == [1, 3]


def test_personal_data_is_masked_and_length_renewed(spark, root):
    rows = {r.doc_id: r for r in kept(pipeline.mask_personal_data, spark, documents(spark, [(1, "write to a.b@c.example now"), (2, None)]), root)}
    assert (rows[1].text, rows[1].n_chars, rows[2].text) == ("write to <email> now", 20, None)


def test_stages_take_an_empty_table(spark, root):
    for _, stage in pipeline.STAGES:
        assert stage(spark, documents(spark, []), root).count() == 0
