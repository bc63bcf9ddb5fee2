"""Texts with runs of a million signs, made up for the tests, end in reasonable time and with the right result."""

import base64

from rosterkit.llm import packing, personal_data, quality


def test_packing_of_very_long_white_space(spark, tmp_path):
    vocabulary = tmp_path / "ranks.txt"
    vocabulary.write_text("\n".join(f"{base64.b64encode(bytes([byte])).decode()} {byte}" for byte in range(256)))
    texts = ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000, "short"]
    rows = packing.pack_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(vocabulary), {1 << 21: 1.0}).collect()
    assert {row["doc_id"]: bytes(row["tokens"]) for row in rows} == {i: text.encode() for i, text in enumerate(texts)}


def test_personal_data_after_very_long_words(spark):
    long = "a" * 1_000_000
    texts = [f"{long} someone@example.org", f"{'1' * 1_000_000} 10.0.0.1", f"{long}@example.org", "a@b.com_x@y.org 1.2.3.4.5.6.7.8"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    spans = [[(span["kind"], text[span["start"]:span["end"]]) for span in row["base_spans"]] for row, text in zip(found, texts)]
    assert spans == [[("email", "someone@example.org")], [("ip", "10.0.0.1")], [("email", texts[2])],
                     [("email", "a@b.com"), ("email", "_x@y.org"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]]


def test_small_sources_are_judged_apart_from_texts_without_source(spark):
    plain = " ".join(["some plain words of an ordinary text"] * 3) + " {} " + " ".join(f"word{i}" for i in range(60))
    odd = " ".join("extraordinarilylongword" + "x" * i for i in range(60))
    small = [(odd + str(i), "en", f"small-{i}") for i in range(10)]
    verdicts = []
    for other in (None, "named"):
        rows = small + [(plain.format("w" * (i % 9)), "en", other) for i in range(200)]
        judged = quality.judge_quality(spark.createDataFrame(rows, "text string, lang string, source string"))
        verdicts.append(sorted(row["kept"] for row in judged.where("source like 'small%'").collect()))
    assert verdicts[0] == verdicts[1]
