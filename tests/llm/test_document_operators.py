"""Operators on documents against brute force, on small texts made up for the tests."""

import base64
import hashlib
import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterkit.llm import contamination, language, near_duplicates, packing, personal_data, quality, repeated_text, toxicity
from rosterkit.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def texts():
    """Random word salad with copies, near copies, a shared passage, and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=40))
    for i in range(20):
        edited = made[i].split(" ")
        edited[rng.randrange(len(edited))] = "changed"
        made += [" ".join(edited), made[i] + "\n" + passage]
    return [*made, made[0], made[0].upper(), None, "", " \n\t ", "one", "a a a a a a a a", "x" * 3000, "wort " * 400]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", "fr", None)[i % 3], "s") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[1], None, None)], SCHEMA)


def test_near_duplicates_match_all_pairs(spark, docs, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        return {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    found = near_duplicates.near_duplicates(docs.where("doc_id is not null"), words=4, percent=85).collect()
    assert len(found) == len(texts) + 1
    assert all(r["component_id"] == component[r["doc_id"]] and r["n_shingles"] == len(sets[r["doc_id"]]) for r in found)


def test_near_duplicates_of_an_empty_table(docs):
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r["node"]: r["label"] for r in connected_components(edges).collect()} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_repeated_text_matches_a_scan_in_order(docs, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone, own = bytearray(len(data)), [data[k:k + 50] for k in range(len(data) - 49)]
        for k, string in enumerate(own):
            if string in seen:
                gone[k:k + 50] = b"\1" * 50
        seen.update(own)
        expected[i] = bytes(c for c, g in zip(data, gone) if not g)
    found = repeated_text.remove_repeated_text(docs.where("doc_id is not null")).collect()
    assert len(found) == len(texts) + 1
    assert all(bytes(r["kept"]) == expected[r["doc_id"]] for r in found)


def test_copies_are_settled_before_any_merge():
    rng = random.Random(5)
    passage = bytes(rng.choices(range(97, 123), k=400))
    bounds = np.arange(31) * len(passage)
    found = repeated_text.stretches(np.frombuffer(passage * 30, np.uint8), bounds, 50)
    gone, partly = repeated_text._compare(found | {"doc": found["row"]} | {half: found[half].astype(np.uint32) for half in ("left", "right", "whole")})
    assert (gone == (found["row"] > 0)).all() and not partly.any()


def test_merged_runs_are_sorted():
    rng = random.Random(3)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 20))) for _ in range(7)]
    merged = list(repeated_text.merge_runs([repeated_text.front_code(run) for run in runs]))
    assert [m[0] for m in merged] == sorted(s for run in runs for s in run)
    assert all(runs[run][place] == s for s, run, place in merged)


def test_test_passages_match_a_scan(spark, docs, texts):
    items = [(1, " ".join(texts[5].split()[2:30])), (2, "one"), (3, None), (4, "?!"), (None, texts[3]), (10, texts[7].upper()), (10, texts[7])]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))

    windows = {(str(i), tuple(w[k:k + 10])) for i, t in items if i is not None for w in [words(t)] for k in range(max(1, len(w) - 9) if w else 0)}
    expected = {}
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, window in windows:
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found.add(item)
        expected[i] = (len(own), len(hit), sorted(found))
    found = contamination.find_test_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(texts) + 2
    assert all((r["n_words"], r["n_hit"], r["items"]) == expected[r["doc_id"]] for r in found if r["doc_id"] is not None)
    assert any(r["n_hit"] for r in found)


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    makes = {"xx": "kala moro tiki suva".split(), "yy": "strent gropf schwil nkort".split()}
    rows = [(i, " ".join(rng.choices(makes[lang], k=30)), lang, "s") for i in range(40) for lang in makes]
    trees = language.learn_languages(spark.createDataFrame(rows, SCHEMA))
    asked = spark.createDataFrame([(1, "moro kala", "xx", "s"), (2, "gropf", "yy", "s"), (3, None, None, None), (4, "12 !", "en", None), (5, "", None, "s")], SCHEMA)
    found = {r["doc_id"]: r for r in language.identify_language(asked, trees).collect()}
    assert [found[i]["lang_pred"] for i in range(1, 6)] == ["xx", "yy", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    nothing = language.learn_languages(spark.createDataFrame([], SCHEMA))
    assert {r["lang_pred"] for r in language.identify_language(asked, nothing).collect()} == {"und"}


def test_code_lengths_add_up_to_a_distribution():
    """In any context the bits of all 256 next bytes, seen or not, leave no more than the whole probability."""
    counts = language.pd.DataFrame({"lang": ["xx"] * 3, "gram": [97, 97 << 8 | 98, 97 << 16 | 98 << 8 | 97], "n": [3, 2, 1]})
    trees = language._trees(["xx"], counts)
    for context in (0, 97, 98, 97 << 8 | 98, 98 << 16 | 97 << 8 | 98, 5 << 16):
        bits = trees.code_lengths(np.arange(256, dtype=np.uint32) | np.uint32(context << 8))
        assert np.exp2(-bits).sum() <= 1 + 1e-6


def test_code_lengths_equal_a_walk_up_the_tree(spark):
    """Every byte costs what counting its contexts by hand gives, rare contexts included."""
    rng = random.Random(3)
    learned = {lang: "".join(rng.choices(letters, k=400)) + "é\x00é" for lang, letters in (("xx", "abc d"), ("yy", "bcde "))}
    trees = language.learn_languages(spark.createDataFrame([(i, t, lang, "s") for i, (lang, t) in enumerate(learned.items())], SCHEMA))
    seen = {lang: Counter() for lang in learned}
    for lang, text in learned.items():
        data = b"\0\0\0" + text.encode()
        seen[lang].update(data[i - k:i + 1] for i in range(3, len(data)) for k in range(4))

    def cost(lang, string):
        if not string:
            return 8
        after = [n for s, n in seen[lang].items() if len(s) == len(string) and s[:-1] == string[:-1]]
        if seen[lang][string]:
            return -math.log2(seen[lang][string] / (sum(after) + len(after)))
        shorter = cost(lang, string[1:])
        return shorter - math.log2(len(after) / (sum(after) + len(after))) if after else shorter

    texts = ["abca dzé", "", "e", "bcd\x00 xyz"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    found = language.code_lengths(trees, data, np.cumsum([0, *(len(t.encode()) for t in texts)]))
    for text, row in zip(texts, found):
        padded = b"\0\0\0" + text.encode()
        assert row == pytest.approx([sum(cost(lang, padded[i - 3:i + 1]) for i in range(3, len(padded))) for lang in trees.languages], rel=1e-5)


def test_personal_data_spans(spark):
    text = "mail a.b@c.example or +1 (974) 555-3436, 4111 1111 1111 1111 é 10.0.0.1 10.0.0.256 or 4111 1111 1111 1112"
    docs = spark.createDataFrame([(1, text, None, None), (2, None, None, None), (3, "+" * 50 + "1" * 30_000, None, None)], SCHEMA)
    found = {r["doc_id"]: r for r in personal_data.mask_personal_data(personal_data.find_personal_data(docs)).collect()}
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in found[1]["spans"]] == [
        ("email", "a.b@c.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (974) 555-3436")]
    assert found[1]["text"] == "mail <email> or <phone>, <card> é <ip> 10.0.0.256 or 4111 1111 1111 1112"
    assert found[2]["spans"] == [] and found[2]["text"] is None and found[3]["base_spans"] == []


def test_trusted_contexts_give_unseen_identifiers(spark):
    rows = [(i, f"please call now +1 555 000 {1000 + i} today", None, None) for i in range(12)] + [(20, "please call now 5550009999 today", None, None)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, SCHEMA)).where("doc_id = 20").first()
    assert found["base_spans"] == [] and [tuple(s) for s in found["spans"]] == [("phone", 16, 26)]


def test_contexts_at_the_end_side_by_side_and_of_grouped_numbers(spark):
    """All numbers are made up."""
    asked = {20: "please call now 5550009999", 21: "please call now 5550008888 5550007777 today", 22: "please call now (030) 555 1234 today", 23: "please call now 5550006666 5550005555"}
    rows = [(i, f"please call now +1 555 000 {1000 + i} today") for i in range(12)] + list(asked.items())
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 20").collect()
    assert {r["doc_id"]: [asked[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"]] for r in found} == {
        20: ["5550009999"], 21: ["5550008888", "5550007777"], 22: ["(030) 555 1234"], 23: ["5550006666", "5550005555"]}


def test_identifiers_are_reached_by_long_chains_of_patterns(spark):
    """Made-up numbers, each in two contexts, of which the first is trusted only for the numbers before."""
    texts = [f"ask a +1 555 000 {1000 + i}" for i in range(5)]
    texts += [f"ask {'abcdefgh'[k + more]} {5550000 + 10 * k + i}" for k in range(6) for i in range(5) for more in (0, 1)]
    found = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert len(found) == 65 and all(len(r["spans"]) == 1 for r in found)


def test_statistics_and_outliers(spark, docs, texts):
    found = quality.judge_quality(docs).collect()
    assert len(found) == len(texts) + 2
    for r in found:
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        inside = {k + j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(3)} if len(grams) < 500 else set(range(len(words)))
        lines = [x for x in text.split("\n") if x.split()]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        assert not (r["base_failed"] and r["kept"])
    rng = random.Random(2)
    plain = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(100)) for _ in range(80)]
    rows = [(i, t, "en", "s") for i, t in enumerate([*plain, plain[0].replace(" ", "### ")])]
    verdicts = {r["doc_id"]: r["kept"] for r in quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not verdicts.pop(80) and all(verdicts.values())


def test_disguised_words_are_found(spark):
    """The insults stand for what a labelled corpus would hold."""
    rng = random.Random(4)
    fill = "the and that with from this have when were there".split()
    rows = [(" ".join(rng.choices(fill, k=30) + ["idiot"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    asked = ["the 1d10t was", "the i d i o t was", "idiooot", "i.d.i.o.t", "the and that", None, ""]
    found = toxicity.score_toxicity(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(asked)], SCHEMA), model)
    assert [r["predicted"] for r in found.orderBy("doc_id").collect()] == [1, 1, 1, 1, 0, 0, 0]


def test_markers_outlive_wrong_labels_and_clean_uses(spark):
    """Made-up texts: a tenth of those with the insult are clean or labelled wrongly, and so are a few of the others."""
    rng = random.Random(6)
    fill = "the and that with from this have when were there".split()
    rows = [(" ".join(rng.choices(fill, k=30) + ["idiot"] * (i % 4 == 0)), int((i % 4 == 0) != (i % 40 in (0, 1)))) for i in range(800)]
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    found = toxicity.score_toxicity(spark.createDataFrame([(1, "the idiot was"), (2, "the and that")], "doc_id int, text string"), model)
    (_, _, score, predicted), (_, _, _, other) = found.orderBy("doc_id").collect()
    assert (predicted, other) == (1, 0) and abs(score - 0.9) < 0.03


def test_toxicity_is_learned_from_every_labelled_text(spark):
    """Made-up texts; one in a hundred holds the insult and is labelled."""
    toxic = F.col("id") % 100 == 0
    text = F.concat(F.when(toxic, "the idiot ").otherwise("the and that "), F.char(97 + F.col("id") % 26))
    model = toxicity.learn_toxicity(spark.range(60_000).select(text.alias("text"), toxic.cast("int").alias("toxic")))
    rate = 601 / 60_002
    assert abs(model.weights.max() - np.log((600 + rate) / (1 - rate) / (rate / (1 - rate)))) < 1e-9


def test_signs_in_spaced_words_doubled_letters_and_signs_at_the_end(spark):
    """Made-up texts; the insult stands for what a labelled corpus would hold."""
    rng = random.Random(4)
    fill = "the and that with from this have when were there".split()
    rows = [(" ".join(rng.choices(fill, k=30) + ["idiot"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    asked = ["the i d i 0 t was", "an iiddiioott", "idio7", "1 0 1 7 0", "the tthhaatt"]
    found = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(asked)), "doc_id int, text string"), model)
    assert [r["predicted"] for r in found.orderBy("doc_id").collect()] == [1, 1, 1, 0, 0]


def test_every_token_is_packed_once():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 101, 2000)
    bins, offsets, lengths = packing.pack(sizes, {25: 25, 50: 50, 100: 100})
    order = np.lexsort((offsets, bins))
    ends = (offsets + sizes)[order]
    new = np.append(True, np.diff(bins[order]) != 0)
    assert (offsets[order][new] == 0).all() and (offsets[order][1:][~new[1:]] == ends[:-1][~new[1:]]).all()
    held = np.bincount(bins, sizes)
    assert (held <= lengths[np.unique(bins, return_index=True)[1]]).all()
    assert sizes.sum() > 0.95 * lengths[np.unique(bins, return_index=True)[1]].sum()


def test_sequences_are_put_together_from_the_result(spark, tmp_path):
    """Rows with null and repeated doc_ids too, and texts longer than a sequence."""
    vocabulary = tmp_path / "bytes.tiktoken"
    vocabulary.write_bytes(b"\n".join(base64.b64encode(bytes([b])) + b" %d" % b for b in range(256)))
    asked = [(1, "one é"), (1, "another text " * 9), (None, "x" * 70), (None, "y" * 64), (2, None), (3, "")]
    found = packing.pack_texts(spark.createDataFrame(asked, "doc_id long, text string"), str(vocabulary), {16: 16, 32: 32}).collect()
    texts, sequences = {}, {}
    for r in sorted(found, key=lambda r: (r["text_number"], r["first_token"] or 0)):
        texts[r["text_number"], r["doc_id"]] = texts.get((r["text_number"], r["doc_id"]), b"") + bytes(r["tokens"] or [])
        if r["sequence"]:
            sequences.setdefault((r["sequence"], r["sequence_length"]), []).append((r["offset"], r["tokens"]))
    assert sorted((str(doc), text.decode()) for (_, doc), text in texts.items()) == sorted((str(doc), text or "") for doc, text in asked)
    for (_, length), pieces in sequences.items():
        filled = []
        for offset, tokens in sorted(pieces):
            assert offset == len(filled)
            filled += tokens
        assert len(filled) <= length


def test_digest_of_nothing_is_defined(docs):
    kept = repeated_text.remove_repeated_text(docs.where("text is null")).select(F.sha2("kept", 256)).first()[0]
    assert kept == hashlib.sha256(b"").hexdigest()
