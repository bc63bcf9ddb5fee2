"""Subword likelihood and page text, on small inputs made up for the tests."""

import os
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rosterkit.llm import likelihood, page_text

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_lattice_sums_all_segmentations():
    pieces = likelihood.load_pieces(VOCABULARY)
    known = dict(zip(pieces.strings, pieces.logp))
    words = ["there", "", "zqé", "information"]
    lattices = likelihood.Lattices(pieces, pa.array(words))
    found = lattices.forward(pieces.logp)[lattices.last]
    for word, logp in zip(words, found):
        data, total = b" " + word.encode(), 0.0
        for n in range(len(data)):
            for cuts in combinations(range(1, len(data)), n):
                parts = [data[a:b] for a, b in zip((0, *cuts), (*cuts, len(data)))]
                total += np.exp(sum(known.get(p, -np.inf) for p in parts))
        assert logp == pytest.approx(np.log(total))


def test_word_unigram_and_odd_rows(spark):
    rows = [(1, "the cat the dog"), (2, "the end"), (3, "the new"), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in likelihood.score_texts(docs, F.col("doc_id") < 3, VOCABULARY, frequent_words=2).collect()}
    # Learned: the 3, cat, dog and end 1 each, 2 ends of text: 8 tokens, 5 distinct.
    total = np.log10(8 + 0.1 * 6)
    assert found[3]["n_tokens"] == 3 and found[3]["n_known"] == 2 and found[3]["train_tokens"] == 8
    assert found[3]["base_score"] == pytest.approx(np.log10(3.1) + np.log10(0.1) + np.log10(2.1) - 3 * total)
    assert found[4]["n_tokens"] == 1 and found[4]["score"] < 0


PAGE = """<html><head><title>t</title><script>var x = "</p>";</script></head><body><header>Site</header>
<div class="cookie-notice">We use cookies</div><div id="content"><h1>Title</h1><p>First <i>para</i>graph &amp; more
text, long enough to look like a paragraph.<br>Next</p><aside>Read also</aside></div>
<div class="comments"><p>I like this very much, thanks for posting it here my friend.</p></div></body></ht"""


def test_page_text(spark):
    plain = "<html><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><article><p>Some text of the article.</p></article></body></html>"
    pages = spark.createDataFrame([(1, PAGE), (2, plain), (3, None), (4, ""), (5, "<div>" * 5000 + "deep")], "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(pages, page_text.learn_potentials(pages)).collect()}
    assert found[1] == "Title First paragraph & more text, long enough to look like a paragraph. Next"
    assert found[2] == "Some text of the article." and found[3] == found[4] == ""


ARTICLE = "<article><h1>Title</h1><p>Some text of the article.</p></article>"
LEFT_OUT = "<nav><a href='/'>Home</a></nav><footer>Copyright</footer>"


def test_names_around_the_content_do_not_rule_it_out(spark):
    pages = [
        f"<html><body><div class='layout with-sidebar'>{ARTICLE}<div class='sidebar'>Read also</div></div>{LEFT_OUT}</body></html>",
        f"<html><head><title>t</title><body>{LEFT_OUT}{ARTICLE}</body></html>",
        f"<html><head><meta charset='utf-8'><title>t</title><div>{ARTICLE}</div>",
        f"<html><body><form action='/'>{LEFT_OUT}{ARTICLE}<input name='x'></form></body></html>",
        f"<html><body>{ARTICLE}<div class='comments'><article class='comment'><p>{'I like this. ' * 9}</p></article></div></body></html>",
        f"<html><body>{ARTICLE}<div class='related'><article><p>Another article.</p></article></div></body></html>",
    ]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    found = page_text.extract_text(rows, page_text.learn_potentials(rows)).orderBy("page_id").collect()
    assert [row["text"] for row in found] == ["Title Some text of the article."] * len(pages)


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(4)
    for _ in range(20):
        page = page_text.Page([-1, 0, 0, 1, 1, 2, 5], [(f"t{node}",) for node in range(7)], [0] * 7, [0] * 7)
        weight = {f"t{node}": float(value) for node, value in enumerate(rng.normal(0, 2, 7))}
        potentials = page_text.Potentials(weight, tuple(map(tuple, rng.normal(0, 1, (2, 2)).tolist())))
        total, content = 0.0, np.zeros(7)
        for states in product((0, 1), repeat=7):
            weighed = np.exp(sum(weight[f"t{node}"] * state for node, state in enumerate(states))
                             + sum(potentials.pair[states[page.parents[node]]][states[node]] for node in range(1, 7)))
            total += weighed
            content += weighed * np.array(states)
        assert page_text.marginals(page, potentials) == pytest.approx(content / total)
