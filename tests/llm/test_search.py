"""Ranked search against scores worked out document by document, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from rosterkit.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)})))


def ranked(docs, queries, top):
    """The expected rows, straight from the scoring rule."""
    held = [(doc_id, terms(text)) for doc_id, text in docs if terms(text)]
    n, length = len(held), sum(own.total() for _, own in held)
    rows = []
    for item, text in queries:
        scores = []
        for doc_id, own in held:
            size = 25 + 75 * own.total() * n // length
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in other for _, other in held) + 1)))
                        * (10**9 * own[term] // (1000 * own[term] + 8 * size)) for term, times in terms(text).items() if term in own)
            if doc_id is not None and score > 0:
                scores.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("together", [250_000, 12])
def test_equals_scoring_one_by_one(spark, together):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcé1", k=rng.randint(1, 4))) for _ in range(60)]
    texts = [" ".join(rng.choices(words[:rng.randint(2, 60)], k=rng.randint(1, 80))) for _ in range(120)]
    texts += [texts[0], texts[0].upper(), None, "", "... !", "a " * 5000, "only-here"]
    docs = [*enumerate(texts), (None, texts[3]), (5, texts[5])]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 15)))) for i in range(20)]
    items += [(90, None), (91, "?"), (92, "nowhere"), (93, "a a A a"), (94, "only here")]
    found = search.search(spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, score int").repartition(3),
                          spark.createDataFrame([(*row, 2) for row in items], "item_id long, text string, query int"), top=5, terms_together=together)
    assert sorted(map(tuple, found.collect())) == ranked(docs, items, 5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0


def test_shared_sums_equal_sums_one_by_one():
    rng = random.Random(9)
    queries = [{rng.randrange(30): rng.randint(1, 3) for _ in range(rng.randint(1, 12))} for _ in range(40)]
    sums = search.share_sums(queries)
    leaves = np.random.default_rng(1).integers(0, 100, (len(sums.terms), 7))
    place = {term: node for node, term in enumerate(sums.terms.tolist())}
    assert (sums(leaves) == [sum(times * leaves[place[term]] for term, times in query.items()) for query in queries]).all()
    assert len(sums.left) < sum(sum(query.values()) - 1 for query in queries)
