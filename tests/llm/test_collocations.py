"""Collocations against counting every phrase in plain Python, on made-up word salad."""

import random
import re
from collections import Counter

import pytest

from rosterkit.llm import collocations


def expected(docs, top, least, longest, percent):
    totals, counts = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    rows = {}
    for (lang, *words), a in counts.items():
        if len(words) > 1 and a >= least:
            cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, (l, r) = min((2_000_000 * a // (l + r), k, (l, r)) for k, (l, r) in enumerate(cuts))
            rows[lang, *words] = (-score, -a, " ".join(words).encode(), l, r)
    for (lang, *words), row in list(rows.items()):
        inner = {(lang, *words[i:i + k]) for k in range(2, len(words)) for i in range(len(words) - k + 1)}
        for phrase in inner:
            if 100 * -row[1] >= percent * counts[phrase]:
                rows[phrase] = None
    found = []
    for lang in totals:
        own = sorted(row for (of, *_), row in rows.items() if of == lang and row)[:top]
        found += [(lang, rank, text.decode(), -a, l, r, totals[lang], -score) for rank, (score, a, text, l, r) in enumerate(own, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(12)
    words = [*"abcdefg", "É", "né", "of the", "New York city", "x\ty z"]
    made = [(rng.choice(["en", "fr"]), rng.choice([" ", " ", ", ", ". ", "\n"]).join(rng.choices(words, k=rng.randint(1, 30)))) for _ in range(150)]
    return [*made, made[0], (None, "a b c a b c"), ("und", "a b c"), ("en", None), ("fr", ""), ("de", " .,! "), ("en", "w " * 3000)]


@pytest.mark.parametrize(("top", "least", "longest", "first_rank"), [(2000, 2, 4, None), (7, 3, 4, 1), (3, 2, 5, 1), (5, 30, 2, None)])
def test_equals_counting_every_phrase(spark, docs, top, least, longest, first_rank):
    rows = spark.createDataFrame([(*row, 1, 2) for row in docs], "lang string, text string, phrase int, language int").repartition(3)
    found = collocations.find_collocations(rows, top, least, longest, 80, first_rank)
    assert sorted(map(tuple, found.collect())) == expected(docs, top, least, longest, 80)


def test_empty_table(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
