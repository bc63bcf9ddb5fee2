"""Byte-level BPE against a plain merge loop and as a round trip, on made-up texts and a made-up vocabulary."""

import base64
import random

import pytest
from pyspark.sql import functions as F

from rosterkit.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks():
    """All bytes, then random joins of earlier tokens, some of them longer tokens with lower ranks than their parts."""
    rng = random.Random(3)
    tokens = [bytes([b]) for b in range(256)]
    pool = [t for t in tokens if t in b"abcd \n1!\xc3\xa9"]
    while len(tokens) < 700:
        joined = rng.choice(pool) + rng.choice(pool)
        if joined not in tokens and len(joined) < 9:
            tokens.append(joined)
            pool.append(joined)
    late = tokens[256:]
    rng.shuffle(late)
    return {token: rank for rank, token in enumerate(tokens[:256] + late)}


@pytest.fixture(scope="module")
def vocabulary(ranks, tmp_path_factory):
    path = tmp_path_factory.mktemp("vocabulary") / "ranks.txt"
    path.write_text("\n".join(f"{base64.b64encode(token).decode()} {rank}" for token, rank in ranks.items()))
    return str(path)


def merged(part: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The lowest-ranked pair, leftmost first, until no pair is a token."""
    if part in ranks:
        return [ranks[part]]
    pieces = [part[i:i + 1] for i in range(len(part))]
    while True:
        pairs = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(pieces, pieces[1:])) if a + b in ranks]
        if not pairs:
            return [ranks[piece] for piece in pieces]
        i = min(pairs)[1]
        pieces[i:i + 2] = [pieces[i] + pieces[i + 1]]


def plain(text: str, ranks: dict[bytes, int]) -> list[int]:
    return [token for part in byte_pairs.SPLIT.findall(text) for token in merged(part.encode(), ranks)]


def test_encoder_merges_like_a_plain_loop(ranks):
    rng = random.Random(8)
    encoder = byte_pairs.Encoder(ranks, remembered=20)
    for length in (1, 5, 40, 300):
        for _ in range(150):
            text = "".join(rng.choices("abcdé 1!\n", weights=[9, 9, 9, 9, 3, 1, 1, 1, 1], k=length))
            assert [ids.tolist() for ids in encoder.encode([text, text[1:]])] == [plain(text, ranks), plain(text[1:], ranks)]


def test_very_long_parts(ranks):
    encoder = byte_pairs.Encoder(ranks)
    spelled = {rank: token for token, rank in ranks.items()}
    for text in ("ab" * 200_000, " " * 1_100_000 + "a", "\n" * 300_000):
        assert b"".join(map(spelled.__getitem__, encoder.encode([text])[0].tolist())) == text.encode()


def test_round_trip_with_odd_rows(spark, ranks, vocabulary):
    texts = [None, "", " ", "ab cd", "ab cd", "dé" * 50, "語 \U0001f600 \x00"]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, tokens string, decoded string")
    rows = byte_pairs.encode_texts(docs, vocabulary).withColumn("decoded", byte_pairs.decoder(spark, vocabulary)("tokens"))
    assert rows.columns == docs.columns
    found = rows.withColumn("file", byte_pairs.token_bytes("tokens")).orderBy("doc_id").collect()
    for row, text in zip(found, texts, strict=True):
        expected = plain(text or "", ranks)
        assert row["tokens"] == expected and row["decoded"] == (text or "").encode()
        assert row["file"] == b"".join(token.to_bytes(4, "little") for token in expected)
    assert docs.select(byte_pairs.decoder(spark, vocabulary)(F.lit(None).cast("array<int>"))).first()[0] == b""
    assert byte_pairs.encode_texts(docs.limit(0), vocabulary).count() == 0


def test_bytes_and_ids_come_from_one_python_process(spark, workdir):
    with open(f"{workdir}/bytes.tiktoken", "wb") as lines:
        lines.writelines(base64.b64encode(bytes([i])) + b" %d\n" % i for i in range(256))
    ids = spark.createDataFrame([([104, 105],), (None,)], "tokens array<int>")
    both = ids.select(byte_pairs.token_bytes("tokens").alias("ids"), byte_pairs.decoder(spark, f"{workdir}/bytes.tiktoken")("tokens").alias("text"))
    assert both._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [tuple(map(bytes, r)) for r in both.collect()] == [(b"h\0\0\0i\0\0\0", b"hi"), (b"", b"")]
