"""Byte-level BPE encoding and decoding with the merge ranks of an existing vocabulary.

A text is split by the vocabulary's pattern; each part's bytes are then merged, always the pair of
lowest rank first and of equal ones the leftmost.  All parts that are new to a task are merged
together: pairs wait in one bucket for each rank, and a bitmap of two levels tells which buckets
hold any, so the next rank is found by looking for the first set bit twice.  Parts are linked
lists; a pair that a merge has changed stays in its bucket and is skipped when its turn comes.  The
work for a part grows with its length and not with its square, also for millions of characters.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: How the authors of the byte-level vocabularies split text before merging bytes.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Pairs of one bucket that are looked at together where one merge can call for another of lower rank.
TOGETHER = 4096
#: Ranks that one word of the lower bitmap stands for.
WORD = 256
#: Characters of whole texts that are split before their new parts are merged together.
RUN_CHARACTERS = 3_000_000


def load_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a vocabulary file, which has a base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankQueue:
    """Positions of pairs in buckets by the rank of their merge."""

    def __init__(self, ranks: np.ndarray):
        order = np.argsort(ranks, kind="stable").astype(np.int32)
        found, starts = np.unique(ranks[order], return_index=True)
        self.buckets = {rank: bucket for rank, bucket in zip(found.tolist(), np.split(order, starts[1:])) if rank >= 0}
        self.later: dict[int, list[int]] = {}
        self.words: dict[int, int] = {}
        self.filled = 0
        for rank in self.buckets:
            self.mark(rank)

    def mark(self, rank: int) -> None:
        word = rank // WORD
        self.words[word] = self.words.get(word, 0) | 1 << rank % WORD
        self.filled |= 1 << word

    def push(self, ranks: list[int], positions: list[int]) -> None:
        """Add pairs; those of rank -1 are none."""
        later = self.later
        for rank, position in zip(ranks, positions):
            if rank >= 0:
                if rank in later:
                    later[rank].append(position)
                else:
                    later[rank] = [position]
                    self.mark(rank)

    def put_back(self, rank: int, bucket: np.ndarray) -> None:
        """Return what was not used of the bucket popped last."""
        if len(bucket):
            self.buckets[rank] = bucket
            self.mark(rank)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank with a bucket and that bucket, in order of position."""
        word = (self.filled & -self.filled).bit_length() - 1
        bits = self.words[word]
        rank = word * WORD + (bits & -bits).bit_length() - 1
        self.words[word] = bits & (bits - 1)
        if not self.words[word]:
            self.filled &= self.filled - 1
        bucket = self.buckets.pop(rank, None)
        if rank in self.later:
            later = np.array(self.later.pop(rank), np.int32)
            bucket = np.unique(later if bucket is None else np.concatenate([bucket, later]))
        return rank, bucket


class Merges:
    """What two neighbouring tokens become, and the merging of many parts at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.base = max(ranks.values(), default=0) + 2
        self.bytes = np.array([ranks.get(bytes([byte]), -1) for byte in range(256)], np.int64)
        #: Tokens that can be half of a merge of lower rank than their own, which then goes first.
        self.half_of_earlier = np.zeros(self.base, dtype=bool)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.base + right] = rank
                    self.half_of_earlier[[half for half in (left, right) if half > rank]] = True
        self.pairs = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self.merged = np.array([*map(pairs.get, sorted(pairs)), -1])

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, or -1."""
        pair = left * self.base + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], -1)

    def until_earlier(self, rank: int, at: np.ndarray, token: np.ndarray, after: np.ndarray, before: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The merges of one rank up to each part's first that makes a pair of lower rank, which then goes before the rest."""
        following = after[after[at]]
        next_to = np.append(False, following[:-1] == at[1:])
        left = self.of(np.where(next_to, rank, token[before[at]]), np.full(len(at), rank))
        right = self.of(np.full(len(at), rank), token[following])
        calls = np.cumsum(((left >= 0) & (left < rank)) | ((right >= 0) & (right < rank)))
        if not calls[-1]:
            return at
        part = np.searchsorted(bounds, at, "right")
        first = np.searchsorted(part, part)
        earlier = np.append(0, calls)
        return at[earlier[:-1] == earlier[first]]

    def __call__(self, parts: list[bytes]) -> list[bytes]:
        """The ids of every part, as the bytes of 32-bit numbers."""
        data = np.frombuffer(b"".join(parts), np.uint8)
        bounds = np.cumsum([0, *map(len, parts)])
        n = len(data)
        token = np.append(self.bytes[data], -1)
        if (token[:n] < 0).any():
            raise ValueError("the vocabulary lacks a byte that the text holds")
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        after[bounds[1:] - 1] = n
        before[bounds[:-1]] = n
        rank_at = self.of(token[:n], token[after[:n]])
        queue = RankQueue(rank_at)
        while queue.filled:
            rank, bucket = queue.pop()
            several = len(bucket) if not self.half_of_earlier[rank] else TOGETHER
            queue.put_back(rank, bucket[several:])
            at = bucket[:several]
            at = fresh = at[rank_at[at] == rank]
            if len(at) > 1:
                overlaps = at[1:] == after[at[:-1]]
                if overlaps.any():
                    place = np.arange(len(at))
                    run = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, place))
                    at = at[(place - run) % 2 == 0]
                if self.half_of_earlier[rank]:
                    now = self.until_earlier(rank, at, token, after, before, bounds)
                    if len(now) < len(at):
                        at, rest = now, np.setdiff1d(fresh, now).tolist()
                        queue.push([rank] * len(rest), rest)
            gone = after[at]
            following = after[gone]
            after[at], before[following] = following, at
            token[at], token[gone], rank_at[gone] = rank, -1, -1
            left = before[at]
            changed = np.concatenate([at, left[left < n]])
            ranks = rank_at[changed] = self.of(token[changed], token[after[changed]])
            queue.push(ranks.tolist(), changed.tolist())
        kept = np.flatnonzero(token >= 0)
        ids, cuts = token[kept].astype("<i4").tobytes(), (4 * np.searchsorted(kept, bounds)).tolist()
        return [ids[start:end] for start, end in zip(cuts, cuts[1:])]


class Encoder:
    """Encodes texts; parts met before are looked up.

    About `remembered` parts are kept from one call to the next, which changes only the speed.
    """

    def __init__(self, ranks: dict[bytes, int], remembered: int = 200_000):
        self.ranks, self.remembered = ranks, remembered
        self.merges = Merges(ranks)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        split = [SPLIT.findall(text) for text in texts]
        if len(self.known) > self.remembered:
            self.known = {}
        known, new = self.known, set().union(*split).difference(self.known)
        spelled = [(part, part.encode()) for part in new]
        known.update((part, self.ranks[raw].to_bytes(4, "little")) for part, raw in spelled if raw in self.ranks)
        spelled = [(part, raw) for part, raw in spelled if raw not in self.ranks]
        known.update(zip((part for part, _ in spelled), self.merges([raw for _, raw in spelled])))
        return [np.frombuffer(b"".join(map(known.__getitem__, parts)), "<i4") for parts in split]


def _text_runs(batch: pa.Array) -> Iterator[list[str]]:
    """Whole texts of about `RUN_CHARACTERS` together; a null one is empty."""
    run, held = [], 0
    for value in batch:
        text = value.as_py() or ""
        if run and held + len(text) > RUN_CHARACTERS:
            yield run
            run, held = [], 0
        run.append(text)
        held += len(text)
    yield run


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """`docs` with the token ids of column `text` in column `tokens`, which replaces one of that name.

    A null or empty text has no tokens.  `vocabulary` is a file of token ranks on the driver; its size
    does not depend on the texts.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(vocabulary))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks.value)
        for batch in batches:
            ids = [own for run in _text_runs(batch) for own in encoder.encode(run)]
            ends = np.cumsum([0, *map(len, ids)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    return docs.withColumn(tokens, F.arrow_udf(encode, "array<int>")(text))


def _each(change: Callable[[np.ndarray], bytes], batch: pa.Array) -> pa.Array:
    return pa.array([change(ids.values.to_numpy()) if ids.is_valid else b"" for ids in batch], pa.binary())


def token_bytes(tokens: str | Column) -> Column:
    """Token ids as little-endian unsigned 32-bit numbers, one after another; the form of token files.

    Like the function that `decoder` returns, it takes single batches, so that Spark runs both in one Python process.
    """
    def pack(batch: pa.Array) -> pa.Array:
        return _each(lambda ids: ids.astype("<u4").tobytes(), batch)

    return F.arrow_udf(pack, "binary")(tokens)


def decoder(spark: SparkSession, vocabulary: str) -> Callable[[str | Column], Column]:
    """A function from a column of token ids to the bytes they stand for.

    Tokens need not end where characters do, so the result is binary; null tokens give no bytes.
    """
    ranks = spark.sparkContext.broadcast(load_ranks(vocabulary))
    spelled: dict[int, bytes] = {}

    def decode(batch: pa.Array) -> pa.Array:
        if not spelled:
            spelled.update((rank, token) for token, rank in ranks.value.items())
        return _each(lambda ids: b"".join(map(spelled.__getitem__, ids.tolist())), batch)

    return F.arrow_udf(decode, "binary")
