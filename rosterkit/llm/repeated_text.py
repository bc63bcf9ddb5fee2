"""Removal of byte strings that also occur in an earlier document, by merging sorted suffix runs.

Not every suffix is needed.  Among the places in any 50 bytes where a short string may begin, the
one with the least hash is an anchor; equal strings have equal anchors.  All strings with one anchor
make up a stretch of text around it, and inside a copied passage the copies' stretches are equal.  So
hashes of stretches are compared first: only the earliest document keeps one of several equal ones.
What is left are stretches that agree in part, mostly at the ends of copied passages.  A string in
two of them covers the same half around the anchor in both, so stretches without a half in common
with another are done with, too.

The others' suffixes at the anchors are sorted where they are and exchanged as front-coded runs: each
suffix as the length of the prefix it shares with the one before, and the rest.  A loser tree merges
the runs; it knows how much of each run's head agrees with the last suffix put out and never compares
those bytes again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from rosterkit.llm.store import stored, using
from rosterkit.llm.text import SpanHasher, text_runs

#: Bytes that decide where an anchor is, and that suffixes must share to be compared.
ANCHOR = 16


#: Bytes of text whose stretches are compared in one group.
TOGETHER = 25_000_000
#: What is sent of a stretch: hashes of its halves and of all of it, its text's doc_id and row, where it starts, its size and where its anchor is.
STRETCH = {"left": "<u4", "right": "<u4", "whole": "<u4", "doc": "<i8", "row": "<i4", "start": "<i4", "size": "<i4", "anchor": "<i4"}
FOUND = {"hash": "<u8", "whole": "<u8", "left": "<u4", "right": "<u4", "row": "<i4", "start": "<i4", "size": "<i4", "anchor": "<i4"}
SPAN = {"row": "<i4", "start": "<i4", "end": "<i4"}
PLACE = {"row": "<i4", "place": "<i4"}
#: Columns of which only the steps are sent, as their rows are in order.
_STEPS = ("doc", "row")


def _packed(columns: dict[str, np.ndarray], types: dict[str, str]) -> bytes:
    """Columns of equal length as compressed bytes."""
    steps = {name: np.diff(columns[name].astype(kind), prepend=np.zeros(1, kind)) if name in _STEPS else columns[name] for name, kind in types.items()}
    data = b"".join(steps[name].astype(kind).tobytes() for name, kind in types.items())
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(packed: bytes, types: dict[str, str]) -> dict[str, np.ndarray]:
    data = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    n, at, columns = len(data) // sum(np.dtype(kind).itemsize for kind in types.values()), 0, {}
    for name, kind in types.items():
        values = np.frombuffer(data, kind, n, at)
        columns[name] = np.cumsum(values, dtype=kind) if name in _STEPS else values
        at += values.nbytes
    return columns


def _joined(parts: list[dict[str, np.ndarray]], types: dict[str, str]) -> dict[str, np.ndarray]:
    return {name: np.concatenate([np.zeros(0, kind), *(part[name] for part in parts)]) for name, kind in types.items()}


def stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The anchors of all strings of `length` bytes within texts, each with the stretch that its strings cover.

    `hash` is that of the anchor's first bytes.  `left` and `right` are hashes of the halves around
    the anchor, 0 where no string covers the half.
    """
    hasher = SpanHasher(data)
    starts = np.arange(max(0, len(data) - ANCHOR + 1))
    least = (hasher(starts, starts + ANCHOR) >> np.uint64(32) << np.uint64(32)) | starts.astype(np.uint64)
    width, wanted = 1, length - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = np.flatnonzero(text[:len(least)] == text[length - 1:length - 1 + len(least)]) if len(least) else np.zeros(0, np.int64)
    anchor = (least[whole] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(anchor, prepend=-1))
    place, first, end = anchor[new], whole[new], whole[np.append(new[1:], len(anchor))[:len(new)] - 1] + length
    back = (length - ANCHOR) // 2
    left, right = first <= place - back, end >= place - back + length
    halves = {"left": np.zeros(len(place), np.uint64), "right": np.zeros(len(place), np.uint64)}
    halves["left"][left] = hasher(place[left] - back, place[left] + ANCHOR) >> np.uint64(32) | np.uint64(1)
    halves["right"][right] = hasher(place[right], place[right] - back + length - 1) >> np.uint64(32) | np.uint64(1)
    return {"hash": hasher(place, place + ANCHOR), "whole": hasher(first, end), **halves, "row": text[place], "start": first, "size": end - first, "anchor": place - first}


def _compare(found: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which stretches an earlier document has too, and which of the others have a half in common with a different one."""
    halves = found["left"].astype(np.uint64) << np.uint64(32) | found["right"]
    order = np.lexsort((found["doc"], found["whole"], halves))
    new = np.append(True, (np.diff(halves[order]) != 0) | (np.diff(found["whole"][order]) != 0))[:len(order)]
    group, first = np.cumsum(new) - 1, order[new]
    gone, similar = np.zeros(len(order), bool), np.zeros(len(first), bool)
    gone[order] = found["doc"][order] > found["doc"][first][group]
    for half in ("left", "right"):
        values = found[half][first]
        _, of, count = np.unique(values, return_inverse=True, return_counts=True)
        similar |= (count[of] > 1) & (values > 0)
    partly = np.zeros(len(order), bool)
    partly[order] = similar[group]
    return gone, partly & ~gone


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which `known` bytes are known."""
    end = min(len(a), len(b))
    while known < end and a[known] == b[known]:
        known += 1
    return known


def front_code(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Shared prefix with the suffix before, and the rest, of sorted suffixes."""
    shared = [shared_prefix(a, b) for a, b in zip([b"", *suffixes], suffixes)]
    return shared, [suffix[n:] for n, suffix in zip(shared, suffixes)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[bytes, int, int]]:
    """Suffixes of front-coded runs in order, each with its run and place there."""
    heads = [run[1][0] if run[1] else None for run in runs]
    known = [0] * len(runs)  # bytes that each head shares with the suffix it last lost to, or that was put out last
    places = [0] * len(runs)

    def wins(a: int, b: int) -> bool:
        """Whether run a's head comes first; the loser then knows what it shares with the winner."""
        if heads[a] is None or heads[b] is None:
            return heads[b] is None
        if known[a] != known[b]:
            return known[a] > known[b]
        n = shared_prefix(heads[a], heads[b], known[a])
        first = heads[a][n:n + 1] <= heads[b][n:n + 1]
        known[b if first else a] = n
        return first

    size = 1 << max(0, (len(runs) - 1).bit_length())
    heads += [None] * (size - len(runs))
    known += [0] * (size - len(runs))
    losers = [0] * size
    winners = [*([0] * size), *range(size)]
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if wins(a, b) else (b, a)
    best = winners[1] if size > 1 else 0
    while heads[best] is not None:
        yield heads[best], best, places[best]
        places[best] += 1
        shared, rests = runs[best]
        if places[best] < len(rests):
            known[best] = shared[places[best]]
            heads[best] = heads[best][:known[best]] + rests[places[best]]
        else:
            heads[best] = None
        node = (size + best) // 2
        while node:
            if wins(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def _repeated(group: list[tuple[bytes, bytes, int, int, int]], length: int) -> Iterator[tuple[int, int, int]]:
    """Key, start and end of what earlier documents also hold, around anchors with equal first bytes."""
    least: dict[tuple[bytes, bytes], int] = {}
    for before, suffix, doc, _, _ in group:
        least[before, suffix] = min(doc, least.get((before, suffix), doc))
    strings: dict[bytes, int] = {}
    for (before, suffix), doc in least.items():
        around = before + suffix
        for start in range(len(around) - length + 1):
            string = around[start:start + length]
            strings[string] = min(doc, strings.get(string, doc))
    first_docs = {key: [strings[(key[0] + key[1])[start:start + length]] for start in range(len(key[0]) + len(key[1]) - length + 1)] for key in least}
    for before, suffix, doc, key, place in group:
        earlier = [start for start, first in enumerate(first_docs[before, suffix]) if first < doc]
        if earlier:
            yield key, place - len(before) + earlier[0], place - len(before) + earlier[-1] + length


@using("doc_id", "text")
def remove_repeated_text(docs: DataFrame, length: int = 50) -> DataFrame:
    """Replace `text` by what is left of its UTF-8 bytes, `kept` (binary), and counts.

    A byte goes if it lies in `length` bytes that also start in a document with a smaller doc_id,
    judged on the texts as given; matches stay within a text.  Adds `n_bytes`, `n_removed` and
    `n_spans`, the number of unbroken removed stretches.  A null text is empty; a null doc_id comes
    after all others.  Repeated rows are treated alike, as their doc_ids are equal.  Columns of
    these names in the input are replaced.
    """
    rows = docs.withColumns({"_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)),
                             "_key": F.xxhash64(F.coalesce("doc_id", F.lit(-1)), F.coalesce("text", F.lit("")))})

    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = max(12, size // TOGETHER)

    def find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, keys = (batch.column(name).to_numpy() for name in ("_doc", "_key"))
            parts = []
            for first, _, data, bounds in text_runs(batch.column("text")):
                part = stretches(data, bounds, length)
                part["start"] = part["start"] - bounds[part["row"]]
                parts.append({name: (values + first if name == "row" else values).astype(FOUND[name]) for name, values in part.items()})
            found = _joined(parts, FOUND)
            found["doc"] = docs[found["row"]]
            order = np.lexsort((found["doc"], found["whole"]))
            new = np.append(True, np.diff(found["whole"][order]) != 0)[:len(order)]
            gone = np.zeros(len(order), bool)
            gone[order] = found["doc"][order] > found["doc"][order[new]][np.cumsum(new) - 1]
            name = int.from_bytes(hashlib.blake2b(keys.tobytes(), digest_size=8).digest(), "little", signed=True)
            spans = _packed({"row": found["row"][gone], "start": found["start"][gone], "end": (found["start"] + found["size"])[gone]}, SPAN)
            out = [(name % groups, name, None, keys.tobytes(), spans)]
            to = (found["hash"] % np.uint64(groups)).astype(np.int64)
            left = np.flatnonzero(~gone)
            left = left[np.argsort(to[left], kind="stable")]
            for part in np.split(left, np.flatnonzero(np.diff(to[left])) + 1):
                if len(part):
                    out.append((int(to[part[0]]), name, _packed({column: found[column][part] for column in STRETCH}, STRETCH), None, None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                                             names=["group", "batch", "stretches", "keys", "gone"])

    def compare(sent: pa.Table) -> pa.Table:
        settled = sent.filter(pc.is_valid(sent["keys"]))
        out = [(*row.values(), None) for row in settled.select(["batch", "keys", "gone"]).to_pylist()]
        sent = sent.filter(pc.is_valid(sent["stretches"]))
        parts = [_unpacked(part.as_py(), STRETCH) for part in sent["stretches"]]
        found = _joined(parts, STRETCH)
        gone, partly = _compare(found)
        ends = np.cumsum([0, *(len(part["row"]) for part in parts)])
        for name, first, end in zip(sent["batch"].to_pylist(), ends, ends[1:]):
            own = {column: values[first:end] for column, values in found.items()}
            lost, asked = gone[first:end], partly[first:end]
            if lost.any() or asked.any():
                spans = {"row": own["row"][lost], "start": own["start"][lost], "end": (own["start"] + own["size"])[lost]}
                out.append((name, None, _packed(spans, SPAN), _packed({"row": own["row"][asked], "place": (own["start"] + own["anchor"])[asked]}, PLACE)))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, (pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                        names=["batch", "keys", "gone", "places"])

    def by_text(answers: pa.Table) -> pa.Table:
        keys = np.frombuffer(next(part.as_py() for part in answers["keys"] if part.is_valid), np.int64)
        gone = _joined([_unpacked(part.as_py(), SPAN) for part in answers["gone"]], SPAN)
        order = np.lexsort((gone["start"], gone["row"]))
        row, start, end = (gone[name][order] for name in SPAN)
        reach = np.maximum.accumulate(row.astype(np.int64) << 32 | end)
        new = np.append(True, (row[1:].astype(np.int64) << 32 | start[1:]) > reach[:-1])[:len(row)]
        last = np.append(new[1:], True)[:len(row)]
        spans = pa.StructArray.from_arrays([pa.array(start[new]), pa.array((reach[last] & 0xFFFFFFFF).astype(np.int32))], ["start", "end"])
        asked = _joined([_unpacked(part.as_py(), PLACE) for part in answers["places"] if part.is_valid], PLACE)
        order = np.argsort(asked["row"], kind="stable")
        every = np.arange(len(keys) + 1)
        return pa.table([pa.array(keys), pa.ListArray.from_arrays(np.searchsorted(row[new], every).astype(np.int32), spans),
                         pa.ListArray.from_arrays(np.searchsorted(asked["row"][order], every).astype(np.int32), pa.array(asked["place"][order]))],
                        names=["key", "spans", "places"])

    sent = rows.select("text", "_doc", "_key").mapInArrow(find_stretches, "group int, batch long, stretches binary, keys binary, gone binary")
    answers = sent.groupBy("group").applyInArrow(compare, "batch long, keys binary, gone binary, places binary")
    compared = stored(answers.groupBy("batch").applyInArrow(by_text, "key long, spans array<struct<start: int, end: int>>, places array<int>")
                      .where("size(spans) > 0 or size(places) > 0"), "compared-stretches")
    wanted = compared.where("size(places) > 0").groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
    total = compared.agg(F.coalesce(F.sum(F.size("places")), F.lit(0))).first()[0]
    buckets = max(12, total // 200_000)

    def cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            suffixes: dict[int, list] = {}
            for text, doc, key, places in zip(*(batch.column(c).to_pylist() for c in ("text", "_doc", "_key", "places"))):
                data = text.encode()
                for place in places:
                    start = data[place:place + ANCHOR]
                    bucket = int.from_bytes(hashlib.blake2b(start, digest_size=4).digest(), "little") % buckets
                    suffixes.setdefault(bucket, []).append((data[place:place + length], data[max(0, place - length + ANCHOR):place], doc, key, place))
            columns: list[list] = [[] for _ in range(7)]
            for bucket, run in suffixes.items():
                run.sort()
                heads, before, doc, key, place = map(list, zip(*run))
                for column, value in zip(columns, (bucket, *front_code(heads), before, doc, key, place)):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, RUN.types)], schema=RUN)

    def merge(run: pa.Table) -> pa.Table:
        rows, found, group = run.drop_columns("bucket").to_pylist(), [], []
        for suffix, of, at in merge_runs([(r["shared"], r["rest"]) for r in rows]):
            if group and group[-1][1][:ANCHOR] != suffix[:ANCHOR]:
                found.extend(_repeated(group, length))
                group = []
            r = rows[of]
            group.append((r["before"][at], suffix, r["doc"][at], r["key"][at], r["place"][at]))
        found.extend(_repeated(group, length))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 3, (pa.int64(), pa.int32(), pa.int32()))], names=["key", "start", "end"])

    runs = (rows.select("text", "_doc", "_key").dropDuplicates(["_key"]).join(wanted, F.col("_key") == F.col("key")).select("text", "_doc", "_key", "places")
            .mapInArrow(cut_runs, "bucket int, shared array<int>, rest array<binary>, before array<binary>, doc array<long>, key array<long>, place array<int>"))
    merged = runs.groupBy("bucket").applyInArrow(merge, "key long, start int, end int").select("key", F.array(F.struct("start", "end")).alias("spans"))
    gone = stored(merged.unionByName(compared.where("size(spans) > 0").select("key", "spans"))
                  .groupBy("key").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"))
                  .select("key", "spans.start", "spans.end"), "repeated-spans")

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        out = []
        for text, start, end in zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist()):
            data, kept, at, spans = (text or "").encode(), [], 0, 0
            for a, b in zip(start or [], end or []):
                if a > at or not spans:
                    kept.append(data[at:a])
                    spans += 1
                at = max(at, b)
            kept = b"".join([*kept, data[at:]])
            out.append({"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": spans, "kept": kept})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    result = rows.join(gone, F.col("_key") == F.col("key"), "left").withColumn("_cut", cut("text", "start", "end"))
    return result.select(*[c for c in docs.columns if c != "text"], "_cut.*")


RUN = pa.schema([("bucket", pa.int32()), ("shared", pa.list_(pa.int32())), ("rest", pa.list_(pa.binary())), ("before", pa.list_(pa.binary())),
                 ("doc", pa.list_(pa.int64())), ("key", pa.list_(pa.int64())), ("place", pa.list_(pa.int32()))])
