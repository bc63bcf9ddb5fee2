"""Test passages in training texts, found with a positional inverted index.

The index is a stored table of segments, each of about a megabyte of whole texts: for every term
that test items use, the positions of its occurrences among the segment's words.  A test
item's windows of consecutive words are looked up from their rarest term: only segments that
hold it are searched for the window, where the other terms' lists, shifted by their offsets, are
intersected from the shortest on.  Windows whose words all stand near their places, but
not exactly in them, are reported as proximity matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from rosterkit.llm.store import bit_filter, stored
from rosterkit.llm.text import LOWER, SpanHasher, text_runs, word_spans

#: Words are digits, lower-case letters and everything outside ASCII, after A-Z became a-z.
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[128:] = True
SEGMENT_BYTES = 1 << 20
#: Terms outside the test items are kept out of the index by a table of so many bits, whatever the items' number.
FILTER_BITS = 1 << 22


def _words(column: pa.Array, run_bytes: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, last, data, bounds in text_runs(column, run_bytes):
        data = LOWER[data]
        starts, ends, before = word_spans(data, bounds, IN_WORD)
        yield first, last, SpanHasher(data)(starts, ends).view(np.int64), before


def test_windows(items: DataFrame, size: int = 10) -> DataFrame:
    """Distinct windows of `size` consecutive words of `text`, or all words of a shorter item, as terms' hashes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, terms, before in _words(batch.column("text"), SEGMENT_BYTES):
                item, windows = [], []
                for row in range(last - first):
                    own = terms[before[row]:before[row + 1]]
                    for at in range(max(1, len(own) - size + 1) if len(own) else 0):
                        item.append(first + row)
                        windows.append(own[at:at + size])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_id").take(pa.array(item, pa.int64())), pa.array(windows, pa.list_(pa.int64()))], names=["item_id", "terms"])

    rows = items.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    return rows.mapInArrow(cut, "item_id string, terms array<long>").distinct()


def build_index(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Stored index of the windows' terms in `text`.

    Each segment has a row without a term, with its rows' `doc_id` and where their words begin and
    the last ends, and a row for each term with its positions.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bit_filter(windows.select(F.explode("terms").alias("term")), FILTER_BITS))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(shared.value).view(bool)
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, last, terms, before in _words(batch.column("text"), SEGMENT_BYTES):
                at = np.flatnonzero(wanted[terms & (FILTER_BITS - 1)])
                found, which = np.unique(terms[at], return_inverse=True)
                order = np.argsort(which, kind="stable")
                cuts = np.concatenate([[0], np.cumsum(np.bincount(which, minlength=len(found))), ]) + len(before)
                positions = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], cuts]).astype(np.int32)),
                                                     pa.array(np.concatenate([before, at[order]]).astype(np.int32)))
                ids = pa.array([batch.column("doc_id").slice(first, last - first).to_pylist()] + [None] * len(found), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found) + 1, segment)), pa.concat_arrays([pa.nulls(1, pa.int64()), pa.array(found)]), ids, positions],
                    names=["segment", "term", "doc_ids", "positions"])
                segment += 1

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(rows.mapInArrow(index, "segment long, term long, doc_ids array<long>, positions array<int>"), "word-index")


def find_test_passages(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 2) -> DataFrame:
    """For every row of `docs`: words, words inside test windows, and the items they come from.

    Returns `doc_id`, `n_words`, `n_hit`, `items` (ids as strings, sorted) and `near_items`, those
    with a window whose words each stand at most `slack` words from their places.  A null text
    has no words; items without words or id are left out.  Repeated rows each get a row.
    """
    windows = stored(test_windows(items, window).withColumn("window", F.monotonically_increasing_id()), "test-windows")
    index = build_index(docs, windows)
    frequency = index.where("term is not null").groupBy("term").agg(F.sum(F.size("positions")).alias("n"))
    rarest = (windows.select("window", F.size("terms").alias("size"), F.posexplode("terms").alias("offset", "term"))
              .join(frequency, "term").groupBy("window", "size")
              .agg(F.min(F.struct("n", "offset", "term")).alias("rarest"), F.count("*").alias("known"))
              .where("known = size").select("window", "rarest.term"))
    searched = index.select("segment", "term").join(rarest, "term").join(windows, "window").select(F.col("segment").alias("within"), "item_id", "terms")

    def search(segment: pa.Table, wanted: pa.Table) -> pa.Table:
        terms = segment.column("term").to_pylist()
        lists = segment.column("positions").combine_chunks()
        directory = terms.index(None)
        doc_ids = segment.column("doc_ids")[directory].as_py()
        before = lists[directory].values.to_numpy()
        place = {term: row for row, term in enumerate(terms)}
        hits = np.zeros(before[-1] + 1, dtype=np.int64)
        exact, near = [set() for _ in doc_ids], [set() for _ in doc_ids]
        postings: dict[int, np.ndarray] = {}
        for item, window in zip(wanted.column("item_id").to_pylist(), wanted.column("terms").to_pylist()):
            if any(term not in place for term in window):
                continue
            for term in window:
                if term not in postings:
                    postings[term] = lists[place[term]].values.to_numpy()
            order = sorted(range(len(window)), key=lambda offset: len(postings[window[offset]]))
            starts = postings[window[order[0]]].astype(np.int64) - order[0]
            astray = np.zeros(len(starts), dtype=np.int64)
            for offset in order[1:]:
                positions, aim = postings[window[offset]], starts + offset
                at = np.searchsorted(positions, aim)
                apart = np.minimum(np.abs(positions[np.minimum(at, len(positions) - 1)] - aim), np.abs(positions[np.maximum(at - 1, 0)] - aim))
                keep = apart <= slack
                starts, astray = starts[keep], np.maximum(astray, apart)[keep]
                if not len(starts):
                    break
            text = np.searchsorted(before, starts, "right") - 1
            whole = (starts >= 0) & (starts + len(window) <= before[np.minimum(text + 1, len(before) - 1)])
            for start, of, apart in zip(starts[whole], text[whole], astray[whole]):
                near[of].add(item)
                if apart == 0:
                    exact[of].add(item)
                    hits[start] += 1
                    hits[start + len(window)] -= 1
        covered = np.concatenate([[0], np.cumsum(np.cumsum(hits[:-1]) > 0)])
        return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "n_words": np.diff(before).astype(np.int64), "n_hit": np.diff(covered[before]),
                         "items": pa.array(map(sorted, exact), pa.list_(pa.string())), "near_items": pa.array(map(sorted, near), pa.list_(pa.string()))})

    return index.groupBy("segment").cogroup(searched.groupBy("within")).applyInArrow(
        search, "doc_id long, n_words long, n_hit long, items array<string>, near_items array<string>")
