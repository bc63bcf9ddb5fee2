"""Ranked lexical search for many queries at once.

A document's score for a query is a sum over the query's terms, so queries with terms in common
share work.  For a block of queries, sets of terms that several of them hold are mined first: each
query lists its terms from the most widely used on, and neighbours that recur in several lists
become one node, again and again.  The result is a graph in which every node adds two others and
every query is one node.  Documents are then scored in small groups: the graph's first nodes are
their terms' weights, each further node's partial scores are added up once, and all queries above
it use them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from rosterkit.llm.store import bit_filter, stored
from rosterkit.llm.text import LOWER, SpanHasher, text_runs, word_spans

#: Terms are digits, lower-case letters and everything outside ASCII, after A-Z became a-z.
IN_TERM = np.zeros(256, dtype=bool)
IN_TERM[48:58] = IN_TERM[97:123] = IN_TERM[128:] = True
#: Terms of no query are kept out of the index by a table of so many bits, whatever the queries' number.
FILTER_BITS = 1 << 22
#: A long document counts up to this much as far as its length goes, in per cent.
LENGTH_SHARE = 75
#: Partial scores held at a time in one task.
CELLS = 4 << 20


def term_counts(rows: DataFrame, keys: list[str], wanted: np.ndarray | None = None) -> DataFrame:
    """`keys` of each row with `n_terms`, the number of terms in `text`, the distinct `terms`' hashes and their `times`.

    With `wanted`, a table of bits, `terms` holds only those whose bit is set.  A null text has no terms.
    """
    shared = rows.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if shared.value is None else np.unpackbits(shared.value).view(bool)
        for batch in batches:
            for first, last, data, bounds in text_runs(batch.column("text")):
                data = LOWER[data]
                starts, ends, before = word_spans(data, bounds, IN_TERM)
                terms, of = SpanHasher(data)(starts, ends).view(np.int64), np.repeat(np.arange(last - first), np.diff(before))
                if known is not None:
                    kept = known[terms & (FILTER_BITS - 1)]
                    terms, of = terms[kept], of[kept]
                order = np.lexsort((terms, of))
                terms, of = terms[order], of[order]
                new = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (of[1:] != of[:-1])])) if len(terms) else np.zeros(0, np.int64)
                cuts = pa.array(np.searchsorted(of[new], np.arange(last - first + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(key).slice(first, last - first) for key in keys), pa.array(np.diff(before).astype(np.int64)),
                     pa.ListArray.from_arrays(cuts, pa.array(terms[new])),
                     pa.ListArray.from_arrays(cuts, pa.array(np.diff(np.append(new, len(terms)))))],
                    names=[*keys, "n_terms", "terms", "times"])

    types = ", ".join(f"{key} long" for key in keys)
    return rows.select(*(F.col(key).cast("long").alias(key) for key in keys), "text").mapInArrow(
        count, f"{types}, n_terms long, terms array<long>, times array<long>")


@dataclass(frozen=True)
class SharedSums:
    """A graph of sums: nodes below `len(terms)` are terms, each later one adds two earlier nodes.

    `steps` holds where the nodes of each round begin; those of a round only use earlier rounds'.
    """

    terms: np.ndarray
    left: np.ndarray
    right: np.ndarray
    steps: list[int]
    roots: np.ndarray

    def __call__(self, leaves: np.ndarray) -> np.ndarray:
        """Every query's sums, from those of its terms; one column for each document."""
        sums = np.zeros((len(self.terms) + len(self.left), leaves.shape[1]), dtype=np.int64)
        sums[:len(leaves)] = leaves
        for start, end in zip(self.steps, self.steps[1:]):
            at = slice(start - len(leaves), end - len(leaves))
            np.add(sums[self.left[at]], sums[self.right[at]], out=sums[start:end])
        return sums[self.roots]


def share_sums(queries: list[dict[int, int]]) -> SharedSums:
    """Mine the sets of terms that queries (term: times) share; a query without terms isn't allowed."""
    users = Counter(term for query in queries for term in query)
    terms = sorted(users, key=lambda term: (-users[term], term))
    place = {term: node for node, term in enumerate(terms)}
    lists = [[node for node, times in sorted((place[term], times) for term, times in query.items()) for _ in range(times)] for query in queries]
    left, right, steps = [], [], [len(terms)]
    while any(len(nodes) > 1 for nodes in lists):
        pairs = Counter(pair for nodes in lists for pair in zip(nodes, nodes[1:]))
        shared = any(count > 1 for count in pairs.values())
        made: dict[tuple[int, int], int] = {}
        for number, nodes in enumerate(lists):
            merged, i = [], 0
            while i < len(nodes):
                pair = tuple(nodes[i:i + 2])
                following = pairs[tuple(nodes[i + 1:i + 3])] if i + 2 < len(nodes) else 0
                if len(pair) == 2 and (not shared or pairs[pair] > 1 and pairs[pair] >= following):
                    if pair not in made:
                        made[pair] = steps[-1] + len(made)
                        left.append(pair[0])
                        right.append(pair[1])
                    merged.append(made[pair])
                    i += 2
                else:
                    merged.append(nodes[i])
                    i += 1
            lists[number] = merged
        steps.append(steps[-1] + len(made))
    return SharedSums(np.array(terms, np.int64), np.array(left, np.int64), np.array(right, np.int64), steps, np.array([nodes[0] for nodes in lists], np.int64))


def search(docs: DataFrame, queries: DataFrame, top: int = 10, terms_together: int = 250_000) -> DataFrame:
    """The `top` documents (`doc_id`, `text`) with the highest scores above 0 for each query (`item_id`, `text`).

    Returns `item_id`, `rank` from 1, `doc_id` and `score`; equal scores rank by doc_id.  A term weighs
    1000 ln((2N + 2) / (2 df + 1)), rounded down, for N documents with terms of which df hold it; it counts
    with a document's occurrences tf as 10^9 tf / (1000 tf + 8 m), rounded down, where m is 25 for an
    empty document and 100 for one of average length.  Null texts have no terms.  A document without
    doc_id counts in the statistics but isn't returned; repeated rows, also of queries, each count.
    Queries are handled in blocks of about `terms_together` terms, each against all documents.
    """
    numbered = stored(queries.select("item_id", "text", F.monotonically_increasing_id().alias("query")), "queries")
    asked = stored(term_counts(numbered, ["query"]).where("n_terms > 0"), "query-terms")
    index = stored(term_counts(docs.select("doc_id", "text"), ["doc_id"], bit_filter(asked.select(F.explode("terms").alias("term")), FILTER_BITS))
                   .where("n_terms > 0"), "term-index")
    documents, length = index.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weight = F.floor(1000 * F.log((F.lit(2.0) * documents + 2) / (2 * F.col("df") + 1))).cast("long")
    used = asked.select(F.explode("terms").alias("term")).distinct()
    weights = stored(index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
                     .join(used, "term", "left_semi").select("term", weight.alias("weight")), "term-weights")
    blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // terms_together)
    blocked = asked.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(max(1, blocks))))
    found = [_best(index, blocked.where(F.col("block") == row["block"]), weights, documents, length, top)
             for row in blocked.select("block").distinct().collect()]
    best = found[0] if found else asked.select("query", F.col("query").alias("doc_id"), F.col("query").alias("score")).limit(0)
    for more in found[1:]:
        best = best.union(more)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(numbered, "query").select("item_id", "rank", "doc_id", "score"))


def _best(index: DataFrame, block: DataFrame, weights: DataFrame, documents: int, length: int, top: int) -> DataFrame:
    """The `top` documents of every task for each query of one block, with their scores."""
    rows = block.select("query", "terms", "times").collect()
    sums = share_sums([dict(zip(row["terms"], row["times"])) for row in rows])
    held = weights.join(block.select(F.explode("terms").alias("term")).distinct(), "term", "left_semi").collect()
    weight_of = {row["term"]: row["weight"] for row in held}
    order = np.argsort(sums.terms)
    plan = index.sparkSession.sparkContext.broadcast(
        (sums, order, sums.terms[order], np.array([weight_of.get(term, 0) for term in sums.terms.tolist()], np.int64), np.array([row["query"] for row in rows], np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, order, terms, weight, queries = plan.value
        together = max(1, CELLS // (len(terms) + len(sums.left)))
        least = np.ones(len(queries), np.int64)
        best = np.zeros((3, 0), np.int64)

        def settle(best: np.ndarray) -> np.ndarray:
            best = best[:, np.lexsort((best[1], -best[2], best[0]))]
            starts = np.searchsorted(best[0], best[0])
            best = best[:, np.arange(best.shape[1]) - starts < top]
            query, count = np.unique(best[0], return_counts=True)
            full = query[count == top]
            least[full] = best[2][np.searchsorted(best[0], full, "right") - 1]
            return best

        for batch in batches:
            for first in range(0, len(batch), together):
                part = batch.slice(first, together)
                ids, n = part.column("doc_id").to_numpy(zero_copy_only=False), part.column("n_terms").to_numpy()
                times = part.column("times").flatten().to_numpy()
                found = part.column("terms").flatten().to_numpy()
                of = np.repeat(np.arange(len(part)), pc.list_value_length(part.column("terms")).to_numpy())
                at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
                known = terms[at] == found
                node, of, times = order[at[known]], of[known], times[known]
                size = 100 - LENGTH_SHARE + LENGTH_SHARE * n * documents // length
                leaves = np.zeros((len(terms), len(part)), np.int64)
                leaves[node, of] = weight[node] * (1_000_000_000 * times // (1000 * times + 8 * size[of]))
                scores = sums(leaves)
                query, doc = np.nonzero(scores >= least[:, None])
                best = np.concatenate([best, [query, ids[doc].astype(np.int64), scores[query, doc]]], axis=1)
                if best.shape[1] > 4 * top * len(queries):
                    best = settle(best)
        best = settle(best)
        yield pa.RecordBatch.from_arrays([pa.array(queries[best[0]]), pa.array(best[1]), pa.array(best[2])], names=["query", "doc_id", "score"])

    return index.where("doc_id is not null").mapInArrow(score, "query long, doc_id long, score long")
