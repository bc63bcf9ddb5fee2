"""Packing of tokenised texts into training sequences of several permitted lengths.

Pieces are placed longest first into the fullest open sequence with room for them (best fit).
When none has room, a new one is opened at the permitted length that costs least for each token
it is likely to hold, judged by filling it with the longest pieces still to come.  In the end every
sequence shrinks to the cheapest permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, functions as F

from rosterkit.llm.byte_pairs import SPLIT, Encoder, load_ranks
from rosterkit.llm.store import stored, using

#: White space that the fast tokenizer's matcher gives up on; such texts take the slower encoder, with the same tokens.
LONG_SPACE = regex.compile(r"\s{100000}")


def pack(sizes: np.ndarray, lengths: dict[int, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number, offset in it and its final length for pieces of the given sizes.

    `lengths` gives the cost of each permitted length; no size may exceed the longest.  Whole
    numbers serve as sets of sizes: bit s tells that a piece of size s is left or that some
    sequence has room for exactly s tokens.
    """
    order = np.argsort(-sizes, kind="stable")
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    waiting = np.bincount(sizes, minlength=1).tolist()
    left = sum(1 << int(size) for size in np.unique(sizes))
    with_room: dict[int, list[int]] = {}
    rooms, used = 0, []

    def likely_fill(length: int, size: int) -> int:
        filled, taken = size, {size: 1}
        while filled < length:
            below = left & ((1 << (length - filled + 1)) - 1)
            best = below.bit_length() - 1
            if best > 0 and taken.get(best, 0) >= waiting[best]:
                below &= (1 << best) - 1
                best = below.bit_length() - 1
            if best <= 0 or taken.get(best, 0) >= waiting[best]:
                break
            count = min(waiting[best] - taken.get(best, 0), (length - filled) // best)
            taken[best] = taken.get(best, 0) + count
            filled += count * best
        return filled

    opened: dict[int, int] = {}
    for place in order.tolist():
        size = int(sizes[place])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            number = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            if size not in opened:
                opened = {size: min((length for length in lengths if length >= size),
                                    key=lambda length: (lengths[length] / likely_fill(length, size), -length))}
            room, number = opened[size], len(used)
            used.append(0)
        bins[place], offsets[place] = number, used[number]
        used[number] += size
        room -= size
        if room:
            with_room.setdefault(room, []).append(number)
            rooms |= 1 << room
        waiting[size] -= 1
        if not waiting[size]:
            left &= ~(1 << size)
    cheapest = [min((length for length in lengths if length >= held), key=lambda length: lengths[length]) for held in used]
    return bins, offsets, np.array(cheapest, np.int64)[bins]


@using("text")
def pack_texts(docs: DataFrame, vocabulary: str, lengths: dict[int, float], pieces_together: int = 50_000) -> DataFrame:
    """Every token of every text and where it goes.

    One row for each piece of a text: the input's columns without `text`, `text_number`, which only
    the pieces of one input row share, `n_tokens` of the text, `first_token`, `piece_tokens` and the
    token ids, `tokens`, and the sequence's name, its length and the piece's offset in it.  The
    `tokens` of a sequence's pieces, one after another by `offset`, are the sequence's contents.
    Texts longer than the longest of `lengths` (permitted length: cost) are cut into pieces of that
    length and a rest.  A text without tokens, also a null one, has one row without a sequence.
    Pieces are packed in random groups of about `pieces_together`.  `vocabulary` is a file of token
    ranks on the driver.  Columns of these names in the input are replaced.
    """
    longest = max(lengths)
    encoding = docs.sparkSession.sparkContext.broadcast(load_ranks(vocabulary))

    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fast = tiktoken.Encoding("texts", pat_str=SPLIT.pattern, mergeable_ranks=encoding.value, special_tokens={}).encode_ordinary

        def encode(text: str) -> np.ndarray:
            if len(text) >= 100_000 and LONG_SPACE.search(text):
                return Encoder(encoding.value).encode([text])[0]
            return np.array(fast(text), np.int32)

        for batch in batches:
            texts = [encode(text.as_py() or "") for text in batch]
            pieces = [text[first:first + longest] for text in texts for first in range(0, len(text), longest)]
            of_text = np.cumsum([0, *(-(-len(text) // longest) for text in texts)])
            of_piece = np.cumsum([0, *map(len, pieces)])
            tokens = pa.array(np.concatenate([np.zeros(0, np.int32), *pieces]))
            yield pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), pa.ListArray.from_arrays(pa.array(of_piece, pa.int32()), tokens))

    encoded = docs.withColumn("_pieces", F.arrow_udf(cut, "array<array<int>>")("text")).drop("text").withColumn("text_number", F.monotonically_increasing_id())
    total = F.aggregate("_pieces", F.lit(0).cast("long"), lambda n, piece: n + F.size(piece))
    pieces = stored(encoded.withColumn("n_tokens", total).select("*", F.posexplode_outer("_pieces").alias("_place", "tokens")).drop("_pieces")
                    .withColumn("first_token", F.col("_place").cast("long") * longest).withColumn("piece_tokens", F.when(F.col("tokens").isNotNull(), F.size("tokens")).cast("long"))
                    .drop("_place"), "token-pieces")
    sizes = pieces.where("n_tokens > 0").select("text_number", "first_token", "piece_tokens")
    groups = max(1, sizes.count() // pieces_together)
    grouped = sizes.withColumn("_group", F.pmod(F.xxhash64("text_number", "first_token"), F.lit(groups)))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["piece_tokens", "text_number", "first_token"], ascending=[False, True, True])
        number, offset, length = pack(group["piece_tokens"].to_numpy(), lengths)
        names = [f"{group['_group'].iloc[0]}-{n}" for n in number]
        return group.assign(sequence=names, sequence_length=length, offset=offset).drop(columns=["_group", "piece_tokens"])

    packed = grouped.groupBy("_group").applyInPandas(
        place, "text_number long, first_token long, sequence string, sequence_length long, offset long")
    at = ["text_number", "first_token"]
    return pieces.join(packed, at, "left").select(
        *[c for c in docs.columns if c != "text"], "text_number", "n_tokens", "first_token", "piece_tokens", "tokens", "sequence", "sequence_length", "offset")
