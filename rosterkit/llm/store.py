"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

import numpy as np
from pyspark.sql import DataFrame, functions as F

from rosterkit.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows as Parquet where every executor can read them, and read them back.

    What follows survives the loss of an executor and never computes the rows again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bit_filter(values: DataFrame, bits: int = 1 << 22) -> np.ndarray:
    """A packed table of `bits` bits with those of the one column's 64-bit hashes set, by their lowest bits.

    Executors set the bits; its size never depends on the data: with more values it only lets more
    others through.
    """
    slot = F.col(values.columns[0]).bitwiseAND(F.lit(bits - 1))
    parts = (values.where(F.col(values.columns[0]).isNotNull())
             .groupBy(F.shiftright(slot, 15).alias("part")).agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit((1 << 15) - 1))).alias("set")))
    table = np.zeros((max(1, bits >> 15), 1 << 15), dtype=bool)
    for row in parts.collect():
        table[row["part"]] = np.unpackbits(np.frombuffer(row["set"], np.uint8), bitorder="little")
    return np.packbits(table.ravel()[:bits])


def using(*needed: str) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Show an operator only the `needed` columns of the DataFrame it is given, so that no other name can clash.

    The other columns travel in one struct beside them and come back in their places, except where
    the operator itself returns a column of the name, in upper or lower case: that one counts.
    """
    wanted = {name.lower() for name in needed}

    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def call(*args, **kwargs) -> DataFrame:
            place = next(i for i, arg in enumerate(args) if isinstance(arg, DataFrame))
            docs = args[place]
            others = [c for c in docs.columns if c.lower() not in wanted]
            if not others:
                return operator(*args, **kwargs)
            own = [f"`{c}`" for c in docs.columns if c.lower() in wanted]
            packed = docs.select(*own, F.struct(*[f"`{c}`" for c in others]).alias("_others"))
            result = operator(*args[:place], packed, *args[place + 1:], **kwargs)
            made = {c.lower(): c for c in result.columns if c != "_others"}
            back = [F.col(f"`{made.pop(c.lower())}`") if c.lower() in made else F.col("_others")[c].alias(c)
                    for c in docs.columns if c.lower() in made or c in others]
            return result.select(*back, *[f"`{c}`" for c in made.values()])
        return call
    return wrap
