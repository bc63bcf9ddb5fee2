"""Numbering rows in order within a key, and reading the previous row, for any key size.

A window partitioned by the key sends all rows of one key to one task.  That
is right for ordinary keys, but a key holding a large share of all rows (a
placeholder person id, say) would make one task carry that share.  Such hot
keys are found first with a grouped count, which aggregates partially; their
rows are then range-partitioned on the key and the sort order, so one key
spreads over many tasks.  Each row's number is its position inside its
partition plus the rows of the same key in earlier partitions, and the
previous row of a partition's first row comes from the end of the key's
segment in the partition before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.session import cut_lineage

# Rows above which one key is numbered by the range-partitioned path.
HOT_KEY_ROWS = 2_000_000
_ROW_BITS = 33


# Rows each range partition of the spread path is sized for.
ROWS_PER_TASK = 2_000_000


# Groups of keys that are counted together before any single key is.
KEY_GROUPS = 1 << 16


def hot_keys(df: DataFrame, key: str, threshold: int) -> DataFrame:
    """Keys with more than ``threshold`` rows, with their row counts.

    There are at most rows/threshold of them, so the result can be broadcast.
    Rows are first counted per group of keys with similar hashes, of which there are few
    whatever the number of keys; only keys of groups above the threshold are counted singly.
    """
    group = F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS))
    large = (df.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_rows"))
             .filter(F.col("_rows") > threshold).select("_group"))
    return (df.select(key, group.alias("_group")).join(F.broadcast(large), "_group", "left_semi")
            .groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
            .filter(F.col("_rows") > threshold))


def _window_path(df: DataFrame, key: str, order: list[Column], previous: list[str],
                 number: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    return df.select("*", F.row_number().over(w).cast("bigint").alias(number),
                     *[F.lag(c).over(w).alias(f"previous_{c}") for c in previous])


def _ranged_path(df: DataFrame, key: str, order: list[Column], previous: list[str],
                 number: str, partitions: int) -> DataFrame:
    """Numbering and previous values for hot keys without a per-key task."""
    ranged = (df.repartitionByRange(partitions, F.col(key).asc_nulls_first(), *order)
              .sortWithinPartitions(F.col(key).asc_nulls_first(), *order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged.select(
        "*", F.shiftright("_mid", _ROW_BITS).alias("_part"),
        (F.col("_mid") - F.shiftleft(F.shiftright("_mid", _ROW_BITS), _ROW_BITS)).alias("_pos")))
    last = F.struct(*[F.col(c).alias(c) for c in previous]) if previous else F.lit(None)
    # One row per (partition, key): small, bounded by partitions times hot keys.
    segments = ranged.groupBy("_part", key).agg(
        F.count(F.lit(1)).alias("_size"), F.min("_pos").alias("_first_pos"),
        F.max_by(last, F.col("_pos")).alias("_last"))
    along = Window.partitionBy(key).orderBy("_part")
    segments = segments.select(
        "_part", key, "_first_pos",
        F.coalesce(F.sum("_size").over(along.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"),
        F.lag("_last").over(along).alias("_before"))
    inside = Window.partitionBy("_part", key).orderBy("_pos")
    joined = ranged.join(F.broadcast(segments), ["_part", key])
    first = F.col("_pos") == F.col("_first_pos")
    return joined.select(
        *df.columns,
        (F.col("_start") + F.col("_pos") - F.col("_first_pos") + 1).cast("bigint").alias(number),
        *[F.when(first, F.col("_before")[c]).otherwise(F.lag(c).over(inside)).alias(f"previous_{c}")
          for c in previous])


def sequence_within(df: DataFrame, key: str, order: list[Column], previous: list[str],
                    number: str = "row_number", hot_rows: int = HOT_KEY_ROWS,
                    rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` with ``number`` (1, 2, ... in ``order`` per key) and ``previous_<c>`` columns.

    Ordinary keys take one window pass; keys with more than ``hot_rows`` rows
    take the range-partitioned path.  Finding hot keys is one grouped count
    whose answer (are there any) is the only thing read back to the driver.  Rows with equal order values may be
    numbered in either order, as with any window.
    """
    hot = hot_keys(df, key, hot_rows)
    if hot.isEmpty():
        return _window_path(df, key, order, previous, number)
    heavy_rows = int(hot.agg(F.sum("_rows")).first()[0])
    partitions = max(1, -(-heavy_rows // rows_per_task))
    hot = F.broadcast(hot.select(key))
    cold = _window_path(df.join(hot, key, "left_anti"), key, order, previous, number)
    heavy = df.join(hot, key, "left_semi")
    return cold.unionByName(_ranged_path(heavy, key, order, previous, number, partitions))
