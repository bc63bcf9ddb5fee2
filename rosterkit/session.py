"""Where jobs keep intermediate and output tables.

Jobs that must cut lineage or write new table versions use the shared folder
the cluster names in ``spark.checkpoint.dir``.  Only a local session without
that setting gets a private folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for a local session if missing."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder every executor can reach"
            )
        base = tempfile.mkdtemp(prefix="rosterkit-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/rosterkit/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and return the reloaded plan.

    Used where a value is computed once and read by several later plans (ids,
    offsets), so a lost executor recomputes from the checkpoint, not from scratch.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
