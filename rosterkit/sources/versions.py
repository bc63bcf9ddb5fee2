"""Versions of a whole set of tables in one store, of which readers see the last published one.

A job writes all its tables into a new folder and publishes the folder last.  Until then, and if
the job fails, `published` keeps naming the version before.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

PUBLISHED = "number BIGINT, root STRING"


def new_version(store: str) -> str:
    """The folder for a new version's tables."""
    return f"{store.rstrip('/')}/version-{time.time_ns()}"


def publish(spark: SparkSession, store: str, root: str) -> None:
    """Make the tables under ``root`` the store's current ones; one small file that appears whole."""
    spark.createDataFrame([(time.time_ns(), root)], PUBLISHED).coalesce(1).write.mode("append").parquet(f"{store.rstrip('/')}/published")


def published(spark: SparkSession, store: str) -> str | None:
    """The root folder of the current tables, or None before anything was published."""
    try:
        versions = spark.read.schema(PUBLISHED).parquet(f"{store.rstrip('/')}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return versions.agg(F.max_by("root", "number")).first()[0]
