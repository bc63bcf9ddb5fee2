"""Person tables in buckets of people, so that a job reads and writes only what it changes.

A bucket holds all rows of the people whose ids hash to it.  A job writes each changed table into
a folder of its own, one part per bucket, and then commits: one small file says which buckets the
new rows are added to and of which they take the place.  Until that file is there, and if the job
fails, readers see the tables as they were.  No written file is changed or removed.  Jobs on one
store must run one after another.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterkit.schema import TABLE_SCHEMAS

COMMITS = "number BIGINT, job STRING, table_name STRING, person_bucket INT, buckets INT, replaces BOOLEAN, row_count BIGINT"
PERSON_TABLES = ("employees", "team_roles", "change_log")


class PersonStore:
    """The person tables stored under ``root``; see `create` for a new store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.buckets = self.commits().agg(F.max("buckets")).first()[0]

    @classmethod
    def create(cls, spark: SparkSession, root: str, tables: Mapping[str, DataFrame], buckets: int | None = None) -> PersonStore:
        """Lay the tables out in ``buckets`` buckets, a number that stays with the store.

        By default there is one for each million rows of the longest table, from 16 to 4,096: few
        enough to list, and enough for the changes of a day to leave most alone.
        """
        if buckets is None:
            buckets = min(4096, max(16, *(df.count() // 1_000_000 for df in tables.values())))
        store = cls.__new__(cls)
        store.spark, store.root, store.buckets = spark, root.rstrip("/"), buckets
        store.write("create", replaced=tables, touched=spark.range(buckets).select(F.col("id").cast("int").alias("person_bucket")))
        return store

    def commits(self) -> DataFrame:
        """What each job wrote: a row for each table and bucket."""
        return self.spark.read.schema(COMMITS).parquet(f"{self.root}/commits")

    def buckets_of(self, people: DataFrame) -> DataFrame:
        """The distinct buckets (person_bucket) of the people in column ``system_id``."""
        return people.filter(F.col("system_id").isNotNull()).select(self._bucket()).distinct()

    def read(self, name: str, touched: DataFrame | None = None) -> DataFrame:
        """The current rows of a table; with ``touched``, only those buckets are opened."""
        parts = self._current(name).filter(F.col("row_count") > 0)
        if touched is not None:
            parts = parts.join(touched, "person_bucket", "left_semi")
        # As many paths as there are buckets and additions to them since they were last replaced.
        paths = [f"{self._folder(name, p.number)}/person_bucket={p.person_bucket}" for p in parts.select("number", "person_bucket").collect()]
        if not paths:
            return self.spark.createDataFrame([], TABLE_SCHEMAS[name])
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(*paths)

    def write(self, job: str, added: Mapping[str, DataFrame] | None = None, replaced: Mapping[str, DataFrame] | None = None,
              touched: DataFrame | None = None) -> None:
        """Add rows to tables, put others in the place of all rows of the ``touched`` buckets, and commit both.

        A table is either added to or replaced.
        """
        number, entries = time.time_ns(), None
        for name, df in {**(added or {}), **(replaced or {})}.items():
            rows = self._write_parts(name, number, df)
            replaces = name in (replaced or {})
            if replaces:
                rows = touched.join(rows, "person_bucket", "left")
            entry = rows.select(F.lit(number).alias("number"), F.lit(job).alias("job"), F.lit(name).alias("table_name"), "person_bucket",
                                F.lit(self.buckets).alias("buckets"), F.lit(replaces).alias("replaces"),
                                F.coalesce("row_count", F.lit(0)).alias("row_count"))
            entries = entry if entries is None else entries.unionByName(entry)
        if entries is not None:
            entries.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def merge_additions(self, name: str, most: int = 20) -> None:
        """Write buckets that lie in more than ``most`` folders anew in one, so that reads open fewer files."""
        crowded = self._current(name).groupBy("person_bucket").count().filter(F.col("count") > most).select("person_bucket")
        if not crowded.isEmpty():
            self.write("merge additions", replaced={name: self.read(name, crowded)}, touched=crowded)

    def _bucket(self):
        return F.pmod(F.xxhash64("system_id"), F.lit(self.buckets)).cast("int").alias("person_bucket")

    def _folder(self, name: str, number: int) -> str:
        return f"{self.root}/{name}/{number}"

    def _current(self, name: str) -> DataFrame:
        """Commits of the table from each bucket's last replacement on."""
        own = self.commits().filter(F.col("table_name") == name)
        last = own.filter("replaces").groupBy("person_bucket").agg(F.max("number").alias("since"))
        return own.join(last, "person_bucket").filter(F.col("number") >= F.col("since")).drop("since")

    def _write_parts(self, name: str, number: int, df: DataFrame) -> DataFrame:
        """Write rows by bucket and return how many each bucket got."""
        schema, folder = TABLE_SCHEMAS[name], self._folder(name, number)
        # Rebalancing gives a bucket few files, and one with very many rows several tasks.
        (df.select(*schema.fieldNames(), self._bucket()).hint("rebalance", "person_bucket")
         .write.mode("errorifexists").partitionBy("person_bucket").parquet(folder))
        written = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("person_bucket", T.IntegerType())])).parquet(folder)
        return written.groupBy("person_bucket").agg(F.count(F.lit(1)).alias("row_count"))
