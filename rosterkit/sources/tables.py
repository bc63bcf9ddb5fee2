"""Typed scans of the stored tables and writes of new table versions.

Each table is one Parquet folder or file named ``<table>.parquet`` under a root
folder.  Reads always apply the declared schema; a stored column that is
missing or has another type, in whichever file, fails the read and names the table.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote, urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterkit.schema import TABLE_SCHEMAS


class SchemaDriftError(ValueError):
    """A stored table does not match its declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _type_text(dtype: T.DataType) -> str:
    # Nullability and field comments are not part of what must match.
    return dtype.simpleString()


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Fail naming the table when stored columns differ in name, order or type."""
    got = [(f.name, _type_text(f.dataType)) for f in stored.fields]
    want = [(f.name, _type_text(f.dataType)) for f in declared.fields]
    if got != want:
        raise SchemaDriftError(f"table {name}: stored columns {got} differ from declared {want}")


def merged_schema(spark: SparkSession, name: str, path: str) -> T.StructType:
    """The columns of all files of a table, from their footers, which Spark reads in parallel."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).schema
    except Py4JJavaError as error:
        if "[CANNOT_MERGE_SCHEMAS]" not in str(error.java_exception.getMessage()):
            raise
        raise SchemaDriftError(f"table {name}: a column has different types in different files") from error


def check_every_file(spark: SparkSession, root: str, name: str) -> None:
    """Fail naming the table when any file lacks a declared column, which a merged schema cannot show.

    A missing column reads as null.  One job finds the files with a column that is null throughout,
    and only those are opened one by one to see whether they have it.  A table of one file needs neither.
    """
    declared, path = TABLE_SCHEMAS[name], table_path(root, name)
    check_schema(name, merged_schema(spark, name, path), declared)
    rows = spark.read.schema(declared).parquet(path)
    if len(rows.inputFiles()) < 2:
        return
    filled = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(*[F.count(c).alias(c) for c in declared.fieldNames()])
    doubtful = filled.filter(F.least(F.lit(1), *declared.fieldNames()) == 0).select("file").toLocalIterator()
    with ThreadPoolExecutor(16) as pool:
        for stored in pool.map(lambda row: spark.read.parquet(unquote(row["file"])).schema, doubtful):
            check_schema(name, stored, declared)


# Table paths whose stored schema was checked in this process.  Jobs here
# never rewrite a table in place (new versions go to new folders), so a path
# checked once stays checked; ``recheck`` forces a fresh look.
_CHECKED: set[str] = set()


def scan_table(spark: SparkSession, root: str, name: str, *, verify: bool = True,
               recheck: bool = False) -> DataFrame:
    """Read one stored table by name under its declared schema.

    ``verify`` compares the Parquet footer schema with the declared one first
    (metadata only, never rows), once per path and process unless ``recheck``.
    """
    schema = TABLE_SCHEMAS[name]
    path = table_path(root, name)
    if verify and (recheck or path not in _CHECKED):
        check_schema(name, merged_schema(spark, name, path), schema)
        _CHECKED.add(path)
    return spark.read.schema(schema).parquet(path)


def scan_tables_typed(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> DataFrame:
    """Row and column counts of each stored core table, failing when any file departs from the schema.

    The counts come from one distributed job per table; Parquet answers a bare
    count from footers where it can.
    """
    names = list(names or ("employees", "titles", "teams_hierarchy", "team_roles",
                           "change_log", "staged_hires"))
    parts = []
    for name in names:
        check_every_file(spark, root, name)
        df = scan_table(spark, root, name, verify=False)
        parts.append(
            df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"),
                F.col("rows").cast("bigint"),
                F.lit(len(TABLE_SCHEMAS[name].fields)).cast("int").alias("columns"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def create_tables(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> None:
    """Create empty typed tables (with column comments) under ``root``."""
    for name in names or ("employees", "titles", "teams_hierarchy", "team_roles", "change_log"):
        spark.createDataFrame([], TABLE_SCHEMAS[name]).write.mode("errorifexists").parquet(
            table_path(root, name)
        )


def load_rows(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Literal rows typed by a table's schema (dates as ``datetime.date``)."""
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def _normal_path(path: str) -> str:
    """A path or URI in one comparable form: local paths plain, others with scheme and host."""
    parsed = urlparse(path)
    local = posixpath.normpath(parsed.path or "/")
    if parsed.scheme in ("", "file"):
        return local
    return f"{parsed.scheme}://{parsed.netloc}{local}"


def _reads_path(df: DataFrame, path: str) -> bool:
    """Whether any file the plan of ``df`` reads lies at or under ``path``."""
    target = _normal_path(path)
    for f in df.inputFiles():
        source = _normal_path(f)
        if source == target or source.startswith(target.rstrip("/") + "/"):
            return True
    return False


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as a new table ``name`` under ``root``.

    The target must not exist yet: a job writes new versions and never
    replaces or removes a table, least of all one its own plan reads.
    """
    path = table_path(root, name)
    if _reads_path(df, path):
        raise ValueError(f"refusing to write {path}: the plan reads it")
    df.select([f.name for f in TABLE_SCHEMAS[name].fields] if name in TABLE_SCHEMAS else df.columns) \
        .write.mode("errorifexists").parquet(path)
    return path


def write_tables(tables: Mapping[str, DataFrame], root: str) -> None:
    """Write several tables as new versions under a fresh ``root``."""
    for name, df in tables.items():
        write_table(df, root, name)
