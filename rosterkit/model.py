"""The five core tables travel together as one immutable bundle."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from rosterkit.schema import CORE_TABLES


@dataclasses.dataclass(frozen=True)
class Workforce:
    """People, titles, team tree, role history and audit log as DataFrames.

    Write workflows return a new bundle and never change the one they were
    given, so a failed batch leaves the previous tables usable.
    """

    employees: DataFrame
    titles: DataFrame
    teams_hierarchy: DataFrame
    team_roles: DataFrame
    change_log: DataFrame

    def replace(self, **tables: DataFrame) -> "Workforce":
        return dataclasses.replace(self, **tables)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in CORE_TABLES}


def load_workforce(spark: SparkSession, root: str) -> Workforce:
    """Read the five core tables stored under ``root`` with their declared schemas."""
    from rosterkit.sources.tables import scan_table

    return Workforce(**{name: scan_table(spark, root, name) for name in CORE_TABLES})
