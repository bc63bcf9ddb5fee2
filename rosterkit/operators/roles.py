"""Role-history filters and per-person aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.functions.dates import as_date, month_diff, tenure_years
from rosterkit.functions.status import is_active
from rosterkit.schema import DEFAULT_AS_OF, FORMER, LEADER_TITLE_IDS


def open_roles(roles: DataFrame) -> DataFrame:
    """Current role rows: no end date.  Leavers and people on leave stay."""
    return roles.filter(F.col("end_date").isNull())


def active_roles(roles: DataFrame) -> DataFrame:
    """Open roles of people currently working: type neither Former nor Leave."""
    return roles.filter(F.col("end_date").isNull() & is_active(F.col("employee_type")))


def former_roles(roles: DataFrame) -> DataFrame:
    """Open roles that mark a person as having left: type exactly Former."""
    return roles.filter(F.col("end_date").isNull() & (F.col("employee_type") == FORMER))


def leader_roles(roles: DataFrame, title_ids=LEADER_TITLE_IDS) -> DataFrame:
    """Open roles holding one of ``title_ids``."""
    return open_roles(roles).filter(F.col("title_id").isin(*title_ids))


def member_roles(roles: DataFrame, leader_ids=LEADER_TITLE_IDS) -> DataFrame:
    """Open roles with a known title outside ``leader_ids``; a null title is neither."""
    return open_roles(roles).filter(
        F.col("title_id").isNotNull() & ~F.col("title_id").isin(*leader_ids))


def roster_as_of(roles: DataFrame, on_date) -> DataFrame:
    """Roles actively held on ``on_date``: spells are half-open ``[start, end)``."""
    day = as_date(on_date)
    return roles.filter(
        F.col("system_id").isNotNull()
        & F.col("start_date").isNotNull()
        & (F.col("start_date") <= day)
        & (F.col("end_date").isNull() | (F.col("end_date") > day))
        & is_active(F.col("employee_type"))
    )


def hire_dates(roles: DataFrame) -> DataFrame:
    """First hire per person: least start over all roles, rehires and contracts included.

    A plain grouped ``min``: partial aggregation runs before the shuffle, so a
    person with very many rows costs one row per task in the exchange.
    """
    return (roles.filter(F.col("system_id").isNotNull())
            .groupBy("system_id")
            .agg(F.min("start_date").alias("hire_start_date")))


def tenure_by_person(roles: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Months and years from first hire to ``as_of``, negative for future hires."""
    months = month_diff(as_date(as_of), F.col("hire_start_date"))
    return hire_dates(roles).select(
        "system_id", "hire_start_date",
        months.alias("tenure_months"),
        tenure_years(months).alias("tenure_years"),
    )
