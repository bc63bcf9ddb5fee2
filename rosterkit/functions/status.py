"""What an employee_type says about a role; values compare exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterkit.schema import FORMER, LEAVE


def is_active(employee_type: Column) -> Column:
    """Working: a known, non-null type other than exactly Former or Leave."""
    return employee_type.isNotNull() & ~employee_type.isin(FORMER, LEAVE)


def is_former(employee_type: Column) -> Column:
    """Left: type exactly Former."""
    return F.coalesce(employee_type == F.lit(FORMER), F.lit(False))
