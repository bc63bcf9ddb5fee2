"""The audit log's state arrays: four name/value entries describing a role."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterkit.schema import STATE_FIELDS


def _entry(name: str, value: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), value.cast("string").alias("value"))


def encode_state(title_id: Column, team_id: Column, employee_type: Column,
                 start_date: Column) -> Column:
    """Entries title_id, team_id, employee_type, start_date in that order, as text.

    A null field keeps its entry with a null value; dates are written yyyy-MM-dd.
    """
    values = (title_id, team_id, employee_type, F.date_format(start_date, "yyyy-MM-dd"))
    return F.array(*[_entry(n, v) for n, v in zip(STATE_FIELDS, values)])


def state_value(state: Column, name: str) -> Column:
    """Value of the first entry named exactly ``name``; null if none or no array."""
    return F.get(F.filter(state, lambda e: e["name"] == F.lit(name)), 0)["value"]


def try_long(text: Column) -> Column:
    """Text to BIGINT, null where it does not convert."""
    return text.try_cast("bigint")


def try_date(text: Column) -> Column:
    """yyyy-MM-dd text to DATE, null where it does not convert."""
    return F.try_to_date(text, "yyyy-MM-dd")
