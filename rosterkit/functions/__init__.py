"""Column expressions shared by the jobs; all built from Spark's own functions."""

from rosterkit.functions.dates import (
    as_date,
    month_diff,
    month_spine,
    parse_browser_date,
    strip_time_suffix,
    tenure_years,
)
from rosterkit.functions.state import encode_state, state_value, try_date, try_long
from rosterkit.functions.status import is_active, is_former

__all__ = [
    "as_date", "month_diff", "month_spine", "parse_browser_date", "strip_time_suffix",
    "tenure_years", "encode_state", "state_value", "try_date", "try_long", "is_active",
    "is_former",
]
