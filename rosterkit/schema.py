"""Declared schemas of the stored tables and the domain constants.

Tables are always read under these schemas, never inferred.  Every field is
nullable because the stored tables declare no key or NOT NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _field(name: str, dtype: T.DataType, comment: str) -> T.StructField:
    return T.StructField(name, dtype, True, {"comment": comment})


STATE_ENTRY = T.StructType([
    T.StructField("name", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
])
STATE = T.ArrayType(STATE_ENTRY, True)

EMPLOYEES = T.StructType([
    _field("system_id", T.LongType(), "Surrogate person id"),
    _field("first_name", T.StringType(), "First name"),
    _field("last_name", T.StringType(), "Last name"),
])

TITLES = T.StructType([
    _field("title_id", T.LongType(), "Title id"),
    _field("title_name", T.StringType(), "Title name"),
])

TEAMS_HIERARCHY = T.StructType([
    _field("team_id", T.LongType(), "Team id"),
    _field("team_level", T.StringType(), "VP, Director or Manager"),
    _field("team_name", T.StringType(), "Team name"),
    _field("sub_teams", T.ArrayType(T.LongType(), True), "Ids of the child teams"),
])

TEAM_ROLES = T.StructType([
    _field("system_id", T.LongType(), "Person id"),
    _field("team_id", T.LongType(), "Team of the role"),
    _field("title_id", T.LongType(), "Title of the role"),
    _field("employee_id", T.StringType(), "Badge; changes on conversion"),
    _field("employee_type", T.StringType(), "Contractor, Full time, Leave or Former"),
    _field("start_date", T.DateType(), "First day of the spell"),
    _field("end_date", T.DateType(), "Day after the spell; null while open"),
])

CHANGE_LOG = T.StructType([
    _field("change_date", T.DateType(), "Day the change was recorded"),
    _field("change_type", T.StringType(), "Kind of change"),
    _field("system_id", T.LongType(), "Person id"),
    _field("old_state", STATE, "Before image as name/value entries"),
    _field("new_state", STATE, "After image as name/value entries"),
])

STAGED_HIRES = T.StructType([
    _field("first_name", T.StringType(), "First name"),
    _field("last_name", T.StringType(), "Last name"),
    _field("team_id", T.LongType(), "Team id"),
    _field("title_id", T.LongType(), "Title id"),
    _field("employee_type", T.StringType(), "Contract kind"),
    _field("start_date", T.StringType(), "Start day as date text from a browser"),
])

HIRE_UPLOADS = T.StructType([
    _field("batch_id", T.LongType(), "Upload"),
    _field("line_no", T.LongType(), "Line number within the upload, from 1"),
    _field("received_at", T.TimestampNTZType(), "Arrival time"),
    _field("line", T.StringType(), "Header-less CSV line with the six staging fields"),
])

ROLE_CHANGES = T.StructType([
    _field("request_id", T.LongType(), "Request id"),
    _field("system_id", T.LongType(), "Person id"),
    _field("change_date", T.DateType(), "Effective day"),
    _field("change_type", T.StringType(), "Kind of change"),
    _field("new_team_id", T.LongType(), "Team after the change"),
    _field("new_title_id", T.LongType(), "Title after the change"),
    _field("new_employee_type", T.StringType(), "Type after the change"),
    _field("seq", T.LongType(), "Order of several changes to one person"),
    _field("requested_at", T.TimestampNTZType(), "Arrival time"),
])

ERASURE_REQUESTS = T.StructType([
    _field("system_id", T.LongType(), "Person to erase"),
    _field("requested_at", T.TimestampNTZType(), "Arrival time"),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "employees": EMPLOYEES,
    "titles": TITLES,
    "teams_hierarchy": TEAMS_HIERARCHY,
    "team_roles": TEAM_ROLES,
    "change_log": CHANGE_LOG,
    "staged_hires": STAGED_HIRES,
    "hire_uploads": HIRE_UPLOADS,
    "role_changes": ROLE_CHANGES,
    "erasure_requests": ERASURE_REQUESTS,
}

CORE_TABLES = ("employees", "titles", "teams_hierarchy", "team_roles", "change_log")

# Title ids of the leadership titles: vice president, director, manager.
LEADER_TITLE_IDS = (1, 2, 3)
# Title ids of the people who lead a child team: director, manager.
MANAGER_TITLE_IDS = (2, 3)
DIRECTOR_TITLE_ID = 2
MANAGER_TITLE_ID = 3

# employee_type values with a meaning; compared exactly (case and spaces count).
FULL_TIME = "Full time"
CONTRACTOR = "Contractor"
LEAVE = "Leave"
FORMER = "Former"
KNOWN_TYPES = (CONTRACTOR, FULL_TIME, LEAVE, FORMER)

# team_level values of the three tree levels.
TEAM_LEVELS = ("VP", "Director", "Manager")

NEW_HIRE = "New hire"

# Order of the entries in an audit state array.
STATE_FIELDS = ("title_id", "team_id", "employee_type", "start_date")

# Defaults: the day the data was extracted and the first month of the report calendar.
DEFAULT_AS_OF = "2026-09-30"
DEFAULT_START = "2015-01-01"
