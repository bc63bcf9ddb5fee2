"""Physical plans: no Python in the hot path, no cartesian products, pushdown to Parquet."""

import pytest

from rosterkit.plans import catalog

from tests.conftest import data_dir

BATCH_QUERIES = [
    "current_snapshot", "former_employees", "former_employees_latest", "hierarchy",
    "hierarchy_summary", "monthly_report", "role_history_with_previous", "career_events",
    "headcount_by_team_month", "attrition_by_month", "role_history_checks", "change_log_vs_roles",
    "resolve_state_ids", "latest_changes", "validate_role_changes", "append_change_log",
    "read_hire_csv", "normalize_staged_hires", "team_tree_checks", "span_of_control",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_has_no_python_or_cartesian_product(spark, name):
    df = getattr(catalog, name)(spark, str(data_dir() / "sf0.001"))
    text = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plan contains {bad}"


def test_filters_and_columns_reach_the_scan(spark):
    df = catalog.active_roles(spark, str(data_dir() / "sf0.001")).select("system_id")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNull(end_date), IsNotNull(employee_type)" in text
    assert "ReadSchema: struct<system_id:bigint,employee_type:string,end_date:date>" in text


def test_windows_over_detail_rows_are_partitioned(spark):
    df = catalog.role_history_with_previous(spark, str(data_dir() / "sf0.001"))
    text = plan_text(df)
    assert "Window [" in text and "SinglePartition" not in text
