"""rosterkit: workforce records and reports as Spark DataFrame jobs.

People, job titles, a team tree, effective-dated role history and an audit
log are kept as Spark DataFrames.  The package reports on them (roster,
leavers, organisation chart, monthly movement figures), applies batches of
hires, role changes and erasures, and loads hire files.  Every job is a
DataFrame plan built from Spark's built-in operators, so Catalyst pushes
filters into the Parquet scans and the work spreads over the cluster.
"""

from rosterkit.model import Workforce, load_workforce

__all__ = ["Workforce", "load_workforce"]
