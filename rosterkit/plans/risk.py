"""Exit risk: the probability that a working person leaves within a year.

A logistic regression (Spark ML) learns from monthly snapshots of the past.
For a snapshot day ``c`` a person is in the sample when working on ``c``;
the label says whether a Former row of theirs starts in ``(c, c + 365]``.
Training reads only role rows that start on or before its cutoff, and uses
only snapshots whose label year has ended by then, so nothing after the
cutoff leaks into the model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.functions.status import is_active
from rosterkit.schema import CONTRACTOR, DEFAULT_AS_OF, FORMER, LEADER_TITLE_IDS
from rosterkit.session import cut_lineage

HORIZON_DAYS = 365
# Number of monthly snapshots the model learns from, going back from the latest usable one.
TRAINING_SNAPSHOTS = 12
NUMERIC = ("tenure_days", "role_days", "roles_so_far", "exits_so_far", "is_contractor",
           "is_leader", "team_moves")


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)[:10])


def snapshot_features(roles: DataFrame, days: list[dt.date], with_label: bool) -> DataFrame:
    """Per (person, snapshot day) working on that day: features, and the label if asked.

    Role rows are brought together by person before each is expanded to the
    snapshot days it can inform, so no expanded row is exchanged.  These are
    the days on or after its start and, for an exit, those it labels.  A role
    that ends after the day counts as open on that day.
    """
    snap = F.array(*[F.lit(d.isoformat()).cast("date") for d in days])
    rows = (roles.filter(F.col("system_id").isNotNull() & F.col("start_date").isNotNull())
            .select("system_id", "team_id", "title_id", "employee_type", "start_date", "end_date").repartition("system_id"))
    left = F.col("employee_type") == FORMER

    def informs(c: Column) -> Column:
        started = c >= F.col("start_date")
        return started | (left & (F.col("start_date") <= F.date_add(c, HORIZON_DAYS))) if with_label else started

    known = rows.select("*", F.explode(F.filter(snap, informs)).alias("c"))
    started = F.col("start_date") <= F.col("c")
    working_now = (started & (F.col("end_date").isNull() | (F.col("end_date") > F.col("c")))
                   & is_active(F.col("employee_type")))
    current = F.struct(F.col("start_date"), F.col("title_id"), F.col("team_id"),
                       F.col("employee_type"))
    feats = known.groupBy("system_id", "c").agg(
        F.min("start_date").alias("hire"),
        F.count_if(started).alias("roles_so_far"),
        F.count_if(started & left).alias("exits_so_far"),
        F.count_distinct(F.when(started, F.col("team_id"))).alias("team_moves"),
        F.max(F.when(working_now, current)).alias("now"),
        F.max(F.when(started, 0.0).otherwise(1.0)).alias("label"),
    ).filter(F.col("now").isNotNull())
    return feats.select(
        "system_id", "c",
        F.datediff("c", "hire").cast("double").alias("tenure_days"),
        F.datediff("c", "now.start_date").cast("double").alias("role_days"),
        F.col("roles_so_far").cast("double"), F.col("exits_so_far").cast("double"),
        F.col("team_moves").cast("double"),
        (F.col("now.employee_type") == CONTRACTOR).cast("double").alias("is_contractor"),
        F.coalesce(F.col("now.title_id").isin(*LEADER_TITLE_IDS), F.lit(False)).cast("double")
        .alias("is_leader"),
        F.coalesce(F.col("now.title_id").cast("string"), F.lit("none")).alias("title"),
        *(["label"] if with_label else []))


def training_days(cutoff: dt.date, count: int = TRAINING_SNAPSHOTS) -> list[dt.date]:
    """Monthly snapshot days whose label year ends on or before ``cutoff``."""
    last = cutoff - dt.timedelta(days=HORIZON_DAYS)
    return [last - dt.timedelta(days=30 * i) for i in range(count)]


def train_exit_model(roles: DataFrame, cutoff) -> PipelineModel:
    """Fit the model on role rows starting on or before ``cutoff`` only."""
    cutoff = _day(cutoff)
    seen = roles.filter(F.col("start_date") <= F.lit(cutoff.isoformat()).cast("date"))
    # The fit passes over the data many times; a checkpoint in the shared folder
    # computes the features once and survives a lost executor.
    data = cut_lineage(snapshot_features(seen, training_days(cutoff), with_label=True))
    stages = [
        StringIndexer(inputCol="title", outputCol="title_ix", handleInvalid="keep"),
        OneHotEncoder(inputCol="title_ix", outputCol="title_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC, "title_vec"], outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01,
                           standardization=True, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(data)


def score_exit_risk(model: PipelineModel, roles: DataFrame, day) -> DataFrame:
    """Probability of leaving within a year for everyone working on ``day``."""
    day = _day(day)
    seen = roles.filter(F.col("start_date") <= F.lit(day.isoformat()).cast("date"))
    feats = snapshot_features(seen, [day], with_label=False)
    scored = model.transform(feats)
    return scored.select("system_id",
                         vector_to_array("probability")[1].cast("double").alias("exit_probability"))


def exit_risk_backtest(roles: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Train two years back, score one year back, and compare with what happened.

    One row: the mean predicted probability, the observed exit rate of the
    scored people, and their difference.
    """
    as_of = _day(as_of)
    model = train_exit_model(roles, as_of - dt.timedelta(days=2 * HORIZON_DAYS))
    day = as_of - dt.timedelta(days=HORIZON_DAYS)
    scores = score_exit_risk(model, roles, day)
    truth = snapshot_features(roles.filter(F.col("start_date") <= F.lit(as_of.isoformat()).cast("date")),
                              [day], with_label=True).select("system_id", "label")
    return (scores.join(truth, "system_id", "left").fillna({"label": 0.0})
            .agg(F.avg("exit_probability").alias("mean_probability"),
                 F.avg("label").alias("observed_rate"))
            .withColumn("gap", F.abs(F.col("mean_probability") - F.col("observed_rate"))))


def exit_risk_model_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Train on everything known by ``as_of`` and score the people working on ``as_of``."""
    from rosterkit.sources.tables import scan_table

    roles = scan_table(spark, root, "team_roles")
    return score_exit_risk(train_exit_model(roles, as_of), roles, as_of)
