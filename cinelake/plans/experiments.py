"""Whether the cohorts of an experiment watch differently from the control group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.plans.features import VIEWER_COHORTS_SQL, assign_cohorts
from cinelake.plans.viewing import OVER_STAR_SQL

CONTROL = "control"
#: Standard errors beyond which a difference is taken as real (95 percent of a normal distribution lie within).
SIGNIFICANT = 1.96


def compare_cohorts(sessions: DataFrame, viewers: DataFrame) -> DataFrame:
    """Per cohort and metric: the mean per viewer, its difference from control and that difference's uncertainty.

    Viewers without a session count with 0.  Control's own difference is null, and so are all
    differences if control has no viewers; a cohort of one viewer has no standard error.
    """
    watched = sessions.where("user_id is not null").groupBy("user_id").agg(
        F.count("*").alias("sessions"), F.sum("watch_duration_mins").alias("minutes"),
        F.count_if(F.col("completed")).alias("completions"),
    )
    metrics = F.array(*[
        F.struct(F.lit(name).alias("metric"), F.coalesce(name, F.lit(0)).cast("double").alias("value"))
        for name in ("sessions", "minutes", "completions")
    ])
    each = assign_cohorts(viewers).join(watched, "user_id", "left").select("cohort", F.inline(metrics))
    groups = each.groupBy("cohort", "metric").agg(
        F.count("*").alias("viewers"), F.avg("value").alias("mean"), F.var_samp("value").alias("variance")
    )
    # The window spans one row per cohort.
    error = F.col("variance") / F.col("viewers")
    is_control = F.col("cohort") == CONTROL
    of_metric = Window.partitionBy("metric")
    compared = groups.select(
        "cohort", "metric", "viewers", "mean",
        F.when(~is_control, F.col("mean") - F.max(F.when(is_control, F.col("mean"))).over(of_metric)).alias("difference"),
        F.when(~is_control, F.sqrt(error + F.max(F.when(is_control, error)).over(of_metric))).alias("std_error"),
    )
    return compared.withColumn("significant", F.abs("difference") > SIGNIFICANT * F.col("std_error"))


# A DuckDB statement of the same result, used by the tests ---------------------------

COMPARE_COHORTS_SQL = OVER_STAR_SQL + f""",
cohorts AS ({VIEWER_COHORTS_SQL}),
watched AS (
  SELECT c.user_id, c.cohort, count(s.session_id) AS sessions, coalesce(sum(s.watch_duration_mins), 0) AS minutes,
    count(*) FILTER (WHERE s.completed) AS completions
  FROM cohorts c LEFT JOIN star_sessions s USING (user_id) GROUP BY ALL
),
metrics AS (
  SELECT cohort, 'sessions' AS metric, sessions AS v FROM watched
  UNION ALL SELECT cohort, 'minutes', minutes FROM watched
  UNION ALL SELECT cohort, 'completions', completions FROM watched
),
g AS (SELECT cohort, metric, count(*) AS n, avg(v) AS m, var_samp(v) AS s FROM metrics GROUP BY ALL)
SELECT g.cohort, g.metric, g.n AS viewers, g.m AS mean, g.m - c.m AS difference, sqrt(g.s / g.n + c.s / c.n) AS std_error,
  abs(g.m - c.m) > 1.96 * sqrt(g.s / g.n + c.s / c.n) AS significant
FROM g LEFT JOIN g c ON c.cohort = 'control' AND g.cohort <> 'control' AND c.metric = g.metric
"""
