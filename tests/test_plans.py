"""Physical plans: no Python evaluation, pruned scans, partial aggregation before shuffles."""

import contextlib
import io

import pytest

from cinelake import jobs
from cinelake.plans.project import Project
from conftest import data

SRC = data("sf0.01")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


BATCH_JOBS = [
    "report_top_movies", "report_genre_popularity", "report_time_of_day", "report_completion_by_genre",
    "report_top_users", "report_monthly_trend", "report_rank_in_genre", "panel_trending_movies",
    "panel_genre_watches", "panel_sessions_by_hour", "validate_star_schema", "movie_engagement_summary",
    "region_top_genre", "sessions_by_age_group_and_genre", "viewer_genre_affinity", "duplicate_session_deliveries",
    "expected_completion_score", "flag_sessions_by_probability", "assign_viewer_cohorts", "transform_summary",
    "catalog_cleaning_audit", "listing_category_overlap", "duration_quantiles_by_genre", "rebase_watch_times",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, name):
    text = plan_text(getattr(jobs, name)(spark, SRC))
    assert not any(node in text for node in PYTHON_NODES), name


def test_report_scans_two_columns_and_aggregates_before_the_join(spark):
    text = plan_text(jobs.report_top_movies(spark, SRC))
    assert "ReadSchema: struct<movie_id:bigint,watch_duration_mins:int>" in text
    assert "PushedFilters: [IsNotNull(movie_id)]" in text
    simple = plan_text(jobs.report_top_movies(spark, SRC), mode="simple")
    assert simple.index("BroadcastHashJoin") < simple.index("partial_count(1)")  # partial aggregate below the join
    assert "TakeOrderedAndProject" in text


def test_dedup_plans_a_group_limit(spark):
    p = Project(spark, SRC)
    from cinelake.plans.star import current_sessions

    text = plan_text(current_sessions(p.session_log()))
    assert "WindowGroupLimit" in text
    assert plan_text(current_sessions(p.session_log()), mode="simple").count("Sort ") == 1  # not before the shuffle too


def test_sessions_are_not_shuffled_to_find_orphans(spark):
    p = Project(spark, SRC)
    flagged = p.flagged_sessions()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # smaller than users and catalog
    try:
        text = plan_text(flagged.select("*"), mode="simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert text.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in text


def test_viewer_profiles_group_a_bounded_number_of_sessions_per_task(spark, monkeypatch):
    from cinelake.operators import aggregates
    from cinelake.plans.segments import viewer_profiles

    p = Project(spark, SRC)
    sessions = p.star().watch_sessions
    known = sessions.where("user_id is not null and movie_id is not null").count()
    monkeypatch.setattr(aggregates, "ROWS_PER_TASK", 5000)
    text = plan_text(viewer_profiles(sessions, p.catalog()), mode="simple")
    assert text.count("hashpartitioning") == 1 and f", {-(-known // 5000)}), REPARTITION_BY_NUM" in text


def test_rank_report_limits_rows_per_genre(spark):
    text = plan_text(jobs.report_rank_in_genre(spark, SRC))
    assert "WindowGroupLimit" in text


def test_one_shuffle_for_duplicate_deliveries(spark):
    text = plan_text(jobs.duplicate_session_deliveries(spark, SRC), mode="simple")
    assert text.count("Exchange ") == 1


def test_totals_are_scalar_subqueries_not_fact_windows(spark):
    text = plan_text(jobs.approx_top_movies(spark, SRC))
    assert "Subquery" in text and "Window" not in text
