"""Each job against DuckDB SQL stating the same result over the landed tables."""

import pytest

from cinelake import blocks, jobs
from cinelake.plans import analytics as A
from cinelake.plans import catalog as C
from cinelake.plans import concurrency, experiments, history, release, viewing
from cinelake.plans import features as X
from cinelake.plans import reports as R
from cinelake.plans import refresh as F
from cinelake.plans import star as S
from cinelake.streaming import sessions as SS
from compare import diff, duckdb_rows
from conftest import data

CASES = {
    "extract_listings": (jobs.extract_listings, C.EXTRACT_LISTINGS_SQL),
    "quarantine_listing_pages": (jobs.quarantine_listing_pages, C.PAGE_QUARANTINE_SQL),
    "preview_listings": (jobs.preview_listings, C.PREVIEW_LISTINGS_SQL),
    "clean_movie_catalog": (jobs.clean_movie_catalog, C.CLEAN_CATALOG_SQL),
    "clean_movie_catalog_by_genre_ids": (jobs.clean_movie_catalog_by_genre_ids, C.CATALOG_BY_GENRE_IDS_SQL),
    "catalog_cleaning_audit": (jobs.catalog_cleaning_audit, C.CLEANING_AUDIT_SQL),
    "listing_category_overlap": (jobs.listing_category_overlap, C.CATEGORY_OVERLAP_SQL),
    "transform_summary": (jobs.transform_summary, C.TRANSFORM_SUMMARY_SQL),
    "catalog_by_language": (jobs.catalog_by_language, C.CATALOG_BY_LANGUAGE_SQL),
    "validate_star_schema": (jobs.validate_star_schema, R._over_star(S.VALIDATE_STAR_SQL)),
    "load_star_schema": (jobs.load_star_schema, R._over_star(S.LOAD_SUMMARY_SQL)),
    "orphan_session_references": (jobs.orphan_session_references, R._over_star(S.ORPHAN_SESSIONS_SQL)),
    "report_table_counts": (jobs.report_table_counts, R._over_star(S.TABLE_COUNTS_SQL)),
    "report_top_movies": (jobs.report_top_movies, R.TOP_MOVIES_SQL),
    "report_genre_popularity": (jobs.report_genre_popularity, R.GENRE_POPULARITY_SQL),
    "report_time_of_day": (jobs.report_time_of_day, R.TIME_OF_DAY_SQL),
    "report_completion_by_genre": (jobs.report_completion_by_genre, R.COMPLETION_BY_GENRE_SQL),
    "report_top_users": (jobs.report_top_users, R.TOP_USERS_SQL),
    "report_monthly_trend": (jobs.report_monthly_trend, R.MONTHLY_TREND_SQL),
    "report_rank_in_genre": (jobs.report_rank_in_genre, R.RANK_IN_GENRE_SQL),
    "panel_trending_movies": (jobs.panel_trending_movies, R.TRENDING_MOVIES_SQL),
    "panel_genre_watches": (jobs.panel_genre_watches, R.GENRE_WATCHES_SQL),
    "panel_sessions_by_hour": (jobs.panel_sessions_by_hour, R.SESSIONS_BY_HOUR_SQL),
    "completion_by_rating_category": (jobs.completion_by_rating_category, A.COMPLETION_BY_RATING_CATEGORY_SQL),
    "completion_by_popularity_tier": (jobs.completion_by_popularity_tier, A.COMPLETION_BY_POPULARITY_TIER_SQL),
    "genre_share_of_watches": (jobs.genre_share_of_watches, A.GENRE_SHARE_SQL),
    "genre_hour_heatmap": (jobs.genre_hour_heatmap, A.GENRE_HOUR_HEATMAP_SQL),
    "top_movies_per_genre": (jobs.top_movies_per_genre, A.TOP_MOVIES_PER_GENRE_SQL),
    "movie_engagement_summary": (jobs.movie_engagement_summary, A.MOVIE_ENGAGEMENT_SQL),
    "unwatched_movies": (jobs.unwatched_movies, A.UNWATCHED_MOVIES_SQL),
    "watches_by_release_decade": (jobs.watches_by_release_decade, A.RELEASE_DECADE_SQL),
    "duration_quantiles_by_genre": (jobs.duration_quantiles_by_genre, A.DURATION_QUARTILES_SQL),
    "watch_minutes_by_region": (jobs.watch_minutes_by_region, A.WATCH_MINUTES_BY_REGION_SQL),
    "sessions_by_age_group_and_genre": (jobs.sessions_by_age_group_and_genre, A.AGE_GROUP_GENRE_SQL),
    "region_top_genre": (jobs.region_top_genre, A.REGION_TOP_GENRE_SQL),
    "viewer_genre_affinity": (jobs.viewer_genre_affinity, A.VIEWER_GENRE_AFFINITY_SQL),
    "sessions_by_weekday": (jobs.sessions_by_weekday, A.SESSIONS_BY_WEEKDAY_SQL),
    "daily_session_counts": (jobs.daily_session_counts, A.DAILY_SESSIONS_SQL),
    "monthly_trend_by_year_month": (jobs.monthly_trend_by_year_month, A.MONTHLY_BY_YEAR_MONTH_SQL),
    "repeat_viewings": (jobs.repeat_viewings, A.REPEAT_VIEWINGS_SQL),
    "viewer_activity_summary": (jobs.viewer_activity_summary, A.VIEWER_ACTIVITY_SQL),
    "late_arrival_profile": (jobs.late_arrival_profile, A.LATE_ARRIVAL_SQL),
    "duplicate_session_deliveries": (jobs.duplicate_session_deliveries, A.DUPLICATE_DELIVERIES_SQL),
    "derive_calendar_features": (jobs.derive_calendar_features, X.CALENDAR_FEATURES_SQL),
    "check_recorded_calendar": (jobs.check_recorded_calendar, X.RECORDED_CALENDAR_SQL),
    "expected_completion_score": (jobs.expected_completion_score, X.EXPECTED_COMPLETION_SQL),
    "expected_vs_actual_completion": (jobs.expected_vs_actual_completion, X.EXPECTED_VS_ACTUAL_SQL),
    "flag_sessions_by_probability": (jobs.flag_sessions_by_probability, X.FLAG_BY_PROBABILITY_SQL),
    "assign_viewer_cohorts": (jobs.assign_viewer_cohorts, X.VIEWER_COHORTS_SQL),
    "viewer_display_names": (jobs.viewer_display_names, X.DISPLAY_NAMES_SQL),
    "rebase_watch_times": (jobs.rebase_watch_times, X.REBASE_TIMES_SQL),
    "stage_csv_roundtrip": (jobs.stage_csv_roundtrip, C.CLEAN_CATALOG_SQL),
    "export_star_bundle": (jobs.export_star_bundle, F.EXPORT_COUNTS_SQL),
    "run_full_refresh": (jobs.run_full_refresh, R._over_star(S.TABLE_COUNTS_SQL)),
    "publish_reports": (jobs.publish_reports, F.PUBLISH_COUNTS_SQL),
    "stream_ingest_sessions": (jobs.stream_ingest_sessions, SS.CURRENT_SESSIONS_SQL),
    "stream_hourly_sessions": (jobs.stream_hourly_sessions, SS.HOURLY_SESSIONS_SQL),
    "stream_genre_watch_counts": (jobs.stream_genre_watch_counts, SS.GENRE_WATCH_COUNTS_SQL),
    "stream_viewer_minutes": (jobs.stream_viewer_minutes, SS.VIEWER_MINUTES_SQL),
    "stream_listing_pages": (jobs.stream_listing_pages, C.EXTRACT_LISTINGS_SQL),
    "quarantined_sessions_by_reason": (jobs.quarantined_sessions_by_reason, A.QUARANTINE_BY_REASON_SQL),
    "weekly_active_viewers": (jobs.weekly_active_viewers, A.WEEKLY_ACTIVE_VIEWERS_SQL),
    "peak_concurrent_sessions": (jobs.peak_concurrent_sessions, concurrency.PEAK_CONCURRENT_SESSIONS_SQL),
    "movie_catalog_history": (jobs.movie_catalog_history, history.CATALOG_HISTORY_SQL),
    "catalog_changes_between_loads": (jobs.catalog_changes_between_loads, history.CATALOG_CHANGES_SQL),
    "dashboard_panels": (jobs.dashboard_panels, F.DASHBOARD_PANELS_SQL),
    "retention_by_first_week": (jobs.retention_by_first_week, A.RETENTION_SQL),
    "viewer_sittings": (jobs.viewer_sittings, viewing.VIEWER_SITTINGS_SQL),
    "movie_dropoff_curve": (jobs.movie_dropoff_curve, viewing.MOVIE_DROPOFF_SQL),
    "daily_figures_as_reported": (jobs.daily_figures_as_reported, viewing.DAILY_FIGURES_SQL),
    "compare_cohorts": (jobs.compare_cohorts, experiments.COMPARE_COHORTS_SQL),
    "release_quarantined_sessions": (jobs.release_quarantined_sessions, release.RELEASED_SESSIONS_SQL),
}

BLOCK_JOBS = {
    "scan_listing_pages": blocks.scan_listing_pages,
    "scan_genre_dim": blocks.scan_genre_dim,
    "scan_csv": blocks.scan_csv,
    "sink_csv": blocks.sink_csv,
    "scan_table": blocks.scan_table,
    "project_listing_fields": blocks.project_listing_fields,
    "rename_columns": blocks.rename_columns,
    "drop_null_keys": blocks.drop_null_keys,
    "dedup_movie": blocks.dedup_movie,
    "select_existing": blocks.select_existing_columns,
    "conform_types": blocks.conform_types,
    "join_sessions_movies": blocks.join_sessions_movies,
    "join_sessions_users": blocks.join_sessions_users,
    "lookup_rating": blocks.lookup_rating,
    "agg_group_count": blocks.agg_group_count,
    "agg_group_sum": blocks.agg_group_sum,
    "agg_conditional_count": blocks.agg_conditional_count,
    "agg_group_by_expression": blocks.agg_group_by_expression,
    "agg_exact_quantiles": blocks.agg_exact_quantiles,
    "agg_value_counts": blocks.agg_value_counts,
    "window_rank_in_group": blocks.window_rank_in_group,
    "sort_rows": blocks.sort_rows,
    "top_popular_movies": blocks.top_popular_movies,
    "release_year": blocks.release_year_of,
    "primary_genre_id": blocks.primary_genre_id,
    "genre_from_category": blocks.genre_from_category_of,
    "rating_category": blocks.rating_category_of,
    "popularity_tier": blocks.popularity_tier_of,
    "time_of_day": blocks.time_of_day_of,
}
CASES.update({f"block_{k}": (fn, blocks.BLOCKS_SQL[k]) for k, fn in BLOCK_JOBS.items()})

ORDERED = {"block_sort_rows", "block_top_popular_movies", "block_agg_value_counts",
    "report_top_movies", "report_genre_popularity", "report_time_of_day", "report_completion_by_genre",
    "report_top_users", "report_monthly_trend", "report_rank_in_genre", "panel_trending_movies",
    "panel_genre_watches", "panel_sessions_by_hour", "preview_listings",
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb_sql(spark, folder, name):
    job, sql = CASES[name]
    src = data(folder)
    df = job(spark, src)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(src, sql)
    assert df.columns == cols
    problem = diff(rows, expected)
    assert problem is None, problem
    if name in ORDERED:
        assert all(diff([a], [b]) is None for a, b in zip(rows, expected)), "row order differs"
