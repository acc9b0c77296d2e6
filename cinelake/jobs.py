"""Runnable jobs, one per query, each taking (spark, landing folder).

A landing folder holds the landed tables listing_pages, genre_list, viewers and
watch_sessions as ``<name>.parquet``.  Jobs build the stages they need through
``Project`` (committed versions under the session's shared checkpoint folder) and
return a DataFrame; stage builds are reused by later jobs in the same workspace.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.model import coefficient_table, fit_logistic, logistic_probability
from cinelake.plans import analytics as A
from cinelake.plans import catalog as C
from cinelake.plans import features as X
from cinelake.plans import reports as R
from cinelake.plans import history, recommend, refresh, stage_types, upsert
from cinelake.plans import concurrency, experiments, lapse, release, segments, similar, viewing
from cinelake.plans.project import Project
from cinelake.plans.star import load_summary, validate_star
from cinelake.schemas import CATALOG_COLUMNS, LISTING_PAGES, RAW_LISTING_COLUMNS, SESSION_LOG
from cinelake.sources.landing import read_landed_stream
from cinelake.streaming import listings as SL
from cinelake.streaming import sessions as SS
from cinelake.streaming.sinks import SnapshotSink


def _p(spark: SparkSession, source: str) -> Project:
    return Project(spark, source)


# Ingest and catalog --------------------------------------------------------------

def extract_listings(spark: SparkSession, source: str) -> DataFrame:
    """Landed pages to raw listing rows (writes the raw stage and the page quarantine)."""
    return _p(spark, source).raw_listings(force=True).select(*RAW_LISTING_COLUMNS)


def quarantine_listing_pages(spark: SparkSession, source: str) -> DataFrame:
    """Landed pages that yield no rows because of a fault, with the reason."""
    return _p(spark, source).page_quarantine()


def preview_listings(spark: SparkSession, source: str) -> DataFrame:
    return C.preview(_p(spark, source).raw_listings())


def clean_movie_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Raw listings to the eleven-column catalog (writes the catalog stage)."""
    return _p(spark, source).catalog(force=True).select(*CATALOG_COLUMNS)


def clean_movie_catalog_by_genre_ids(spark: SparkSession, source: str) -> DataFrame:
    return _p(spark, source).catalog_by_genre_ids(force=True).select(*CATALOG_COLUMNS)


def catalog_cleaning_audit(spark: SparkSession, source: str) -> DataFrame:
    return C.cleaning_audit(_p(spark, source).raw_listings())


def listing_category_overlap(spark: SparkSession, source: str) -> DataFrame:
    return C.category_overlap(_p(spark, source).raw_listings())


def transform_summary(spark: SparkSession, source: str) -> DataFrame:
    p = _p(spark, source)
    return C.transform_summary(p.catalog(), p.viewers(), p.session_log())


def approx_popularity_tiers(spark: SparkSession, source: str) -> DataFrame:
    return C.approximate_tiers(_p(spark, source).catalog())


def catalog_by_language(spark: SparkSession, source: str) -> DataFrame:
    return A.catalog_by_language(_p(spark, source).catalog())


# Star schema ---------------------------------------------------------------------

def validate_star_schema(spark: SparkSession, source: str) -> DataFrame:
    p = _p(spark, source)
    return validate_star(p.catalog(), p.users(), p.flagged_sessions())


def load_star_schema(spark: SparkSession, source: str) -> DataFrame:
    """Full refresh of movies, users and watch_sessions; rows written and quarantined."""
    return load_summary(_p(spark, source).star(force=True))


def orphan_session_references(spark: SparkSession, source: str) -> DataFrame:
    return _p(spark, source).flagged_sessions().where(F.col("missing_user") | F.col("missing_movie")).select(
        "session_id", "user_id", "movie_id", "missing_user", "missing_movie"
    )


# Reports over the loaded tables --------------------------------------------------

def _report(name: str):
    def job(spark: SparkSession, source: str) -> DataFrame:
        star = _p(spark, source).star()
        return R.run_report(name, star.movies, star.users, star.watch_sessions)

    job.__name__ = name
    job.__doc__ = getattr(R, name).__doc__
    return job


report_table_counts = _report("report_table_counts")
report_top_movies = _report("report_top_movies")
report_genre_popularity = _report("report_genre_popularity")
report_time_of_day = _report("report_time_of_day")
report_completion_by_genre = _report("report_completion_by_genre")
report_top_users = _report("report_top_users")
report_monthly_trend = _report("report_monthly_trend")
report_rank_in_genre = _report("report_rank_in_genre")
panel_trending_movies = _report("panel_trending_movies")
panel_genre_watches = _report("panel_genre_watches")
panel_sessions_by_hour = _report("panel_sessions_by_hour")


# Analyses of loaded sessions -----------------------------------------------------

def _with_catalog(fn):
    def job(spark: SparkSession, source: str) -> DataFrame:
        p = _p(spark, source)
        return fn(p.star().watch_sessions, p.catalog())

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _sessions_only(fn):
    def job(spark: SparkSession, source: str) -> DataFrame:
        return fn(_p(spark, source).star().watch_sessions)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _with_users_catalog(fn):
    def job(spark: SparkSession, source: str) -> DataFrame:
        p = _p(spark, source)
        star = p.star()
        return fn(star.watch_sessions, star.users, p.catalog())

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


completion_by_rating_category = _with_catalog(A.completion_by_rating_category)
completion_by_popularity_tier = _with_catalog(A.completion_by_popularity_tier)
genre_share_of_watches = _with_catalog(A.genre_share_of_watches)
genre_hour_heatmap = _with_catalog(A.genre_hour_heatmap)
top_movies_per_genre = _with_catalog(A.top_movies_per_genre)
movie_engagement_summary = _with_catalog(A.movie_engagement_summary)
unwatched_movies = _with_catalog(A.unwatched_movies)
watches_by_release_decade = _with_catalog(A.watches_by_release_decade)
duration_quantiles_by_genre = _with_catalog(A.duration_quantiles_by_genre)
approx_duration_median_by_genre = _with_catalog(A.approx_duration_median_by_genre)
viewer_genre_affinity = _with_catalog(A.viewer_genre_affinity)

approx_distinct_viewers_per_movie = _sessions_only(A.approx_distinct_viewers_per_movie)
approx_top_movies = _sessions_only(A.approx_top_movies)
sessions_by_weekday = _sessions_only(A.sessions_by_weekday)
daily_session_counts = _sessions_only(A.daily_session_counts)
monthly_trend_by_year_month = _sessions_only(A.monthly_trend_by_year_month)
repeat_viewings = _sessions_only(A.repeat_viewings)
viewer_activity_summary = _sessions_only(A.viewer_activity_summary)

sessions_by_age_group_and_genre = _with_users_catalog(A.sessions_by_age_group_and_genre)
region_top_genre = _with_users_catalog(A.region_top_genre)


def watch_minutes_by_region(spark: SparkSession, source: str) -> DataFrame:
    star = _p(spark, source).star()
    return A.watch_minutes_by_region(star.watch_sessions, star.users)


def quarantined_sessions_by_reason(spark: SparkSession, source: str) -> DataFrame:
    """Sessions the star load quarantined, per reason and arrival day."""
    return A.quarantine_by_reason(_p(spark, source).star().quarantine)


weekly_active_viewers = _sessions_only(A.weekly_active_viewers)
retention_by_first_week = _sessions_only(A.retention_by_first_week)


peak_concurrent_sessions = _sessions_only(concurrency.peak_concurrent_sessions)


viewer_sittings = _sessions_only(viewing.viewer_sittings)
movie_dropoff_curve = _sessions_only(viewing.movie_dropoff_curve)


def daily_figures_as_reported(spark: SparkSession, source: str) -> DataFrame:
    """The figures of each day as known on each date on which the log received a row."""
    return viewing.daily_figures_as_reported(_p(spark, source).session_log())


def compare_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """How much each cohort of viewers watches, beside the control group."""
    p = _p(spark, source)
    return experiments.compare_cohorts(p.star().watch_sessions, p.viewers())


# Models of viewers and movies ------------------------------------------------------

_STAR_INPUTS = ("listing_pages", "viewers", "watch_sessions")


def _made_once(p: Project, name: str, tables: tuple[str, ...], make: Callable[[str], None]) -> str:
    """The folder that ``make`` filled from the landed ``tables``; it is made again only for other files."""
    stage = f"{name}/{p.landed(*tables)}"
    path = p.ws.current(stage)
    if path is None:
        path = p.ws.new_version(stage)
        make(path)
        p.ws.commit(stage, path)
    return path


def _recommendations(p: Project) -> str:
    """Folder of the recommendation lists and their quality."""
    def make(path: str) -> None:
        learning, held_out = recommend.hold_out_latest(p.star().watch_sessions)
        recommend.recommend(learning, path).write.parquet(f"{path}/lists")
        lists = p.spark.read.parquet(f"{path}/lists")
        recommend.hit_rates(lists, learning, held_out, path).write.parquet(f"{path}/quality")

    return _made_once(p, "recommendations", _STAR_INPUTS, make)


def recommend_movies(spark: SparkSession, source: str) -> DataFrame:
    """Ten movies for each viewer that they have not watched, best first."""
    return spark.read.parquet(f"{_recommendations(_p(spark, source))}/lists")


def recommendation_quality(spark: SparkSession, source: str) -> DataFrame:
    """How often the recommended movies hold what viewers watched next, and how often the most watched ones do."""
    return spark.read.parquet(f"{_recommendations(_p(spark, source))}/quality")


def similar_movies(spark: SparkSession, source: str) -> DataFrame:
    """Ten movies with the most similar overview for each movie of the catalog, best first."""
    p = _p(spark, source)

    def make(path: str) -> None:
        overviews = C.first_listing_per_movie(p.raw_listings()).select(F.col("id").alias("movie_id"), "overview")
        similar.similar_movies(overviews, f"{path}/weights").write.parquet(f"{path}/lists")

    return spark.read.parquet(f"{_made_once(p, 'similar_movies', ('listing_pages',), make)}/lists")


def viewer_lapse_risk(spark: SparkSession, source: str) -> DataFrame:
    """Each viewer's chance of watching nothing for four weeks, from two dates on."""
    p = _p(spark, source)

    def make(path: str) -> None:
        lapse.viewer_lapse_risk(p.star().watch_sessions, f"{path}/days").write.parquet(f"{path}/risk")

    return spark.read.parquet(f"{_made_once(p, 'lapse_risk', _STAR_INPUTS, make)}/risk")


def _segments(p: Project) -> str:
    def make(path: str) -> None:
        segments.write_segments(segments.viewer_profiles(p.star().watch_sessions, p.catalog()), path)

    return _made_once(p, "segments", _STAR_INPUTS, make)


def viewer_segments(spark: SparkSession, source: str) -> DataFrame:
    """The segment of similar habits that each viewer belongs to."""
    return spark.read.parquet(f"{_segments(_p(spark, source))}/viewers")


def viewer_segment_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Size and mean habits of each segment of viewers."""
    return spark.read.parquet(f"{_segments(_p(spark, source))}/segments")


def late_arrival_profile(spark: SparkSession, source: str) -> DataFrame:
    return A.late_arrival_profile(_p(spark, source).session_log())


def duplicate_session_deliveries(spark: SparkSession, source: str) -> DataFrame:
    return A.duplicate_session_deliveries(_p(spark, source).session_log())


# Session features ----------------------------------------------------------------

def derive_calendar_features(spark: SparkSession, source: str) -> DataFrame:
    return X.calendar_features(_p(spark, source).sessions_current())


def check_recorded_calendar(spark: SparkSession, source: str) -> DataFrame:
    return X.recorded_calendar_check(_p(spark, source).sessions_current())


def expected_completion_score(spark: SparkSession, source: str) -> DataFrame:
    p = _p(spark, source)
    return X.expected_completion_score(p.sessions_current(), p.catalog())


def expected_vs_actual_completion(spark: SparkSession, source: str) -> DataFrame:
    p = _p(spark, source)
    return X.expected_vs_actual_completion(p.sessions_current(), p.catalog())


def flag_sessions_by_probability(spark: SparkSession, source: str) -> DataFrame:
    p = _p(spark, source)
    return X.flag_by_probability(X.with_completion_score(p.sessions_current(), p.catalog()))


def assign_viewer_cohorts(spark: SparkSession, source: str) -> DataFrame:
    return X.assign_cohorts(_p(spark, source).viewers())


def viewer_display_names(spark: SparkSession, source: str) -> DataFrame:
    return X.display_names(_p(spark, source).users())


def rebase_watch_times(spark: SparkSession, source: str) -> DataFrame:
    return X.rebase_times(_p(spark, source).sessions_current())


# Completion model ----------------------------------------------------------------

MODEL_FEATURES = ["vote_average", "watch_duration_mins"]


def _training_rows(p: Project) -> DataFrame:
    s = p.star().watch_sessions.select("session_id", "movie_id", "completed", "watch_duration_mins")
    rows = s.join(p.catalog().select("movie_id", "vote_average"), "movie_id")
    return rows.where(
        F.col("completed").isNotNull()
        & F.col("watch_duration_mins").isNotNull()
        & F.col("vote_average").isNotNull()
        & ~F.isnan("vote_average")
    )


def completion_model(spark: SparkSession, source: str) -> DataFrame:
    """Unpenalised logistic model of completion on rating and minutes watched."""
    coef = fit_logistic(_training_rows(_p(spark, source)), "completed", MODEL_FEATURES)
    return coefficient_table(spark, coef)


def completion_propensity_scores(spark: SparkSession, source: str) -> DataFrame:
    rows = _training_rows(_p(spark, source))
    coef = fit_logistic(rows, "completed", MODEL_FEATURES)
    return rows.select("session_id", logistic_probability(coef, MODEL_FEATURES).alias("p"))


# Stage hand-over, export, refresh --------------------------------------------------

def stage_csv_roundtrip(spark: SparkSession, source: str) -> DataFrame:
    """The catalog written as a headed CSV stage and read back with declared types."""
    return refresh.catalog_csv_roundtrip(_p(spark, source))


def export_star_bundle(spark: SparkSession, source: str) -> DataFrame:
    p = _p(spark, source)
    return refresh.export_star(p, p.star())


def infer_stage_types(spark: SparkSession, source: str) -> DataFrame:
    """The type found for each column of the three headed CSV stages."""
    return stage_types.infer_stage_types(_p(spark, source))


def movie_catalog_history(spark: SparkSession, source: str) -> DataFrame:
    """Every version of each movie over the landed catalog loads."""
    return history.movie_catalog_history(_p(spark, source))


def release_quarantined_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Quarantined sessions that the next catalog lets into the loaded tables, and those that still wait."""
    return release.released_tables(_p(spark, source)).outcome


def catalog_changes_between_loads(spark: SparkSession, source: str) -> DataFrame:
    """Movies added, dropped or moved to another popularity tier by the latest catalog load."""
    old, new = history.commit_catalog_loads(_p(spark, source))[-2:]
    return history.catalog_changes(old, new)


def dashboard_panels(spark: SparkSession, source: str) -> DataFrame:
    """The three dashboard panels as last published; publishes them if nobody has."""
    p = _p(spark, source)
    if not p.ws.versions("reports"):
        refresh.publish_reports(p, p.star())
    return refresh.dashboard_panels(p)


def run_full_refresh(spark: SparkSession, source: str) -> DataFrame:
    return refresh.full_refresh(_p(spark, source))


def publish_reports(spark: SparkSession, source: str) -> DataFrame:
    p = _p(spark, source)
    return refresh.publish_reports(p, p.star())


def upsert_watch_sessions(spark: SparkSession, source: str) -> DataFrame:
    """The session log merged one arrival day at a time into a table keyed by session_id."""
    p = _p(spark, source)
    table = upsert.sessions_table(spark, f"{p.following('upsert', 'watch_sessions')}/table")
    upsert.merge_by_arrival_day(table, p.session_log())
    return table.read()


# Streaming -----------------------------------------------------------------------

def _stream_dirs(p: Project, name: str, table: str = "watch_sessions") -> tuple[str, str]:
    """State and checkpoint of a stream; a stream skips files it has read, so replaced ones need new folders."""
    base = p.following(f"streams/{name}", table)
    return f"{base}/state", f"{base}/checkpoint"


def _session_stream(p: Project) -> DataFrame:
    return read_landed_stream(p.spark, p.source, "watch_sessions", SESSION_LOG)


def stream_ingest_sessions(spark: SparkSession, source: str) -> DataFrame:
    p = _p(spark, source)
    state, ckpt = _stream_dirs(p, "ingest_sessions")
    table = upsert.sessions_table(spark, state)
    SS.ingest_sessions(_session_stream(p), table, ckpt)
    return table.read()


def stream_hourly_sessions(spark: SparkSession, source: str) -> DataFrame:
    p = _p(spark, source)
    state, ckpt = _stream_dirs(p, "hourly_sessions")
    sink = SnapshotSink(spark, state)
    SS.hourly_sessions(_session_stream(p), sink, ckpt)
    return sink.read().select("window_start", "window_end", "sessions")


def stream_genre_watch_counts(spark: SparkSession, source: str) -> DataFrame:
    p = _p(spark, source)
    # The counts go by the catalog, so another catalog starts them anew.
    state, ckpt = _stream_dirs(p, f"genre_watch_counts/{p.landed('listing_pages')}")
    sink = SnapshotSink(spark, state)
    SS.genre_watch_counts(_session_stream(p), p.catalog(), sink, ckpt)
    return sink.read().select("genre", "sessions")


def stream_viewer_minutes(spark: SparkSession, source: str) -> DataFrame:
    p = _p(spark, source)
    state, ckpt = _stream_dirs(p, "viewer_minutes")
    table = upsert.sessions_table(spark, state)
    SS.viewer_minutes(_session_stream(p), table, ckpt)
    return SS.read_viewer_minutes(spark, table)


def stream_listing_pages(spark: SparkSession, source: str) -> DataFrame:
    p = _p(spark, source)
    state, ckpt = _stream_dirs(p, "listing_pages", "listing_pages")
    table = SL.listings_table(spark, state)
    stream = read_landed_stream(spark, source, "listing_pages", LISTING_PAGES)
    SL.extract_stream(stream, table, ckpt)
    return table.read().select(*RAW_LISTING_COLUMNS)
