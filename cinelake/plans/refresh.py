"""Stage hand-over, export, publishing and the full refresh entry point.

Outputs that replace earlier ones are written to a fresh version folder and then
committed, so "replace" never deletes anything and a failure leaves the previous
version current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.plans import reports as R
from cinelake.plans.catalog import CATALOG_CTES_SQL
from cinelake.plans.project import Project
from cinelake.plans.star import STAR_CTES_SQL, StarTables, table_counts
from cinelake.plans.star import TABLE_COUNTS_SQL as STAR_TABLE_COUNTS_SQL
from cinelake.schemas import CATALOG, CATALOG_COLUMNS
from cinelake.sources.bundle import export_bundle
from cinelake.sources.csv_stage import read_csv, write_csv

# Dataset names of the exported bundle, per loaded table.
BUNDLE_NAMES = {"movies": "Movies", "users": "Users", "watch_sessions": "Watch_Sessions"}


def catalog_csv_roundtrip(project: Project) -> DataFrame:
    """Writes the catalog as a headed CSV stage and reads it back with declared types."""
    ws = project.ws
    path = ws.new_version("catalog_csv")
    write_csv(project.catalog().select(*CATALOG_COLUMNS), path)
    ws.commit("catalog_csv", path)
    return read_csv(project.spark, path, CATALOG)


def export_star(project: Project, star: StarTables) -> DataFrame:
    """Exports the loaded tables as Movies, Users and Watch_Sessions; (name, rows)."""
    ws = project.ws
    root = ws.new_version("export")
    tables = {
        BUNDLE_NAMES["movies"]: star.movies,
        BUNDLE_NAMES["users"]: star.users,
        BUNDLE_NAMES["watch_sessions"]: star.watch_sessions,
    }
    result = export_bundle(project.spark, tables, root)
    ws.commit("export", root)
    return result


def publish_reports(project: Project, star: StarTables) -> DataFrame:
    """Saves each report as a table named after it; (report_name, rows)."""
    ws = project.ws
    root = ws.new_version("reports")
    spark = project.spark
    for name in R.REPORT_NAMES:
        R.run_report(name, star.movies, star.users, star.watch_sessions).write.parquet(f"{root}/{name}")
    ws.commit("reports", root)
    parts = [
        spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report_name"), "rows"
        )
        for name in R.REPORT_NAMES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Per dashboard panel: its label, its value and the order of its rows.
PANELS = {
    "panel_trending_movies": ("Movie", "Watch Count", ["-Watch Count", "Movie", "Genre", "Rating"]),
    "panel_genre_watches": ("Genre", "Total Watches", ["-Total Watches", "Genre"]),
    "panel_sessions_by_hour": ("Hour", "Sessions", ["Hour"]),
}


def published_table(project: Project, name: str) -> DataFrame:
    """A report by name, as it was last published by any session."""
    versions = project.ws.versions("reports")
    if not versions:
        raise LookupError(f"no reports have been published, so there is no {name}")
    return project.spark.read.parquet(f"{versions[-1]}/{name}")


def dashboard_panels(project: Project) -> DataFrame:
    """The published panels as one table to draw from: panel, position, label and value."""
    parts = []
    for name, (label, value, order) in PANELS.items():
        by = [F.col(f"`{c[1:]}`").desc() if c[0] == "-" else F.col(f"`{c}`").asc_nulls_last() for c in order]
        parts.append(published_table(project, name).select(
            F.lit(name).alias("panel"), F.row_number().over(Window.orderBy(*by)).alias("position"),
            F.col(f"`{label}`").cast("string").alias("label"), F.col(f"`{value}`").cast("bigint").alias("value"),
        ))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def full_refresh(project: Project) -> DataFrame:
    """Extract, clean, validate and load, export, then count the loaded rows.

    Each stage reads the previous stage's committed output.  An exception stops the
    run before any later stage writes; the previously committed star tables stay.
    """
    project.extract(force=True)
    project.catalog(force=True)
    star = project.star(force=True)
    export_star(project, star).collect()
    return table_counts(star.movies, star.users, star.watch_sessions)


# DuckDB statements of the same results, used by the tests -------------------------

def _over_star(select: str) -> str:
    return "WITH " + CATALOG_CTES_SQL + "," + STAR_CTES_SQL + select


EXPORT_COUNTS_SQL = _over_star(r"""
SELECT 'Movies' AS name, count(*) AS rows FROM star_movies
UNION ALL SELECT 'Users', count(*) FROM star_users
UNION ALL SELECT 'Watch_Sessions', count(*) FROM star_sessions
""")


def _publish_counts_sql() -> str:
    statements = {
        "report_table_counts": _over_star(STAR_TABLE_COUNTS_SQL),
        "report_top_movies": R.TOP_MOVIES_SQL,
        "report_genre_popularity": R.GENRE_POPULARITY_SQL,
        "report_time_of_day": R.TIME_OF_DAY_SQL,
        "report_completion_by_genre": R.COMPLETION_BY_GENRE_SQL,
        "report_top_users": R.TOP_USERS_SQL,
        "report_monthly_trend": R.MONTHLY_TREND_SQL,
        "report_rank_in_genre": R.RANK_IN_GENRE_SQL,
        "panel_trending_movies": R.TRENDING_MOVIES_SQL,
        "panel_genre_watches": R.GENRE_WATCHES_SQL,
        "panel_sessions_by_hour": R.SESSIONS_BY_HOUR_SQL,
    }
    parts = [f"SELECT '{name}' AS report_name, (SELECT count(*) FROM ({sql})) AS rows"
             for name, sql in statements.items()]
    return "\nUNION ALL\n".join(parts)


PUBLISH_COUNTS_SQL = _publish_counts_sql()

DASHBOARD_PANELS_SQL = f"""
SELECT 'panel_trending_movies' AS panel, CAST(row_number() OVER (ORDER BY "Watch Count" DESC, "Movie" NULLS LAST,
  "Genre" NULLS LAST, "Rating" NULLS LAST) AS INTEGER) AS position, "Movie" AS label, "Watch Count" AS value
FROM ({R.TRENDING_MOVIES_SQL})
UNION ALL SELECT 'panel_genre_watches', row_number() OVER (ORDER BY "Total Watches" DESC, "Genre" NULLS LAST), "Genre",
  "Total Watches" FROM ({R.GENRE_WATCHES_SQL})
UNION ALL SELECT 'panel_sessions_by_hour', row_number() OVER (ORDER BY "Hour" NULLS LAST), CAST("Hour" AS VARCHAR),
  "Sessions" FROM ({R.SESSIONS_BY_HOUR_SQL})
"""
