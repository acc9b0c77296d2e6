"""Loading quarantined sessions once a later catalog knows their movie.

A release adds to the loaded tables and rewrites nothing: the movies and sessions it brings lie in
a folder of their own, beside what the load wrote.  Its cost follows the quarantine and the new
catalog, not the session table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.plans.catalog import CATALOG_CTES_SQL
from cinelake.plans.history import _catalog, catalog_of_listing
from cinelake.plans.project import Project
from cinelake.plans.star import (
    STAR_CTES_SQL, StarTables, conform, conform_movies, flag_orphans, quarantine_reason, raise_on_violations, validate_star,
)
from cinelake.schemas import STAR_SESSIONS
from cinelake.sources.landing import read_landed

_INPUTS = ["listing_pages", "listing_pages_next", "viewers", "watch_sessions"]


class ReleasedTables(StarTables):
    """The loaded tables with a release added; ``quarantine`` holds what still waits."""

    def __init__(self, loaded: StarTables, path: str):
        super().__init__(loaded.spark, path)
        self.loaded = loaded

    def _table(self, name: str) -> DataFrame:
        if name == "users":
            return self.loaded.users
        own = super()._table(name)
        return own if name == "quarantine" else getattr(self.loaded, name).unionByName(own)

    @property
    def outcome(self) -> DataFrame:
        """Per session that was in quarantine: session_id, released, missing_user and missing_movie."""
        return super()._table("outcome")


def write_release(loaded: StarTables, catalog: DataFrame, path: str) -> None:
    """Writes to the new folder ``path`` what ``catalog`` lets into the loaded tables.

    Movies that are loaded already stay as they are.  Raises StarValidationError if a new movie
    breaks a check of the load.
    """
    spark = loaded.spark
    new = catalog.join(loaded.movies.select("movie_id"), "movie_id", "left_anti")
    waiting = loaded.quarantine.drop("missing_user", "missing_movie", "reason")
    known = loaded.movies.select("movie_id").union(new.select("movie_id"))
    flagged = flag_orphans(waiting, loaded.users, known)
    raise_on_violations(validate_star(new, loaded.users, flagged))
    conform_movies(new).write.parquet(f"{path}/movies")
    released = ~F.col("missing_user") & ~F.col("missing_movie")
    flagged.withColumn("released", released).write.parquet(f"{path}/flagged")
    flagged = spark.read.parquet(f"{path}/flagged")
    flagged.select("session_id", "released", "missing_user", "missing_movie").write.parquet(f"{path}/outcome")
    conform(flagged.where("released"), STAR_SESSIONS).write.parquet(f"{path}/watch_sessions")
    flagged.where("not released").drop("released").withColumn("reason", quarantine_reason()).write.parquet(f"{path}/quarantine")


def released_tables(project: Project) -> ReleasedTables:
    """The loaded tables after the release by the next landing of the listing; a rerun reads the same release."""
    ws, loaded = project.ws, project.star()
    stage = f"release/{project.landed(*_INPUTS)}"
    path = ws.current(stage)
    if path is None:
        path = ws.new_version(stage)
        pages = read_landed(project.spark, project.source, "listing_pages_next")
        write_release(loaded, catalog_of_listing(pages), path)
        ws.commit(stage, path)
    return ReleasedTables(loaded, path)


# A DuckDB statement of the same result, used by the tests ---------------------------

RELEASED_SESSIONS_SQL = "WITH " + CATALOG_CTES_SQL + "," + STAR_CTES_SQL + f""",
later AS {_catalog("listing_pages_next")},
waiting AS (
  SELECT session_id, missing_user,
    missing_movie AND NOT EXISTS (SELECT 1 FROM later l WHERE l.movie_id = f.movie_id) AS missing_movie
  FROM flagged_sessions f WHERE missing_user OR missing_movie
)
SELECT session_id, NOT missing_user AND NOT missing_movie AS released, missing_user, missing_movie FROM waiting
"""
