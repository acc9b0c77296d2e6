"""The movie catalog over several loads: every version of each movie, and what a load changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.dedup import keep_first
from cinelake.plans.catalog import CATALOG_CTES_SQL, clean_catalog
from cinelake.plans.project import Project
from cinelake.schemas import CATALOG_COLUMNS
from cinelake.sources.landing import read_landed
from cinelake.sources.listing_pages import explode_results, parse_pages
from cinelake.workspace import Workspace

#: The landed listings of each load, oldest first.
LOADS = ["listing_pages", "listing_pages_next"]


def catalog_of_listing(pages: DataFrame) -> DataFrame:
    """The eleven catalog columns of one complete landing of listing pages."""
    raw = keep_first(explode_results(parse_pages(pages)), ["category", "id"], [F.col("src_order")])
    return clean_catalog(raw).select(*CATALOG_COLUMNS)


def commit_catalog_loads(project: Project) -> list[DataFrame]:
    """The catalog of each load, committed as a version of its own; earlier versions stay readable."""
    ws = project.ws
    stage = f"catalog_loads/{project.landed(*LOADS)}"
    versions = ws.versions(stage)
    for table in LOADS[len(versions) :]:
        path = ws.new_version(stage)
        catalog_of_listing(read_landed(project.spark, project.source, table)).write.parquet(path)
        ws.commit(stage, path)
        versions.append(path)
    return [project.spark.read.parquet(path) for path in versions]


def catalog_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Movies that only one of two catalogs has, or that changed their popularity tier."""
    def side(catalog: DataFrame, name: str) -> DataFrame:
        return catalog.select("movie_id", F.struct("title", F.col("popularity_tier").alias("tier")).alias(name))

    both = side(old, "old").join(side(new, "new"), "movie_id", "full_outer")
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "dropped")
        .when(~F.col("old.tier").eqNullSafe(F.col("new.tier")), "retiered")
    )
    title = F.when(F.col("new").isNull(), F.col("old.title")).otherwise(F.col("new.title"))
    return both.select(
        "movie_id", change.alias("change"), title.alias("title"), F.col("old.tier").alias("old_tier"),
        F.col("new.tier").alias("new_tier"),
    ).where("change is not null")


class CatalogHistory:
    """Versions of each movie, from the load that brought it to the one that ended it.

    A merge writes the rows it ends and all current ones to a new folder and commits it.  Rows
    ended earlier stay where they are, so a merge costs as much as a catalog has movies, however
    long the history.  A failed merge leaves the history as it was.
    """

    def __init__(self, ws: Workspace, stage: str):
        self.ws, self.stage = ws, stage

    def _current(self) -> DataFrame | None:
        versions = self.ws.versions(self.stage)
        return self.ws.spark.read.parquet(f"{versions[-1]}/current") if versions else None

    def merge(self, catalog: DataFrame, load: int) -> bool:
        """Merges the catalog of a load; False if that changes nothing, as when it is merged again.

        Loads are merged in order: one older than the last that changed something is left out.
        """
        new = catalog.select("movie_id", F.struct(*CATALOG_COLUMNS).alias("new"))
        current = self._current()
        if current is None:
            current = catalog.limit(0).withColumn("from_load", F.lit(load))
        elif (current.agg(F.max("from_load")).first()[0] or 0) > load:
            return False
        old = current.select("movie_id", F.struct(*CATALOG_COLUMNS).alias("old"), "from_load")
        both = old.join(new, "movie_id", "full_outer")
        same: Column = F.col("old").eqNullSafe(F.col("new"))
        if self.ws.versions(self.stage) and both.where(~same).isEmpty():
            return False
        path = self.ws.new_version(self.stage)
        both.where(F.col("new").isNotNull()).select(
            "new.*", F.when(same, F.col("from_load")).otherwise(F.lit(load)).alias("from_load")
        ).write.parquet(f"{path}/current")
        both.where(F.col("old").isNotNull() & ~same).select(
            "old.*", "from_load", F.lit(load).alias("until_load")
        ).write.parquet(f"{path}/ended")
        self.ws.commit(self.stage, path)
        return True

    def read(self) -> DataFrame:
        """All versions: the eleven catalog columns, from_load, and until_load (null while current)."""
        versions = self.ws.versions(self.stage)
        ended = self.ws.spark.read.parquet(*[f"{path}/ended" for path in versions])
        current = self.ws.spark.read.parquet(f"{versions[-1]}/current")
        return current.withColumn("until_load", F.lit(None).cast("int")).unionByName(ended)


def movie_catalog_history(project: Project) -> DataFrame:
    """The history of the landed loads, each merged in order."""
    history = CatalogHistory(project.ws, f"catalog_history/{project.landed(*LOADS)}")
    for load, catalog in enumerate(commit_catalog_loads(project), start=1):
        history.merge(catalog, load)
    return history.read()


# DuckDB statements of the same results, used by the tests ---------------------------

_COLUMNS = ", ".join(CATALOG_COLUMNS)


def _catalog(table: str) -> str:
    return "(WITH " + CATALOG_CTES_SQL.replace("listing_pages", table) + f" SELECT {_COLUMNS} FROM catalog)"


CATALOG_CHANGES_SQL = f"""
WITH a AS {_catalog("listing_pages")}, b AS {_catalog("listing_pages_next")}
SELECT movie_id, 'added' AS change, title, NULL AS old_tier, popularity_tier AS new_tier FROM b
WHERE movie_id NOT IN (SELECT movie_id FROM a)
UNION ALL SELECT movie_id, 'dropped', title, popularity_tier, NULL FROM a WHERE movie_id NOT IN (SELECT movie_id FROM b)
UNION ALL SELECT b.movie_id, 'retiered', b.title, a.popularity_tier, b.popularity_tier FROM a JOIN b USING (movie_id)
WHERE a.popularity_tier <> b.popularity_tier
"""

CATALOG_HISTORY_SQL = f"""
WITH a AS {_catalog("listing_pages")}, b AS {_catalog("listing_pages_next")},
kept AS (SELECT * FROM a INTERSECT SELECT * FROM b)
SELECT *, 1 AS from_load, NULL AS until_load FROM kept
UNION ALL SELECT *, 1, 2 FROM (SELECT * FROM a EXCEPT SELECT * FROM kept)
UNION ALL SELECT *, 2, NULL FROM (SELECT * FROM b EXCEPT SELECT * FROM kept)
"""
