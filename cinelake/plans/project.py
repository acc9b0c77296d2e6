"""The stages of one landing folder, built once and reused.

``Project`` reads the landed tables of a folder and builds its stages on demand:
the raw listing rows with the page quarantine, the catalog, the current sessions
and the loaded star schema.  Each stage is written as a new committed version in
the workspace; later jobs read the committed version instead of recomputing it.  A stage
belongs to the landed files it was built from: when files are added or replaced, the next
job builds it anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.plans.catalog import clean_catalog
from cinelake.plans.star import (
    StarTables, current_sessions, distinct_users, flag_by_orphan_keys, load_star, read_star, write_orphan_keys,
)
from cinelake.schemas import GENRE_LIST, RAW_LISTING_COLUMNS
from cinelake.sources.landing import landed_files, landed_state, read_landed, read_optional
from cinelake.sources.listing_pages import explode_results, faulty_pages, parse_pages
from cinelake.operators.dedup import keep_first
from cinelake.workspace import Workspace

#: The landed tables that each stage is built from.
STAGE_INPUTS = {
    "raw_listings": ["listing_pages"],
    "catalog": ["listing_pages"],
    "catalog_by_genre_ids": ["listing_pages", "genre_list"],
    "sessions_current": ["watch_sessions"],
    "orphan_keys": ["listing_pages", "viewers", "watch_sessions"],
}


class Project:
    def __init__(self, spark: SparkSession, source: str, root: str | None = None):
        self.spark = spark
        self.source = source
        self.ws = Workspace(spark, source, root)

    # Landed inputs ---------------------------------------------------------------
    def listing_pages(self) -> DataFrame:
        return read_landed(self.spark, self.source, "listing_pages")

    def genre_list(self) -> DataFrame:
        return read_optional(self.spark, self.source, "genre_list", GENRE_LIST)

    def viewers(self) -> DataFrame:
        return read_landed(self.spark, self.source, "viewers")

    def session_log(self) -> DataFrame:
        return read_landed(self.spark, self.source, "watch_sessions")

    def users(self) -> DataFrame:
        return distinct_users(self.viewers())

    # Stages ----------------------------------------------------------------------
    def landed(self, *tables: str) -> str:
        """A short name for what the files of ``tables`` are now; other files give another name."""
        return "-".join(landed_state(self.spark, self.source, t) for t in tables)

    def _stage(self, name: str, build: Callable[[str], None], force: bool) -> str:
        name = f"{name}/{self.landed(*STAGE_INPUTS[name])}"
        if not force:
            cur = self.ws.current(name)
            if cur:
                return cur
        path = self.ws.new_version(name)
        build(path)
        self.ws.commit(name, path)
        return path

    def following(self, name: str, table: str) -> str:
        """A folder for what is kept up to date as files of ``table`` are added.

        When a file has changed or is gone, what was made of it can't be taken back, so the
        caller gets a new folder and starts again.
        """
        now = landed_files(self.spark, self.source, table)
        stage = f"followed/{name}"
        path = self.ws.versions(stage)[-1:]
        if path:
            seen = self.spark.read.parquet(f"{path[0]}/files")
            if seen.join(now, now.columns, "left_anti").isEmpty():
                new = now.join(seen, now.columns, "left_anti")
                if not new.isEmpty():
                    new.write.mode("append").parquet(f"{path[0]}/files")
                return path[0]
        folder = self.ws.new_version(stage)
        now.write.parquet(f"{folder}/files")
        self.ws.commit(stage, folder)
        return folder

    def _build_extract(self, path: str) -> None:
        # Parse once for both outputs; the raw bodies are not kept, only parsed results.
        parsed = parse_pages(self.listing_pages()).drop("body").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = keep_first(explode_results(parsed), ["category", "id"], [F.col("src_order")])
            rows.select(*RAW_LISTING_COLUMNS).write.parquet(f"{path}/rows")
            faulty_pages(parsed).write.parquet(f"{path}/quarantine")
        finally:
            parsed.unpersist()

    def extract(self, force: bool = False) -> str:
        """Raw listing stage: ``rows`` (first per category and id) and ``quarantine``."""
        return self._stage("raw_listings", self._build_extract, force)

    def raw_listings(self, force: bool = False) -> DataFrame:
        return self.spark.read.parquet(f"{self.extract(force)}/rows")

    def page_quarantine(self, force: bool = False) -> DataFrame:
        return self.spark.read.parquet(f"{self.extract(force)}/quarantine")

    def catalog(self, force: bool = False) -> DataFrame:
        """Catalog stage with genre from the listing category (plus src_order)."""
        path = self._stage(
            "catalog", lambda p: clean_catalog(self.raw_listings()).write.parquet(p), force
        )
        return self.spark.read.parquet(path)

    def catalog_by_genre_ids(self, force: bool = False) -> DataFrame:
        """Catalog stage with genre from the first genre id through the genre list."""
        path = self._stage(
            "catalog_by_genre_ids",
            lambda p: clean_catalog(self.raw_listings(), genres=self.genre_list()).write.parquet(p),
            force,
        )
        return self.spark.read.parquet(path)

    def sessions_current(self, force: bool = False) -> DataFrame:
        """Per session_id the delivery with the latest received_at."""
        path = self._stage(
            "sessions_current", lambda p: current_sessions(self.session_log()).write.parquet(p), force
        )
        return self.spark.read.parquet(path)

    def flagged_sessions(self) -> DataFrame:
        """The current sessions with missing_user and missing_movie."""
        sessions = self.sessions_current()
        path = self._stage(
            "orphan_keys", lambda p: write_orphan_keys(sessions, self.viewers(), self.catalog(), p), False
        )
        return flag_by_orphan_keys(sessions, path)

    def star(self, force: bool = False) -> StarTables:
        """The loaded star schema; loads it when no load has been committed."""
        stage = f"star/{self.landed('listing_pages', 'viewers', 'watch_sessions')}"
        if not force:
            cur = self.ws.current(stage)
            if cur:
                return read_star(self.spark, cur)
        return load_star(self.ws, self.catalog(), self.viewers(), self.flagged_sessions(), stage)
