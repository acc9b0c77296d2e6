
from cinelake import jobs
from cinelake.plans.project import Project
from cinelake.schemas import CATALOG
from cinelake.sources.csv_stage import read_csv, write_csv
from landing import GENRES, movie, page_row, write_landing


def test_csv_stage_keeps_text_exactly(spark, tmp_dir):
    # Made-up titles with quotes, commas, newlines, edge spaces, other scripts, NA and empty text.
    titles = ['say "hi", then\nleave', "  edge  ", "NA", "", "日本語のタイトル", "ÄÖÜ", None, '""', "\\N"]
    rows = [(i, t, "Action", 2024, 7.995 + i, 10, 1e-7 * i, "High", "Good", None if i % 2 else "en", "popular")
            for i, t in enumerate(titles)]
    df = spark.createDataFrame(rows, CATALOG)
    write_csv(df, tmp_dir + "/csv")
    back = read_csv(spark, tmp_dir + "/csv", CATALOG)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_roundtrip_job_and_bundle_export(spark, tmp_dir):
    pages = [page_row(1, "popular", 1, [movie(1, title=' a "b" '), movie(2, title="NA"), movie(3, title="")])]
    src = write_landing(spark, tmp_dir, pages=pages, genres=GENRES, viewers=[(1, "user_001", "18-24", "x")])
    back = jobs.stage_csv_roundtrip(spark, src)
    cat = jobs.clean_movie_catalog(spark, src)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, cat.collect()))
    counts = {r["name"]: r["rows"] for r in jobs.export_star_bundle(spark, src).collect()}
    assert counts == {"Movies": 3, "Users": 1, "Watch_Sessions": 0}
    p = Project(spark, src)
    exported = spark.read.parquet(p.ws.current("export") + "/Movies")
    assert sorted(map(tuple, exported.collect())) == sorted(map(tuple, p.star().movies.collect()))
    published = {r["report_name"]: r["rows"] for r in jobs.publish_reports(spark, src).collect()}
    assert published["report_table_counts"] == 3 and len(published) == 11
    panel = spark.read.parquet(p.ws.current("reports") + "/panel_trending_movies")
    assert panel.columns == ["Movie", "Genre", "Rating", "Watch Count"]
    totals = {r[0]: r[1] for r in jobs.run_full_refresh(spark, src).collect()}
    assert totals == {"movies": 3, "users": 1, "watch_sessions": 0}
