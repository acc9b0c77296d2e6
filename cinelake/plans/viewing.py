"""How people watch: sittings of several sessions, when viewers give a movie up, and how figures of a day settle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.calendar import session_date
from cinelake.plans.catalog import CATALOG_CTES_SQL
from cinelake.plans.star import STAR_CTES_SQL

#: Minutes without any session after which a viewer's next session begins a new sitting.
PAUSE_MINS = 30


def viewer_sittings(sessions: DataFrame, pause_mins: int = PAUSE_MINS) -> DataFrame:
    """Each viewer's sessions joined into sittings without a pause of more than ``pause_mins``.

    The sessions of a viewer are put in order hour by hour, so that an account with a large share
    of all sessions is still read by many tasks.  What an hour has to know of those before it is
    the latest end.  An hour leaves at most a few pieces of sittings, and those are joined up.
    Sessions without a viewer or start are left out; missing or negative minutes count as 0.
    """
    minutes = F.greatest(F.coalesce("watch_duration_mins", F.lit(0)), F.lit(0))
    start = F.col("watched_at")
    runs = sessions.where("user_id is not null and watched_at is not null").select(
        "user_id", "movie_id", session_date(start).alias("day"), F.hour(start).alias("hour"), start.alias("start"),
        minutes.alias("minutes"), (start + F.make_dt_interval(mins=minutes)).alias("end"),
    )
    hour = ["user_id", "day", "hour"]
    earlier = Window.partitionBy("user_id").orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = runs.groupBy(*hour).agg(F.max("end").alias("end")).select(*hour, F.max("end").over(earlier).alias("carried"))

    in_order = Window.partitionBy(*hour).orderBy("start")
    latest = F.greatest("carried", F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    new = latest.isNull() | (F.col("start") > latest + F.make_dt_interval(mins=F.lit(pause_mins)))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = runs.join(hours, hour).withColumn("new", F.when(new, F.col("start")))
    # A piece without a start goes on with the sitting that the hour began in.
    pieces = marked.withColumn("began", F.max("new").over(so_far)).groupBy(*hour, "began").agg(
        F.max("end").alias("end"), F.count("*").alias("sessions"), F.sum("minutes").alias("minutes"),
        F.collect_set("movie_id").alias("movies"),
    )
    by_piece = Window.partitionBy("user_id").orderBy("day", "hour", F.col("began").asc_nulls_first())
    joined = pieces.withColumn("began", F.max("began").over(by_piece.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    each = joined.select("user_id", "began", "end", "sessions", "minutes", F.posexplode_outer("movies").alias("k", "movie_id"))
    once = F.coalesce("k", F.lit(0)) == 0
    return each.groupBy("user_id", F.col("began").alias("started_at")).agg(
        F.max("end").alias("ended_at"), F.sum(F.when(once, F.col("sessions"))).alias("sessions"),
        F.countDistinct("movie_id").alias("distinct_movies"), F.sum(F.when(once, F.col("minutes"))).alias("total_mins"),
    )


def movie_dropoff_curve(sessions: DataFrame) -> DataFrame:
    """Per movie and minute at which a session was given up: how many were watching, gave up, and the share kept.

    A completed session was never given up and counts as watching up to its own minutes.  The share
    kept is the product of what each minute kept of those still watching (a Kaplan-Meier curve).
    Sessions without a movie, minutes or a known outcome are left out.
    """
    known = sessions.where("movie_id is not null and completed is not null and watch_duration_mins is not null")
    # From here on there is a row per movie and number of minutes.
    minutes = known.groupBy("movie_id", F.col("watch_duration_mins").alias("minute")).agg(
        F.count("*").alias("ended"), F.count_if(~F.col("completed")).alias("gave_up")
    )
    from_here_on = Window.partitionBy("movie_id").orderBy(F.desc("minute"))
    given_up = minutes.withColumn("watching", F.sum("ended").over(from_here_on)).where("gave_up > 0")
    up_to_here = Window.partitionBy("movie_id").orderBy("minute")
    kept = F.product(1 - F.col("gave_up") / F.col("watching")).over(up_to_here)
    return given_up.select("movie_id", "minute", "watching", "gave_up", kept.alias("kept_share"))


def daily_figures_as_reported(session_log: DataFrame) -> DataFrame:
    """The figures of each day as they were known on each date on which the log received a row.

    A delivery holds from the date it was received until a later one of the same session replaces
    it.  So it adds to its day's figures on the first date and is taken off again on the second, and
    running sums of these changes give the figures of every date in between.
    """
    received = F.col("received_at").cast("date")
    delivery = F.struct("received_at", session_date(F.col("watched_at")).alias("day"), "watch_duration_mins", "completed")
    known = session_log.where("received_at is not null").groupBy("session_id", received.alias("since")).agg(
        F.max(delivery).alias("as_sent")
    )
    until = F.lead("since").over(Window.partitionBy("session_id").orderBy("since"))
    changes = known.withColumn("until", until).select("as_sent.*", F.inline(F.array(
        F.struct(F.col("since").alias("reported_on"), F.lit(1).alias("sign")),
        F.struct(F.col("until").alias("reported_on"), F.lit(-1).alias("sign")),
    ))).where("reported_on is not null and day is not null")
    minutes = F.col("watch_duration_mins")
    changes = changes.groupBy("day", "reported_on").agg(
        F.sum("sign").alias("sessions"), F.sum(F.col("sign") * minutes).alias("mins"),
        F.sum(F.when(minutes.isNotNull(), F.col("sign"))).alias("timed"),
        F.sum(F.when(F.col("completed"), F.col("sign"))).alias("completed"),
    )
    # One value per calendar date, and one row per pair of dates.
    dates = session_log.agg(F.collect_set(received).alias("dates")).scalar()
    days = changes.groupBy("day").agg(F.min("reported_on").alias("first"))
    days = days.select("day", "first", F.explode(dates).alias("reported_on")).where("reported_on >= first").drop("first")
    so_far = Window.partitionBy("day").orderBy("reported_on")

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name).over(so_far), F.lit(0))

    figures = days.join(changes, ["day", "reported_on"], "left").select(
        "reported_on", "day", total("sessions").alias("sessions"),
        F.when(total("timed") > 0, total("mins")).alias("total_mins"), total("completed").alias("completed_count"),
    )
    return figures.where("sessions > 0")


# DuckDB statements of the same results, used by the tests ---------------------------

OVER_STAR_SQL = "WITH " + CATALOG_CTES_SQL + "," + STAR_CTES_SQL

VIEWER_SITTINGS_SQL = OVER_STAR_SQL + r""",
runs AS (
  SELECT user_id, movie_id, watched_at AS s, greatest(coalesce(watch_duration_mins, 0), 0) AS m,
    watched_at + to_minutes(CAST(greatest(coalesce(watch_duration_mins, 0), 0) AS INTEGER)) AS e
  FROM star_sessions WHERE user_id IS NOT NULL
),
marked AS (
  SELECT *, coalesce(s > INTERVAL 30 MINUTE + max(e) OVER (
    PARTITION BY user_id ORDER BY s RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
  ), true) AS new FROM runs
),
placed AS (SELECT *, max(CASE WHEN new THEN s END) OVER (PARTITION BY user_id ORDER BY s) AS began FROM marked)
SELECT user_id, min(s) AS started_at, max(e) AS ended_at, count(*) AS sessions, count(DISTINCT movie_id) AS distinct_movies,
  sum(m) AS total_mins
FROM placed GROUP BY user_id, began
"""

MOVIE_DROPOFF_SQL = OVER_STAR_SQL + r""",
known AS (
  SELECT movie_id, watch_duration_mins AS minute, completed FROM star_sessions
  WHERE movie_id IS NOT NULL AND completed IS NOT NULL AND watch_duration_mins IS NOT NULL
),
given_up AS (SELECT movie_id, minute, count(*) AS gave_up FROM known WHERE NOT completed GROUP BY ALL),
counted AS (
  SELECT g.*, (SELECT count(*) FROM known k WHERE k.movie_id = g.movie_id AND k.minute >= g.minute) AS watching
  FROM given_up g
)
SELECT movie_id, minute, watching, gave_up,
  product(1 - gave_up / watching) OVER (PARTITION BY movie_id ORDER BY minute) AS kept_share
FROM counted
"""

DAILY_FIGURES_SQL = r"""
WITH dates AS (SELECT DISTINCT CAST(received_at AS DATE) AS reported_on FROM watch_sessions),
known AS (
  SELECT reported_on, session_id,
    arg_max({'at': watched_at, 'mins': watch_duration_mins, 'completed': completed}, received_at) AS s
  FROM dates JOIN watch_sessions ON CAST(received_at AS DATE) <= reported_on GROUP BY ALL
)
SELECT reported_on, CAST(s.at AS DATE) AS day, count(*) AS sessions, sum(s.mins) AS total_mins,
  count(*) FILTER (WHERE s.completed) AS completed_count
FROM known GROUP BY ALL
"""
