"""How many sessions run at once.

A session adds one when it starts and takes one away when it ends.  These changes are summed
per moment and then per hour.  What is running when an hour begins is the sum of all hours
before, so each hour is swept on its own, whatever the length of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.calendar import session_date
from cinelake.plans.catalog import CATALOG_CTES_SQL
from cinelake.plans.star import STAR_CTES_SQL


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Per day with a session start: the most sessions running at one moment, and the first such moment.

    A session runs from its start to just before its end, so one that ends as another starts
    does not overlap it.  Sessions without positive minutes do not count.
    """
    runs = sessions.where((F.col("watch_duration_mins") > 0) & F.col("watched_at").isNotNull()).select(
        F.col("watched_at").alias("start"),
        (F.col("watched_at") + F.make_dt_interval(mins=F.col("watch_duration_mins"))).alias("end"),
    )
    changes = runs.select(F.inline(F.array(
        F.struct(F.col("start").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change")),
    )))
    days = runs.select(session_date(F.col("start")).alias("day")).distinct()
    # What already runs at midnight belongs to the day as well.
    midnights = days.select(F.col("day").cast("timestamp_ntz").alias("moment"), F.lit(0).alias("change"))
    moments = changes.unionByName(midnights).groupBy("moment").agg(F.sum("change").alias("change"))
    moments = moments.select("*", session_date(F.col("moment")).alias("day"), F.hour("moment").alias("hour"))

    hours = moments.groupBy("day", "hour").agg(F.sum("change").alias("change"))  # at most 24 rows a day
    before = Window.orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("day", "hour", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    in_hour = Window.partitionBy("day", "hour").orderBy("moment")
    running = moments.withColumn("change", F.sum("change").over(in_hour)).join(hours, ["day", "hour"])
    # The least of (-running, moment) is the highest number at its first moment.
    top = F.min(F.struct((-(F.col("carried") + F.col("change"))).alias("less"), "moment"))
    return running.groupBy("day").agg(top.alias("top")).join(days, "day", "left_semi").select(
        "day", (-F.col("top.less")).cast("bigint").alias("peak_sessions"), F.col("top.moment").alias("peak_at")
    )


# A DuckDB statement of the same result, used by the tests ---------------------------

PEAK_CONCURRENT_SESSIONS_SQL = "WITH " + CATALOG_CTES_SQL + "," + STAR_CTES_SQL + r""",
runs AS (
  SELECT watched_at AS s, watched_at + to_minutes(CAST(watch_duration_mins AS INTEGER)) AS e
  FROM star_sessions WHERE watch_duration_mins > 0
),
moments AS (SELECT s AS m FROM runs UNION SELECT date_trunc('day', s) FROM runs),
counted AS (SELECT m, count(r.s) AS n FROM moments LEFT JOIN runs r ON r.s <= m AND m < r.e GROUP BY m)
SELECT CAST(m AS DATE) AS day, max(n) AS peak_sessions, arg_min(m, (-n, m)) AS peak_at FROM counted GROUP BY 1
"""
