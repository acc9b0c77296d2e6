"""The chance that a viewer watches nothing in the next four weeks.

A viewer is described by how often and how recently they watched before a date.  The model for a
date learns from what happened in the four weeks before it, so it never sees the weeks it predicts.
Predictions are made for the date four weeks before the end of the log, where they can be compared
with what happened, and for the end itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.calendar import session_date
from cinelake.operators.model import logistic_probability

WEEKS_AHEAD = 4
_AHEAD = dt.timedelta(weeks=WEEKS_AHEAD)
FEATURES = ["rate", "recent", "idle"]
#: No prediction is more certain than this.
_MOST_CERTAIN = 0.999


def _viewers_at(days: DataFrame, first_day: dt.date, as_of: dt.date) -> DataFrame:
    """Per viewer with a session before ``as_of``: the features, and whether they lapsed in the weeks after."""
    day, before = F.col("day"), F.col("day") < F.lit(as_of)
    recent = before & (day >= F.lit(as_of - _AHEAD))
    after = (day >= F.lit(as_of)) & (day < F.lit(as_of + _AHEAD))
    viewers = days.groupBy("user_id").agg(
        F.sum(F.when(before, F.col("sessions"))).alias("n"),
        F.coalesce(F.sum(F.when(recent, F.col("sessions"))), F.lit(0)).alias("n_recent"),
        F.max(F.when(before, day)).alias("last"),
        (F.count_if(after) == 0).alias("lapsed"),
    )
    # Sessions per day of the log, drawn towards few sessions while the log is short.
    rate = F.log((F.col("n") + 1) / F.lit((as_of - first_day).days + 14))
    return viewers.where("n > 0").select(
        "user_id", "lapsed", rate.alias("rate"), F.log1p("n_recent").alias("recent"),
        F.log1p(F.date_diff(F.lit(as_of), "last")).alias("idle"),
    )


def _learned_chance(viewers: DataFrame) -> Column:
    """The chance to lapse as a column expression, learned from viewers whose next weeks are known."""
    if viewers.isEmpty():
        return F.lit(0.5)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="x").transform(viewers.withColumn("y", F.col("lapsed").cast("double")))
    model = LogisticRegression(featuresCol="x", labelCol="y", regParam=1e-3).fit(rows.select("x", "y"))
    coefficients = {"intercept": float(model.intercept)} | dict(zip(FEATURES, map(float, model.coefficients)))
    chance = logistic_probability(coefficients, FEATURES)
    return F.greatest(F.least(chance, F.lit(_MOST_CERTAIN)), F.lit(1 - _MOST_CERTAIN))


def viewer_lapse_risk(sessions: DataFrame, folder: str) -> DataFrame:
    """as_of, user_id, p_lapse and lapsed, which is null for the end of the log.

    Without earlier weeks to learn from, every chance is one half.  The sessions per viewer and
    day are written to the new ``folder``.
    """
    known = sessions.where("user_id is not null and watched_at is not null")
    known.groupBy("user_id", session_date(F.col("watched_at")).alias("day")).agg(F.count("*").alias("sessions")).write.parquet(folder)
    days = sessions.sparkSession.read.parquet(folder)
    first_day, last_day = days.agg(F.min("day"), F.max("day")).first()
    if last_day is None:
        return days.select(F.col("day").alias("as_of"), "user_id", F.lit(0.5).alias("p_lapse"), F.lit(None).cast("boolean").alias("lapsed"))
    end = last_day + dt.timedelta(days=1)
    parts = []
    for as_of in (end - _AHEAD, end):
        chance = _learned_chance(_viewers_at(days, first_day, as_of - _AHEAD))
        lapsed = F.col("lapsed") if as_of < end else F.lit(None).cast("boolean")
        parts.append(_viewers_at(days, first_day, as_of).select(
            F.lit(as_of).alias("as_of"), "user_id", chance.alias("p_lapse"), lapsed.alias("lapsed")
        ))
    return parts[0].unionByName(parts[1])
