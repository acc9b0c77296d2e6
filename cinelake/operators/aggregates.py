"""Pre-aggregation of the session fact before it meets a dimension.

Sessions are summed per movie (or per user) first, with map-side partial
aggregation, and only the per-key totals are joined to the dimension and grouped
by its display columns.  A movie holding a tenth of all sessions then costs one
row per map task instead of a tenth of the shuffle, and the join moves keys, not
sessions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Rows that a task groups at once where most groups are small: at most some 200 MB of groups.
ROWS_PER_TASK = 1_000_000


def deal_out(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt out by ``key`` to tasks that can group their share in memory.

    For keys with few rows each.  Tasks sized by their bytes may hold many millions of narrow rows.
    """
    return df.repartition(max(1, -(-rows // ROWS_PER_TASK)), key)


def session_totals(sessions: DataFrame, keys: Sequence[str | Column], drop_null_keys: bool = True) -> DataFrame:
    """Per key: n (sessions), mins (sum of non-null minutes, NULL if none),
    n_mins (non-null minutes), n_done (completed true)."""
    df = sessions
    if drop_null_keys:
        for k in keys:
            if isinstance(k, str):
                df = df.where(F.col(k).isNotNull())
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("watch_duration_mins").alias("mins"),
        F.count("watch_duration_mins").alias("n_mins"),
        F.count_if(F.col("completed")).alias("n_done"),
    )


def roll_up(totals: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Sums per-key totals to coarser keys."""
    return totals.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("mins").alias("mins"),
        F.sum("n_mins").alias("n_mins"),
        F.sum("n_done").alias("n_done"),
    )
