"""Integrity checks that a relational database would enforce on insert.

Spark's catalog enforces no keys, so each constraint is a query that counts the
rows violating it.  A table's column checks share one aggregation pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_COLUMNS = ["table_name", "check_name", "column_name", "violations"]


def _rows(df: DataFrame, table: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """One aggregation computing every (check, column) count, unpivoted to rows."""
    names = [f"{check}|{column}" for check, column, _ in checks]
    agg = df.agg(*[expr.alias(n) for n, (_, _, expr) in zip(names, checks)])
    long = agg.unpivot([], names, "__check", "violations")
    parts = F.split(F.col("__check"), r"\|")
    return long.select(
        F.lit(table).alias("table_name"),
        parts[0].alias("check_name"),
        parts[1].alias("column_name"),
        F.col("violations").cast("bigint"),
    )


def primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows whose key is NULL or shared with another row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    bad = F.when(F.col(key).isNull() | (F.col("__n") > 1), F.col("__n")).otherwise(F.lit(0))
    return _rows(per_key, table, [("primary_key", key, F.coalesce(F.sum(bad), F.lit(0)))])


def column_violations(
    df: DataFrame,
    table: str,
    required: list[str] | None = None,
    max_lengths: dict[str, int] | None = None,
    decimals: dict[str, tuple[int, int]] | None = None,
) -> DataFrame:
    """NOT NULL, text length (in characters) and fixed-point range, in one pass.

    A number fits DECIMAL(p, s) when it rounds half up to s places below 10^(p-s),
    that is when its magnitude is below 10^(p-s) - 0.5*10^-s.
    """
    checks: list[tuple[str, str, Column]] = []
    for c in required or []:
        checks.append(("not_null", c, F.count_if(F.col(c).isNull())))
    for c, n in (max_lengths or {}).items():
        checks.append(("length", c, F.count_if(F.length(F.col(c)) > n)))
    for c, (p, s) in (decimals or {}).items():
        limit = 10 ** (p - s) - 0.5 * 10 ** (-s)
        checks.append(("precision", c, F.count_if(F.abs(F.col(c)) >= F.lit(limit))))
    return _rows(df, table, checks)


def foreign_key_violations(flagged: DataFrame, table: str, column: str, flag: str) -> DataFrame:
    """Rows with a non-null reference that matches no parent (``flag`` marks them)."""
    return _rows(flagged, table, [("foreign_key", column, F.count_if(F.col(flag)))])


def flag_missing_parent(child: DataFrame, column: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Adds boolean ``flag``: the non-null ``column`` matches no ``parent_key``.

    The parent side is reduced to its distinct keys first, so a duplicated parent
    key can never multiply child rows.  Spark broadcasts it when its measured size
    allows and otherwise sort-merges, splitting skewed keys at run time.
    """
    marker = f"__has_{flag}"
    keys = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull()).distinct()
    keys = keys.withColumn(marker, F.lit(True))
    joined = child.join(keys, column, "left")
    return joined.withColumn(flag, F.col(column).isNotNull() & F.col(marker).isNull()).drop(marker)


def missing_parents(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """The distinct non-null values of ``column`` that match no ``parent_key``."""
    used = child.select(column).where(F.col(column).isNotNull()).distinct()
    return used.join(parent.select(F.col(parent_key).alias(column)), column, "left_anti")


def flag_listed(df: DataFrame, column: str, listed: DataFrame, flag: str) -> DataFrame:
    """Adds boolean ``flag``: the value of ``column`` is among the distinct ones of ``listed``."""
    marker = f"__has_{flag}"
    joined = df.join(listed.withColumn(marker, F.lit(True)), column, "left")
    return joined.withColumn(flag, F.col(marker).isNotNull()).drop(marker)
