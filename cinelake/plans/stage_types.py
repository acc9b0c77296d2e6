"""What types the values of headed CSV stages have, as a reader without a schema sees them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.plans.project import Project
from cinelake.plans.star import current_sessions, distinct_users
from cinelake.schemas import CATALOG_COLUMNS, STAR_SESSIONS
from cinelake.sources.csv_stage import read_csv_text, write_csv

_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^-?Infinity$|^NaN$"


def column_types(table: DataFrame, name: str) -> DataFrame:
    """table_name, column_name, data_type and filled for each column of text.

    A type holds for all values of a column, so it depends on neither their order nor the files.
    A whole number over 64 bits makes a column ``double``.  Columns without values are ``string``.
    """
    checks: list[Column] = []
    for k, column in enumerate(table.columns):
        value = F.col(f"`{column}`")
        whole = value.rlike("^[+-]?[0-9]+$") & value.try_cast("bigint").isNotNull()
        checks += [
            F.count(value).alias(f"filled{k}"), F.every(F.when(value.isNotNull(), whole)).alias(f"whole{k}"),
            F.every(value.rlike(_NUMBER)).alias(f"number{k}"),
            F.every(F.lower(value).isin("true", "false")).alias(f"flag{k}"),
        ]
    found = table.agg(*checks)
    rows = [
        F.struct(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
            F.when(F.col(f"whole{k}"), "bigint").when(F.col(f"number{k}"), "double").when(F.col(f"flag{k}"), "boolean")
            .otherwise("string").alias("data_type"),
            F.col(f"filled{k}").alias("filled"),
        )
        for k, column in enumerate(table.columns)
    ]
    return found.select(F.inline(F.array(*rows)))


def infer_stage_types(project: Project) -> DataFrame:
    """Hands movies, users and sessions over as headed CSV stages and finds their columns' types."""
    stages = {
        "movies": project.catalog().select(*CATALOG_COLUMNS),
        "users": distinct_users(project.viewers()),
        "watch_sessions": current_sessions(project.session_log()).select(*STAR_SESSIONS.fieldNames()),
    }
    root, types = project.ws.new_version("csv_stages"), None
    for name, table in stages.items():
        write_csv(table, f"{root}/{name}")
        own = column_types(read_csv_text(project.spark, f"{root}/{name}"), name)
        types = own if types is None else types.unionByName(own)
    project.ws.commit("csv_stages", root)
    return types
