"""Appending tables to an outside relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Dimensions before the fact, so references resolve when the database checks them.
LOAD_ORDER = ("movies", "users", "watch_sessions")


def jdbc_options(url: str, table: str, properties: Mapping[str, str] | None = None,
                 batch_size: int = 10000, partitions: int | None = None) -> dict[str, str]:
    opts = {"url": url, "dbtable": table, "batchsize": str(batch_size)}
    if partitions:
        opts["numPartitions"] = str(partitions)
    opts.update(properties or {})
    return opts


def append_tables(tables: Mapping[str, DataFrame], url: str, properties: Mapping[str, str] | None = None,
                  batch_size: int = 10000, partitions: int | None = None) -> list[str]:
    """Appends each table with batched inserts from the executors, dimensions first.

    ``partitions`` caps concurrent connections (Spark coalesces to it).  Returns the
    table names in the order written.  Credentials come from ``properties``.
    """
    written = []
    for name in LOAD_ORDER:
        if name not in tables:
            continue
        opts = jdbc_options(url, name, properties, batch_size, partitions)
        tables[name].write.format("jdbc").options(**opts).mode("append").save()
        written.append(name)
    return written
