"""Column selection helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def select_existing(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Projects ``wanted`` in order, skipping columns the frame does not have."""
    present = set(df.columns)
    return df.select(*[c for c in wanted if c in present])
