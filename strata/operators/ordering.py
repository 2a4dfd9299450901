"""Deterministic row orderings shared by the dedup and history operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType


def orderable(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Top-level columns that can take part in a sort, in table order.

    Map columns cannot be compared in Spark and are left out.
    """
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if f.name not in skip and not isinstance(f.dataType, MapType)]


def greatest_first(columns: Sequence[str]) -> list[Column]:
    """Descending sort on each column with NULL lowest (so NULL sorts last)."""
    return [F.col(c).desc_nulls_last() for c in columns]
