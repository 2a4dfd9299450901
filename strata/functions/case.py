"""Upper- and lower-casing of string columns.

Spark's ``upper``/``lower`` use the JVM's Unicode default case mapping
(``'ß'`` upper-cases to ``'SS'``), which is what the silver recipes want.
All changes go through one ``withColumns`` so the plan has a single project.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def change_case(df: DataFrame, columns: Iterable[str], to_upper: bool = True) -> DataFrame:
    """Upper- (or lower-) case the named columns.  A missing column is an error."""
    columns = list(columns)
    if not columns:
        return df
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    fn = F.upper if to_upper else F.lower
    return df.withColumns({c: fn(F.col(c)) for c in columns})


def case_all_strings(df: DataFrame, to_upper: bool = True) -> DataFrame:
    """Change the case of every top-level string column; other columns are untouched."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return change_case(df, names, to_upper)


def case_by_map(df: DataFrame, column_cases: Mapping[str, str]) -> DataFrame:
    """Case per column from a ``{column: case}`` map.

    A case equal to ``"upper"`` in any letter case means upper; any other value
    means lower.  Names the table lacks are skipped without error.
    """
    changes = {
        c: (F.upper(F.col(c)) if str(case).lower() == "upper" else F.lower(F.col(c)))
        for c, case in column_cases.items()
        if c in df.columns
    }
    return df.withColumns(changes) if changes else df
