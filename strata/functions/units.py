"""Unit conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KM_PER_MILE = 1.60934


def miles_to_km(col: Column | str) -> Column:
    """Miles to kilometres, computed in double and rounded to a float.

    NULL in gives NULL out.  This stays a native expression, so it runs inside
    whole-stage code generation with no Python worker.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (c.cast("double") * F.lit(KM_PER_MILE)).cast("float")
