"""Text cleanup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_hyphens(col: Column | str, replacement: str = " ") -> Column:
    """Replace every ASCII hyphen-minus (U+002D) with ``replacement``.

    Each hyphen is replaced on its own, so ``a--b`` gives ``a  b``; other dash
    characters (U+2010 and friends) are left alone.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(c, F.lit("-"), F.lit(replacement))
