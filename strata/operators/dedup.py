"""Keep one row per key.

All variants are a top-1-per-key window (``row_number() == 1``).  Spark plans
that as a ``WindowGroupLimit``: a partial top-1 runs on each input partition
before the shuffle, so a hot key is cut down to one row per map task and
never piles up whole in one reducer.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.ordering import greatest_first, orderable


def _rank_name(df: DataFrame) -> str:
    name = f"__rank_{uuid.uuid4().hex[:8]}"
    while name in df.columns:
        name = f"__rank_{uuid.uuid4().hex[:8]}"
    return name


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order``; NULL keys form one group.

    The rank column has a generated name, so any user column (even one named
    ``row_num``) passes through unchanged.
    """
    rank = _rank_name(df)
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) == 1).drop(rank)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str,
                   tiebreak: Sequence[str] = ()) -> DataFrame:
    """The row with the greatest ``order_col`` per key, returned whole.

    A NULL order value sorts last, so it wins only when every row of the group
    is NULL.  Ties go to the greatest ``tiebreak`` columns, then to the greatest
    remaining columns in table order, NULL lowest.  The choice is deterministic.
    """
    used = list(keys) + [order_col] + list(tiebreak)
    rest = orderable(df, exclude=used)
    order = greatest_first([order_col, *tiebreak, *rest])
    return top_per_key(df, keys, order)


CELLS = 1 << 26  # keys fall into this many cells, a bit for each, so a set of keys is at most a million rows


def _cell(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k).cast("string") for k in keys]), F.lit(CELLS))


def key_cells(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The cells that the keys of ``rows`` fall into, small enough to be sent to every task."""
    return (rows.select(_cell(keys).alias("__cell"))
            .groupBy(F.shiftright("__cell", 6).alias("__word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(__cell % 64 as int))")).alias("__bits")))


def split_by_cells(df: DataFrame, keys: Sequence[str], cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose key is surely not in ``cells``, and the others, without moving any row."""
    placed = (df.withColumn("__cell", _cell(keys)).withColumn("__word", F.shiftright("__cell", 6))
              .join(F.broadcast(cells), "__word", "left"))
    inside = F.coalesce(F.getbit("__bits", (F.col("__cell") % 64).cast("int")) == 1, F.lit(False))
    return placed.where(~inside).select(*df.columns), placed.where(inside).select(*df.columns)


def repeated_cells(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The cells of keys that occur more than once in ``rows``."""
    return key_cells(rows.groupBy(*keys).count().where("count > 1"), keys)


def split_repeated(df: DataFrame, keys: Sequence[str], among: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose key occurs only once in ``among``, and the others.

    ``among`` has at least the keys of ``df``.  Most keys of an event table occur once, and their
    rows need not be dealt out to find that.  A key that shares a cell with a repeated one is
    among the others too, so these still have to be compared.
    """
    return split_by_cells(df, keys, repeated_cells(among, keys))


def first_per_key(df: DataFrame, keys: Sequence[str], arrival_col: str) -> DataFrame:
    """The earliest-arrived row per key; ties go to the greatest other columns.

    This is the "first row seen" rule of the streaming silver recipes, made
    deterministic for rows that arrive at the same instant.
    """
    rest = orderable(df, exclude=list(keys) + [arrival_col])
    order = [F.col(arrival_col).asc_nulls_last(), *greatest_first(rest)]
    return top_per_key(df, keys, order)


def any_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Any one whole row per key (NULL keys form one group).

    Planned as a hash aggregate with map-side partial aggregation, so skewed
    keys are reduced before the shuffle.
    """
    return df.dropDuplicates(list(keys))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the named columns; names the table lacks are ignored (case-sensitive)."""
    gone = set(columns)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in gone])
