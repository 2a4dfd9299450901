"""Late-row detection by event time, in arrival order.

A row is *late* when its event time is at or before ``M - lateness``, where
``M`` is the greatest event time among rows that arrived strictly earlier.
Rows with a NULL event time are never late and never raise ``M``; rows that
arrive at the same instant do not see each other.  This is the watermark rule
of a stream evaluated row by row, so the answer does not depend on how the
arrivals were cut into micro-batches.

Computing ``M`` is a prefix maximum over arrival order.  A global window would
move every row into one task, so instead:

1. pre-aggregate: the greatest event time per arrival instant (a hot instant
   collapses to one row before any shuffle);
2. split the instants into count-balanced ranges using approximate quantiles
   (only the range bounds reach the driver);
3. a window per range gives the prefix maximum inside the range; the maxima
   of the ranges (one number per range, so bounded by the range count) give
   what came before each range and are broadcast back;
4. the per-instant threshold is joined back to the rows on the arrival time.

Most rows need no threshold of their own: arrival time is cut into ``SPANS`` equal spans, and a
row is late if it is so by what came before its span, and on time if it is so by all up to the
span's end.  Only the others take part in the join.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ARRIVAL_US = "__arrival_us"
_RANGE = "__arrival_range"
_MAX_BEFORE = "__max_event_before"
SPANS = 8192


def _interval(lateness: str) -> Column:
    return F.expr(f"INTERVAL {lateness}")


def _range_count(df: DataFrame, ranges: int | None) -> int:
    if ranges:
        return max(1, int(ranges))
    return max(1, 2 * df.sparkSession.sparkContext.defaultParallelism)


def max_event_before(df: DataFrame, event_col: Column, arrival_col: str,
                     prior_max_us: int | None = None,
                     ranges: int | None = None) -> tuple[DataFrame, int | None]:
    """Per arrival instant, the greatest event time of rows that arrived strictly earlier.

    Returns ``(thresholds, greatest_us)``.  ``thresholds`` has one row per
    arrival instant holding a non-NULL event time, with ``arrival_col`` and
    ``__max_event_before`` (timestamp; it includes ``prior_max_us``, the epoch
    microseconds that earlier runs have seen, and is NULL if nothing came
    before).  ``greatest_us`` is the greatest event time of ``df`` and the
    prior, the value to carry into the next run.
    """
    spark = df.sparkSession
    timed = (df.where(event_col.isNotNull() & F.col(arrival_col).isNotNull())
               .select(arrival_col, event_col.alias("__m"), F.unix_micros(F.col(arrival_col)).cast("double").alias(_ARRIVAL_US)))
    n = _range_count(df, ranges)
    bounds = []
    if n > 1:
        probs = [i / n for i in range(1, n)]
        bounds = sorted(set(timed.approxQuantile(_ARRIVAL_US, probs, 1.0 / (4 * n))))
    if bounds:
        splits = [float("-inf"), *bounds, float("inf")]
        bucketed = Bucketizer(splits=splits, inputCol=_ARRIVAL_US, outputCol=_RANGE,
                              handleInvalid="keep").transform(timed)
        bucketed = bucketed.withColumn(_RANGE, F.col(_RANGE).cast("int"))
    else:
        bucketed = timed.withColumn(_RANGE, F.lit(0))
    # One row per range (at most n): its greatest event time.  The exclusive
    # prefix over ranges is computed from these few numbers.
    per_range = sorted((r[0], r[1]) for r in bucketed.groupBy(_RANGE)
                       .agg(F.max(F.unix_micros("__m")).alias("m")).collect())
    running = prior_max_us
    before_rows = []
    for rng, m in per_range:
        before_rows.append((int(rng), running))
        running = m if running is None else max(running, m)
    before_range = spark.createDataFrame(before_rows or [(0, None)],
                                         f"{_RANGE} int, __before_us long")
    instants = bucketed.groupBy(arrival_col, _RANGE).agg(F.max("__m").alias("__m"))
    inside = Window.partitionBy(_RANGE).orderBy(arrival_col).rowsBetween(Window.unboundedPreceding, -1)
    thresholds = (instants.withColumn("__inside", F.max("__m").over(inside))
                          .join(F.broadcast(before_range), _RANGE, "left")
                          .select(F.col(arrival_col),
                                  F.greatest(F.col("__inside"), F.timestamp_micros(F.col("__before_us")))
                                   .alias(_MAX_BEFORE)))
    return thresholds, running


def _with_span_maxima(df: DataFrame, event_col: Column, arrival_col: str, prior_max_us: int | None) -> DataFrame:
    """``df`` with the greatest event time before the span of each row's arrival, and up to its end."""
    arrival = F.unix_micros(F.col(arrival_col))
    timed = df.where(event_col.isNotNull() & F.col(arrival_col).isNotNull())
    low, high = timed.agg(F.min(arrival), F.max(arrival)).first()
    width = 1 if low is None else (high - low) // SPANS + 1
    span = F.floor((arrival - F.lit(low or 0)) / F.lit(width)).cast("long")
    running, rows = prior_max_us, []
    for at, greatest in sorted(timed.groupBy(span.alias("s")).agg(F.max(F.unix_micros(event_col))).collect()):
        before, running = running, greatest if running is None else max(running, greatest)
        rows.append((at, before, running))
    maxima = df.sparkSession.createDataFrame(rows, "__span long, __before long, __upto long").select(
        "__span", F.timestamp_micros("__before").alias("__before"), F.timestamp_micros("__upto").alias("__upto"))
    return df.withColumn("__span", span).join(F.broadcast(maxima), "__span", "left")


def flag_late(df: DataFrame, event_col: Column | str, arrival_col: str, lateness: str = "1 hour",
              flag: str = "is_late", prior_max_us: int | None = None,
              ranges: int | None = None) -> DataFrame:
    """``df`` plus a boolean ``flag`` column marking late rows (see module doc)."""
    return flag_late_carry(df, event_col, arrival_col, lateness, flag, prior_max_us, ranges)[0]


def flag_late_carry(df: DataFrame, event_col: Column | str, arrival_col: str, lateness: str = "1 hour",
                    flag: str = "is_late", prior_max_us: int | None = None,
                    ranges: int | None = None) -> tuple[DataFrame, int | None]:
    """``flag_late`` plus the greatest event time seen, to carry into the next run."""
    if isinstance(event_col, str):
        if event_col not in df.columns:
            raise ValueError(f"event-time column {event_col!r} not found")
        event_col = F.col(event_col)
    if arrival_col not in df.columns:
        raise ValueError(f"arrival column {arrival_col!r} not found")
    thresholds, greatest_us = max_event_before(df, event_col, arrival_col, prior_max_us, ranges)
    behind = lambda greatest: F.coalesce(event_col <= F.col(greatest) - _interval(lateness), F.lit(False))
    placed = _with_span_maxima(df, event_col, arrival_col, prior_max_us)
    open_ = behind("__upto") & ~behind("__before")
    settled = placed.where(~open_).withColumn(flag, behind("__before"))
    joined = placed.where(open_).join(thresholds, arrival_col, "left").withColumn(flag, behind(_MAX_BEFORE))
    return settled.select(*df.columns, flag).unionByName(joined.select(*df.columns, flag)), greatest_us


def drop_late(df: DataFrame, event_col: Column | str, arrival_col: str, lateness: str = "1 hour",
              prior_max_us: int | None = None, ranges: int | None = None) -> DataFrame:
    """The rows of ``df`` that are not late, whole and unchanged, repeats kept."""
    flagged = flag_late(df, event_col, arrival_col, lateness, "__late", prior_max_us, ranges)
    return flagged.where(~F.col("__late")).drop("__late")


def max_event_us(df: DataFrame, event_col: Column | str) -> int | None:
    """Greatest event time of ``df`` in epoch microseconds (one number to the driver)."""
    c = F.col(event_col) if isinstance(event_col, str) else event_col
    row = df.agg(F.max(F.unix_micros(c)).alias("m")).collect()[0]
    return None if row["m"] is None else int(row["m"])
