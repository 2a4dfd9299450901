"""As-of join: each fact row with the version of its key valid at its time.

A version table (type 2 history) holds ``valid_from`` / ``valid_to`` per key.
Instead of joining every fact to every version of its key and filtering (all
pairs within a key), facts and versions are put in one time-ordered stream
per key and each fact takes the latest version that started at or before it:

1. the time axis is cut into count-balanced granules (approximate
   quantiles), so a key with many facts spreads over many (key, granule)
   cells;
2. inside a cell, a running ``last(version, ignorenulls)`` gives the latest
   version seen so far;
3. a per-cell summary (at most one row per cell) carries the last version of
   all earlier cells of the key into facts that have none in their own cell.

A fact with a NULL key or time, or before the key's first version, or past a
version's ``valid_to``, gets NULL version columns and is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def time_bounds(df: DataFrame, time_col: str, granules: int | None = None) -> list[float]:
    """Count-balanced granule bounds (epoch microseconds) of a time column.

    One pass over one column; only ``granules - 1`` numbers reach the driver.
    Several as-of joins over the same facts can share them.
    """
    n = max(1, granules or 2 * df.sparkSession.sparkContext.defaultParallelism)
    if n == 1:
        return []
    probe = df.select(F.unix_micros(F.col(time_col)).cast("double").alias("__tn"))
    return sorted(set(probe.approxQuantile("__tn", [i / n for i in range(1, n)], 1.0 / (4 * n))))


def as_of_join(facts: DataFrame, history: DataFrame, fact_key: str, history_key: str, fact_time: str,
               columns: Sequence[str], prefix: str = "", granules: int | None = None,
               valid_from: str = "valid_from", valid_to: str = "valid_to",
               bounds: Sequence[float] | None = None) -> DataFrame:
    """``facts`` plus ``columns`` of the valid version (named ``prefix + column``).

    ``bounds`` (from ``time_bounds``) fixes the time granules; without it they
    are computed from the facts and versions themselves.
    """
    spark = facts.sparkSession
    fact_cols = facts.columns
    fact_struct = F.struct(*[F.col(c).alias(c) for c in fact_cols])
    ver_struct = F.struct(*[F.col(c).alias(c) for c in columns], F.col(valid_to).alias("__to"))
    ver_type = history.select(ver_struct.alias("v")).schema["v"].dataType
    fact_type = facts.select(fact_struct.alias("f")).schema["f"].dataType

    usable = F.col(fact_key).isNotNull() & F.col(fact_time).isNotNull()
    fact_rows = facts.where(usable).select(
        F.col(fact_key).alias("__k"), F.col(fact_time).alias("__t"), F.lit(1).alias("__kind"),
        fact_struct.alias("__f"), F.lit(None).cast(ver_type).alias("__v"))
    ver_rows = history.where(F.col(history_key).isNotNull() & F.col(valid_from).isNotNull()).select(
        F.col(history_key).cast(facts.schema[fact_key].dataType).alias("__k"),
        F.col(valid_from).cast(facts.schema[fact_time].dataType).alias("__t"), F.lit(0).alias("__kind"),
        F.lit(None).cast(fact_type).alias("__f"), ver_struct.alias("__v"))
    rows = fact_rows.unionByName(ver_rows).withColumn("__tn", F.unix_micros(F.col("__t")).cast("double"))

    if bounds is None:
        bounds = time_bounds(rows.withColumn("__time", F.col("__t")), "__time", granules)
    bounds = sorted(set(bounds))
    if bounds:
        rows = Bucketizer(splits=[float("-inf"), *bounds, float("inf")], inputCol="__tn", outputCol="__g",
                          handleInvalid="keep").transform(rows).withColumn("__g", F.col("__g").cast("int"))
    else:
        rows = rows.withColumn("__g", F.lit(0))

    cell = ["__k", "__g"]
    in_cell = (Window.partitionBy(*cell).orderBy(F.col("__t").asc(), F.col("__kind").asc())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = rows.withColumn("__in", F.last("__v", ignorenulls=True).over(in_cell))
    # One row per cell: its last version; then, per key over its cells (at
    # most ``granules`` of them), the last version of the cells before it.
    by_key = Window.partitionBy("__k").orderBy(F.col("__g").asc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = (filled.groupBy(*cell)
                   .agg(F.max_by(F.col("__v"), F.when(F.col("__kind") == 0, F.col("__t"))).alias("__last"))
                   .withColumn("__carry", F.last("__last", ignorenulls=True).over(by_key))
                   .select(*cell, "__carry"))
    matched = (filled.where(F.col("__kind") == 1)
                     .join(carry, cell, "left")
                     .withColumn("__ver", F.coalesce(F.col("__in"), F.col("__carry"))))
    valid = F.col("__ver").isNotNull() & (F.col("__ver.__to").isNull() | (F.col("__t") < F.col("__ver.__to")))
    out_cols = [F.col(f"__f.{c}").alias(c) for c in fact_cols]
    out_cols += [F.when(valid, F.col(f"__ver.{c}")).alias(prefix + c) for c in columns]
    joined = matched.select(*out_cols)
    unmatched = facts.where(~usable).select(
        *fact_cols, *[F.lit(None).cast(history.schema[c].dataType).alias(prefix + c) for c in columns])
    return joined.unionByName(unmatched)


def max_versions_per_key(history: DataFrame, key: str) -> int:
    """The most versions any key has (one aggregate; one number reaches the driver)."""
    row = history.groupBy(key).count().agg(F.max("count").alias("m")).collect()[0]
    return int(row["m"] or 0)


def as_of_lookup(facts: DataFrame, history: DataFrame, fact_key: str, history_key: str, fact_time: str,
                 columns: Sequence[str], prefix: str = "", max_candidates: int = 64,
                 bounds: Sequence[float] | None = None, valid_from: str = "valid_from",
                 valid_to: str = "valid_to") -> DataFrame:
    """``as_of_join`` semantics, choosing the plan from the measured versions per key.

    When no key has more than ``max_candidates`` versions, each fact meets at
    most that many candidates, so an equi-join on the key with the validity
    range as a filter is both exact and bounded (adaptive execution picks
    broadcast or sort-merge and splits hot fact keys).  Otherwise the
    pair-free ``as_of_join`` runs.
    """
    if max_versions_per_key(history, history_key) > max_candidates:
        return as_of_join(facts, history, fact_key, history_key, fact_time, columns, prefix,
                          valid_from=valid_from, valid_to=valid_to, bounds=bounds)
    dim = history.select(F.col(history_key).alias("__hk"), F.col(valid_from).alias("__from"),
                         F.col(valid_to).alias("__to"), *[F.col(c).alias(prefix + c) for c in columns])
    t = F.col(fact_time)
    cond = ((F.col(fact_key) == F.col("__hk")) & (F.col("__from") <= t)
            & (F.col("__to").isNull() | (t < F.col("__to"))))
    return facts.join(dim, cond, "left").select(*facts.columns, *[prefix + c for c in columns])
