"""Slowly changing dimensions: type 1 (latest row) and type 2 (full history).

Semantics, for a change feed with key columns, a sequence column and values:

* rows with a NULL key or NULL sequence are rejected (see ``reject_nulls``);
* the sequence sets the order, arrival never does, so any split, reordering or
  replay of the feed gives the same table;
* per (key, sequence) one change survives: greatest tiebreak columns (e.g.
  ``landed_at``), then greatest remaining columns in table order, NULL lowest;
* type 2: a change opens a version when it is the key's first, or when a
  tracked column differs NULL-safely from the previous change.  A version keeps
  the tracked values of its opening change, the untracked values and sequence
  of its last change, ``valid_from`` = its opening sequence and ``valid_to`` =
  the next version's ``valid_from`` (NULL while current).  Intervals are
  half-open and never overlap.

Physical plans: ``scd2_by_key`` uses one hash exchange on the key, and every
later window and the per-version aggregate reuse it; ``scd2_split`` never
partitions by the key alone, so a hot key cannot overload a task.  By default
the share of the hottest key decides.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType, TimestampType

from strata.operators.dedup import key_cells, split_by_cells, top_per_key
from strata.operators.ordering import greatest_first, orderable


def reject_nulls(df: DataFrame, columns: Sequence[str],
                 observation: Observation | None = None, metric: str = "rejected_rows") -> DataFrame:
    """Drop rows with a NULL in any of ``columns``; optionally count them.

    The count is gathered by an ``Observation`` while the result is written,
    with no extra pass over the data.
    """
    bad = F.lit(False)
    for c in columns:
        bad = bad | F.col(c).isNull()
    if observation is not None:
        df = df.observe(observation, F.count(F.lit(1)).alias("rows_seen"),
                        F.count_if(bad).alias(metric))
    return df.where(~bad)


def _value_columns(df: DataFrame, keys: Sequence[str], sequence: str,
                   drop: Sequence[str]) -> list[str]:
    skip = set(keys) | {sequence} | set(drop)
    return [c for c in df.columns if c not in skip]


def scd1(changes: DataFrame, keys: Sequence[str], sequence: str,
         tiebreak: Sequence[str] = ("landed_at",), drop: Sequence[str] = ("landed_at",)) -> DataFrame:
    """Type 1: the latest change per key by ``sequence``.

    Ties go to the greatest ``tiebreak`` columns, then to the greatest remaining
    columns in table order, NULL lowest.  ``drop`` names columns not carried to
    the result.  Rows with a NULL sequence must be rejected beforehand.
    """
    used = list(keys) + [sequence] + list(tiebreak)
    rest = orderable(changes, exclude=used)
    best = top_per_key(changes, keys, greatest_first([sequence, *tiebreak, *rest]))
    return best.select(*[c for c in changes.columns if c not in set(drop)])


def scd2(changes: DataFrame, keys: Sequence[str], sequence: str,
         tiebreak: Sequence[str] = ("landed_at",), untracked: Sequence[str] = (),
         drop: Sequence[str] = ("landed_at",), split: bool | str = "auto",
         granules: int | None = None) -> DataFrame:
    """Type 2 history of a change feed (see module doc).

    Output: the columns of ``changes`` in their order, minus ``drop``, plus
    ``valid_from`` and ``valid_to`` typed like ``sequence``.  Rows with a NULL
    key or sequence must be rejected beforehand.

    ``split=True`` partitions no step by the key alone, so a key holding a
    large share of all changes is spread over many tasks (``scd2_split``);
    ``split=False`` uses one exchange on the key (``scd2_by_key``), the cheaper
    plan when no key is hot.  ``"auto"`` measures the hottest key's share of
    the changes with one aggregate and splits when that key would hold more
    than twice a task's fair share.
    """
    if split == "auto":
        split = hot_key_share(changes, keys) > 1.0 / (2 * changes.sparkSession.sparkContext.defaultParallelism)
    if split:
        return scd2_split(changes, keys, sequence, tiebreak, untracked, drop, granules)
    return scd2_by_key(changes, keys, sequence, tiebreak, untracked, drop)


def hot_key_share(df: DataFrame, keys: Sequence[str]) -> float:
    """The largest share of rows that a single key holds (0 for an empty frame).

    A per-key count with map-side partial aggregation; two numbers reach the driver.
    """
    row = df.groupBy(*keys).count().agg(F.max("count").alias("m"), F.sum("count").alias("n")).collect()[0]
    return 0.0 if not row["n"] else row["m"] / row["n"]


def scd2_by_key(changes: DataFrame, keys: Sequence[str], sequence: str,
                tiebreak: Sequence[str] = ("landed_at",), untracked: Sequence[str] = (),
                drop: Sequence[str] = ("landed_at",)) -> DataFrame:
    """Type 2 history with one hash exchange on the key; later windows reuse it."""
    keys = list(keys)
    values = _value_columns(changes, keys, sequence, drop)
    tracked = [c for c in values if c not in set(untracked)]
    rest = [c for c in orderable(changes, exclude=keys + [sequence] + list(tiebreak))]
    by_key = Window.partitionBy(*keys)
    # One survivor per (key, sequence): first in this order within its group.
    arrival = by_key.orderBy(F.col(sequence).asc(), *greatest_first([*tiebreak, *rest]))
    survivors = (changes.withColumn("__prev_seq", F.lag(sequence).over(arrival))
                        .where(~F.col("__prev_seq").eqNullSafe(F.col(sequence)))
                        .drop("__prev_seq"))
    in_seq = by_key.orderBy(F.col(sequence).asc())
    opens = F.lit(False)
    for c in tracked:
        opens = opens | ~F.lag(F.col(c)).over(in_seq).eqNullSafe(F.col(c))
    opens = F.lag(F.col(sequence)).over(in_seq).isNull() | opens
    flagged = survivors.withColumn("__opens", opens.cast("int"))
    versioned = flagged.withColumn(
        "__version", F.sum("__opens").over(in_seq.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return _close_versions(versioned, changes, keys, sequence, values, tracked, drop)


def current_rows(history: DataFrame) -> DataFrame:
    """The open version of each key (``valid_to`` is NULL)."""
    return history.where(F.col("valid_to").isNull())


def _row_hash(rows: DataFrame, like: DataFrame) -> F.Column:
    """A hash of the columns of ``like`` as ``rows`` has them; which of them are NULL counts too."""
    cols = [F.col(f.name).cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType) for f in like.schema.fields]
    return F.xxhash64(*cols, *[c.isNull() for c in cols])


def changed_rows(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``after`` whose key ``before`` lacks (``change`` is ``added``) or has with other values (``changed``).

    Both hold one row a key; a column that ``before`` lacks counts as NULL there.  Only a hash of
    each row is dealt out by key; whole rows follow where the two hashes of a key differ.
    """
    keys = list(keys)
    hashed = [_row_hash(before, after).alias("__hash"), F.bitwise_not(_row_hash(after, after)).alias("__hash")]
    pairs = (before.select(*keys, hashed[0]).unionByName(after.select(*keys, hashed[1]))
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), F.bit_xor("__hash").alias("__both")))
    same = (F.col("__n") == 2) & (F.col("__both") == -1)
    for k in keys:
        same = same & F.col(k).isNotNull()
    cells = key_cells(pairs.where(~same), keys)
    before, after = split_by_cells(before, keys, cells)[1], split_by_cells(after, keys, cells)[1]
    old = before.select(*keys, F.struct(*[F.col(c) if c in before.columns else F.lit(None).cast(after.schema[c].dataType).alias(c)
                                          for c in after.columns]).alias("__before"))
    rows = after.withColumn("__now", F.struct(*after.columns)).join(old, keys, "left")
    return (rows.where(~F.col("__now").eqNullSafe(F.col("__before")))
            .select(*after.columns, F.when(F.col("__before").isNull(), "added").otherwise("changed").alias("change")))


def as_of(history: DataFrame, instant) -> DataFrame:
    """The version of each key valid at ``instant`` (a Column or literal)."""
    t = instant if hasattr(instant, "alias") else F.lit(instant)
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))


def _numeric_sequence(df: DataFrame, sequence: str):
    """A number that never falls as ``sequence`` grows, or None for texts and the like."""
    dtype = df.schema[sequence].dataType
    c = F.col(sequence)
    if isinstance(dtype, TimestampType):
        return F.unix_micros(c)
    if isinstance(dtype, TimestampNTZType):
        return F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, DateType):
        return F.unix_date(c).cast("long")
    if isinstance(dtype, (NumericType, BooleanType)):
        return c.cast("double")
    return None


def _sampled_bounds(df: DataFrame, column: str, n: int, per_range: int = 64) -> list:
    """At most ``n - 1`` values that cut ``column`` into ranges of about equal size.

    They come from a sample chosen by hash, the same on each run, of at most ``n * per_range`` values.
    """
    sample = sorted(bytes(r[0]) if isinstance(r[0], bytearray) else r[0] for r in df.select(column).orderBy(F.xxhash64(*df.columns)).limit(n * per_range).collect())
    return sorted({sample[len(sample) * i // n] for i in range(1, n)}) if sample else []


def _range_of(column: str, bounds: list) -> F.Column:
    """How many of the sorted ``bounds`` a text or binary value has reached."""
    @F.pandas_udf("int")
    def position(values: pd.Series) -> pd.Series:
        return values.map(lambda v: bisect_right(bounds, v))

    return position(F.col(column))


def scd2_split(changes: DataFrame, keys: Sequence[str], sequence: str,
               tiebreak: Sequence[str] = ("landed_at",), untracked: Sequence[str] = (),
               drop: Sequence[str] = ("landed_at",), granules: int | None = None) -> DataFrame:
    """Type 2 history that stays balanced when one key holds many changes.

    1. one survivor per (key, sequence), with a partial top-1 before the shuffle;
    2. the sequence is cut into count-balanced granules by approximate
       quantiles, or for texts by the values of a bounded sample, so a hot
       key's changes fall into many granules;
    3. the previous change of each survivor is looked up inside its
       (key, granule); the first survivor of a granule takes the last change
       of the key's preceding granule from a per-(key, granule) summary, which
       has at most ``granules`` rows per key;
    4. version numbers are the opens counted in earlier granules (summary
       again) plus the running count inside the granule;
    5. versions are aggregated per (key, version) with partial aggregation; each
       opening row also hands its sequence to the version before it as that
       version's ``valid_to``, so no step needs the whole key.
    """
    from pyspark.ml.feature import Bucketizer

    keys = list(keys)
    values = _value_columns(changes, keys, sequence, drop)
    tracked = [c for c in values if c not in set(untracked)]
    rest = orderable(changes, exclude=keys + [sequence] + list(tiebreak))
    survivors = top_per_key(changes, keys + [sequence], greatest_first([*tiebreak, *rest]))
    number = _numeric_sequence(changes, sequence)
    survivors = survivors.withColumn("__seq_n", F.lit(None).cast("double") if number is None else number.cast("double"))

    n = max(1, granules or 2 * changes.sparkSession.sparkContext.defaultParallelism)
    bounds = []
    if number is None:
        bounds = _sampled_bounds(survivors.select(*keys, sequence), sequence, n)
    elif n > 1:
        bounds = sorted(set(survivors.approxQuantile("__seq_n", [i / n for i in range(1, n)], 1.0 / (4 * n))))
    if number is None:
        survivors = survivors.withColumn("__g", _range_of(sequence, bounds))
    elif bounds:
        survivors = Bucketizer(splits=[float("-inf"), *bounds, float("inf")], inputCol="__seq_n",
                               outputCol="__g", handleInvalid="keep").transform(survivors)
        survivors = survivors.withColumn("__g", F.col("__g").cast("int"))
    else:
        survivors = survivors.withColumn("__g", F.lit(0))

    cell = [*keys, "__g"]
    in_cell = Window.partitionBy(*[F.col(c) for c in cell]).orderBy(F.col(sequence).asc())
    vals = F.struct(*[F.col(c).alias(c) for c in tracked]) if tracked else F.struct(F.lit(1).alias("_"))
    fields = tracked or ["_"]

    def differs(a, b):
        out = F.lit(False)
        for c in fields:
            out = out | ~a.getField(c).eqNullSafe(b.getField(c))
        return out

    prev_in = F.lag(vals).over(in_cell)
    marked = survivors.withColumns({
        "__vals": vals,
        "__first_in_cell": F.lag(F.col(sequence)).over(in_cell).isNull(),
        "__opens_in": F.coalesce(differs(prev_in, vals), F.lit(True)).cast("long"),
    })
    # One row per (key, granule), at most ``granules`` rows per key: the first and
    # last values of the cell and how many of its non-first rows open a version.
    by_key = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col("__g").asc())
    summary = (marked.groupBy(*cell)
                     .agg(F.min_by(F.col("__vals"), F.col(sequence)).alias("__first"),
                          F.max_by(F.col("__vals"), F.col(sequence)).alias("__last"),
                          F.sum(F.when(~F.col("__first_in_cell"), F.col("__opens_in")).otherwise(0))
                           .alias("__inner_opens"))
                     .withColumn("__prev_cell", F.lag("__last").over(by_key))
                     .withColumn("__first_opens",
                                 F.when(F.col("__prev_cell").isNull(), F.lit(1))
                                  .otherwise(differs(F.col("__prev_cell"), F.col("__first")).cast("long")))
                     .withColumn("__opens_before", F.coalesce(
                         F.sum(F.col("__first_opens") + F.col("__inner_opens"))
                          .over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                     .select(*cell, "__first_opens", "__opens_before"))
    opens = F.when(F.col("__first_in_cell"), F.col("__first_opens")).otherwise(F.col("__opens_in"))
    versioned = (marked.join(summary, cell, "left")
                       .withColumn("__opens", opens)
                       .withColumn("__version", F.col("__opens_before") + F.sum("__opens").over(
                           in_cell.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return _close_versions(versioned, changes, keys, sequence, values, tracked, drop)


def _close_versions(versioned: DataFrame, changes: DataFrame, keys: list[str], sequence: str,
                    values: list[str], tracked: list[str], drop: Sequence[str]) -> DataFrame:
    """Collapse numbered changes (``__version``, ``__opens``) into versions.

    Each opening row also emits a marker for the version before it that
    carries its sequence as that version's ``valid_to``; one aggregate per
    (key, version), partially aggregated before its shuffle, then gives every
    version without a self-join or a window over the whole key.
    """
    seq_type = changes.schema[sequence].dataType
    own = F.struct(F.col("__version").alias("__v"), F.col(sequence).alias("__seq"),
                   F.lit(None).cast(seq_type).alias("__next"),
                   *[F.col(c).alias(c) for c in values])
    marker = F.when(F.col("__opens") == 1, F.struct(
        (F.col("__version") - 1).alias("__v"), F.lit(None).cast(seq_type).alias("__seq"),
        F.col(sequence).alias("__next"),
        *[F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in values]))
    rows = versioned.select(*keys, F.inline(F.filter(F.array(own, marker), lambda x: x.isNotNull())))
    aggs = [F.min_by(F.col(c), F.col("__seq")).alias(c) for c in tracked]
    aggs += [F.max_by(F.col(c), F.col("__seq")).alias(c) for c in values if c not in set(tracked)]
    aggs += [F.max("__seq").alias(sequence), F.min("__seq").alias("valid_from"),
             F.min("__next").alias("valid_to")]
    out = rows.groupBy(*keys, "__v").agg(*aggs).where(F.col("valid_from").isNotNull())
    ordered = [c for c in changes.columns if c not in set(drop)]
    return out.select(*ordered, "valid_from", "valid_to")
