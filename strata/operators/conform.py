"""Conform data with drifting types to a target schema, losing no value.

Each target column is converted with ``try_cast``.  A value that was present but does
not fit, or that would not be the same when converted back, becomes NULL and its original
text goes into the rescue column, a JSON object of ``column -> text``.  Columns the target
lacks are rescued whole, and existing rescue entries are kept (a new entry for the same
column replaces the old one); a row with nothing new to rescue keeps its rescue text
exactly.  Everything is a native expression.

``wider_type`` says which changes need no rescue, because one type holds all values of both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, ByteType, DataType, DateType, DecimalType, DoubleType, FloatType, IntegerType,
                               LongType, MapType, NullType, NumericType, ShortType, StringType, StructType)

RESCUE = "_rescued_data"
_TEXT_MAP = MapType(StringType(), StringType())


def _as_text(col: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StringType):
        return col
    if dtype.typeName() in ("struct", "array", "map"):
        return F.to_json(col)
    return col.cast("string")


# Each type holds every value of those before it, and Parquet files of those can be read as it.
WIDENING = ((ByteType, ShortType, IntegerType, LongType), (ByteType, ShortType, IntegerType, DoubleType), (FloatType, DoubleType))


def wider_type(a: DataType, b: DataType) -> DataType | None:
    """The type that holds all values of both exactly, or None if there is none."""
    if a == b or isinstance(b, NullType):
        return a
    if isinstance(a, NullType):
        return b
    if isinstance(a, DecimalType) and isinstance(b, DecimalType):
        scale = max(a.scale, b.scale)
        digits = max(a.precision - a.scale, b.precision - b.scale) + scale
        return DecimalType(digits, scale) if digits <= 38 else None
    for line in WIDENING:
        if type(a) in line and type(b) in line:
            return max(a, b, key=lambda t: line.index(type(t)))
    return None


def _unchanged(src: Column, source: DataType, converted: Column, target: DataType) -> Column:
    """Whether ``converted`` still says what ``src`` said."""
    if not isinstance(source, StringType):
        return converted.try_cast(source).eqNullSafe(src)
    if isinstance(target, BooleanType):
        return F.lower(F.trim(src)) == converted.cast("string")
    if isinstance(target, DateType):
        return F.coalesce(src.try_cast("timestamp") == converted.cast("timestamp"), F.lit(True))
    if isinstance(target, NumericType):  # as decimals, or where these have no room for a number, as doubles
        digits, text = DecimalType(38, 18), converted.cast("string")
        return F.coalesce(src.try_cast(digits) == text.try_cast(digits), src.try_cast("double") == text.try_cast("double"), F.lit(False))
    return F.lit(True)


def conform(df: DataFrame, target: StructType, rescue: str = RESCUE) -> DataFrame:
    """``df`` as ``target`` (same columns, same order) with misfits in ``rescue``."""
    fields = {f.name: f for f in df.schema.fields}
    out, entries = [], []
    for f in target.fields:
        if f.name == rescue:
            continue
        if f.name not in fields:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        src = F.col(f"`{f.name}`")
        if fields[f.name].dataType == f.dataType:
            out.append(src.alias(f.name))
            continue
        source = fields[f.name].dataType
        if source.typeName() in ("struct", "array", "map"):
            converted = F.to_json(src) if isinstance(f.dataType, StringType) else src.try_cast(f.dataType)
        else:
            converted = src.try_cast(f.dataType)
            converted = F.when(_unchanged(src, source, converted, f.dataType), converted)
        out.append(converted.alias(f.name))
        misfit = src.isNotNull() & converted.isNull()
        entries.append(F.when(misfit, F.struct(F.lit(f.name).alias("k"),
                                               _as_text(src, fields[f.name].dataType).alias("v"))))
    for name, f in fields.items():
        if name not in target.fieldNames() and name != rescue:
            entries.append(F.when(F.col(f"`{name}`").isNotNull(),
                                  F.struct(F.lit(name).alias("k"), _as_text(F.col(f"`{name}`"), f.dataType).alias("v"))))
    new_map = (F.map_from_entries(F.filter(F.array(*entries), lambda e: e.isNotNull()))
               if entries else F.create_map().cast(_TEXT_MAP))
    original = F.col(f"`{rescue}`") if rescue in fields else F.lit(None).cast("string")
    # The misfits are collected in a first projection and merged in a second,
    # so the merge only refers to finished columns.
    staged = df.select(*out, original.alias("__old"), new_map.alias("__new"))
    old_map = F.coalesce(F.from_json(F.col("__old"), _TEXT_MAP), F.create_map().cast(_TEXT_MAP))
    kept_old = F.map_filter(old_map, lambda k, v: ~F.array_contains(F.map_keys(F.col("__new")), k))
    merged = F.to_json(F.map_concat(kept_old, F.col("__new")))
    rescued = F.when(F.size(F.col("__new")) == 0, F.col("__old")).otherwise(merged)
    names = [f.name for f in target.fields if f.name != rescue]
    return staged.select(*names, rescued.alias(rescue))


def conform_folders(spark: SparkSession, folders: Sequence[str], target: StructType,
                    rescue: str = RESCUE) -> DataFrame:
    """Read landed folders with their own schemas, conform them, and union the results.

    Folders whose types conflict cannot be read as one (Parquet schema merging
    fails on a type change), so folders of equal schema are read together.
    """
    alike: dict[str, list[str]] = {}
    for folder in folders:
        alike.setdefault(spark.read.parquet(folder).schema.json(), []).append(folder)
    parts = [conform(spark.read.parquet(*group), target, rescue) for group in alike.values()]
    if not parts:
        return spark.createDataFrame([], target)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
