"""Event times derived from date, text, epoch-number or timestamp columns.

The original column is never modified: a separate event-time column is
derived, so nothing has to be converted back afterwards and no precision is
lost on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, IntegerType, LongType, ShortType, StringType,
                               TimestampNTZType, TimestampType)

DEFAULT_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
EPOCH_UNITS = ("seconds", "millis", "micros")


def event_time_column(df: DataFrame, column: str, text_format: str = DEFAULT_TEXT_FORMAT,
                      epoch_unit: str = "millis") -> Column:
    """A ``timestamp`` expression for ``column`` according to its type.

    * date: midnight of that date in the session time zone (UTC here);
    * string: parsed with ``text_format``; text that does not match the whole
      pattern gives NULL rather than an error;
    * int / bigint: an epoch number in ``epoch_unit`` (milliseconds by default);
    * timestamp / timestamp_ntz: the value itself as a timestamp.

    Any other type is rejected, as is a missing column.
    """
    if not column:
        raise ValueError("an event-time column is required")
    field = next((f for f in df.schema.fields if f.name == column), None)
    if field is None:
        raise ValueError(f"column {column!r} not found")
    c = F.col(column)
    dtype = field.dataType
    if isinstance(dtype, TimestampType):
        return c
    if isinstance(dtype, (TimestampNTZType, DateType)):
        return c.cast("timestamp")
    if isinstance(dtype, StringType):
        return F.try_to_timestamp(c, F.lit(text_format))
    if isinstance(dtype, (IntegerType, LongType, ShortType)):
        if epoch_unit not in EPOCH_UNITS:
            raise ValueError(f"epoch_unit must be one of {EPOCH_UNITS}")
        as_long = c.cast("long")
        if epoch_unit == "seconds":
            return F.timestamp_seconds(as_long)
        if epoch_unit == "millis":
            return F.timestamp_millis(as_long)
        return F.timestamp_micros(as_long)
    raise TypeError(f"column {column!r} of type {dtype.simpleString()} cannot serve as event time")


def with_event_time(df: DataFrame, column: str, name: str = "event_time",
                    text_format: str = DEFAULT_TEXT_FORMAT, epoch_unit: str = "millis") -> DataFrame:
    """``df`` plus an event-time column ``name`` derived from ``column``."""
    return df.withColumn(name, event_time_column(df, column, text_format, epoch_unit))


def watermark_in_place(df: DataFrame, column: str, delay: str, text_format: str = DEFAULT_TEXT_FORMAT,
                       epoch_unit: str = "millis") -> tuple[DataFrame, str | None]:
    """Set a watermark on ``column``'s event time without losing the original values.

    A timestamp column takes the watermark directly.  Any other column is
    replaced by its event time, with the original kept in a copy; call
    ``restore_original`` after the stateful step.  The watermark must sit on
    a column that stays referenced after the stateful operator: a derived
    column dropped right after it is pruned away, and late rows then pass.
    """
    field = next((f for f in df.schema.fields if f.name == column), None)
    if field is None:
        raise ValueError(f"column {column!r} not found")
    if isinstance(field.dataType, TimestampType):
        return df.withWatermark(column, delay), None
    copy = f"__original_{column}"
    event = event_time_column(df, column, text_format, epoch_unit)
    replaced = df.withColumn(copy, F.col(column)).withColumn(column, event)
    return replaced.withWatermark(column, delay), copy


def restore_original(df: DataFrame, column: str, copy: str | None, original_type) -> DataFrame:
    """Put back the original values of a column set up by ``watermark_in_place``.

    ``coalesce(copy, event time)`` equals the original exactly (the event time
    is NULL wherever the original is) and keeps the watermark column in use.
    """
    if copy is None:
        return df
    restored = F.coalesce(F.col(copy), F.col(column).cast(original_type))
    return df.withColumn(column, restored).drop(copy)
