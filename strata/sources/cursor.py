"""Stored extract cursors: one small JSON table per source table.

The cursor of ``<table>`` lives in ``<root>/<table>_cdc/``; each save writes a
new JSON file named by run time, written aside and renamed into place, so a
crash never leaves a half-written cursor.  Readers take the newest version.
Cursor text keeps full precision: ``yyyy-MM-dd HH:mm:ss.SSSSSS`` (UTC) for
timestamps, ``yyyy-MM-dd`` for dates, the plain value otherwise.
"""

from __future__ import annotations

import json
import re
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from strata.sources import files

CURSOR_SUFFIX = "_cdc"
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def run_stamp(now: datetime | None = None) -> str:
    """A sortable UTC run name with no colons (Hadoop paths reject them)."""
    now = now or datetime.now(timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ")


def parse_cursor(text: str, dtype: DataType):
    """The Python value of cursor ``text`` for a column of type ``dtype``, for comparisons."""
    text = text.strip()
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        value = datetime.fromisoformat(text)
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        return value
    if isinstance(dtype, DateType):
        return date.fromisoformat(text[:10])
    if dtype.typeName() in ("integer", "long", "short", "byte"):
        return int(text)
    if dtype.typeName() in ("double", "float", "decimal"):
        return float(text)
    return text


def cursor_literal(text: str, dtype: DataType) -> Column:
    """``text`` as a typed literal of ``dtype``; timestamps are read as UTC."""
    if isinstance(dtype, TimestampType):
        value = parse_cursor(text, dtype)
        micros = (value - _EPOCH) // timedelta(microseconds=1)
        return F.timestamp_micros(F.lit(int(micros)))
    return F.lit(text.strip()).cast(dtype)


def cursor_text(col: Column, dtype: DataType) -> Column:
    """Text form of a cursor value (the session time zone must be UTC)."""
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


class CursorStore:
    """Cursors of many source tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def folder(self, table: str) -> str:
        return f"{self.root}/{table}{CURSOR_SUFFIX}"

    def load(self, table: str) -> str | None:
        """The newest stored cursor text of ``table``, or None when there is none."""
        versions = [v for v in files.list_files(self.spark, self.folder(table)) if v.endswith(".json")]
        if not versions:
            return None
        text = files.read_text(self.spark, f"{self.folder(table)}/{versions[-1]}")
        return json.loads(text)["cdc"] if text else None

    def save(self, table: str, text: str, stamp: str | None = None) -> None:
        """Write the next cursor version; older versions stay as history.

        Versions are numbered, so runs may share a ``stamp``.
        """
        record = {"source_table": table, "cdc": text, "saved_at": stamp or run_stamp()}
        numbers = [int(m[1]) for v in files.list_files(self.spark, self.folder(table))
                   if (m := re.fullmatch(r"v(\d+)\.json", v))]
        path = f"{self.folder(table)}/v{max(numbers, default=0) + 1:012d}.json"
        if not files.write_text(self.spark, path, json.dumps(record)):
            raise RuntimeError(f"another run has saved {path}")

    def seed(self, cursors: DataFrame) -> int:
        """Store the cursors of a ``(source_table, cdc)`` control table.

        The control table holds one row per source table, so it is small by
        construction; its rows are written one cursor folder each.
        """
        rows = cursors.select("source_table", "cdc").collect()
        for r in rows:
            self.save(r["source_table"], r["cdc"])
        return len(rows)
