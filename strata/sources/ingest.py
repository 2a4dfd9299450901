"""Incremental extract from a source table into bronze Parquet folders.

One run of one spec:

1. read the stored cursor (none means a full load, NULL cursor values included);
2. a non-empty ``from_date`` replaces it for this run (backfill);
3. keep source rows whose cursor column is strictly greater than the start
   value, as a typed filter that the source scan receives (Parquet row-group
   statistics, or the WHERE clause of a JDBC query);
4. write the increment to a staging folder while an ``Observation`` counts
   the rows and takes the greatest cursor value (no second pass);
5. publish the folder with one rename only if it holds rows, else remove it;
6. save the new cursor after the landing: the greater of the old cursor and
   the greatest landed value, never backwards, and only when no gap is left
   (a ``from_date`` later than the stored cursor, or with no stored cursor,
   leaves rows in between unread).

A stop between 5 and 6 makes the next run land the same rows again and end
with the same cursor; the silver layer absorbs the replayed copies.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, IntegerType

from strata.session import ensure_utc
from strata.sources import files
from strata.sources.cursor import CursorStore, cursor_literal, cursor_text, parse_cursor, run_stamp

Source = Callable[[str, str], DataFrame]


@dataclass(frozen=True)
class IngestSpec:
    """One table to extract: where it lives and which column is its cursor."""

    source_schema: str
    source_table: str
    cdc_col: str
    from_date: str = ""
    spec_order: int = 0


@dataclass(frozen=True)
class IngestResult:
    run_id: str
    spec_order: int
    source_table: str
    rows_landed: int
    cursor_before: str | None
    cursor_after: str | None
    status: str
    landed_path: str | None


SUMMARY_SCHEMA = StructType([
    StructField("run_id", StringType()), StructField("spec_order", IntegerType()),
    StructField("source_table", StringType()), StructField("rows_landed", LongType()),
    StructField("cursor_before", StringType()), StructField("cursor_after", StringType()),
    StructField("status", StringType()), StructField("landed_path", StringType()),
])


def parquet_source(spark: SparkSession, folder: str) -> Source:
    """Source tables stored as ``<folder>/<table>.parquet`` (the schema name is ignored)."""
    return lambda schema, table: spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def jdbc_source(spark: SparkSession, url: str, properties: dict | None = None,
                partitioning: dict | None = None) -> Source:
    """Source tables read over JDBC as ``schema.table``.

    ``partitioning`` maps a table to ``{column, lowerBound, upperBound,
    numPartitions}`` for a parallel extract; the cursor filter is pushed into
    the generated queries.
    """
    def read(schema: str, table: str) -> DataFrame:
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"{schema}.{table}")
        for k, v in (properties or {}).items():
            reader = reader.option(k, v)
        for k, v in ((partitioning or {}).get(table) or {}).items():
            reader = reader.option("partitionColumn" if k == "column" else k, v)
        return reader.load()
    return read


def extract(df: DataFrame, cdc_col: str, start: str | None) -> DataFrame:
    """Rows strictly after ``start``; every row when ``start`` is None."""
    if start is None:
        return df
    dtype = df.schema[cdc_col].dataType
    return df.where(F.col(cdc_col) > cursor_literal(start, dtype))


def leaves_gap(from_date: str, cursor_before: str | None, dtype) -> bool:
    """A backfill start after the stored cursor (or with none) leaves rows unread."""
    if not from_date:
        return False
    if cursor_before is None:
        return True
    return parse_cursor(from_date, dtype) > parse_cursor(cursor_before, dtype)


def ingest_table(spark: SparkSession, source: Source, spec: IngestSpec, bronze_root: str,
                 cursors: CursorStore, run_id: str | None = None,
                 save_cursor: bool = True) -> IngestResult:
    """Extract, land and advance the cursor for one spec (see module doc)."""
    ensure_utc(spark)
    run_id = run_id or run_stamp()
    table = spec.source_table
    src = source(spec.source_schema, table)
    dtype = src.schema[spec.cdc_col].dataType
    before = cursors.load(table)
    start = spec.from_date.strip() if spec.from_date and spec.from_date.strip() else before
    increment = extract(src, spec.cdc_col, start)

    obs = Observation(f"land_{table}_{uuid.uuid4().hex[:8]}")
    observed = increment.observe(obs, F.count(F.lit(1)).alias("rows"),
                                 cursor_text(F.max(spec.cdc_col), dtype).alias("max_cursor"))
    root = bronze_root.rstrip("/")
    staging = f"{root}/_staging/{table}_{run_id}_{uuid.uuid4().hex[:8]}"
    observed.write.mode("errorifexists").parquet(staging)
    metrics = obs.get
    rows = int(metrics.get("rows", 0) or 0)
    landed_max = metrics.get("max_cursor")

    if rows == 0:
        files.remove_own(spark, staging)
        return IngestResult(run_id, spec.spec_order, table, 0, before, before, "empty", None)

    target = f"{root}/{table}/{table}_{run_id}"
    if files.has_data_files(spark, target) or not files.rename(spark, staging, target):
        files.remove_own(spark, staging)
        raise RuntimeError(f"could not publish {target}; a run with this id may have landed before")

    after = before
    if not leaves_gap(spec.from_date, before, dtype) and landed_max is not None:
        if before is None or parse_cursor(landed_max, dtype) > parse_cursor(before, dtype):
            after = landed_max
        if save_cursor and after != before:
            cursors.save(table, after, run_id)
    status = "landed" if save_cursor or after == before else "landed_cursor_not_saved"
    return IngestResult(run_id, spec.spec_order, table, rows, before, after, status, target)


def specs_from(df: DataFrame) -> list[IngestSpec]:
    """Ingest specs from a control table, in ``spec_order``.

    The spec table lists source tables, one row each, so it is small by
    construction and is read on the driver.
    """
    rows = df.orderBy("spec_order").collect()
    return [IngestSpec(r["source_schema"], r["source_table"], r["cdc_col"], r["from_date"] or "",
                       int(r["spec_order"])) for r in rows]


def ingest_all(spark: SparkSession, source: Source, specs: Sequence[IngestSpec], bronze_root: str,
               cursors: CursorStore, run_id: str | None = None) -> DataFrame:
    """Run every spec one at a time in order; one summary row per spec."""
    run_id = run_id or run_stamp()
    results = [ingest_table(spark, source, s, bronze_root, cursors, run_id)
               for s in sorted(specs, key=lambda s: s.spec_order)]
    return summary_frame(spark, results)


def summary_frame(spark: SparkSession, results: Sequence[IngestResult]) -> DataFrame:
    return spark.createDataFrame([tuple(r.__dict__.values()) for r in results], SUMMARY_SCHEMA)
