"""Compare a Spark DataFrame with a DuckDB query as multisets of rows."""

from __future__ import annotations

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.compute as pc

SOURCE_TABLES = ("listens", "user_changes", "track_changes", "artist_changes", "calendar_days",
                 "ingest_specs", "cdc_cursors")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _normal(table: pa.Table) -> list[tuple]:
    cols = []
    for i, field in enumerate(table.schema):
        col = table.column(i)
        if pa.types.is_timestamp(field.type):
            col = pc.cast(pc.cast(col, pa.timestamp("us", tz="UTC")), pa.int64())
        elif pa.types.is_date(field.type):
            col = pc.cast(col, pa.date32()).cast(pa.int32())
        elif pa.types.is_integer(field.type):
            col = pc.cast(col, pa.int64())
        cols.append(col.to_pylist())
    return list(zip(*cols)) if cols else []


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    return table.column_names, _normal(table)


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    table = con.sql(sql).to_arrow_table()
    return table.column_names, _normal(table)


def assert_same(df, con, sql: str, key_hint: str = "") -> int:
    """Assert equal column names and equal row multisets; returns the row count."""
    s_cols, s_rows = rows_of_spark(df)
    d_cols, d_rows = rows_of_duck(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s, d = Counter(s_rows), Counter(d_rows)
    if s != d:
        only_s = list((s - d).elements())[:5]
        only_d = list((d - s).elements())[:5]
        raise AssertionError(f"{key_hint}: {len(s_rows)} vs {len(d_rows)} rows; "
                             f"only in Spark {only_s}; only in SQL {only_d}")
    return len(s_rows)
