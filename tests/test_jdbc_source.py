"""Cursor extract over JDBC, against an embedded in-memory Derby database.

Derby runs inside the Spark JVM here: no server is started and no port opened.
The user rows written to it are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from strata.sources.cursor import CursorStore
from strata.sources.ingest import IngestSpec, extract, ingest_table, jdbc_source

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _database(spark):
    url = f"jdbc:derby:memory:strata_{uuid.uuid4().hex[:8]};create=true"
    t0 = dt.datetime(2026, 4, 1)
    rows = [(i, f"u{i}", t0 + dt.timedelta(hours=i) if i % 5 else None) for i in range(1, 21)]
    df = spark.createDataFrame(rows, "id int, name string, changed_at timestamp")
    df.write.jdbc(url, "APP.USERS", mode="overwrite", properties=DRIVER)
    return url, df


def test_jdbc_extract_lands_rows_after_cursor(spark, scratch):
    url, df = _database(spark)
    source = jdbc_source(spark, url, DRIVER, {"USERS": {"column": "id", "lowerBound": "1",
                                                         "upperBound": "20", "numPartitions": "4"}})
    store = CursorStore(spark, f"{scratch}/bronze")
    store.save("USERS", "2026-04-01 10:00:00")
    result = ingest_table(spark, source, IngestSpec("APP", "USERS", "changed_at"), f"{scratch}/bronze", store)
    expected = df.where(F.col("changed_at") > F.lit("2026-04-01 10:00:00").cast("timestamp")).count()
    assert result.rows_landed == expected == 8
    assert result.cursor_after == "2026-04-01 19:00:00.000000"
    landed = spark.read.parquet(result.landed_path)
    assert sorted(r.id for r in landed.collect()) == [11, 12, 13, 14, 16, 17, 18, 19]


def test_jdbc_cursor_filter_is_pushed_to_the_database(spark):
    url, _ = _database(spark)
    read = jdbc_source(spark, url, DRIVER)("APP", "USERS")
    plan = extract(read, "changed_at", "2026-04-01 10:00:00")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [*IsNotNull(changed_at), *GreaterThan(changed_at" in plan
