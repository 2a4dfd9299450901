"""Native streaming dedup with bounded state.

Two forms, both evicting state once the watermark passes:

* ``within_watermark``: ``dropDuplicatesWithinWatermark(keys)`` keeps the
  first row seen per key and forgets the key once the watermark passes its
  first event time plus the delay;
* ``key_and_time``: ``dropDuplicates(keys + [event time])`` keeps the first
  row per key and event time; a correction with a new time is a new row.

Rows with a NULL event time cannot be placed against the watermark.  A second
stream keeps the first of them per key, with state that never expires, so they
are expected to be few.  Output goes to a Parquet file sink, whose commit log makes each
micro-batch visible exactly once.  Unlike the silver streams, the late cutoff
moves only between micro-batches, as Spark's watermark does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strata.functions.event_time import event_time_column, restore_original, watermark_in_place
from strata.session import ensure_utc
from strata.sources import files
from strata.streaming.layer import BatchTable
from strata.streaming.silver import read_schema_for_run


def dedup_within_watermark(spark: SparkSession, source: str, output: str, keys: Sequence[str],
                           event_col: str, delay: str = "1 hour", mode: str = "within_watermark") -> None:
    """One run (``availableNow``) of the dedup stream from ``source`` into ``output``."""
    if mode not in ("within_watermark", "key_and_time"):
        raise ValueError("mode must be 'within_watermark' or 'key_and_time'")
    ensure_utc(spark)
    if not files.has_data_files(spark, source):
        return
    schema = read_schema_for_run(spark, source, BatchTable(spark, f"{output.rstrip('/')}/_checkpoint_read"))
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(source)
    original_type = stream.schema[event_col].dataType
    timed = stream.where(event_time_column(stream, event_col).isNotNull())
    watermarked, copy = watermark_in_place(timed, event_col, delay)
    if mode == "within_watermark":
        deduped = watermarked.dropDuplicatesWithinWatermark(list(keys))
    else:
        deduped = watermarked.dropDuplicates([*keys, event_col])
    deduped = restore_original(deduped, event_col, copy, original_type)
    untimed = stream.where(event_time_column(stream, event_col).isNull()).dropDuplicates(list(keys))
    for rows, data, checkpoint in ((deduped, "data", "_checkpoint"), (untimed, "data_untimed", "_checkpoint_untimed")):
        query = (rows.writeStream.format("parquet").outputMode("append")
                 .option("path", f"{output.rstrip('/')}/{data}")
                 .option("checkpointLocation", f"{output.rstrip('/')}/{checkpoint}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"dedup stream into {output} failed: {query.exception()}")


def read_sink(spark: SparkSession, output: str) -> DataFrame:
    """All rows kept so far, those without an event time included."""
    timed = spark.read.parquet(f"{output.rstrip('/')}/data")
    untimed = f"{output.rstrip('/')}/data_untimed"
    if not files.has_data_files(spark, untimed):
        return timed
    return timed.unionByName(spark.read.schema(timed.schema).parquet(untimed))
