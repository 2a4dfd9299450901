"""Staging streams: rows of a layer table that pass named quality rules.

Reads a table's data folder as a stream, drops rows that fail any rule
(FALSE or NULL), counts the failures of each rule per micro-batch, and
publishes the passing rows one folder per batch id.  The result is itself a
folder of Parquet files, so a gold flow can read it as its streaming source.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import all_rules, rule_column
from strata.session import ensure_utc
from strata.sources import files
from strata.streaming.layer import BatchTable, all_sharded_ids
from strata.streaming.silver import read_schema_for_run


@dataclass
class RuleStream:
    spark: SparkSession
    source: str
    target: str
    rules: Mapping[str, str]

    def __post_init__(self):
        self.table = BatchTable(self.spark, self.target)
        self.checkpoint = f"{self.target.rstrip('/')}/_checkpoint"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.published(batch_id):
            return
        aggs = [F.count(F.lit(1)).alias("rows_seen")]
        aggs += [F.count_if(~rule_column(p)).alias(f"failed_{n}") for n, p in self.rules.items()]
        counts = {k: int(v or 0) for k, v in batch.agg(*aggs).collect()[0].asDict().items()}
        self.table.save_state(batch_id, {"batch_id": batch_id, **counts})
        self.table.publish(batch.filter(all_rules(self.rules)), batch_id)

    def run(self) -> None:
        """Stage everything new in the source, then stop; resume from the checkpoint next time."""
        ensure_utc(self.spark)
        if not files.has_data_files(self.spark, self.source):
            return
        schema = read_schema_for_run(self.spark, self.source, BatchTable(self.spark, f"{self.checkpoint}/read"))
        stream = self.spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(self.source)
        query = (stream.writeStream.foreachBatch(self.handle)
                 .option("checkpointLocation", f"{self.checkpoint}/stream")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"staging stream into {self.target} failed: {query.exception()}")

    def read(self) -> DataFrame:
        return self.table.read()

    def batch_counts(self) -> list[dict]:
        return [self.table.load_state(i) for i in all_sharded_ids(self.spark, f"{self.table.path}/_state")]
