"""Bronze-to-silver streams.

A silver stream reads the Parquet files landed below a bronze folder, in the
order they landed, and appends to a silver ``BatchTable`` from
``foreachBatch``.  Two policies:

* ``first_seen`` (the classic silver recipe): drop rows that are late by the
  event-time rule, keep the earliest-landed row per key, never replace it
  later.  The greatest event time seen so far is carried from batch to batch,
  and keys already in the table are removed, so any cut of the arrivals into
  runs and micro-batches gives the same table as one uninterrupted run.
* ``lossless``: drop only replayed copies (rows equal in every column but the
  arrival time), so every correction reaches the history layer.  The first bytes of the
  SHA-256 of the raw row are stored in a hidden column for that purpose.  Cleaning must
  leave keys and event times as they are, as copies are looked for among these.

Every run processes what is available and stops (``availableNow``); the next
run resumes from the checkpoint.  The read schema is merged with the schema of
newly landed files at the start of each run, so new columns widen the table, and
a column that grows (int to bigint, float to double) takes the wider type in
every layer from then on; files from before are read as that type.
Rows are stored by slots of their keys, so a batch is only compared with
folders that may hold its own keys, however far these are spread.
Micro-batches must follow arrival order: each landed folder is one arrival,
so no file-count limit per trigger is set.

With ``rescue`` a stream also goes on when a column changes to a type that has no
wider one in common with the first, such as text: the column keeps its first
type, and a value that does not fit becomes NULL with its text in the rescue
column, which the table then keeps whatever the recipe drops.  Such a stream
follows the names of the landed folders, and each micro-batch reads its folders
as they are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.operators.conform import RESCUE, conform_folders
from strata.operators.dedup import first_per_key, split_repeated, top_per_key
from strata.operators.lateness import flag_late_carry
from strata.plans.recipes import ARRIVAL, LATENESS, SILVER_RECIPES, SilverRecipe
from strata.session import ensure_utc
from strata.sources import files
from strata.sources.cursor import CURSOR_SUFFIX
from strata.streaming.layer import (SLOT_FOLDER, BatchTable, bucket_of, merge_schemas, mixed_columns, slot_folder, slot_ranges,
                                    with_short_timestamps)

FINGERPRINT = "_fingerprint"


# Columns of Spark's binaryFile source; only the path is read here.
FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"


def landed_schema(spark: SparkSession, folders: list[str]) -> StructType:
    """The merged schema of landed folders; files of one folder agree on types, folders need not."""
    reader = spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true")
    return reduce(merge_schemas, [reader.parquet(f).schema for f in folders])


def read_schema_for_run(spark: SparkSession, source: str, store: BatchTable, apart: bool = False) -> StructType:
    """The stream's read schema: the saved one widened by folders landed since the last run.

    Only the footers of new landed folders are read, so a run costs what has
    arrived, not the whole history.  The newest state names every merged
    folder, so one state file is read however many runs there were.
    """
    saved = store.schema()
    folders = [n for n in files.list_dirs(spark, source) if not n.startswith(("_", "."))]
    seen = set((store.latest_state() or {}).get("folders", []))
    fresh = [n for n in folders if n not in seen]
    unread = [f"{source.rstrip('/')}/{n}" for n in fresh] if folders else [source]
    schema = merge_schemas(saved, landed_schema(spark, unread)) if unread else saved
    if mixed_columns(schema) and not apart:
        raise ValueError(f"the files below {source} have types that do not go together in {mixed_columns(schema)}; "
                         "a stream with rescue keeps the first type and rescues what does not fit")
    store.widen(schema)
    if fresh:
        run = (store.state_ids() or [0])[-1] + 1
        store.save_state(run, {"folders": sorted(seen.union(fresh))})
    return schema


def _not_stored(df: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose key (NULLs equal) no row of ``stored`` has.

    Stored keys are first cut to those of ``df``, so the second join meets only matches.
    """
    batch_keys = df.select(*[F.col(k).alias(f"__b_{k}") for k in keys]).distinct()
    table_keys = stored.select(*[F.col(k).alias(f"__s_{k}") for k in keys])
    matched = table_keys.join(
        batch_keys, [F.col(f"__s_{k}").eqNullSafe(F.col(f"__b_{k}")) for k in keys], "left_semi")
    return df.join(matched, [F.col(k).eqNullSafe(F.col(f"__s_{k}")) for k in keys], "left_anti")


def fingerprint(df: DataFrame, exclude: list[str]) -> F.Column:
    """Hash of a row's values; a column that is NULL counts as one that the row never had."""
    cols = [c for c in df.columns if c not in set(exclude)]
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.unhex(F.substring(F.sha2(F.to_json(F.struct(*cols), exact), 256), 1, 32))


@dataclass
class SilverStream:
    """One bronze folder streamed into one silver table."""

    spark: SparkSession
    source: str
    table_path: str
    recipe: SilverRecipe | None
    policy: str = "first_seen"
    lateness: str = LATENESS
    arrival: str = ARRIVAL
    rescue: bool = False
    folder_rows: int = 4_000_000  # rows of neighbouring key slots that share a folder

    def __post_init__(self):
        self.table = BatchTable(self.spark, self.table_path)
        self.checkpoint = f"{self.table_path.rstrip('/')}/_checkpoint"
        self.rows_written = 0
        if self.rescue and self.recipe:
            self.recipe = replace(self.recipe, drop=tuple(c for c in self.recipe.drop if c != RESCUE))

    # -- per-batch logic
    def _slot(self) -> Column:
        return bucket_of(self.recipe.keys, width=self.recipe.bucket_width)

    def _stored(self) -> DataFrame:
        """Stored rows that may share a key with the batch: only folders with its slots are read."""
        return self.table.read_slots(self._slots) if self.recipe else self.table.read()

    def _first_seen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        recipe = self.recipe
        prepared = recipe.prepared(batch)
        event = recipe.event_time(prepared)
        state = self.table.latest_state(batch_id) or {}
        prior = state.get("max_event_us")
        flagged, new_max = flag_late_carry(prepared, event, self.arrival, self.lateness, "__late",
                                           prior_max_us=prior)
        self.table.save_state(batch_id, {"max_event_us": new_max})
        on_time = flagged.where(~F.col("__late")).drop("__late")
        stored = None if self.table.schema() is None else self._stored()
        alone, rest = self._alone(on_time, prepared, stored)
        first = first_per_key(rest, list(recipe.keys), self.arrival)
        if stored is not None:
            first = _not_stored(first, stored, list(recipe.keys))
        return recipe.finish(first if alone is None else alone.unionByName(first))

    def _alone(self, rows: DataFrame, batch: DataFrame, stored: DataFrame | None) -> tuple[DataFrame | None, DataFrame]:
        """Rows whose key neither another row of the batch nor a stored one has, and the others.

        The first stay where they are, so this is only done if few folders are written by each task.
        """
        if not self._near():
            return None, rows
        return split_repeated(rows, self.recipe.keys, self._keys_of(batch, stored))

    def _near(self) -> bool:
        """Whether rows that arrive together go to few folders: there is but one, or keys grow with time."""
        return len(self._ranges) <= 1 or self.recipe.bucket_width is not None

    def _keys_of(self, batch: DataFrame, stored: DataFrame | None) -> DataFrame:
        keys = batch.select(*self.recipe.keys)
        return keys if stored is None else keys.unionByName(stored.select(*self.recipe.keys))

    def _lossless(self, batch: DataFrame) -> DataFrame:
        """Rows without an earlier copy, each with its folder.

        Copies share key and event time, so rows are dealt out once, by folder and these, and
        stored rows come along with no more than these and their fingerprint.  Rows whose key
        occurs once stay where they are.
        """
        recipe = self.recipe
        if recipe is None:
            first = first_per_key(batch.withColumn(FINGERPRINT, fingerprint(batch, [self.arrival])), [FINGERPRINT], self.arrival)
            return first if self.table.schema() is None else _not_stored(first, self._stored(), [FINGERPRINT])
        mark = F.substring(fingerprint(batch, [self.arrival]), 1, 8)  # enough among rows of one key and time
        near = [SLOT_FOLDER, *dict.fromkeys([*recipe.keys, recipe.event_col])]
        rows = batch.withColumn(SLOT_FOLDER, slot_folder(self._slot(), self._ranges))
        known, alone = F.lit(None).cast("binary"), None
        if self.table.schema() is not None:
            event = F.col(recipe.event_col)
            span = batch.agg(F.min(event).alias("__from"), F.max(event).alias("__to"))
            stored = (self._stored().withColumn(SLOT_FOLDER, slot_folder(self._slot(), self._ranges))
                      .select(*near, F.substring(FINGERPRINT, 1, 8).alias("__stored"))
                      .join(F.broadcast(span), event.isNull() | event.between(F.col("__from"), F.col("__to"))).drop("__from", "__to"))
            if self._near():
                keys = self._keys_of(batch, stored)
                alone, rows = split_repeated(rows, recipe.keys, keys)
                stored = split_repeated(stored, recipe.keys, keys)[1]
            rows, known = rows.unionByName(stored, allowMissingColumns=True), F.col("__stored")
        elif self._near():
            alone, rows = split_repeated(rows, recipe.keys, batch)
        dealt = rows.repartitionByRange(*near) if len(self._ranges) > 1 else rows.repartition(*near[1:])
        marked = dealt.withColumn(FINGERPRINT, F.coalesce(known, mark))
        stored_first = [known.isNull(), F.col(self.arrival).asc_nulls_last()]
        first = top_per_key(marked, [*near, FINGERPRINT], stored_first).where(known.isNull()).drop("__stored")
        if alone is not None:
            first = first.unionByName(alone.withColumn(FINGERPRINT, mark))
        return recipe.finish(replace(recipe, repartition_by_key=False).prepared(first))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.published(batch_id):
            return
        # The batch is not cached: a first run sees the whole backlog, and the
        # small jobs (range bounds, rows per slot) read only one or two columns.
        if self.recipe:
            self._slots = {r["slot"]: r["count"] for r in batch.groupBy(self._slot().alias("slot")).count().collect()}
            self._ranges = slot_ranges(self._slots, self.folder_rows)
        if self.policy == "lossless":
            out = self._lossless(batch)
        else:
            out = self._first_seen(batch, batch_id) if self.recipe else batch
        if self.recipe:
            self.rows_written += self.table.publish(out, batch_id, self._slot(), self._ranges, self.recipe.keys, self._near())
        else:
            self.rows_written += self.table.publish(out, batch_id)

    def _handle_folders(self, schema: StructType, batch: DataFrame, batch_id: int) -> None:
        """Handle the rows of newly landed folders; their names, one per arrival, come to the driver."""
        folders = sorted(r["folder"] for r in batch.distinct().collect())
        target = schema if RESCUE in schema.fieldNames() else StructType([*schema.fields, StructField(RESCUE, StringType())])
        self.handle(conform_folders(self.spark, folders, target), batch_id)

    # -- one run
    def run(self, trigger_once: bool = False) -> int:
        """Process everything landed so far, then stop.  Returns rows written."""
        ensure_utc(self.spark)
        if not files.has_data_files(self.spark, self.source):
            return 0
        schema = read_schema_for_run(self.spark, self.source, BatchTable(self.spark, f"{self.checkpoint}/read"),
                                     apart=self.rescue)
        reader = self.spark.readStream.option("recursiveFileLookup", "true")
        if self.rescue:
            stream = (reader.schema(FILE_COLUMNS).format("binaryFile").load(self.source)
                      .select(F.regexp_replace("path", "/[^/]*$", "").alias("folder")))
            handle = partial(self._handle_folders, schema)
        else:
            stream, handle = reader.schema(schema).parquet(self.source), self.handle
        writer = (stream.writeStream.foreachBatch(with_short_timestamps(handle))
                  .option("checkpointLocation", f"{self.checkpoint}/stream"))
        writer = writer.trigger(once=True) if trigger_once else writer.trigger(availableNow=True)
        query = writer.start()
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"silver stream for {self.source} failed: {query.exception()}")
        return self.rows_written

    def source_schema(self) -> StructType | None:
        """Columns and types under which the landed files can be read together."""
        schema = BatchTable(self.spark, f"{self.checkpoint}/read").schema()
        return schema and StructType([f for f in schema.fields if f.name not in mixed_columns(schema)])

    def read(self) -> DataFrame:
        out = self.table.read()
        return out.drop(FINGERPRINT) if FINGERPRINT in out.columns else out


def landed_folders(spark: SparkSession, bronze_root: str) -> list[str]:
    """Landed table folders: every sub-folder except cursor and hidden ones."""
    return [n for n in files.list_dirs(spark, bronze_root)
            if not n.endswith(CURSOR_SUFFIX) and not n.startswith(("_", "."))]


def stream_all(spark: SparkSession, bronze_root: str, silver_root: str,
               recipes: Mapping[str, SilverRecipe] = SILVER_RECIPES, policy: str = "first_seen",
               parallel: int = 5, rescue: bool = False) -> DataFrame:
    """Stream every landed folder into its silver table, all in one run.

    Tables without a recipe are copied unchanged.  All streams run
    concurrently; every one is awaited and any failure fails the job after
    the others finish.  Returns ``table_name, rows_written`` (rows in the
    silver table after the run).
    """
    names = landed_folders(spark, bronze_root)
    streams = {n: SilverStream(spark, f"{bronze_root.rstrip('/')}/{n}", f"{silver_root.rstrip('/')}/{n}",
                               recipes.get(n), policy, rescue=rescue) for n in names}
    errors = {}
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {n: pool.submit(s.run) for n, s in streams.items()}
        for n, fut in futures.items():
            try:
                fut.result()
            except Exception as exc:
                errors[n] = exc
    if errors:
        raise RuntimeError(f"silver streams failed: {sorted(errors)}: {errors}")
    counts = [(n, streams[n].read().count()) for n in names]
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")

