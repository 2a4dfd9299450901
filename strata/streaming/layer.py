"""Path-backed layer tables written one folder per micro-batch.

Layout of a table at ``<path>``::

    data/batch_<id>/part-*.parquet   rows published by micro-batch <id>; in a keyed table
                                     below _slots=<first>-<last>, by the slots of their keys
    _schema/                         the table's declared (widened) schema
    _state/batch_<id>/               small per-batch state (e.g. max event time)

A batch is written to a hidden staging folder and published with one rename,
so readers never see half a batch, and a batch id that is already published
is skipped when a stream replays it after a failure.  Names starting with
``_`` are hidden from Spark's file listing.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from strata.operators.conform import wider_type
from strata.sources import files

# Metadata of a column whose files have types that no single type can hold.
MIXED = "mixed_types"


def merge_schemas(old: StructType | None, new: StructType) -> StructType:
    """Schema growth: the columns of ``old`` in order, then columns only ``new`` has.

    A column takes the type that holds the values of both.  If there is none it keeps
    its first type and is marked as ``MIXED``.
    """
    if old is None:
        return new
    added = {f.name: f for f in new.fields}
    fields = []
    for f in old.fields:
        other = added.pop(f.name, f)
        wider = wider_type(f.dataType, other.dataType)
        if wider is None:
            fields.append(StructField(f.name, f.dataType, True, {**f.metadata, MIXED: True}))
        else:
            fields.append(f if wider == f.dataType else StructField(f.name, wider, True, f.metadata))
    return StructType(fields + list(added.values()))


def mixed_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if f.metadata.get(MIXED)]


# Keys are dealt into this many slots, so that stored rows can be found again without reading all.
SLOTS = 4096
SLOT_FOLDER = "_slots"


def bucket_of(keys: Sequence[str], buckets: int = SLOTS, width: int | None = None) -> Column:
    """The bucket of a key: by hash, or by ``key div width`` for numeric keys that grow with time.

    Range buckets suit keys such as play ids: a batch of new plays then touches only the
    newest buckets instead of all of them.  They share ``SLOTS`` buckets, whatever the span
    of the keys.  A key column that grows from int to bigint changes no bucket.
    """
    if width:
        return F.coalesce(F.pmod(F.floor(F.col(keys[0]) / F.lit(width)).cast("long"), F.lit(SLOTS)), F.lit(0).cast("long"))
    return F.pmod(F.xxhash64(*[F.col(k).cast("string") for k in keys]), F.lit(buckets)).cast("long")


def slot_ranges(rows: Mapping[int, int], most: int) -> list[tuple[int, int]]:
    """Neighbouring slots put together up to about ``most`` rows, as ``(first, last)``."""
    out: list[list[int]] = []
    for slot, n in sorted(rows.items()):
        if out and out[-1][2] + n <= most:
            out[-1][1:] = slot, out[-1][2] + n
        else:
            out.append([slot, slot, n])
    return [(first, last) for first, last, _ in out]


def slot_folder(slot: Column, ranges: Sequence[tuple[int, int]]) -> Column:
    """The name of the range that a slot is in; empty for slots in none."""
    of_slot = ["" for _ in range(SLOTS)]
    for first, last in ranges:
        of_slot[first:last + 1] = [f"{first}-{last}"] * (last - first + 1)
    return F.element_at(F.split(F.lit(",".join(of_slot)), ","), (slot + 1).cast("int"))


def with_short_timestamps(handle: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function whose tables hold timestamps in 8 bytes rather than 12.

    Files of both kinds are read together.  The batches of a stream have a session of their
    own, so the caller's setting stays as it is.
    """
    def handle_short(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        handle(batch, batch_id)

    return handle_short


SHARD_SIZE = 10_000


def shard_of(batch_id: int) -> str:
    """Sub-folder of a per-batch control file, so no folder exceeds SHARD_SIZE entries."""
    return f"s_{batch_id // SHARD_SIZE:08d}"


def sharded_ids(spark: SparkSession, folder: str, before: int | None = None) -> list[int]:
    """Batch ids of the ``batch_<id>.json`` files below ``folder``'s shards (ids < ``before``).

    Shards are read newest first and listing stops once a shard yields ids,
    so finding the latest id lists at most two shard folders.
    """
    shards = sorted((n for n in files.list_dirs(spark, folder) if n.startswith("s_")), reverse=True)
    out: list[int] = []
    for shard in shards:
        if before is not None and int(shard[2:]) * SHARD_SIZE >= before:
            continue
        names = files.list_files(spark, f"{folder}/{shard}")
        ids = [int(n[len("batch_"):-len(".json")]) for n in names if n.startswith("batch_") and n.endswith(".json")]
        ids = [i for i in ids if before is None or i < before]
        if ids:
            out = sorted(ids)
            break
    return out


def all_sharded_ids(spark: SparkSession, folder: str) -> list[int]:
    """Every batch id below ``folder``'s shards, oldest first."""
    out = []
    for shard in sorted(n for n in files.list_dirs(spark, folder) if n.startswith("s_")):
        names = files.list_files(spark, f"{folder}/{shard}")
        out += [int(n[len("batch_"):-len(".json")]) for n in names if n.startswith("batch_") and n.endswith(".json")]
    return sorted(out)


class BatchTable:
    """A table whose rows are published one folder per micro-batch id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.data = f"{self.path}/data"

    # -- schema
    def _schema_versions(self) -> list[int]:
        names = files.list_files(self.spark, f"{self.path}/_schema")
        return sorted(int(n[len("v_"):-len(".json")]) for n in names if n.startswith("v_") and n.endswith(".json"))

    def schema(self) -> StructType | None:
        """The newest declared schema (each widening adds a version file)."""
        versions = self._schema_versions()
        if not versions:
            return None
        text = files.read_text(self.spark, f"{self.path}/_schema/v_{versions[-1]:06d}.json")
        return StructType.fromJson(json.loads(text))

    def widen(self, schema: StructType) -> StructType:
        """Merge ``schema`` into the declared schema (new columns are added)."""
        versions = self._schema_versions()
        old = self.schema()
        merged = merge_schemas(old, schema)
        if old is None or merged.json() != old.json():
            nxt = (versions[-1] + 1) if versions else 1
            files.write_text(self.spark, f"{self.path}/_schema/v_{nxt:06d}.json", merged.json())
        return merged

    # -- batches
    def batch_dir(self, batch_id: int) -> str:
        return f"{self.data}/batch_{batch_id:012d}"

    def published(self, batch_id: int) -> bool:
        return files.exists(self.spark, self.batch_dir(batch_id))

    def publish(self, df: DataFrame, batch_id: int, slot: Column | None = None, ranges: Sequence[tuple[int, int]] = (),
                order: Sequence[str] = (), near: bool = False) -> int:
        """Write ``df`` as batch ``batch_id``; returns the rows written (0 publishes nothing).

        With ``slot``, the slot of a row, each range of slots gets a folder of its own.
        Rows are sorted by ``order`` in each file.  If ``df`` has the folder names already, in
        ``SLOT_FOLDER``, its rows are taken to be dealt out by them.  With ``near`` rows of a
        folder lie together well enough to be written from where they are.
        """
        dealt = SLOT_FOLDER in df.columns
        self.widen(df.drop(SLOT_FOLDER).schema)
        obs = Observation(f"publish_{uuid.uuid4().hex[:8]}")
        staging = f"{self.data}/_staging_{batch_id}_{uuid.uuid4().hex[:8]}"
        df = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        names = [f"{first}-{last}" for first, last in ranges]
        if dealt or len(names) > 1:
            if not dealt:
                df = df.withColumn(SLOT_FOLDER, slot_folder(slot, ranges))
                df = df if near else df.hint("rebalance", F.col(SLOT_FOLDER))
            (df.sortWithinPartitions(SLOT_FOLDER, *order)
             .write.mode("errorifexists").partitionBy(SLOT_FOLDER).parquet(staging))
        else:
            (df.sortWithinPartitions(*order) if order else df).write.mode("errorifexists").parquet(
                f"{staging}/{SLOT_FOLDER}={names[0]}" if names else staging)
        rows = int(obs.get.get("rows", 0) or 0)
        if rows == 0:
            files.remove_own(self.spark, staging)
            return 0
        if not files.rename(self.spark, staging, self.batch_dir(batch_id)):
            files.remove_own(self.spark, staging)
            raise RuntimeError(f"could not publish batch {batch_id} of {self.path}")
        return rows

    def read(self) -> DataFrame:
        """All published rows, under the declared schema (older batches read NULL in new columns)."""
        schema = self.schema()
        if schema is None:
            return self.spark.createDataFrame([], StructType([]))
        if not files.has_data_files(self.spark, self.data):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(self.data)

    def read_slots(self, slots: Iterable[int]) -> DataFrame:
        """Rows of the folders that may hold a key in ``slots``; the others are not opened."""
        wanted = sorted(slots)
        folders = []
        for path in files.glob_dirs(self.spark, f"{self.data}/batch_*/{SLOT_FOLDER}=*"):
            first, last = map(int, path.rsplit("=", 1)[1].split("-"))
            at = bisect_left(wanted, first)
            if at < len(wanted) and wanted[at] <= last:
                folders.append(path)
        if not folders:
            return self.spark.createDataFrame([], self.schema())
        return self.spark.read.schema(self.schema()).option("recursiveFileLookup", "true").parquet(*folders)

    # -- small per-batch state
    def _state_file(self, batch_id: int) -> str:
        return f"{self.path}/_state/{shard_of(batch_id)}/batch_{batch_id:012d}.json"

    def save_state(self, batch_id: int, state: dict) -> None:
        files.write_text(self.spark, self._state_file(batch_id), json.dumps(state))

    def state_ids(self, before: int | None = None) -> list[int]:
        return sharded_ids(self.spark, f"{self.path}/_state", before)

    def load_state(self, batch_id: int) -> dict | None:
        text = files.read_text(self.spark, self._state_file(batch_id))
        return json.loads(text) if text else None

    def latest_state(self, before: int | None = None) -> dict | None:
        """State saved by the newest batch (with an id below ``before``)."""
        ids = self.state_ids(before)
        return self.load_state(ids[-1]) if ids else None
