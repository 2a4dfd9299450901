"""Per-table recipes of the music-streaming pipeline.

Table-specific names live here only; the operators take column names as
arguments.  Each source table has

* a silver recipe: optional preparation, the late-row rule on its event time,
  the first row seen per key, then case changes and the rescue column dropped;
* a gold recipe: cleaning, named quality rules, rejection of NULL keys and
  sequences, then type 1 or type 2 history.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from strata.functions.buckets import duration_flag
from strata.functions.case import change_case
from strata.functions.event_time import event_time_column
from strata.functions.text import replace_hyphens
from strata.operators.dedup import drop_columns, first_per_key, latest_per_key, split_repeated
from strata.operators.history import reject_nulls, scd1, scd2
from strata.operators.lateness import drop_late
from strata.operators.quality import expect_all_or_drop

RESCUE = "_rescued_data"
ARRIVAL = "landed_at"
LATENESS = "1 hour"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Named quality rules of the gold user flow.
USER_RULES = {"rule1": "user_id is not NULL"}


def prepare_tracks(df: DataFrame) -> DataFrame:
    """Duration flag and hyphen cleanup, applied before the track dedup."""
    return df.withColumns({"durationFlag": duration_flag("duration_sec"),
                           "track_name": replace_hyphens("track_name")})


@dataclass(frozen=True)
class SilverRecipe:
    """How one landed table becomes its silver table."""

    table: str
    keys: tuple[str, ...]
    event_col: str
    upper: tuple[str, ...]
    prepare: Callable[[DataFrame], DataFrame] | None = None
    drop: tuple[str, ...] = (RESCUE,)
    # Hash-partition by the key before the dedup.  Off by default: the dedup
    # already shuffles by key, so this only adds a second exchange; it can
    # help when the preparation step is expensive and should run after it.
    repartition_by_key: bool = False
    # Width of the key ranges by which rows are stored, for keys that grow with time (None: by hash).
    bucket_width: int | None = None

    def prepared(self, df: DataFrame) -> DataFrame:
        if self.repartition_by_key:
            df = df.repartition(*self.keys)
        return self.prepare(df) if self.prepare else df

    def finish(self, df: DataFrame) -> DataFrame:
        """Case changes and column drops applied after the dedup."""
        return drop_columns(change_case(df, self.upper), self.drop)

    def event_time(self, df: DataFrame):
        return event_time_column(df, self.event_col)


SILVER_RECIPES: Mapping[str, SilverRecipe] = {
    "listens": SilverRecipe("listens", ("stream_id",), "stream_timestamp", ("device_type",), bucket_width=1 << 24),
    "user_changes": SilverRecipe("user_changes", ("user_id",), "updated_at", ("user_name",)),
    "track_changes": SilverRecipe("track_changes", ("track_id",), "updated_at", ("album_name",),
                                  prepare=prepare_tracks),
    "artist_changes": SilverRecipe("artist_changes", ("artist_id",), "updated_at", ("country",)),
    "calendar_days": SilverRecipe("calendar_days", ("date_key",), "date", ("day",)),
}


def silver_batch(df: DataFrame, recipe: SilverRecipe, arrival: str = ARRIVAL,
                 lateness: str = LATENESS) -> DataFrame:
    """The silver table a stream of ``df`` in arrival order would produce, as one batch.

    Late rows are dropped, then the earliest-arrived row per key is kept.
    """
    prepared = recipe.prepared(df)
    on_time = drop_late(prepared, recipe.event_time(prepared), arrival, lateness)
    alone, rest = split_repeated(on_time, recipe.keys, prepared)
    return recipe.finish(alone.unionByName(first_per_key(rest, recipe.keys, arrival)))


def silver_latest_batch(df: DataFrame, recipe: SilverRecipe, sequence: str,
                        arrival: str = ARRIVAL) -> DataFrame:
    """Batch rebuild keeping the latest change per key rather than the first seen."""
    prepared = recipe.prepared(df)
    return recipe.finish(latest_per_key(prepared, recipe.keys, sequence, tiebreak=(arrival,)))


@dataclass(frozen=True)
class GoldRecipe:
    """How staged changes of one table become a gold table."""

    table: str
    keys: tuple[str, ...]
    sequence: str
    scd_type: int
    clean: Callable[[DataFrame], DataFrame]
    rules: Mapping[str, str] = field(default_factory=dict)
    untracked: tuple[str, ...] = ()
    drop: tuple[str, ...] = (ARRIVAL,)
    # Range-bucket width for keys that grow with time (None: hash buckets).
    bucket_width: int | None = None

    def staged(self, df: DataFrame, rule_obs: Observation | None = None,
               reject_obs: Observation | None = None) -> DataFrame:
        """Cleaned changes that pass the rules and have a key and a sequence."""
        cleaned = self.clean(df)
        if self.rules:
            cleaned = expect_all_or_drop(cleaned, self.rules, rule_obs)
        return reject_nulls(cleaned, [*self.keys, self.sequence], reject_obs)

    def apply(self, staged: DataFrame) -> DataFrame:
        """History (type 2) or latest row (type 1) of already staged changes."""
        if self.scd_type == 2:
            out = scd2(staged, self.keys, self.sequence, tiebreak=(ARRIVAL,),
                       untracked=self.untracked, drop=self.drop)
        else:
            out = scd1(staged, self.keys, self.sequence, tiebreak=(ARRIVAL,), drop=self.drop)
        if self.rules:
            out = expect_all_or_drop(out, self.rules)
        return out

    def build(self, df: DataFrame, rule_obs: Observation | None = None,
              reject_obs: Observation | None = None) -> DataFrame:
        return self.apply(self.staged(df, rule_obs, reject_obs))

    def staging_counts(self, df: DataFrame) -> dict:
        """Rows seen, rows failing each rule and rows rejected for a NULL key or sequence.

        One global aggregate (partial per partition); a handful of numbers
        reach the driver.
        """
        cleaned = self.clean(df)
        passes = F.lit(True)
        aggs = [F.count(F.lit(1)).alias("rows_seen")]
        for name, predicate in self.rules.items():
            ok = F.coalesce(F.expr(predicate), F.lit(False))
            passes = passes & ok
            aggs.append(F.count_if(~ok).alias(f"failed_{name}"))
        null_key = F.lit(False)
        for c in [*self.keys, self.sequence]:
            null_key = null_key | F.col(c).isNull()
        aggs.append(F.count_if(passes & null_key).alias("rejected_rows"))
        row = cleaned.agg(*aggs).collect()[0].asDict()
        return {k: int(v or 0) for k, v in row.items()}


def _clean_users(df: DataFrame) -> DataFrame:
    return drop_columns(change_case(df, ["user_name"]), [RESCUE])


def _clean_tracks(df: DataFrame) -> DataFrame:
    cleaned = change_case(prepare_tracks(df), ["album_name"])
    columns = ("track_id", "track_name", "album_name", "artist_id", "duration_sec", "explicit", "durationFlag",
               "updated_at", ARRIVAL)
    return cleaned.select(*(c for c in columns if c in cleaned.columns))  # early files lack ``explicit``


def _clean_dates(df: DataFrame) -> DataFrame:
    return drop_columns(change_case(df, ["day"]), [RESCUE])


def _clean_artists(df: DataFrame) -> DataFrame:
    return drop_columns(change_case(df, ["country"]), [RESCUE])


def _clean_listens(df: DataFrame) -> DataFrame:
    return change_case(df, ["device_type"])


GOLD_RECIPES: Mapping[str, GoldRecipe] = {
    "user_changes": GoldRecipe("user_changes", ("user_id",), "updated_at", 2, _clean_users,
                               rules=USER_RULES),
    "track_changes": GoldRecipe("track_changes", ("track_id",), "updated_at", 2, _clean_tracks),
    "calendar_days": GoldRecipe("calendar_days", ("date_key",), "date", 2, _clean_dates),
    "artist_changes": GoldRecipe("artist_changes", ("artist_id",), "updated_at", 2, _clean_artists),
    # Play ids grow with play time, so the fact is bucketed by id range: a
    # batch of new plays rewrites only the newest buckets.
    "listens": GoldRecipe("listens", ("stream_id",), "stream_timestamp", 1, _clean_listens,
                          drop=(ARRIVAL, RESCUE), bucket_width=1 << 24),
}


def users_untracked_country() -> GoldRecipe:
    """The user history with ``country`` untracked: its changes open no version."""
    base = GOLD_RECIPES["user_changes"]
    return GoldRecipe(base.table, base.keys, base.sequence, 2, base.clean, rules=base.rules,
                      untracked=("country",), bucket_width=base.bucket_width)


def utc_micros(text: str) -> int:
    """Epoch microseconds of ``yyyy-MM-dd[ HH:mm:ss[.ffffff]]`` read as UTC."""
    value = datetime.fromisoformat(text.strip())
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return int((value - EPOCH).total_seconds()) * 1_000_000 + value.microsecond


def lit_utc(text: str):
    """A timestamp literal read as UTC, independent of the session time zone."""
    return F.timestamp_micros(F.lit(utc_micros(text)))
