"""Named batch jobs over a folder of source tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame without running it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.case import case_all_strings, case_by_map
from strata.functions.event_time import with_event_time
from strata.functions.units import miles_to_km
from strata.operators.dedup import any_per_key, first_per_key, latest_per_key
from strata.operators.asof import as_of_lookup
from strata.operators.chain import Cleaner
from strata.operators.history import as_of, current_rows
from strata.operators.lateness import drop_late
from strata.operators.quality import expect_all_or_drop, rule_counts
from strata.operators.star import JoinSpec, star_join
from strata.plans.recipes import (ARRIVAL, GOLD_RECIPES, LATENESS, RESCUE, SILVER_RECIPES, USER_RULES,
                                  lit_utc, silver_batch, silver_latest_batch,
                                  users_untracked_country)
from strata.session import ensure_utc, new_work_dir
from strata.sources import files
from strata.sources.cursor import run_stamp
from strata.sources.tables import read_table


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------- column helpers

def upper_all_user_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every string column of the user change feed upper-cased."""
    return case_all_strings(_read(spark, data_dir, "user_changes"))


# Case map of the user feed: upper names, lower countries; the nickname entry
# names a column the table lacks and is skipped.
USER_CASE_MAP = {"user_name": "UPPER", "country": "Lower", "nickname": "upper"}


def user_case_by_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """User feed with per-column cases from ``USER_CASE_MAP``."""
    return case_by_map(_read(spark, data_dir, "user_changes"), USER_CASE_MAP)


def cursor_text_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time parsed from the stored cursor text (``yyyy-MM-dd HH:mm:ss``)."""
    cursors = _read(spark, data_dir, "cdc_cursors")
    return with_event_time(cursors, "cdc").select("source_table", "cdc", "event_time")


def event_time_from_millis(df: DataFrame, id_col: str, millis_col: str) -> DataFrame:
    """Event time from an epoch-milliseconds column, keeping the original number."""
    return with_event_time(df, millis_col, "event_time").select(id_col, millis_col, "event_time")


def listen_distance_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listen duration read as miles and converted to kilometres (float)."""
    listens = _read(spark, data_dir, "listens")
    return listens.select("stream_id", "listen_duration",
                          miles_to_km("listen_duration").alias("distance_km"))


# ---------------------------------------------------------------- dedup and rules

def latest_user_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest change per user by ``updated_at``; ties to the latest arrival."""
    return latest_per_key(_read(spark, data_dir, "user_changes"), ["user_id"], "updated_at",
                          tiebreak=[ARRIVAL])


def cleaned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users cleaned in one chain: the latest change of each, names upper-cased, no rescue column."""
    return (Cleaner(_read(spark, data_dir, "user_changes"))
            .deduplicate(["user_id"], "updated_at", tiebreak=[ARRIVAL])
            .change_case(["user_name"]).drop_columns([RESCUE]).get_df())


def any_track_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any one whole change row per track id."""
    return any_per_key(_read(spark, data_dir, "track_changes"), ["track_id"])


def user_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed and passed rows of the user feed per named quality rule."""
    return rule_counts(_read(spark, data_dir, "user_changes"), USER_RULES)


def on_time_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays that are not late by the one-hour rule in arrival order."""
    listens = _read(spark, data_dir, "listens")
    return drop_late(listens, "stream_timestamp", ARRIVAL, LATENESS)


def first_play_per_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time plays, first seen per (play, event time); corrections kept beside originals."""
    on_time = on_time_listens(spark, data_dir)
    return first_per_key(on_time, ["stream_id", "stream_timestamp"], ARRIVAL)


# ---------------------------------------------------------------- silver, as batches

def silver_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The silver table of ``table`` as its stream would build it, computed in one batch."""
    return silver_batch(_read(spark, data_dir, table), SILVER_RECIPES[table])


def silver_tracks_latest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Silver tracks rebuilt in batch (the latest change per track wins), overwritten in one write."""
    rebuilt = silver_latest_batch(_read(spark, data_dir, "track_changes"),
                                  SILVER_RECIPES["track_changes"], "updated_at")
    return write_table(spark, rebuilt, out or f"{new_work_dir(spark, 'silver')}/track_changes")


def users_passing_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver users that pass the user rules (the staging input of gold users)."""
    return expect_all_or_drop(silver_table(spark, data_dir, "user_changes"), USER_RULES)


# ---------------------------------------------------------------- gold

def gold_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Gold history (type 2) or latest rows (type 1) of ``table``'s change feed (not written)."""
    return GOLD_RECIPES[table].build(_read(spark, data_dir, table))


def write_table(spark: SparkSession, df: DataFrame, path: str, metrics: dict | None = None) -> DataFrame:
    """Rebuild the table at ``path`` in one write; returns the written rows.

    Each rebuild lands as a new version folder ``<path>/v_<run time>`` (with
    its ``_metrics.json``); the newest version is the table, and nothing older
    is deleted.
    """
    target = f"{path.rstrip('/')}/v_{run_stamp()}"
    df.write.mode("errorifexists").parquet(target)
    if metrics is not None:
        files.write_text(spark, f"{target}/_metrics.json", json.dumps(metrics))
    return spark.read.parquet(target)


def latest_version_path(spark: SparkSession, path: str) -> str:
    """The folder of the newest version written by ``write_table`` at ``path``."""
    versions = [v for v in files.list_dirs(spark, path) if v.startswith("v_")]
    if not versions:
        raise FileNotFoundError(f"no table version below {path}")
    return f"{path.rstrip('/')}/{versions[-1]}"


def latest_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest version written by ``write_table`` at ``path``."""
    return spark.read.parquet(latest_version_path(spark, path))


def build_gold_table(spark: SparkSession, data_dir: str, table: str, out: str | None = None) -> DataFrame:
    """Build and write the gold table of ``table``; rule failures and rejects go to ``_metrics.json``."""
    recipe = GOLD_RECIPES[table]
    source = _read(spark, data_dir, table)
    path = out or f"{new_work_dir(spark, 'gold')}/{table}"
    return write_table(spark, recipe.build(source), path, recipe.staging_counts(source))


def gold_users_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold user history (type 2) after the user rules, written with its counts."""
    return build_gold_table(spark, data_dir, "user_changes")


def gold_tracks_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold track history (type 2) of the cleaned track feed, written with its counts."""
    return build_gold_table(spark, data_dir, "track_changes")


def gold_dates_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold date dimension (type 2, sequenced by date), written."""
    return build_gold_table(spark, data_dir, "calendar_days")


def gold_artists_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold artist history (type 2) with upper-cased country, written."""
    return build_gold_table(spark, data_dir, "artist_changes")


def gold_plays_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold plays fact (type 1): the latest version of each play, written with its counts."""
    return build_gold_table(spark, data_dir, "listens")


def users_history_untracked_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """User history where country changes open no version."""
    return users_untracked_country().build(_read(spark, data_dir, "user_changes"))


def users_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The open version of every user."""
    return current_rows(gold_table(spark, data_dir, "user_changes")).select(
        "user_id", "user_name", "country", "plan", "updated_at", "valid_from")


USERS_AS_OF = "2026-04-01 00:00:00"


def users_as_of(spark: SparkSession, data_dir: str, instant: str = USERS_AS_OF) -> DataFrame:
    """Each user's version valid at ``instant`` (UTC)."""
    return as_of(gold_table(spark, data_dir, "user_changes"), lit_utc(instant)).select(
        "user_id", "user_name", "country", "plan", "valid_from", "valid_to")


# ---------------------------------------------------------------- star joins

PLAYS_SPEC = (
    JoinSpec("plays", "factstream", ("stream_id", "listen_duration")),
    JoinSpec("users", "dimuser", ("user_id", "user_name"), "factstream.user_id = dimuser.user_id"),
    JoinSpec("tracks", "dimtrack", ("track_id", "track_name"), "factstream.track_id = dimtrack.track_id"),
)

PLAYS_AS_OF_SPEC = (
    PLAYS_SPEC[0],
    JoinSpec("users", "dimuser", ("user_id", "user_name"),
             "factstream.user_id = dimuser.user_id AND dimuser.valid_from <= factstream.stream_timestamp"
             " AND (dimuser.valid_to IS NULL OR factstream.stream_timestamp < dimuser.valid_to)"),
    JoinSpec("tracks", "dimtrack", ("track_id", "track_name"),
             "factstream.track_id = dimtrack.track_id AND dimtrack.valid_from <= factstream.stream_timestamp"
             " AND (dimtrack.valid_to IS NULL OR factstream.stream_timestamp < dimtrack.valid_to)"),
)

SNOWFLAKE_SPEC = (
    JoinSpec("plays", "factstream", ("stream_id",)),
    JoinSpec("tracks", "dimtrack", ("track_id", "track_name"), "factstream.track_id = dimtrack.track_id"),
    JoinSpec("artists", "dimartist", ("artist_id", "artist_name"), "dimtrack.artist_id = dimartist.artist_id"),
)


def plays_star_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gold play with its current user and current track."""
    tables = {"plays": gold_table(spark, data_dir, "listens"),
              "users": current_rows(gold_table(spark, data_dir, "user_changes")),
              "tracks": current_rows(gold_table(spark, data_dir, "track_changes"))}
    return star_join(tables, PLAYS_SPEC)


def plays_star_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gold play with the user and track versions valid when it happened.

    Each lookup measures the most versions any key has and then either joins
    on the key with the validity range as a filter (few candidates per play)
    or runs the pair-free as-of join; ``PLAYS_AS_OF_SPEC`` states the same
    join as a spec with range conditions.
    """
    plays = gold_table(spark, data_dir, "listens").select("stream_id", "listen_duration", "user_id",
                                                          "track_id", "stream_timestamp")
    with_user = as_of_lookup(plays, gold_table(spark, data_dir, "user_changes"), "user_id", "user_id",
                             "stream_timestamp", ["user_id", "user_name"], prefix="dim_user_")
    with_track = as_of_lookup(with_user, gold_table(spark, data_dir, "track_changes"), "track_id", "track_id",
                              "stream_timestamp", ["track_id", "track_name"], prefix="dim_track_")
    return with_track.select("stream_id", "listen_duration",
                             F.col("dim_user_user_id").alias("user_id"), F.col("dim_user_user_name").alias("user_name"),
                             F.col("dim_track_track_id").alias("track_id"),
                             F.col("dim_track_track_name").alias("track_name"))


def plays_star_snowflake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gold play with its current track and that track's current artist."""
    tables = {"plays": gold_table(spark, data_dir, "listens"),
              "tracks": current_rows(gold_table(spark, data_dir, "track_changes")),
              "artists": current_rows(gold_table(spark, data_dir, "artist_changes"))}
    return star_join(tables, SNOWFLAKE_SPEC)


def plays_star_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star join over silver plays, users and tracks (one row per key each)."""
    tables = {"plays": silver_table(spark, data_dir, "listens"),
              "users": silver_table(spark, data_dir, "user_changes"),
              "tracks": silver_table(spark, data_dir, "track_changes")}
    return star_join(tables, PLAYS_SPEC)

