"""Gold tables are written once with their rule-failure and rejection counts."""

from __future__ import annotations

import json

from strata.plans.batch_jobs import build_gold_table, silver_tracks_latest
from strata.sources import files
from tests.compare import duck


def _metrics(spark, df):
    folder = df.inputFiles()[0].rsplit("/", 1)[0]
    return json.loads(files.read_text(spark, f"{folder}/_metrics.json"))


def test_user_history_counts_rule_failures_and_null_sequences(spark, data_root, scratch):
    folder = str(data_root / "odd")
    out = build_gold_table(spark, folder, "user_changes", f"{scratch}/gold/users")
    m = _metrics(spark, out)
    con = duck(folder)
    total, null_user, null_seq = con.execute(
        "SELECT count(*), count(*) FILTER (WHERE user_id IS NULL), "
        "count(*) FILTER (WHERE user_id IS NOT NULL AND updated_at IS NULL) FROM user_changes").fetchone()
    assert (m["rows_seen"], m["failed_rule1"], m["rejected_rows"]) == (total, null_user, null_seq)
    assert out.where("user_id IS NULL").count() == 0


def test_plays_fact_counts_null_sequences(spark, data_root, scratch):
    folder = str(data_root / "odd")
    out = build_gold_table(spark, folder, "listens", f"{scratch}/gold/plays")
    m = _metrics(spark, out)
    null_seq = duck(folder).execute("SELECT count(*) FROM listens WHERE stream_timestamp IS NULL").fetchone()[0]
    assert m["rejected_rows"] == null_seq
    assert out.groupBy("stream_id").count().where("count > 1").count() == 0


def test_batch_rebuild_writes_new_versions(spark, data_root, scratch):
    folder = str(data_root / "odd")
    first = silver_tracks_latest(spark, folder, f"{scratch}/silver/tracks")
    second = silver_tracks_latest(spark, folder, f"{scratch}/silver/tracks")
    assert first.inputFiles() != second.inputFiles()
    assert sorted(map(tuple, first.collect()), key=repr) == sorted(map(tuple, second.collect()), key=repr)
    assert len([d for d in files.list_dirs(spark, f"{scratch}/silver/tracks") if d.startswith("v_")]) == 2
