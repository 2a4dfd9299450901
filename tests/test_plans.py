"""Plan shape: pruned and filtered scans, no Python evaluation, one exchange per input."""

from __future__ import annotations

from strata.plans import batch_jobs as J


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_batch_jobs(spark, sf_small):
    for job in (J.plays_star_current, J.on_time_listens, J.users_current, J.listen_distance_km,
                J.silver_tracks_latest, J.user_rule_counts):
        plan = _plan(job(spark, sf_small))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_type1_fact_has_partial_top1_and_pruned_scan(spark, sf_small):
    plan = J.gold_table(spark, sf_small, "listens")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "PushedFilters: [IsNotNull(stream_id), IsNotNull(stream_timestamp)]" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_star_join_reads_only_needed_columns(spark, sf_small):
    df = J.plays_star_current(spark, sf_small)
    phys = df._jdf.queryExecution().executedPlan().toString()
    track_scan = [line for line in phys.splitlines() if "track_changes.parquet" in line][0]
    assert "_rescued_data" not in track_scan
