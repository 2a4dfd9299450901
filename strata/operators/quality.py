"""Named quality rules ("expectations") over DataFrames.

A rule set maps a rule name to a SQL predicate.  A row passes a rule only when
the predicate is TRUE; FALSE and NULL both count as a failure.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def rule_column(predicate: str) -> Column:
    """TRUE when the row passes ``predicate``; NULL results count as failures."""
    return F.coalesce(F.expr(predicate), F.lit(False))


def all_rules(rules: Mapping[str, str]) -> Column:
    cols = [rule_column(p) for p in rules.values()]
    if not cols:
        return F.lit(True)
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


def expect_all_or_drop(df: DataFrame, rules: Mapping[str, str],
                       observation: Observation | None = None) -> DataFrame:
    """Keep the rows that pass every rule.

    With an ``Observation``, the number of failures per rule (``failed_<name>``)
    and the rows seen are collected as a side effect of whatever action runs
    the result; no extra pass over the data is made.
    """
    if observation is not None:
        metrics = [F.count(F.lit(1)).alias("rows_seen")]
        metrics += [F.count_if(~rule_column(p)).alias(f"failed_{name}") for name, p in rules.items()]
        df = df.observe(observation, *metrics)
    return df.filter(all_rules(rules))


def rule_counts(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """One row per rule: ``rule_name, predicate, failed_rows, passed_rows``.

    One global aggregate computes every count (partial per partition, then a
    single tiny merge); the result is unpivoted into one row per rule.
    """
    if not rules:
        raise ValueError("at least one rule is required")
    aggs = []
    for i, predicate in enumerate(rules.values()):
        ok = rule_column(predicate)
        aggs.append(F.count_if(ok).alias(f"p{i}"))
        aggs.append(F.count_if(~ok).alias(f"f{i}"))
    totals = df.agg(*aggs)
    rows = [
        F.struct(F.lit(name).alias("rule_name"), F.lit(predicate).alias("predicate"),
                 F.col(f"f{i}").cast("bigint").alias("failed_rows"),
                 F.col(f"p{i}").cast("bigint").alias("passed_rows"))
        for i, (name, predicate) in enumerate(rules.items())
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
