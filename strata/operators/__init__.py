"""DataFrame operators: dedup, quality rules, lateness, history, star and as-of joins."""

from strata.operators.asof import as_of_join, as_of_lookup
from strata.operators.chain import Cleaner
from strata.operators.conform import conform, conform_folders
from strata.operators.dedup import any_per_key, drop_columns, first_per_key, latest_per_key, top_per_key
from strata.operators.history import as_of, current_rows, reject_nulls, scd1, scd2
from strata.operators.lateness import drop_late, flag_late
from strata.operators.quality import expect_all_or_drop, rule_counts

__all__ = [
    "as_of_join", "as_of_lookup", "Cleaner", "conform", "conform_folders", "any_per_key", "drop_columns",
    "first_per_key", "latest_per_key", "top_per_key", "as_of", "current_rows", "reject_nulls",
    "scd1", "scd2", "drop_late", "flag_late", "expect_all_or_drop", "rule_counts",
]
