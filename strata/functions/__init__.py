"""Column-level helpers.  All are built from native Spark expressions."""

from strata.functions.case import change_case, case_all_strings, case_by_map
from strata.functions.buckets import threshold_bucket
from strata.functions.text import replace_hyphens
from strata.functions.event_time import event_time_column, with_event_time
from strata.functions.units import miles_to_km

__all__ = [
    "change_case", "case_all_strings", "case_by_map", "threshold_bucket",
    "replace_hyphens", "event_time_column", "with_event_time", "miles_to_km",
]
