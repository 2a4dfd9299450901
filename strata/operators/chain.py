"""A chainable cleaner over batch or streaming DataFrames.

``Cleaner(df).deduplicate(...).change_case(...).drop_columns(...).get_df()``
composes the library's operators; the mode follows ``df.isStreaming``:

* batch: ``deduplicate`` keeps the latest row per key by the order column
  (deterministic ties), or any one row when no order column is given;
* stream: Spark's native ``withWatermark`` + ``dropDuplicates(keys)`` on an
  event time derived from the order column (date, text, epoch number or
  timestamp): the first row seen per key across runs, late rows dropped.
  Key-only state is never evicted; for bounded state use the key-and-time or
  within-watermark forms in ``strata.streaming.dedup``, and for results that
  do not depend on micro-batch boundaries use ``strata.streaming.silver``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from strata.functions.case import case_all_strings, case_by_map, change_case
from strata.functions.event_time import DEFAULT_TEXT_FORMAT, restore_original, watermark_in_place
from strata.operators.dedup import any_per_key, drop_columns, latest_per_key


class Cleaner:
    def __init__(self, df: DataFrame):
        self.df = df

    def deduplicate(self, keys: Sequence[str], order_by: str | None = None,
                    time_format: str = DEFAULT_TEXT_FORMAT, watermark: str = "1 hour",
                    tiebreak: Sequence[str] = ()) -> "Cleaner":
        if self.df.isStreaming:
            if not order_by:
                raise ValueError("a streaming dedup needs an event-time column for the watermark")
            original_type = next((f.dataType for f in self.df.schema.fields if f.name == order_by), None)
            marked, copy = watermark_in_place(self.df, order_by, watermark, time_format)
            self.df = restore_original(marked.dropDuplicates(list(keys)), order_by, copy, original_type)
        elif order_by:
            self.df = latest_per_key(self.df, keys, order_by, tiebreak)
        else:
            self.df = any_per_key(self.df, keys)
        return self

    def change_case(self, columns: Sequence[str] | None = None, to_upper: bool = True,
                    column_cases: Mapping[str, str] | None = None) -> "Cleaner":
        if column_cases:
            self.df = case_by_map(self.df, column_cases)
        elif columns is None:
            self.df = case_all_strings(self.df, to_upper)
        else:
            self.df = change_case(self.df, columns, to_upper)
        return self

    def drop_columns(self, columns: Sequence[str]) -> "Cleaner":
        self.df = drop_columns(self.df, columns)
        return self

    def get_df(self) -> DataFrame:
        return self.df
