"""Utilities for lists of half-open ``[start, end)`` spans."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})


def merge_spans(spans: Column | str) -> Column:
    """Merge overlapping and adjacent spans, returning them sorted by ``start``."""
    return arrow_udf(_merge_span_lists, from_arrow_type(pa.list_(SPAN_TYPE)))(spans)


def _merge_span_lists(lists: pa.Array) -> pa.Array:
    return pa.array(
        [_merge_intervals(spans.as_py()) for spans in lists], pa.list_(SPAN_TYPE)
    )


def _merge_intervals(spans: list[dict]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
