"""Streaming deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batch(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle or any state.

    Streaming deduplication has no map-side step, so all duplicates from a retry storm would
    otherwise be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_stream(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Deduplicate on ``keys`` (default: all columns), regardless of how late duplicates arrive."""
    return deduplicate_within_batch(df).dropDuplicates(keys)
