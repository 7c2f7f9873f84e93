"""Filter a corpus to the spans that may contain a duplicate window, with no false negatives.

A window's *anchor* is its minimizer: the smallest hash among its n-grams (Schleimer, Wilkerson
and Aiken, 2003). Identical windows have the same anchor and adjacent windows usually share one,
so a few rows per kilobyte are enough to identify windows that are guaranteed to be unique.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, octet_length, when, xxhash64

from reviewdesk.llm.batches import slice_by_bytes, flatten_bytes
from reviewdesk.llm.planes import HASH_BASE
from reviewdesk.operators.joins import skew_join
from reviewdesk.sources.scratch import materialize

# Texts are hashed this many windows at a time so that an n-gram's offset fits in 16 bits.
_WINDOWS_PER_BATCH = 1 << 14
_SLICE_BYTES = 1 << 20

_ANCHOR_COLUMNS = ["text_hash", "anchor", "first", "last", "periodic"]
_ANCHOR_SCHEMA = "text_hash long, anchor long, first int, last int, periodic boolean"


def suspect_windows(
    bodies: DataFrame, window: int, choices: int, spacing: int | None
) -> DataFrame:
    """Return the ``runs`` of candidate duplicate windows per ``text_hash`` (XXH64 of ``body``).

    A window is a duplicate if it occurs elsewhere in the same text or in a different text;
    exact copies of a whole text do not count. ``choices`` is the number of n-grams per window:
    lower values give more anchors and fewer false positives. ``landmarks`` holds the start
    offsets of about one in ``spacing`` runs, sampled by anchor.
    """
    eligible_texts = bodies.filter(octet_length("body") >= window)
    anchors = materialize(
        eligible_texts.select(xxhash64("body").alias("text_hash"), "body").mapInArrow(
            partial(
                _generate_anchor_batches,
                window,
                min(max(choices, 1), _WINDOWS_PER_BATCH),
            ),
            _ANCHOR_SCHEMA,
        ),
        "anchors",
    )
    location_hash = xxhash64("text_hash", "first")
    repeated_anchors = (
        anchors.groupBy("anchor")
        .agg(
            ((F.min(location_hash) < F.max(location_hash)) | F.max("periodic")).alias(
                "shared"
            )
        )
        .filter("shared")
    )
    return (
        skew_join(anchors, repeated_anchors, ["anchor"], "left_semi")
        .groupBy("text_hash")
        .agg(
            expr("collect_set(shiftleft(bigint(first), 32) + last) AS runs"),
            collect_set(when(col("anchor") % spacing == 0, col("first"))).alias(
                "landmarks"
            ),
        )
    )


def covered_spans(runs: np.ndarray, window: int) -> Iterator[tuple[int, int]]:
    """Merge the windows in ``runs`` into maximal ``(start, end)`` byte spans."""
    runs = np.sort(runs)
    starts = runs >> 32
    ends = np.maximum.accumulate(runs & 0xFFFFFFFF) + window
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return zip(
        [int(starts[0]), *starts[gaps + 1].tolist()],
        [*ends[gaps].tolist(), int(ends[-1])],
    )


def _generate_anchor_batches(
    window: int, choices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    power_tables = [
        np.cumprod(np.full(_WINDOWS_PER_BATCH + window, base, np.uint64))
        for base in (pow(HASH_BASE, -1, 1 << 64), HASH_BASE)
    ]
    for batch in batches:
        for sub_batch in (
            batch[row_slice]
            for row_slice in slice_by_bytes(batch["body"], _SLICE_BYTES)
        ):
            text_idx, *run_columns = _find_anchor_runs(
                *flatten_bytes(sub_batch["body"]), window, choices, power_tables
            )
            yield pa.record_batch(
                [sub_batch["text_hash"].take(text_idx), *run_columns], _ANCHOR_COLUMNS
            )


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, choices: int, power_tables: list
) -> tuple:
    """Group consecutive windows with the same anchor into runs.

    Returns each run's text index, anchor, first and last window offsets, and whether the anchor
    repeats within the run.
    """
    minimizers = [
        _find_minimizers(data, start, window, choices, *power_tables)
        for start in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH)
    ]
    anchor, position, first = map(np.concatenate, zip(*minimizers))
    last = np.append(first[1:] - 1, len(data) - window)
    # The texts were concatenated for hashing, so drop windows that cross a text boundary.
    text_idx = np.searchsorted(offsets, last, "right") - 1
    first = np.maximum(first - offsets[text_idx], 0)
    last = np.minimum(last, offsets[text_idx + 1] - window) - offsets[text_idx]
    runs = np.stack([text_idx, anchor, position, first, last])
    text_idx, anchor, position, first, last = runs[:, first <= last]
    run_starts = np.flatnonzero(
        np.append(True, (np.diff(text_idx) != 0) | (np.diff(anchor) != 0))
    )
    run_ends = np.append(run_starts[1:], len(text_idx)) - 1
    first = first[run_starts].astype(np.int32)
    last = last[run_ends].astype(np.int32)
    return (
        text_idx[run_starts],
        anchor[run_starts],
        first,
        last,
        position[run_starts] != position[run_ends],
    )


def _find_minimizers(
    data: np.ndarray,
    start: int,
    window: int,
    choices: int,
    inverse_powers: np.ndarray,
    powers: np.ndarray,
) -> tuple:
    """Return each minimizer's hash and offset, and the first window that selects it."""
    data = data[start : start + _WINDOWS_PER_BATCH + window - 1]
    gram_size = window - choices + 1
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * inverse_powers[: len(data)], out=prefix_sums[1:])
    hashes = (prefix_sums[gram_size:] - prefix_sums[:-gram_size]) * powers[
        gram_size : len(prefix_sums)
    ]
    min_keys = (hashes >> 48).astype(np.uint32) << 16 | np.arange(
        len(hashes), dtype=np.uint32
    )
    width = 1
    while width < choices:
        step = min(width, choices - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width += step
    change_points = np.flatnonzero(np.append(True, min_keys[1:] != min_keys[:-1]))
    positions = (min_keys[change_points] & 0xFFFF).astype(np.int64)
    return hashes[positions].view(np.int64), start + positions, start + change_points
