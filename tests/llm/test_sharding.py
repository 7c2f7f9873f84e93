"""Tests that shards are balanced, contiguous Hilbert curve ranges that enable data skipping."""

import random
import zlib
from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import length, lit, shiftright

from reviewdesk.llm import queries
from reviewdesk.llm.sharding import (
    assign_shards,
    hilbert_index,
    find_overlapping_shards,
    write_shards,
)
from tests.llm.corpus import read_stored_rows
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    session_settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def collect_and_check_shards(sharded):
    """Return rows grouped by shard, asserting that slots are consecutive and in curve order."""
    rows = sorted(sharded.collect(), key=lambda row: (row.shard, row.slot))
    assert all(left.curve_index <= right.curve_index for left, right in pairwise(rows))
    shards = defaultdict(list)
    for row in rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def reference_hilbert_curve(bits):
    """Return 2D grid cells in Hilbert order, built from four reoriented lower-order curves."""
    if not bits:
        return [(0, 0)]
    half = 1 << bits - 1
    subcurve = reference_hilbert_curve(bits - 1)
    return [
        *((y, x) for x, y in subcurve),
        *((x, y + half) for x, y in subcurve),
        *((x + half, y + half) for x, y in subcurve),
        *((2 * half - 1 - y, half - 1 - x) for x, y in subcurve),
    ]


def reference_shards(rows, n_shards, bits):
    """Quantise (id, x, y, weight) rows, sort by Hilbert index and split into shards by weight."""

    def quantise(value, axis):
        non_null_values = [row[axis] for row in rows if row[axis] is not None]
        if value is None:
            return 0
        midrank = (
            sum(other < value for other in non_null_values)
            + non_null_values.count(value) / 2
        )
        return int(midrank * 2**bits // len(non_null_values))

    def sort_key(row):
        curve_index = reference_hilbert_curve(bits).index(
            (quantise(row[1], 1), quantise(row[2], 2))
        )
        return curve_index, row[0] is not None, row[0] or 0, max(row[3] or 1, 1)

    ordered = [(sort_key(row), row[0]) for row in sorted(rows, key=sort_key)]
    total_weight = sum(key[-1] for key, _ in ordered)
    cumulative_weight = 0
    shard_sizes = [0] * n_shards
    for (curve_index, *_, weight), doc_id in ordered:
        shard = int((cumulative_weight + weight / 2) * n_shards // total_weight)
        yield doc_id, curve_index, shard, shard_sizes[shard]
        cumulative_weight, shard_sizes[shard] = (
            cumulative_weight + weight,
            shard_sizes[shard] + 1,
        )


@pytest.mark.parametrize("weights", [[1], [None, -2, 1, 5, 40]])
def test_ties_and_nulls_match_reference(spark, make_docs, weights):
    rng = random.Random(0)
    sizes = [None, *[7] * 20, *range(40)]
    sources = [None, *["hot"] * 5, *"abcdefgé"]
    choices = ([None] * 9 + list(range(250)), sizes, sources, weights)
    rows = [tuple(map(rng.choice, choices)) for _ in range(300)]
    rows += rows[:20]
    column_types = {
        "doc_id": pa.int64(),
        "x": pa.int64(),
        "y": pa.string(),
        "load": pa.int64(),
    }
    weight_col = "load" if len(weights) > 1 else None
    with session_settings(spark, NO_COALESCE_CONF):
        sharded = assign_shards(
            make_docs(rows, pa.schema(column_types)), ["x", "y"], 7, weight_col, bits=3
        )
    actual = collect_rows(sharded, "doc_id", "curve_index", "shard", "slot")
    assert_same_rows(actual, list(reference_shards(rows, 7, bits=3)))


@pytest.mark.parametrize("n_axes, bits", [(1, 4), (2, 4), (3, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, n_axes, bits):
    axes = [shiftright("id", bits * axis) % (1 << bits) for axis in range(n_axes)]
    points = sorted(
        collect_rows(spark.range(1 << n_axes * bits), hilbert_index(axes, bits), *axes)
    )
    assert [point[0] for point in points] == list(range(len(points)))
    for (_, *cell), (_, *next_cell) in pairwise(points):
        assert sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1


def test_filter_on_either_dimension_skips_most_files(spark, make_docs, tmp_path):
    grid = [(n, (n % 32) ** 3, f"site{n // 32:02}") for n in range(1024)]
    df = make_docs(
        grid, pa.schema({"doc_id": pa.int64(), "x": pa.int64(), "y": pa.string()})
    )
    with session_settings(spark, NO_COALESCE_CONF):
        sharded = assign_shards(df, ["x", "y"], 16)
    manifest = write_shards(sharded, str(tmp_path / "shards"), ["x", "y"])
    assert collect_rows(manifest, "n_rows") == [(64,)] * 16
    assert find_overlapping_shards(manifest, {"x": (27, 125)}).count() == 4
    assert find_overlapping_shards(manifest, {"y": ("site30", "site30")}).count() == 4


def test_edge_case_rows_are_balanced_by_weight(spark, odd_docs):
    df = odd_docs.withColumns(
        {"size": length("text") % 50, "lang": lit(None).cast("string")}
    )
    with session_settings(spark, NO_COALESCE_CONF):
        sharded = assign_shards(
            df.withColumn("shard", lit("old")), ["lang", "size"], 3, "size"
        )
    assert_same_rows(collect_rows(sharded, *df.columns), collect_rows(df))
    loads = [
        sum(row.size or 1 for row in shard)
        for shard in collect_and_check_shards(sharded).values()
    ]
    assert len(loads) == 3 and all(abs(load - sum(loads) / 3) < 50 for load in loads)


def test_empty_table(no_docs):
    assert collect_rows(assign_shards(no_docs, ["text"], 4)) == []


def test_sample_corpus(spark, sample_corpus):
    sharded = queries.hilbert_shards(spark, sample_corpus)
    counts = {
        shard: len(rows) for shard, rows in collect_and_check_shards(sharded).items()
    }
    assert (
        list(counts) == list(range(24))
        and max(counts.values()) - min(counts.values()) <= 1
    )
    payloads = [
        (doc_id, text.encode()) for doc_id, text in read_stored_rows(sample_corpus)
    ]
    expected = [
        (doc_id, len(payload) + 8, zlib.crc32(payload)) for doc_id, payload in payloads
    ]
    assert_same_rows([row[:3] for row in collect_rows(sharded)], expected)
    assert "Python" not in get_executed_plan(sharded)
