"""Partition byte strings into evenly sized blocks, co-locating similar strings.

A string's minimizer (``pivot``) is its n-gram with the smallest hash. Strings with the same
minimizer form a cluster (``family``), usually of near-duplicates or of one passage in different
contexts. A cluster is placed in one block, with its minimizers aligned modulo the period. The
suffix sort then produces identical records for the shared content and deduplicates them before
the shuffle. Placement does not affect the results.
"""

from functools import partial
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from reviewdesk.llm.batches import map_texts
from reviewdesk.llm.block_ranking import repartition_by_group
from reviewdesk.llm.planes import HASH_BASE, pack
from reviewdesk.operators.joins import skew_join
from reviewdesk.sources.scratch import materialize, materialize_step

# Large clusters are salted so that each block receives at least this many parts on average.
PARTS_PER_BLOCK = 16

# For a large corpus, blocks grow up to this size to keep the fragment sent to each range large.
_MAX_BLOCK_SIZE = 1 << 22
_FRAGMENT_RECORDS = 256

_GRAM_BYTES = 32

_PIVOT_TYPE = pa.struct({"family": pa.int64(), "place": pa.int64()})
_LAYOUT_SCHEMA = pa.schema(
    {"block": pa.int32(), "symbols": pa.binary(), "digests": pa.list_(pa.binary())}
)


class TextBlocks(NamedTuple):
    """Materialized ``rows`` with at most ``length`` symbols in total, about ``block_size`` each."""

    rows: DataFrame
    length: int
    block_size: int


def partition_into_blocks(
    strings: DataFrame, block_size: int, period: int, margin: int
) -> TextBlocks:
    """Build one row per ``block``, with its packed ``symbols`` and ordered string ``digests``.

    Each input row has a ``digest`` and a non-empty ``body`` sliced from UTF-8 text. The first
    and last ``margin`` bytes are likely to be unique, so they are ignored when clustering.
    """

    def compute_minimizers(bodies: pa.Array) -> pa.Array:
        return pa.array(
            map(partial(_find_minimizer, margin), bodies.to_pylist()), _PIVOT_TYPE
        )

    with materialize_step(strings.sparkSession, "text-blocks") as store:
        with_minimizers = strings.withColumn(
            "pivot", map_texts(col("body"), lambda: compute_minimizers, _PIVOT_TYPE)
        )
        size_expr = f"octet_length(body) + {period} AS size"
        clustered = materialize(
            with_minimizers.selectExpr("digest", "body", size_expr, "pivot.*"),
            "families",
        )
        total_size = clustered.agg(F.sum("size")).first()[0] or 0
        block_size = max(
            block_size, min(isqrt(_FRAGMENT_RECORDS * total_size), _MAX_BLOCK_SIZE)
        )
        large_clusters = (
            clustered.groupBy("family")
            .agg(ceil(F.sum("size") * PARTS_PER_BLOCK / block_size).alias("n_parts"))
            .where("n_parts > 1")
        )
        salted_key = xxhash64("family", pmod(xxhash64("digest"), "n_parts"))
        n_blocks = total_size // block_size + 1
        block_id = pmod(salted_key, lit(n_blocks)).cast("int")
        assigned = skew_join(clustered, large_clusters, ["family"], "left").withColumn(
            "block", block_id
        )
        blocks = (
            repartition_by_group(assigned, "block", n_blocks)
            .groupBy("block")
            .applyInArrow(
                lambda group: _build_block(period, group),
                from_arrow_schema(_LAYOUT_SCHEMA),
            )
        )
        return TextBlocks(store(blocks), total_size, block_size)


def find_string_offsets(symbols: np.ndarray) -> np.ndarray:
    """Return the start offset of each string in a block."""
    return np.flatnonzero(np.diff(symbols != 0, prepend=False))[::2]


def _find_minimizer(margin: int, body: bytes) -> tuple[int, int]:
    """Return the smallest n-gram hash between the margins and that n-gram's start offset."""
    inner = body[margin : len(body) - margin].ljust(_GRAM_BYTES)
    width = 8
    hashes = np.ndarray(len(inner) - width + 1, "<u8", inner, strides=1)
    while width < _GRAM_BYTES:
        hashes = (hashes[:-width] * HASH_BASE ^ hashes[width:]) * HASH_BASE
        width *= 2
    offset = int(hashes.argmin())
    return int(hashes.view(np.int64)[offset]), margin + offset


def _build_block(period: int, strings: pa.Table) -> pa.Table:
    """Concatenate strings into one block, aligning their minimizers to ``period``.

    Strings are padded and terminated with 0xFF, which never occurs in UTF-8. Adding 1 to every
    byte then wraps that separator around to symbol 0.
    """
    strings = strings.sort_by([("family", "ascending"), ("digest", "ascending")])
    buffer = bytearray()
    for body, minimizer_offset in zip(
        strings["body"].to_pylist(), strings["place"].to_pylist()
    ):
        buffer += (
            b"\xff" * (-(len(buffer) + minimizer_offset) % period) + body + b"\xff"
        )
    symbols = np.frombuffer(buffer, np.uint8)[None] + np.uint8(1)
    columns = [strings["block"][:1], [pack(symbols)], [strings["digest"].to_pylist()]]
    return pa.table(columns, schema=_LAYOUT_SCHEMA)
