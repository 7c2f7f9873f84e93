"""Group near-duplicate documents using SimHash fingerprints and Golay-code keys.

Fingerprints are deduplicated first, so any number of copies becomes one node. The distinct
fingerprints are bucketed by the keys from :mod:`reviewdesk.llm.golay`, which finds every pair
within three bits. Each bucket is split into parts of bounded size that are joined tile by tile.
Tasks verify the exact Hamming distance and emit only a spanning forest of the edges they find.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    when,
    xxhash64,
)

from reviewdesk.llm.batches import map_texts
from reviewdesk.llm.columns import text_bytes
from reviewdesk.llm.golay import MAX_DISTANCE, generate_fuzzy_keys
from reviewdesk.llm.splits import (
    ROW_LOCATOR_COLUMNS,
    join_by_row_locator,
    with_row_locators,
)
from reviewdesk.operators.graph_kernels import label_components
from reviewdesk.operators.graphs import connected_components
from reviewdesk.operators.joins import skew_join
from reviewdesk.operators.skew import get_shuffle_partitions
from reviewdesk.sources.scratch import materialize, materialize_step

# Fingerprints per part of a bucket; a tile compares two parts.
PART_SIZE = 1024

_SEED = 42
_VOTES_PER_BATCH = 1 << 15
_MAX_BUFFERED_LINKS = 1 << 20


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a signed long) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` (0 to 3)
    bits, and ``component_id`` is the smallest id in the connected component. Texts without
    words have fingerprint 0 and are linked like any other. Null ids sort last, so
    ``component_id`` is null only when every id in the group is null.
    """
    groups = _assign_groups(
        with_row_locators(docs.select("doc_id", "text")), shingle_words, max_distance
    )
    return groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group: the one with the smallest id, breaking ties by text hash."""
    located_docs = with_row_locators(docs)
    duplicates = _assign_groups(located_docs, shingle_words, max_distance).filter(
        "surplus"
    )
    flagged_docs = join_by_row_locator(
        located_docs, duplicates.select(*ROW_LOCATOR_COLUMNS, "surplus")
    )
    return flagged_docs.filter("surplus IS NULL").select("doc.*")


def fingerprint(body: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of UTF-8 bytes, setting each bit that most shingle hashes have set.

    Shingles are consecutive words with A-Z lowercased, joined by a space and hashed with XXH64.
    Repeated shingles count each time, and a text shorter than a shingle is a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        values = [_simhash(text, shingle_words) for text in texts.to_pylist()]
        return pa.array(values, pa.int64())

    return map_texts(body, lambda: fingerprint_batch, pa.int64())


def link_fingerprints(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Return ``src``, ``dst`` edges between ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the keys find all pairs only up to {MAX_DISTANCE} bits apart"
        )
    keys = materialize(explode_fuzzy_keys(fingerprints), "keys")
    buckets = (
        keys.groupBy("key")
        .agg(count("*").alias("size"), F.max("home").alias("has_home"))
        .filter("size > 1 AND has_home")
        .selectExpr("key", f"ceil(size / {PART_SIZE}) AS n_parts")
    )
    parts = materialize(
        skew_join(keys, buckets, ["key"], "inner")
        .groupBy("key", "n_parts", expr("pmod(xxhash64(fingerprint), n_parts) AS part"))
        .agg(
            collect_list(when(col("home"), col("fingerprint"))).alias("homes"),
            collect_list("fingerprint").alias("nearby"),
        ),
        "buckets",
    )
    explode_parts_expr = "explode(sequence(0, n_parts - 1))"
    left_parts = parts.selectExpr(
        "key", "homes", "part AS across", f"{explode_parts_expr} AS down"
    )
    right_parts = parts.selectExpr(
        "key", "nearby", "part AS down", f"{explode_parts_expr} AS across"
    )
    tiles = left_parts.join(
        right_parts.hint("merge"), ["key", "across", "down"]
    ).select("homes", "nearby")
    return tiles.mapInArrow(partial(_verify_tiles, max_distance), "src long, dst long")


def explode_fuzzy_keys(fingerprints: DataFrame) -> DataFrame:
    """Generate about forty keys per distinct ``fingerprint``, using all shuffle partitions."""
    return (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(get_shuffle_partitions(fingerprints), xxhash64("fingerprint"))
        .mapInArrow(_generate_key_batches, "key int, fingerprint long, home boolean")
    )


def _assign_groups(
    located_docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's locator, id, fingerprint, ``component_id`` and ``surplus`` flag.

    ``surplus`` is true for every row except its group's representative.
    """
    spark = located_docs.sparkSession
    simhash = fingerprint(text_bytes("doc.text"), shingle_words).alias("fingerprint")
    fingerprints = located_docs.select(
        *ROW_LOCATOR_COLUMNS, "doc.doc_id", xxhash64("doc.text").alias("lot"), simhash
    )
    with materialize_step(spark, "members") as store:
        fingerprints = materialize(fingerprints, "fingerprints")
        components = connected_components(link_fingerprints(fingerprints, max_distance))
        component_lookup = components.selectExpr("node AS fingerprint", "component")
        members = store(
            skew_join(
                fingerprints, component_lookup, ["fingerprint"], "left"
            ).withColumn("component", coalesce("component", "fingerprint"))
        )
    representatives = members.groupBy("component").agg(
        expr("min(struct(doc_id IS NULL AS unnamed, doc_id, lot, split, row)) AS first")
    )
    return skew_join(members, representatives, ["component"], "inner").selectExpr(
        *ROW_LOCATOR_COLUMNS,
        "doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "split != first.split OR row != first.row AS surplus",
    )


def _simhash(body: bytes, shingle_words: int) -> int:
    words = body.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _VOTES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1), "big", signed=True
    )


def _generate_key_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, fingerprints, is_home in generate_fuzzy_keys(
            batch["fingerprint"].to_numpy()
        ):
            yield pa.record_batch(
                {
                    "key": keys.astype(np.int32),
                    "fingerprint": fingerprints,
                    "home": is_home,
                }
            )


def _verify_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links, n_buffered = [], 0
        for tile_number, tile in enumerate(
            zip(batch["homes"], batch["nearby"]), start=1
        ):
            left, right = (side.values.to_numpy() for side in tile)
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_idx, right_idx = np.nonzero(
                (distances <= max_distance) & (left[:, None] < right)
            )
            links.append(np.stack([left[left_idx], right[right_idx]]))
            n_buffered += len(left_idx)
            if n_buffered >= _MAX_BUFFERED_LINKS or tile_number == len(batch):
                yield _spanning_forest(np.concatenate(links, axis=1))
                links, n_buffered = [], 0


def _spanning_forest(links: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(links, return_inverse=True)
    roots = label_components(endpoints.reshape(links.shape), len(nodes))
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"src": nodes[is_non_root], "dst": nodes[roots[is_non_root]]}
    )
