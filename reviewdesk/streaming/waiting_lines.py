"""Ordered queues stored in a keyed table, with an update cost independent of queue length.

A stored position would shift whenever an earlier entry is added or removed. Instead, an entry
stores only its sort key, ``turn``, and each one-day range of sort keys, a *bucket*, has a row with
its ``bucket_size``. Readers add the sizes of earlier buckets to an entry's rank within its bucket.
Entries and bucket sizes share one table, so they are updated atomically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from reviewdesk.operators.joins import skew_join
from reviewdesk.operators.windows import add_row_number
from reviewdesk.sources.incremental import KeyedTable
from reviewdesk.sources.scratch import materialize

# Required columns in addition to the table key ``part`` and each entry's ``uuid`` and ``num``.
QUEUE_COLUMNS = "line string, turn bigint, bucket_size bigint"

# Sort keys are timestamps in microseconds, so a queue has at most one bucket per calendar day.
_BUCKET_WIDTH = 86_400_000_000
_BUCKET_START_EXPR = f"turn - pmod(turn, {_BUCKET_WIDTH})"

_ENTRY_KEY_EXPR = "concat(line, ':', uuid) AS part"
_BUCKET_KEY_EXPR = "concat(line, '#', turn) AS part"


def compute_queue_changes(
    table: KeyedTable, additions: DataFrame, removals: DataFrame, version: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to upsert and the keys to delete for the given queue additions and removals.

    An entry is identified by its queue (``line``) and ``uuid``. A re-added entry keeps the later
    ``turn``, and removals take precedence over additions. The other columns of ``additions`` must
    be constant within a queue. Each changed entry produces one row, plus at most two bucket rows.
    ``turn`` must not be null. Both DataFrames are evaluated more than once, so they should be
    cheap to compute.
    """
    entry = struct("turn", *additions.drop("turn").columns).alias("entry")
    additions = additions.select(expr(_ENTRY_KEY_EXPR), entry)
    removals = removals.selectExpr(_ENTRY_KEY_EXPR)
    existing = table.candidates(additions.select("part").union(removals), version)
    changes = materialize(
        existing.filter("line IS NOT NULL")
        .select("part", entry, col("turn").alias("old_turn"))
        .unionByName(additions, allowMissingColumns=True)
        .unionByName(removals.withColumn("leaves", lit(True)), allowMissingColumns=True)
        .groupBy("part")
        .agg(*(F.max(name).alias(name) for name in ("entry", "old_turn", "leaves")))
        .select("entry.*", "old_turn", "leaves")
        .withColumn("turn", expr("IF(leaves, NULL, turn)"))
        .filter("turn IS DISTINCT FROM old_turn")
        .drop("leaves"),
        "line-changes",
    ).selectExpr(_ENTRY_KEY_EXPR, "*")
    size_deltas = (
        changes.selectExpr("line", "stack(2, turn, 1L, old_turn, -1L) AS (turn, gain)")
        .filter("turn IS NOT NULL")
        .selectExpr("line", f"{_BUCKET_START_EXPR} AS turn", "gain AS bucket_size")
    )
    bucket_sizes = (
        table.look_up(size_deltas.selectExpr(_BUCKET_KEY_EXPR), version)
        .select(*size_deltas.columns)
        .union(size_deltas)
        .groupBy("line", "turn")
        .agg(F.sum("bucket_size").alias("bucket_size"))
        .selectExpr(_BUCKET_KEY_EXPR, "*")
    )
    upserts = changes.filter("turn IS NOT NULL").drop("old_turn")
    delete_keys = changes.filter("turn IS NULL").select("part")
    return upserts.unionByName(bucket_sizes, allowMissingColumns=True), delete_keys


def with_queue_positions(df: DataFrame, max_position: int | None = None) -> DataFrame:
    """Return the entries with ``num`` as their 1-based queue position, by ``turn`` and ``uuid``.

    Entries that are not in a queue keep their stored ``num``. With ``max_position``, only entries
    up to that position are returned, and only the buckets that contain them are sorted.
    """
    within_limit = lit(True) if max_position is None else col("num") <= max_position
    offset_expr = (
        "sum(bucket_size) OVER (PARTITION BY line ORDER BY turn) - bucket_size"
    )
    queue_rows = (
        df.filter("line IS NOT NULL")
        .withColumn("bucket", expr(_BUCKET_START_EXPR))
        .drop("num")
    )
    keys = ["line", "bucket"]
    buckets = (
        queue_rows.filter("bucket_size > 0")
        .selectExpr(*keys, f"{offset_expr} + 1 AS num")
        .filter(within_limit)
    )
    entries = skew_join(
        queue_rows.filter("bucket_size IS NULL"), buckets, keys, "inner"
    )
    ranked = add_row_number(
        materialize(entries, "waiting"), keys, ["turn", "uuid"], "place"
    )
    unqueued = df.filter("line IS NULL").drop("part", "line", "turn", "bucket_size")
    queued = ranked.withColumn("num", expr("num + place - 1")).select(*unqueued.columns)
    return unqueued.union(queued).filter(within_limit)
