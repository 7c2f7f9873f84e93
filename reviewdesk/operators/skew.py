"""Skew detection and shuffle partition sizing."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from reviewdesk.session import held_setting

HOT_GROUP_ROWS_KEY = "spark.reviewdesk.hotGroupRows"
_DEFAULT_HOT_GROUP_ROWS = 50_000

# Expected number of sampled rows for a group exactly at the threshold.
_SAMPLED_ROWS = 100

# Any group beyond the largest 10,000 holds under 0.01% of the rows and needs no splitting.
_MAX_HOT_GROUPS = 10_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_PARTITION_BYTES = 32 << 20


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on ``keys`` matching groups too large for one task, or None if none are.

    Runs one job over a sample of the key columns. Callers only use the predicate to choose an
    execution strategy, so misclassifying a borderline group does not affect results.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_GROUP_ROWS_KEY, str(_DEFAULT_HOT_GROUP_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS / threshold)
    key_hash = "xxhash64({})".format(", ".join(f"`{key}`" for key in keys))
    hot_groups = (
        df.selectExpr(f"{key_hash} AS group_hash")
        .sample(fraction, seed=0)
        .groupBy("group_hash")
        .count()
        .filter(f"count > {threshold * fraction}")
        .orderBy(desc("count"))
        .take(_MAX_HOT_GROUPS)
    )
    if not hot_groups:
        return None
    return expr(
        f"{key_hash} IN ({', '.join(str(row.group_hash) for row in hot_groups)})"
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions.

    A repartition with this explicit count is never coalesced, although Spark does eliminate it
    if the data was just shuffled by exactly the same keys.
    """
    return int(df.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY))


def scale_shuffle_partitions(
    spark: SparkSession, n_bytes: int
) -> AbstractContextManager:
    """Temporarily raise the shuffle partition count if it is too low for ``n_bytes`` of input."""
    num_partitions = max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), n_bytes // _PARTITION_BYTES
    )
    return held_setting(spark, _SHUFFLE_PARTITIONS_KEY, str(num_partitions))
