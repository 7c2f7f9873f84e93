"""Skew-tolerant ordered window functions that never send a hot group to a single task.

Regular groups use a plain window. A hot group is range-partitioned into consecutive slices;
each slice is processed independently and then adjusted by an aggregate of the preceding slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from reviewdesk.operators.skew import find_hot_groups, get_shuffle_partitions
from reviewdesk.sources.scratch import materialize

Order = Sequence[Column | str]

_SLICE_KEYS = ["_group", "_slice"]


def add_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add ``output_col``: the 1-based row number within each group, as a bigint."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return _apply_by_group_size(
        df,
        keys,
        order_by,
        whole=lambda groups: groups.withColumn(output_col, row_number.cast("bigint")),
        sliced=lambda slices: _number_slices(slices, output_col),
    )


def add_global_row_number(
    df: DataFrame, order_by: Order, output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number over the whole table, or within a bounded number of huge groups."""
    range_partitioned = df.repartitionByRange(*keys, *order_by)
    return _number_slices(
        _materialize_slices(range_partitioned, keys, order_by), output_col
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``output_col``."""
    # Up to this threshold, Spark applies the per-group limit in each task before the shuffle.
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > threshold:
        return add_row_number(df, keys, order_by, output_col).filter(
            col(output_col) <= n
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn(output_col, row_number).filter(col(output_col) <= n)
    return top_rows.withColumn(output_col, col(output_col).cast("bigint"))


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def add_preceding_max(
    df: DataFrame, keys: Sequence[str], order_by: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the maximum non-null ``value_col`` over the group's preceding rows.

    If ``value_col`` is a struct that starts with the sort key, this acts as a null-skipping lag.
    """

    def preceding_max(partition_cols: Sequence[str]) -> Column:
        return F.max(value_col).over(_preceding_rows_window(partition_cols, order_by))

    def add_max_across_slices(slices: DataFrame) -> DataFrame:
        carry_df = (
            slices.groupBy(*_SLICE_KEYS)
            .agg(F.max(value_col).alias("_carry"))
            .withColumn(
                "_carry",
                F.max("_carry").over(_preceding_rows_window(["_group"], ["_slice"])),
            )
        )
        repartitioned = slices.repartition(get_shuffle_partitions(slices), *_SLICE_KEYS)
        return _apply_slice_carry(
            repartitioned,
            carry_df,
            output_col,
            greatest("_carry", preceding_max(_SLICE_KEYS)),
        )

    return _apply_by_group_size(
        df,
        keys,
        order_by,
        whole=lambda groups: groups.withColumn(output_col, preceding_max(keys)),
        sliced=add_max_across_slices,
    )


def _apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    whole: Callable[[DataFrame], DataFrame],
    sliced: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``whole`` to regular groups and ``sliced`` to the slices of hot groups.

    ``df`` is read more than once, so it should be cheap to compute.
    """
    is_hot = find_hot_groups(df, keys)
    if is_hot is None:
        return whole(df)
    # The input partition id breaks ties between exact duplicates. They compress to almost nothing,
    # so set the partition count explicitly; otherwise Spark would coalesce the slices by size.
    range_partitioned = (
        df.filter(is_hot)
        .withColumn("_origin", spark_partition_id())
        .repartitionByRange(get_shuffle_partitions(df), *keys, *order_by, "_origin")
        .drop("_origin")
    )
    return whole(df.filter(~is_hot)).unionByName(
        sliced(_materialize_slices(range_partitioned, keys, order_by))
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _materialize_slices(
    range_partitioned: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Label each range partition as a slice and give its rows consecutive positions.

    Range bounds are sampled, so the result is materialized to give all readers the same slices.
    """
    labelled = range_partitioned.sortWithinPartitions(*keys, *order_by).selectExpr(
        "*",
        "spark_partition_id() AS _slice",
        "monotonically_increasing_id() AS _position",
    )
    # Struct equality is null-safe on fields, so null keys form a group as in any window.
    return materialize(labelled, "slices").withColumn(
        "_group", struct(*keys or [lit(0)])
    )


def _number_slices(slices: DataFrame, output_col: str) -> DataFrame:
    offsets = (
        slices.groupBy(*_SLICE_KEYS)
        .agg(expr("count(*) AS size"), expr("min(_position) AS start"))
        .withColumn(
            "earlier",
            F.sum("size").over(_preceding_rows_window(["_group"], ["_slice"])),
        )
        .selectExpr(*_SLICE_KEYS, "coalesce(earlier, 0) + 1 - start AS _carry")
    )
    return _apply_slice_carry(slices, offsets, output_col, expr("_position + _carry"))


def _apply_slice_carry(
    slices: DataFrame, carry_df: DataFrame, output_col: str, result: Column
) -> DataFrame:
    # Safe to broadcast: `carry_df` has at most one row per slice plus one per group at any scale.
    return (
        slices.join(broadcast(carry_df), _SLICE_KEYS)
        .withColumn(output_col, result)
        .drop(*_SLICE_KEYS, "_position", "_carry")
    )
