"""Shard a table along a Hilbert curve over several metadata columns.

Rows that are close on the curve are close in every dimension, so each shard has a small
bounding box and a filter on any of the columns can skip most files. Uses only built-in Spark
functions, and no task processes more than one range partition of the rows, even under skew.
"""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    col,
    count,
    expr,
    floor,
    getbit,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    struct,
    transform,
    try_element_at,
    when,
)

from reviewdesk.llm.columns import indices
from reviewdesk.sources.scratch import materialize

# Limit the size of broadcast data: each dimension's cell boundaries and the shard start offsets.
MAX_BITS = 12
MAX_SHARDS = 1_000_000


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    weight: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard`` and a zero-based, gapless ``slot`` within it.

    Each dimension is quantised into ``2 ** bits`` cells of roughly equal row count, following
    the column's sort order, with nulls in the first cell. Shards are contiguous ranges of the
    curve, with ties broken by ``doc_id``; duplicate rows each get their own slot. Shard row
    counts differ by at most one. If ``weight`` names a column, such as a size in bytes, shards
    are balanced by total weight instead, to within the largest row weight. Null weights and
    weights below 1 count as 1. Input columns named like an output column are overwritten.
    """
    if not dimensions or not 1 <= bits <= min(MAX_BITS, 63 // len(dimensions)):
        raise ValueError(
            f"give dimensions of 1 to {MAX_BITS} bits each, and 63 bits at most"
        )
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be from 1 to {MAX_SHARDS}")
    cells = [_quantise(df, dimension, bits) for dimension in dimensions]
    indexed = df.select(
        hilbert_index(cells, bits).alias("curve_index"),
        "doc_id",
        greatest(col(weight) if weight else lit(1), lit(1))
        .cast("long")
        .alias("weight"),
        struct("*").alias("original"),
    )
    doubled_midpoint_sql = "CAST(2 * before + weight AS decimal(20, 0))"
    sharded = _with_running_totals(
        indexed, ["curve_index", "doc_id", "weight"]
    ).withColumn(
        "shard",
        expr(f"CAST({doubled_midpoint_sql} * {n_shards} div (2 * total) AS int)"),
    )
    shard_starts = sharded.groupBy("shard").agg(F.min("position").alias("start"))
    output_row = (
        col("original")
        .withField("curve_index", col("curve_index"))
        .withField("shard", col("shard"))
        .withField("slot", col("position") - col("start"))
    )
    return (
        sharded.join(broadcast(shard_starts), "shard")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded: DataFrame, path: str, dimensions: Sequence[str]) -> DataFrame:
    """Write Parquet to a new ``path``, partitioned by shard and sorted by slot.

    Returns a manifest with each ``shard``'s ``n_rows`` and the ``lowest`` and ``highest`` value
    of every dimension. Each shard is written by a single task, so choose the shard count based
    on the target file size.
    """
    ordered = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
    stored = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    return stored.groupBy("shard").agg(
        count("*").alias("n_rows"),
        struct(*(F.min(name).alias(name) for name in dimensions)).alias("lowest"),
        struct(*(F.max(name).alias(name) for name in dimensions)).alias("highest"),
    )


def find_overlapping_shards(
    manifest: DataFrame, ranges: Mapping[str, tuple]
) -> DataFrame:
    """Return the shards that may contain rows in each dimension's inclusive (low, high) range."""
    overlaps = (
        (col("lowest")[name] <= high) & (col("highest")[name] >= low)
        for name, (low, high) in ranges.items()
    )
    return manifest.filter(reduce(and_, overlaps, lit(True)))


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert curve index of a point with coordinates below ``2 ** bits``.

    Follows Skilling (2004): starting from the most significant bit, each coordinate's bit
    extends the index in Gray code and either reflects or swaps the lower bits.
    """

    def process_bit(state: Column, step: Column) -> Column:
        axes, axis = state["axes"], step % len(cells)
        level = bits - 1 - floor(step / len(cells)).cast("int")
        is_set = getbit(axes[axis], level) == 1
        lower_mask = call_function("shiftleft", lit(1), level) - 1
        swap_mask = when(is_set, 0).otherwise(
            axes[0].bitwiseXOR(axes[axis]).bitwiseAND(lower_mask)
        )

        def reflect_or_swap(value: Column, i: Column) -> Column:
            flip_mask = when(is_set & (i == 0), lower_mask).when(
                i.isin(0, axis), swap_mask
            )
            return value.bitwiseXOR(flip_mask.otherwise(0))

        index = state["index"] * 2 + (state["index"] + is_set.cast("long")) % 2
        return struct(
            transform(axes, reflect_or_swap).alias("axes"), index.alias("index")
        )

    axes = array(*(cell.cast("int") for cell in cells))
    initial_state = struct(axes.alias("axes"), lit(0).cast("long").alias("index"))
    return aggregate(indices(lit(bits * len(cells))), initial_state, process_bit)[
        "index"
    ]


def _quantise(df: DataFrame, dimension: str, bits: int) -> Column:
    """Map each value to a cell by scaling its midpoint percentile rank to ``bits`` bits."""
    values = df.select(col(dimension).alias("value"))
    counts = (
        values.filter("value IS NOT NULL")
        .groupBy("value")
        .agg(count("*").alias("weight"))
    )
    nonempty_cells = (
        _with_running_totals(counts, ["value"])
        .groupBy(expr(f"(2 * before + weight) * {1 << bits} div (2 * total) AS cell"))
        .agg(F.min("value").alias("lowest"))
        .orderBy("cell")
        .take(1 << bits)
    )
    cell_ids = [row.cell for row in nonempty_cells]
    next_cell_indices = (
        bisect_left(cell_ids, cell + 1) for cell in range(max(cell_ids, default=0))
    )
    lower_bounds = [nonempty_cells[i].lowest for i in next_cell_indices]
    boundaries = lit(lower_bounds).cast(f"array<{values.dtypes[0][1]}>")

    def binary_search_step(cell: Column, step: Column) -> Column:
        reaches_boundary = col(dimension) >= try_element_at(boundaries, cell + step)
        return when(reaches_boundary, cell + step).otherwise(cell)

    return aggregate(
        lit([1 << bit for bit in reversed(range(bits))]), lit(0), binary_search_step
    )


def _with_running_totals(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each row's ``position``, the cumulative weight ``before`` it and the ``total`` weight.

    Rows are range-partitioned and then materialized, because the partition boundaries are
    sampled and could change on recomputation. Only one summary row per partition is shuffled
    to a single task.
    """
    partitioned = materialize(
        df.withColumn("origin", spark_partition_id())
        .repartitionByRange(*order_by, "origin")
        .withColumn("slice", spark_partition_id()),
        "slices",
    )
    offsets = (
        partitioned.groupBy("slice")
        .agg(count("*").alias("n_rows"), F.sum("weight").alias("weight"))
        .selectExpr(
            "slice",
            "sum(n_rows) OVER (ORDER BY slice) - n_rows AS rows_before",
            "sum(weight) OVER (ORDER BY slice) - weight AS weight_before",
            "sum(weight) OVER () AS total",
        )
    )
    partition_window = Window.partitionBy("slice").orderBy(*order_by, "origin")
    running_weight = F.sum("weight").over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(broadcast(offsets), "slice").select(
        *df.columns,
        (col("rows_before") + row_number().over(partition_window) - 1).alias(
            "position"
        ),
        (col("weight_before") + running_weight - col("weight")).alias("before"),
        "total",
    )
