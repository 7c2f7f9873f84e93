"""Skew-tolerant equi-joins that spread a hot key across tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, isnotnull, lit, xxhash64

# Each key sets four bits of one 64-bit word, giving a false positive rate of about 3%.
_KEYS_PER_WORD = 8
_BIT_SHIFTS = (40, 46, 52, 58)

# Cap the filter at 8 MB. Extra keys raise the false positive rate but cause no false negatives.
_MAX_WORDS = 1 << 20


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: str | None = None,
) -> DataFrame:
    """Join on ``keys`` and an optional ``condition`` so that Spark can split skewed partitions.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle
    and nothing downstream relies on the join's partitioning, which rules out the common join to
    a side aggregated by the same key. Adding a hash of the keys as an extra join key forces
    dedicated shuffles. Spark still broadcasts a side that is small at runtime.

    Inner joins may be skewed on both sides; left, semi and anti joins on the left only.
    """
    for key in keys:
        if left.schema[key].dataType != right.schema[key].dataType:
            raise TypeError(
                f"{key} must have one type on both sides, or equal keys hash apart"
            )
    key_hash = xxhash64(*keys)
    left = left.withColumn("_route", key_hash)
    right = right.withColumn("_route", key_hash)
    # Put the hash first so that sorting rarely has to compare the keys themselves.
    join_keys = ["_route", *keys]
    if condition is None:
        return left.join(right, join_keys, how).drop("_route")
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    keys_equal = " AND ".join(
        f"`{key}` = `{alias}`" for key, alias in right_aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases),
        expr(f"{keys_equal} AND ({condition})"),
        how,
    )
    return joined.drop("_route", *right_aliases.values())


def build_bloom_filter(
    keys_df: DataFrame, num_keys: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that drops most rows with no match in ``keys_df``, without a shuffle.

    The Bloom filter is sized for ``num_keys`` keys. It has false positives but no false
    negatives, so follow it with an exact join. The input needs the columns of ``keys_df``, with
    the same types. Every job that uses the filter rereads ``keys_df``, so materialize it first.
    """
    key_hash = "xxhash64({})".format(", ".join(f"`{key}`" for key in keys_df.columns))
    word_index = f"pmod({key_hash}, {min(num_keys // _KEYS_PER_WORD + 1, _MAX_WORDS)})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    words = keys_df.groupBy(expr(word_index).alias("_word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    might_contain = expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0")
    return lambda df: df.join(broadcast(words), might_contain, "left_semi")


def flag_matches(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``: whether the row's keys exist in ``lookup_df``. Null keys never match."""
    lookup_keys = lookup_df.select(*keys).distinct().withColumn(output_col, lit(True))
    return skew_join(df, lookup_keys, keys, "left").withColumn(
        output_col, isnotnull(output_col)
    )


def left_join_many(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    few_parents: bool = False,
) -> DataFrame:
    """Perform a one-to-many left join that tolerates skew in ``children``.

    Spark can neither split the right side of a left join nor broadcast its left side. It
    can do both for an inner join, so unmatched parents are unioned in separately. With
    ``few_parents`` they are derived from the inner join, to avoid aggregating unmatched children.
    """
    matched = skew_join(parents, children, keys, "inner")
    child_keys = (matched if few_parents else children).select(*keys).distinct()
    unmatched = skew_join(parents, child_keys, keys, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)
