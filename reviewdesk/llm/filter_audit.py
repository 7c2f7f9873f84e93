"""Audit filter overlap by counting what each filter removes under every possible filter order.

Metrics are computed once per document, which is then reduced to a bitmask of the filters it
fails. A document is removed by the first filter it fails, so all orders sharing the prefix up to
that step treat it identically. In lexicographic order, they form a contiguous interval starting
at the Lehmer rank of the prefix. Each mask's counts are therefore added at the start of each of
its intervals and subtracted at the end (a difference array), and one cumulative sum over the
ranks gives the totals for every order.

Documents are never replicated per order, and each corpus subset (``part``) is aggregated to one
row per mask before the shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    posexplode,
    position,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    split,
    unhex,
    when,
)

from reviewdesk.llm.columns import sanitized_text
from reviewdesk.operators.joins import skew_join
from reviewdesk.sources.scratch import materialize

# Failure condition for each filter, as SQL over the columns of `compute_filter_metrics`.
STANDARD_FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct_words < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_code_points",
    "D": "has_symbol",
    "E": "is_copy",
}

# Limits the broadcast table to 40,000 intervals and the output to 35,280 rows per part.
MAX_FILTERS = 7

_LOSS_COLUMNS = ("removed", "good_lost", "toxic_lost")


def compute_filter_metrics(
    docs: DataFrame, labels: DataFrame, part: str = "source"
) -> DataFrame:
    """Return ``doc_id``, ``part``, the filter metrics and the label flags for each input row.

    Words are split on ASCII whitespace and are case-sensitive. A null text or part is treated as
    empty. ``is_copy`` is true if a document with a smaller id, in any part, has the same text;
    null ids sort last. ``is_good`` and ``is_toxic`` are true if any ``labels`` row for the id has
    ``quality = 1`` or ``toxic = 1``, respectively.
    """
    text = sanitized_text()
    words = regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)
    metrics = materialize(
        docs.select(
            col("doc_id").cast("long"),
            sanitized_text(part).alias("part"),
            size(words).cast("long").alias("n_words"),
            size(array_distinct(words)).cast("long").alias("n_distinct_words"),
            regexp_count(text, lit("[A-Z]")).cast("long").alias("n_capitals"),
            length(text).cast("long").alias("n_code_points"),
            text.rlike("[#$%&*|]").alias("has_symbol"),
            unhex(sha2(text, 256)).alias("digest"),
        ),
        "measurements",
    )
    duplicate_groups = (
        metrics.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    label_flags = labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        expr("bool_or(quality = 1) AS is_good"), expr("bool_or(toxic = 1) AS is_toxic")
    )
    flagged = skew_join(metrics, duplicate_groups, ["digest"], "left").selectExpr(
        *metrics.drop("digest").columns,
        "original IS NOT NULL AND NOT (doc_id <=> original) AS is_copy",
    )
    return skew_join(flagged, label_flags, ["doc_id"], "left").fillna(False)


def audit_filters(
    metrics: DataFrame, filters: Mapping[str, str] = STANDARD_FILTERS
) -> DataFrame:
    """Return document counts per ``part``, ``filter_order`` and one-based ``step``.

    ``filters`` maps each letter to the SQL condition under which a row from
    :func:`compute_filter_metrics` fails; a null result passes. The counts within each part are:

    - ``kept`` and ``removed``: remaining after this step, and removed by it;
    - ``redundant``: failing this step's filter, but already removed;
    - ``unique_fails``: failing only this step's filter;
    - ``good_lost`` and ``toxic_lost``: removed by this step and labelled good or toxic;
    - ``shapley``: removed by this step's filter, summed over all orders. Divide by the number
      of orders to get the filter's Shapley value, its share of all removals.
    """
    letters = sorted(filters)
    if not 1 <= len(letters) <= MAX_FILTERS or any(
        len(letter) != 1 for letter in letters
    ):
        raise ValueError(f"name 1 to {MAX_FILTERS} filters, each by one letter")
    failure_bits = (
        expr(f"if({filters[letter]}, {1 << bit}, 0)")
        for bit, letter in enumerate(letters)
    )
    mask_counts = materialize(
        metrics.groupBy("part", sum(failure_bits).alias("mask")).agg(
            count("*").alias("removed"),
            count_if("is_good").alias("good_lost"),
            count_if("is_toxic").alias("toxic_lost"),
        ),
        "failure-masks",
    )
    rank_window = Window.partitionBy("part", "step").orderBy("rank")
    return (
        _enumerate_steps(mask_counts, letters)
        .join(
            _compute_loss_deltas(mask_counts, len(letters)),
            ["part", "step", "rank"],
            "left",
        )
        .fillna(0, _LOSS_COLUMNS)
        .repartition("part")
        .withColumns(
            {column: F.sum(column).over(rank_window) for column in _LOSS_COLUMNS}
        )
        .selectExpr(
            "part",
            "filter_order",
            "step",
            "n_docs - sum(removed) OVER (PARTITION BY part, rank ORDER BY step) AS kept",
            "removed",
            "fails - removed AS redundant",
            "unique_fails",
            "good_lost",
            "toxic_lost",
            "sum(removed) OVER (PARTITION BY part, bit) AS shapley",
        )
    )


def find_cheapest_orders(audit: DataFrame, costs: Mapping[str, int]) -> DataFrame:
    """Return the cheapest ``filter_order``, its ``cost`` and the ``highest_cost`` per ``part``.

    Every order keeps the same documents, but a filter incurs a cost only for those that reach it.
    ``costs`` maps each letter to an integer cost per document, in any unit; missing letters
    default to 0. Ties are broken alphabetically.
    """
    step_letter = expr("substring(filter_order, step, 1)")
    unit_cost = coalesce(
        *(when(step_letter == letter, cost) for letter, cost in costs.items()), lit(0)
    )
    return (
        audit.groupBy("part", "filter_order")
        .agg(F.sum(unit_cost * (col("kept") + col("removed"))).alias("cost"))
        .groupBy("part")
        .agg(
            expr("min(struct(cost, filter_order)) AS best"),
            F.max("cost").alias("highest_cost"),
        )
        .select("part", "best.filter_order", "best.cost", "highest_cost")
    )


def lehmer_rank(prefix: Sequence[int], n_filters: int) -> int:
    """Return the zero-based lexicographic rank of the first permutation with this prefix."""
    digits = (
        value - sum(earlier < value for earlier in prefix[:i])
        for i, value in enumerate(prefix)
    )
    return sum(digit * factorial(n_filters - 1 - i) for i, digit in enumerate(digits))


def removal_intervals(mask: int, n_filters: int) -> Iterator[tuple[int, int, int]]:
    """Yield ``(step, start, stop)`` for each rank interval that removes ``mask`` at ``step``.

    ``stop`` is exclusive.
    """
    failed = [bit for bit in range(n_filters) if mask >> bit & 1]
    passed = [bit for bit in range(n_filters) if bit not in failed]
    for step in range(1, len(passed) + 2):
        for passed_prefix in permutations(passed, step - 1):
            for first_failure in failed:
                start = lehmer_rank([*passed_prefix, first_failure], n_filters)
                yield step, start, start + factorial(n_filters - step)


def _compute_loss_deltas(mask_counts: DataFrame, n_filters: int) -> DataFrame:
    """Compute the change in each loss column at each ``rank``, per ``part`` and ``step``."""
    endpoints = [
        {"mask": mask, "step": step, "rank": rank, "sign": sign}
        for mask in range(1 << n_filters)
        for step, start, stop in removal_intervals(mask, n_filters)
        for rank, sign in ((start, 1), (stop, -1))
    ]
    endpoints = mask_counts.sparkSession.createDataFrame(
        pa.Table.from_pylist(endpoints)
    )
    return (
        mask_counts.join(broadcast(endpoints), "mask")
        .groupBy("part", "step", "rank")
        .agg(*(expr(f"sum(sign * {column}) AS {column}") for column in _LOSS_COLUMNS))
    )


def _enumerate_steps(mask_counts: DataFrame, letters: Sequence[str]) -> DataFrame:
    """Return one row per part, filter order and step, with the order-independent counts."""

    def count_docs_per_filter(condition: str) -> Column:
        sum_exprs = (
            f"sum(if({condition.format(1 << bit)}, removed, 0))"
            for bit in range(len(letters))
        )
        return array(*map(expr, sum_exprs))

    orders = split(lit("\n".join(map("".join, permutations(letters)))), "\n")
    bit = position(expr("substring(filter_order, step, 1)"), lit("".join(letters))) - 1
    return (
        mask_counts.groupBy("part")
        .agg(
            F.sum("removed").alias("n_docs"),
            count_docs_per_filter("mask & {} > 0").alias("fails"),
            count_docs_per_filter("mask = {}").alias("unique_fails"),
        )
        .select("*", posexplode(orders).alias("rank", "filter_order"))
        .selectExpr("*", f"explode(sequence(1, {len(letters)})) AS step")
        .withColumn("bit", bit)
        .withColumns({name: expr(f"{name}[bit]") for name in ("fails", "unique_fails")})
    )
