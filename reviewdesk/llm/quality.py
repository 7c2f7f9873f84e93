"""Document quality rules, evaluated into a table of metrics and failure bitmasks.

The text is scanned once, using built-in Spark functions and no shuffle, and each rule's result
is stored as one bit. A policy is a versioned mask over those bits, so changing a policy,
comparing two policies or running rule ablations never rescans the text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_or,
    bitwise_not,
    col,
    concat_ws,
    expr,
    get,
    getbit,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reviewdesk.llm.columns import indices, let, row_key, sanitized_text
from reviewdesk.llm.splits import (
    ROW_LOCATOR_COLUMNS,
    join_by_row_locator,
    with_row_locators,
)
from reviewdesk.operators.joins import skew_join
from reviewdesk.sources.scratch import materialize

REPEAT_WINDOW = 5

# SQL failure condition for each rule. A rule's position is its bit index in persisted metrics
# tables, so new or changed rules must be appended at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "repeated_line_text": "100 * dup_line_chars > 20 * n_chars",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "few_real_words": "100 * n_letterless_words > 45 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines AND n_ellipsis_lines > 1",
    "only_bullets": "100 * n_bullet_lines > 90 * n_lines AND n_bullet_lines > 1",
    "stuttering": "100 * n_echo_words > 40 * n_words",
}


def rule_mask(*rules: str) -> int:
    """Return the bitmask for the named rules."""
    if unknown := set(rules) - set(RULES):
        raise ValueError(f"no such rules: {', '.join(sorted(unknown))}")
    return sum(1 << bit for bit, name in enumerate(RULES) if name in rules)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned policy that rejects documents failing any rule in ``mask``."""

    version: int
    mask: int

    def keeps(self) -> Column:
        """Return a predicate that is true for metrics rows that pass this policy."""
        return col("failures").bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy(1, rule_mask("too_few_words", "repeated_phrases"))

# Good prose also repeats short lines, so use the share of characters in duplicate lines
# rather than the duplicate line count.
STANDARD_POLICY = QualityPolicy(2, rule_mask(*RULES) & ~rule_mask("repeated_lines"))


def build_quality_metrics(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Persist and return each row's key (``row``), ``doc_id``, metrics and ``failures`` bitmask.

    Writes to a new Parquet directory at ``path`` if given, otherwise to a scratch table. Null
    or empty text gets 0 for every metric and fails only ``too_few_words``.
    """
    measured = docs.select(
        row_key(), "doc_id", measurements(sanitized_text()).alias("found")
    )
    failure_bits = (
        when(expr(condition), rule_mask(name)).otherwise(0)
        for name, condition in RULES.items()
    )
    metrics = measured.select("row", "doc_id", "found.*").withColumn(
        "failures", sum(failure_bits, lit(0).cast("long"))
    )
    if path is None:
        return materialize(metrics, "quality-ledger")
    metrics.write.parquet(path)
    return docs.sparkSession.read.schema(metrics.schema).parquet(path)


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag, rejection ``reasons`` and ``policy_version`` to the metrics table."""
    policy_failures = col("failures").bitwiseAND(policy.mask)
    reasons = F.filter(
        lit(list(RULES)), lambda _, bit: getbit(policy_failures, bit) == 1
    )
    return metrics.withColumns(
        {
            "kept": policy.keeps(),
            "reasons": reasons,
            "policy_version": lit(policy.version),
        }
    )


def filter_by_policy(
    docs: DataFrame, metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return rows of ``docs`` that appear in ``metrics`` with the same text and pass the policy."""
    located_docs = with_row_locators(docs)
    keys = located_docs.select(*ROW_LOCATOR_COLUMNS, "doc.doc_id", "doc.text").select(
        *ROW_LOCATOR_COLUMNS, row_key().alias("key")
    )
    passing_keys = metrics.filter(policy.keeps()).selectExpr("row AS key").distinct()
    passing_locators = skew_join(keys, passing_keys, ["key"], "left_semi").selectExpr(
        *ROW_LOCATOR_COLUMNS, "true AS kept"
    )
    return (
        join_by_row_locator(located_docs, passing_locators)
        .filter("kept")
        .select("doc.*")
    )


def compute_rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return each ``rule``'s failure count and the effect of toggling only that rule.

    ``n_decided`` and ``decided_words`` count the documents, and their words, that fail this
    rule and no other rule in the policy. Disabling the rule would keep them, and enabling it
    would reject them. ``fails_with`` is the bitmask of all other rules that ever fail on the
    same document. Returns no rows if ``metrics`` is empty.
    """
    failed = getbit("failures", col("bit")) == 1
    rule_bit = expr("shiftleft(1L, bit)")
    other_failures = col("failures").bitwiseAND(bitwise_not(rule_bit))
    is_sole_failure = failed & (other_failures.bitwiseAND(policy.mask) == 0)
    return (
        _aggregate_by_failure_mask(metrics)
        .select("*", posexplode(lit(list(RULES))).alias("bit", "rule"))
        .groupBy("rule", (rule_bit.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            F.sum(when(failed, col("n_docs")).otherwise(0)).alias("n_failed"),
            F.sum(when(is_sole_failure, col("n_docs")).otherwise(0)).alias("n_decided"),
            F.sum(when(is_sole_failure, col("n_words")).otherwise(0)).alias(
                "decided_words"
            ),
            bit_or(when(failed, other_failures).otherwise(0)).alias("fails_with"),
        )
    )


def compare_policies(
    metrics: DataFrame, old: QualityPolicy, new: QualityPolicy
) -> DataFrame:
    """Return ``n_docs`` and ``n_words`` grouped by ``kept_before`` and ``kept_after``."""
    return (
        _aggregate_by_failure_mask(metrics)
        .groupBy(old.keeps().alias("kept_before"), new.keeps().alias("kept_after"))
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_words").alias("n_words"))
    )


def measurements(text: Column) -> Column:
    """Return a struct of the text metrics used by the quality rules.

    Words are split on ASCII whitespace, and blank lines are ignored. A duplicate line is one
    that equals an earlier line. ``n_echo_words`` counts words equal to the preceding word, and
    ``n_repeat_words`` counts words covered by any 5-gram that occurs more than once.
    """

    def count_matches(regex: str) -> Column:
        return regexp_count(text, lit(regex))

    def total_length(parts: Column) -> Column:
        return length(concat_ws("", parts))

    def build_metrics(words: Column, lines: Column, distinct_lines: Column) -> Column:
        def count_matching_lines(regex: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(regex)))

        trimmed_lines = transform(lines, lambda line: rtrim(line, lit(" \t\r")))
        counts = {
            "n_chars": length(text),
            "n_words": size(words),
            "word_chars": total_length(words),
            "n_repeat_words": _count_repeated_words(words),
            "n_echo_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_letterless_words": size(
                F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
            ),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(distinct_lines),
            "dup_line_chars": total_length(lines) - total_length(distinct_lines),
            "n_ellipsis_lines": size(
                F.filter(
                    trimmed_lines,
                    lambda line: line.endswith("...") | line.endswith("…"),
                )
            ),
            "n_bullet_lines": count_matching_lines(r"^\s*[-*•]\s"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def metrics_from_lines(lines: Column) -> Column:
        parts = struct(
            regexp_extract_all(text, lit(r"\S+"), 0).alias("words"),
            array_distinct(lines).alias("distinct"),
        )
        return let(
            parts,
            lambda parsed: build_metrics(parsed["words"], lines, parsed["distinct"]),
        )

    return let(
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")), metrics_from_lines
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, skipping the sort if all n-gram hashes are distinct."""
    starts = indices(size(words) - REPEAT_WINDOW + 1)

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                *(get(sorted_ngrams, i + offset)["words"] for offset in (-1, 1))
            )

        return sort_array(
            transform(
                F.filter(sorted_ngrams, has_duplicate), lambda ngram: ngram["start"]
            )
        )

    def count_covered_words(repeat_starts: Column) -> Column:
        new_word_counts = transform(
            repeat_starts,
            lambda start, i: least(
                start - get(repeat_starts, i - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    distinct_hashes = array_distinct(
        transform(starts, lambda start: xxhash64(*ngram_at(start)))
    )
    exact_count = let(
        let(sort_array(transform(starts, build_ngram_struct)), find_repeat_starts),
        count_covered_words,
    )
    return when(size(distinct_hashes) > size(words) - REPEAT_WINDOW, 0).otherwise(
        exact_count
    )


def _aggregate_by_failure_mask(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("failures").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
