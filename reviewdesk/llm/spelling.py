"""Group rare spelling variants under frequent words at edit distance one.

Candidate pairs are found with asymmetric q-chunks (Qin, Wang, Lu, Xiao and Lin, 2011). The shorter
word of a pair (either, on a tie) yields two disjoint chunks of half its length, q, and the other
yields its positional q-grams. One edit changes at most one chunk and shifts the other by at most
one position, so chunks are joined to the q-grams within that shift and the candidates verified.

Thousands of words can share a chunk. Removing it from two words that are one edit apart leaves
remainders that are also one edit apart, so oversized buckets are recursively split by the chunks
of those remainders until no q-gram matches more than a few dozen words. No pairs are lost.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    split,
    substr,
    translate,
    when,
    zip_with,
)

from reviewdesk.llm.columns import sanitized_text
from reviewdesk.operators.joins import skew_join
from reviewdesk.operators.skew import get_shuffle_partitions
from reviewdesk.sources.scratch import materialize, materialize_step

# The ASCII letters and Latin-1 code points U+00C0 to U+00FF.
LETTERS = r"A-Za-zÀ-ÿ"

# Buckets with more chunks than this are split further.
BUCKET_SIZE = 48

# Spark's levenshtein takes quadratic time, so longer words use a prefix/suffix comparison.
_MAX_TYPICAL_WORD_LENGTH = 100


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of ``letters``, with A-Z lowercased."""
    tokens = regexp_extract_all(
        sanitized_text(), lit(f"[{letters}]{{{min_length},}}"), 0
    )
    ascii_uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowercased = when(octet_length("run") == length("run"), lower("run")).otherwise(
        translate("run", ascii_uppercase, ascii_uppercase.lower())
    )
    occurrences = docs.select("doc_id", explode(tokens).alias("run"))
    return occurrences.select("doc_id", lowercased.alias("word"))


def group_variants(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3, min_ratio: int = 2
) -> DataFrame:
    """Map spelling variants to their canonical forms.

    Returns each ``word`` with at least ``min_length`` code points whose count ``n`` is at least
    ``min_count``. ``n_near`` is the number of such words that differ from it by one inserted,
    deleted or replaced code point. The most frequent of them (ties broken by code point order)
    is its ``form``, with count ``form_n``, if it occurs at least ``min_ratio`` times as often;
    otherwise both are null. ``root`` is the last word in the chain of forms, or the word itself
    if it has no form. Null words are dropped, and duplicate rows are all counted.
    """
    if min_ratio <= 1:
        raise ValueError(
            "a form must be more frequent than its variant, or forms could loop"
        )
    spark = occurrences.sparkSession
    with materialize_step(spark, "vocabulary") as store:
        by_word = occurrences.filter(length("word") >= min_length).groupBy("word")
        words = store(by_word.agg(count("*").alias("n")).filter(col("n") >= min_count))
    with materialize_step(spark, "forms") as store:
        neighbours = (
            find_one_edit_pairs(words)
            .selectExpr(
                "stack(2, word, near, near_n, near, word, n) AS (word, near, near_n)"
            )
            .groupBy("word")
            .agg(
                count("*").alias("n_near"),
                expr("min(struct(-near_n AS rarity, near, near_n)) AS best"),
            )
        )
        meets_min_ratio = f"best.near_n >= {min_ratio} * n"
        forms = store(
            words.join(neighbours, "word", "left").selectExpr(
                "word",
                f"if({meets_min_ratio}, best.near, NULL) AS form",
                "n",
                "coalesce(n_near, 0) AS n_near",
                f"if({meets_min_ratio}, best.near_n, NULL) AS form_n",
            )
        )
    return forms.join(_resolve_roots(forms), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return each pair at edit distance one, once, as ``word``, ``near``, ``n`` and ``near_n``.

    ``words`` must be unique by ``word``. Each word is compared with words of the same length
    (``extra`` = 0) and with words one code point shorter (``extra`` = 1).
    """
    pending = words.selectExpr(
        "word", "n", "word AS rest", "explode(array(0, 1)) AS extra"
    )
    pending = pending.selectExpr("*", "bigint(length(word) - extra) AS bucket")
    completed = []
    while not completed or not pending.isEmpty():
        with materialize_step(words.sparkSession, "grams") as store:
            qgrams = _explode_positional_qgrams(
                pending.repartition(get_shuffle_partitions(words), "word")
            )
            bucket_sizes = qgrams.filter("extra = 0").groupBy("bucket").count()
            # A single code point cannot be split, but then the alphabet size bounds the bucket.
            oversized_expr = (
                f"count > {BUCKET_SIZE} AND length(rest) - extra > 1 AS crowded"
            )
            with_sizes = skew_join(qgrams, bucket_sizes, ["bucket"], "inner")
            qgrams = store(with_sizes.selectExpr(*qgrams.columns, oversized_expr))
        completed.append(qgrams.filter("NOT crowded"))
        pending = qgrams.filter("crowded")
    qgrams = reduce(DataFrame.union, completed)
    chunks = qgrams.filter("extra = 0").selectExpr(
        "bucket", "word AS near", "n AS near_n"
    )
    return (
        skew_join(qgrams, chunks, ["bucket"], "inner", "extra = 1 OR near < word")
        .filter(_is_one_edit_apart(col("near"), col("word"), col("extra")))
        .select("word", "near", "n", "near_n")
        .distinct()
    )


def _explode_positional_qgrams(rows: DataFrame) -> DataFrame:
    """Emit a row for each q-gram of ``rest`` within the allowed shift of a chunk's position.

    The q-gram is hashed into ``bucket`` and removed from ``rest``. Only an insertion shifts a
    chunk, so when ``extra`` is 0 the q-grams are the chunks themselves.
    """
    return (
        rows.selectExpr(
            "*", "int((length(rest) - extra) div 2) AS q", "explode(array(0, 1)) chunk"
        )
        .selectExpr(
            "*", "explode(sequence(chunk * q + 1, chunk * q + 1 + extra)) AS start"
        )
        .selectExpr(
            "word",
            "n",
            "extra",
            "xxhash64(bucket, chunk, substring(rest, start, q)) AS bucket",
            "overlay(rest, '', start, q) AS rest",
        )
    )


def _is_one_edit_apart(word: Column, other: Column, length_diff: Column) -> Column:
    """Check whether two distinct words are at edit distance one.

    ``other`` must be ``length_diff`` (0 or 1) code points longer than ``word``.
    """
    char_matches = zip_with(
        split(word, ""), split(other, ""), lambda a, b: a.eqNullSafe(b)
    )
    suffix_start = array_position(char_matches, False) + 1
    return when(
        octet_length(word) <= _MAX_TYPICAL_WORD_LENGTH, levenshtein(word, other, 1) == 1
    ).otherwise(substr(word, suffix_start - length_diff) == substr(other, suffix_start))


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``word`` with a form by pointer jumping, doubling hops per pass."""
    links = forms.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    while not links.filter("moved").isEmpty():
        next_hops = links.selectExpr("word AS root", "root AS further")
        updated_links = skew_join(links, next_hops, ["root"], "left").selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        links = materialize(updated_links, "roots")
    return links.drop("moved")
