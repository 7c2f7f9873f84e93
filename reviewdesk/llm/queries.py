"""Queries that run each corpus operator with production settings on a data directory.

Where an operator outputs text or a list, the query reports its digest instead.
"""

from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from reviewdesk.llm import language_id, quality
from reviewdesk.llm.columns import text_bytes
from reviewdesk.llm.decontamination import find_contamination
from reviewdesk.llm.filter_audit import audit_filters, compute_filter_metrics
from reviewdesk.llm.jaccard_join import find_similarity_groups
from reviewdesk.llm.line_dedup import dedup_lines
from reviewdesk.llm.piece_coding import encode_pieces
from reviewdesk.llm.secret_scan import ENTROPY_KIND, PATTERNS, find_secrets
from reviewdesk.llm.sharding import assign_shards
from reviewdesk.llm.simhash import find_near_duplicate_groups
from reviewdesk.llm.sources import (
    read_benchmark,
    read_documents,
    read_labels,
    resolve_tokenizer_path,
)
from reviewdesk.llm.substring_dedup import dedup_substrings, find_repeated_passages
from reviewdesk.llm.token_counts import count_tokens
from reviewdesk.sources.scratch import materialize

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

# Bytes that the document ID adds to a document's size in a shard.
_ID_BYTES = 8

Folder = str | PathLike


def shared_lines(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Count each document's lines dropped as duplicates of earlier documents; hash the rest."""
    return dedup_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        _array_size("dropped_lines").alias("n_dropped"),
        sha2("text", 256).alias("kept_sha256"),
    )


def repeated_substrings(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Count each document's bytes in repeated substrings of 400+ bytes, and hash the rest.

    Fifty words can be shorter than 400 bytes, so the remaining text is also searched for
    repeated ``passages`` of more than 50 words. These are reported but not removed.
    ``n_repeats`` counts both removed spans and repeated passages.
    """
    removed_bytes_sql = (
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    deduped = dedup_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        expr(removed_bytes_sql).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "spans",
        col("kept").alias("text"),
    )
    with_passages = find_repeated_passages(deduped, min_words=51)
    return with_passages.withColumn(
        "n_repeats", col("n_spans") + _array_size("passages")
    )


def hilbert_shards(
    spark: SparkSession, data_dir: Folder, n_shards: int = 24
) -> DataFrame:
    """Assign documents to shards of equal row count, clustered by language, source and size.

    Shards are contiguous ranges of one global sort order, so a shard cannot be added
    incrementally and ``grown_shard`` is always null.
    """
    metadata = read_documents(spark, data_dir).select(
        "doc_id",
        "lang",
        "source",
        (octet_length(text_bytes()).cast("long") + _ID_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
    )
    sharded = assign_shards(
        materialize(metadata, "metadata"), ["lang", "source", "size"], n_shards
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "curve_index",
    )


def simhash_groups(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Predict each document's language, holding out 25% from training to evaluate accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language_id.identify_languages(
        docs, language_id.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Return each document's pattern match counts by kind, match digest and all flagged spans."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(array_distinct(entries), ",")

    def count_by_kind(kind: str) -> Column:
        return _array_size(F.filter("secrets", lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    pattern_matches = F.filter("secrets", lambda span: span.kind != ENTROPY_KIND)
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_by_kind(pattern.kind) for pattern in PATTERNS),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Return each document's main quality metrics, failure bitmask and standard policy result."""
    return quality.apply_policy(
        quality.build_quality_metrics(read_documents(spark, data_dir))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def piece_encodings(
    spark: SparkSession, data_dir: Folder, tokenizer_dir: Folder | None = None
) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether the encoding round-trips."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    return encode_pieces(read_documents(spark, data_dir), model_path).select(
        "doc_id", _array_size("token_ids").alias("n_tokens"), "token_ids", "round_trip"
    )


def benchmark_overlap(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and hash the matched IDs."""
    docs = read_documents(spark, data_dir)
    benchmark = read_benchmark(spark, data_dir)
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: Folder,
    tokenizer_dir: Folder | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Return each document's token count and whether it exceeds the context length ``limit``."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    counts = count_tokens(read_documents(spark, data_dir), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def filter_interactions(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Report the removals and cost of five filters per source, for all 120 filter orderings."""
    return audit_filters(
        compute_filter_metrics(
            read_documents(spark, data_dir), read_labels(spark, data_dir)
        )
    )


def jaccard_groups(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Group documents linked by at least 80% Jaccard similarity over five-word shingles."""
    return find_similarity_groups(
        read_documents(spark, data_dir), shingle_words=5, min_percent=80
    )


def _array_size(array_col: Column | str) -> Column:
    return size(array_col).cast("long")
