"""Pipeline that turns raw documents into token ids for training.

Every stage takes the session, the previous stage's output and the input table directory.
All but the last preserve their input columns and handle edge cases as described in
:mod:`reviewdesk.llm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from reviewdesk.llm import language_id
from reviewdesk.llm.decontamination import drop_contaminated
from reviewdesk.llm.line_dedup import drop_shared_lines
from reviewdesk.llm.piece_coding import encode_pieces
from reviewdesk.llm.queries import SENTENCEPIECE_MODEL_FILE
from reviewdesk.llm.simhash import drop_near_duplicates
from reviewdesk.llm.sources import (
    read_benchmark,
    read_documents,
    resolve_tokenizer_path,
)
from reviewdesk.sources.scratch import RollingCheckpoint


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on ``lang`` and drop texts with no letters or no likely language.

    Labels may be missing or wrong, so ``lang`` is overwritten with the predicted language.
    """
    return language_id.filter_by_language(
        docs, language_id.train_language_model(docs), into="lang"
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines seen in an earlier document and update ``n_chars`` if present. Keeps all rows."""
    deduped_df = drop_shared_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of near duplicates. Texts without words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``lang``, ``token_ids``, round-trip check and token count.

    Texts that are blank after line deduplication have nothing to train on and are dropped.
    """
    non_blank_df = docs.filter(col("text").rlike(r"\S"))
    encoded_df = encode_pieces(
        non_blank_df,
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
        carried=["doc_id", "lang"],
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is saved to the shared checkpoint directory and deleted once the next
    stage completes.
    """
    docs = read_documents(spark, sf_dir)
    checkpoint = RollingCheckpoint(spark)
    for name, stage in STAGES:
        with checkpoint.step(name) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
