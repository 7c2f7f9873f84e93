"""End-to-end tests that every pipeline stage takes effect and clean documents are preserved."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from reviewdesk.llm.queries import SENTENCEPIECE_MODEL_FILE
from reviewdesk.llm.sources import resolve_tokenizer_path
from reviewdesk.sources.files import glob_paths
from reviewdesk.sources.scratch import CHECKPOINT_DIR_KEY, materialize
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, table
from tests.support import collect_rows

BENCHMARK_PASSAGE = generate_text("item", 15)


@pytest.fixture
def folder(spark, tmp_path):
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    table(spark, tmp_path / "benchmark.parquet", [(1, BENCHMARK_PASSAGE)], schema)
    return tmp_path


def run_pipeline_and_decode(spark, data_dir, rows):
    schema = DOCUMENT_SCHEMA.append(pa.field("lang", pa.string()))
    table(spark, data_dir / "documents.parquet", [(*row, "kt") for row in rows], schema)
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    encoded = collect_rows(
        corpus_pipeline.run(spark, str(data_dir)), "doc_id", "token_ids"
    )
    return {doc_id: processor.decode(ids) for doc_id, ids in encoded}


def test_removes_duplicate_non_linguistic_and_contaminated_text(spark, folder):
    footer = generate_text("footer", 8)
    long_text = generate_text(4, 3000)
    rows = [
        (1, f"{generate_text(1, 40)}\n{footer}"),
        (2, f"{generate_text(2, 40)}\n{footer}"),
        (3, "12345 67890"),
        (4, long_text),
        (5, f"{long_text} kato"),
        (6, f"{generate_text(6, 20)} {BENCHMARK_PASSAGE} {generate_text(7, 20)}"),
    ]
    assert run_pipeline_and_decode(spark, folder, rows) == {
        1: rows[0][1],
        2: generate_text(2, 40),
        4: long_text,
    }


def test_multiline_duplicates_keep_one_full_copy_and_no_empty_documents(spark, folder):
    lines = [generate_text(f"line {n}", 30) for n in range(60)]
    zw_syllables = ("zub", "wex")
    rows = [(1, "\n".join(lines), "kt"), (2, "\n".join(lines), "kt")]
    rows += [(3, "\n".join([*lines[:-1], f"{lines[-1]} kato"]), "kt")]
    rows += [
        (4, generate_text(4, 50, zw_syllables), "zw"),
        (5, generate_text(5, 50, zw_syllables), None),
    ]
    table(
        spark,
        folder / "documents.parquet",
        rows,
        DOCUMENT_SCHEMA.append(pa.field("lang", pa.string())),
    )
    pattern = f"{spark.conf.get(CHECKPOINT_DIR_KEY)}/*/*"
    checkpoints_before = set(glob_paths(spark, pattern))
    encoded = collect_rows(
        corpus_pipeline.run(spark, str(folder)), "doc_id", "lang", "token_ids"
    )
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    assert sorted((n, processor.decode(ids), lang) for n, lang, ids in encoded) == [
        rows[0],
        (3, f"{lines[-1]} kato", "kt"),
        rows[3],
        (5, rows[4][1], "zw"),
    ]
    assert (
        len(set(glob_paths(spark, pattern)) - checkpoints_before) == 1
    ), "only the result is still stored"


def test_empty_table(spark, folder):
    assert run_pipeline_and_decode(spark, folder, []) == {}


def test_stages_preserve_schema_on_edge_cases(spark, folder, odd_docs):
    docs = odd_docs.withColumns(
        {"lang": when(col("doc_id") > 7, "kt"), "n_chars": lit(-1)}
    )
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(folder)), name)
        assert docs.dtypes == expected_dtypes
    output_rows = collect_rows(docs, "text", "n_chars")
    assert len(output_rows) > 8 and all(
        len(text) == n_chars for text, n_chars in output_rows
    )
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    for input_df in (docs, odd_docs.withColumn("lang", lit("kt"))):
        encoded = collect_rows(
            corpus_pipeline.encode(spark, input_df, str(folder)), "token_ids"
        )
        non_blank_texts = [
            text
            for (text,) in collect_rows(input_df, "text")
            if (text or "").encode().strip()
        ]
        assert sorted(ids for (ids,) in encoded) == sorted(
            processor.encode(non_blank_texts)
        )
