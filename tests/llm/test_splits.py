"""Tests that row locators join results to their source rows for any input plan or partitioning."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit

from reviewdesk.llm import splits
from reviewdesk.llm.splits import (
    ROW_LOCATOR_COLUMNS,
    SplitTable,
    join_by_row_locator,
    with_row_locators,
)
from tests.support import get_executed_plan, collect_rows, session_settings

ROWS = [(n, "x" * (n % 7)) for n in range(200)]

INPUTS = {
    "filtered": lambda docs: docs.filter("doc_id % 3 > 0").withColumn(
        "_metadata", lit(1)
    ),
    "doubled": lambda docs: docs.union(docs),
    "read twice": lambda docs: docs.sparkSession.read.parquet(*docs.inputFiles() * 2),
    "exploded": lambda docs: docs.withColumn("copy", explode(lit([1, 1]))),
    "shuffled": lambda docs: docs.repartition(5),
    "in memory": lambda docs: docs.sparkSession.range(9).selectExpr(
        "id AS doc_id", "'x' AS text"
    ),
}


def attach_even_ids(located_df):
    return join_by_row_locator(
        located_df,
        located_df.filter("doc.doc_id % 2 = 0").select(
            *ROW_LOCATOR_COLUMNS, "doc.doc_id"
        ),
    )


def assert_even_ids_attached(joined_df):
    pairs = collect_rows(joined_df, "doc.doc_id", "doc_id")
    assert pairs and all(
        joined_id == (None if doc_id % 2 else doc_id) for doc_id, joined_id in pairs
    )


@pytest.mark.parametrize("kind", INPUTS)
def test_row_locators_are_unique(make_docs, monkeypatch, kind):
    monkeypatch.setattr(splits, "SPLIT_ROWS", 32)
    docs = INPUTS[kind](make_docs(ROWS))
    located_df = with_row_locators(docs)
    assert len(set(collect_rows(located_df, *ROW_LOCATOR_COLUMNS))) == docs.count()
    assert_even_ids_attached(attach_even_ids(located_df))


def test_parquet_input_is_not_copied_or_shuffled(make_docs):
    docs = (
        make_docs(ROWS).filter("doc_id > 5").selectExpr("doc_id", "upper(text) AS text")
    )
    joined_df = attach_even_ids(with_row_locators(docs))
    assert sorted(joined_df.inputFiles()) == sorted(docs.inputFiles())
    assert "Exchange" not in get_executed_plan(joined_df)


def test_row_locators_are_stable_when_partitioning_changes(
    spark, make_docs, tmp_path, monkeypatch
):
    monkeypatch.setattr(splits, "scratch_path", lambda *_: str(tmp_path / "with space"))
    joined_df = attach_even_ids(with_row_locators(make_docs(ROWS, files=5)))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_even_ids_attached(joined_df.coalesce(1))


def test_missing_directory_raises_instead_of_reading_as_empty(tmp_path):
    schema = pa.schema({"row": pa.int64()})
    assert len(SplitTable(tmp_path.as_uri(), schema).read(1)) == 0
    with pytest.raises(FileNotFoundError):
        SplitTable((tmp_path / "elsewhere").as_uri(), schema).read(1)
