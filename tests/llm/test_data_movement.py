"""Tests that the operators shuffle and write only a small fraction of a mostly unique corpus."""

import random
from base64 import b64encode
from pathlib import Path

import pyarrow as pa
import pytest

from reviewdesk.llm.decontamination import drop_contaminated, find_contamination
from reviewdesk.llm.line_dedup import drop_shared_lines
from reviewdesk.llm.simhash import drop_near_duplicates
from reviewdesk.llm.substring_dedup import drop_repeated_substrings
from tests.llm.corpus import table

N_TEXTS = 200


def generate_random_text(seed, n_lines):
    """Generate lines of random words that compress poorly with any codec."""
    rng = random.Random(seed)
    lines = (b64encode(rng.randbytes(1500), b" x").decode() for _ in range(n_lines))
    return "\n".join(lines)


def get_task_byte_totals(spark):
    """Return the cumulative shuffle write bytes and output bytes across all tasks."""
    source = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
    )
    counters = source.head().metricRegistry().getCounters()
    return [
        counters[name].getCount() for name in ("shuffleBytesWritten", "bytesWritten")
    ]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rows = [(n, generate_random_text(n % (N_TEXTS - 1), 25)) for n in range(N_TEXTS)]
    return table(spark, tmp_path_factory.mktemp("unique"), rows)


@pytest.fixture(scope="module")
def benchmark(spark, tmp_path_factory):
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    first_lines = [(n, generate_random_text(n, 1)) for n in range(9)]
    return table(spark, tmp_path_factory.mktemp("items"), first_lines, schema)


OPERATORS = {
    "lines": lambda docs, _: drop_shared_lines(docs).filter("text != ''"),
    "substrings": lambda docs, _: drop_repeated_substrings(docs, 4000).filter(
        "text != ''"
    ),
    "near duplicates": lambda docs, _: drop_near_duplicates(docs),
    "leaks": lambda docs, items: drop_contaminated(
        docs, items.limit(1), max_index_bytes=128
    ),
    "overlap": lambda docs, items: find_contamination(
        docs, items, max_index_bytes=1024
    ).filter("NOT array_contains(item_ids, '1')"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_unchanged_texts_are_not_shuffled_or_materialized(
    spark, corpus, benchmark, name
):
    corpus_bytes = sum(
        Path(file.removeprefix("file:")).stat().st_size for file in corpus.inputFiles()
    )
    baseline = get_task_byte_totals(spark)
    assert N_TEXTS - 2 <= len(OPERATORS[name](corpus, benchmark).collect()) < N_TEXTS
    shuffled, written = (
        after - before for after, before in zip(get_task_byte_totals(spark), baseline)
    )
    assert 0 < shuffled < corpus_bytes / 8 and 0 < written < corpus_bytes / 8
