"""Small corpora and helpers for the corpus operator tests. All text here is synthetic."""

import random
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import assert_same_rows, collect_rows

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "doc",
        "body",
        "key",
        "found",
        "spans",
        "_route",
        "dropped",
        "weight",
        "copy",
    ),
    *("split", "surplus", "word", "part", "mask", "node", "digest", "_found"),
)


def generate_text(
    seed,
    n_words,
    syllables=("ka", "to", "ri", "mu", "sé", "lo", "ne", "vi", "da", "pu"),
):
    """Generate a deterministic sequence of pseudo-words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_documents():
    """Return rows with nulls, blanks, duplicate rows and IDs, Unicode, and long texts and words."""
    shared = generate_text("shared", 90)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "\n\n"),
        (5, "One"),
        (6, f"{generate_text(6, 30)}\n{shared}\nshort"),
        (7, f"short\n  {shared.replace('ka', 'KA')}\t\n{generate_text(7, 30)}\n"),
        (8, f"{generate_text(8, 40)} {shared} {generate_text(-8, 40)}"),
        (9, generate_text(9, 100)),
        (9, generate_text(9, 100)),
        (10, generate_text(10, 20)),
        (10, f"{shared}\n{generate_text(10, 20)}"),
        (None, f"{shared}\nwithout any id at all"),
        (None, "without any id at all"),
        (None, None),
        (
            -3,
            "Ünïcödé İstanbul ΟΔΟΣ 日本語のテキスト、😀🫠 é a b  c\x00d \x1c\x85 it's",
        ),
        (2**62, "<|endoftext|> <s> ▁marked ▁ 12345 ,.;  twice  spaced "),
        (11, "a" * 3000),
        (12, "ab " * 1500),
        (13, "\n".join(generate_text(f"line {line}", 40) for line in range(300))),
    ]


def table(spark, folder, rows, schema=DOCUMENT_SCHEMA, files=2):
    """Write the rows to a multi-file Parquet table and return it as a DataFrame."""
    path = folder / uuid.uuid4().hex if folder.suffix != ".parquet" else folder
    path.mkdir(parents=True)
    for part in range(files):
        records = [dict(zip(schema.names, row)) for row in rows[part::files]]
        pq.write_table(pa.Table.from_pylist(records, schema), path / f"{part}.parquet")
    return spark.read.parquet(str(path))


def with_conflicting_columns(docs):
    return docs.selectExpr("*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS))


def assert_documents(actual, expected):
    """Assert that the IDs and texts match and that the conflicting columns are unchanged."""
    assert actual.columns == [*DOCUMENT_SCHEMA.names, *CONFLICTING_COLUMNS]
    assert_same_rows(
        collect_rows(actual),
        [(*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in expected],
    )


def read_stored_rows(folder, name="documents", columns=DOCUMENT_SCHEMA.names):
    arrow_table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def query_corpus(folder, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels"):
            if Path(folder, f"{name}.parquet").exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
                )
        return connection.execute(sql).fetchall()
