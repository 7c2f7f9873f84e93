"""Join per-row results back to their input splits without shuffling the text.

A *row locator* consists of a ``split``, which identifies a range of rows in one Parquet file, and
the ``row`` index in that file. Locators don't depend on how Spark assigns files to tasks.
Results are written partitioned by split, and a task that scans texts reads only the partitions
for its own splits. This needs no broadcast, works the same at any scale, and tolerates the loss
of any executor.

Tasks read those partitions with PyArrow, so ``spark.checkpoint.dir`` must be a mounted directory
or on HDFS, S3, GCS or Azure storage, with credentials that are also available to PyArrow.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, floor, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from reviewdesk.llm.batches import find_run_offsets
from reviewdesk.sources.files import resolve_hadoop_path
from reviewdesk.sources.scratch import materialize, scratch_path

ROW_LOCATOR_COLUMNS = ("split", "row")

# Rows per split. A task holds the results of one split in memory at a time.
SPLIT_ROWS = 1 << 14


@dataclass(frozen=True)
class SplitTable:
    """A Parquet table partitioned by split, which tasks can read one split at a time."""

    uri: str
    schema: pa.Schema

    def read(self, split: int) -> pa.Table:
        """Read the rows of one split, in no particular order."""
        file_system, root = fs.FileSystem.from_uri(self.uri)
        files = file_system.get_file_info(
            fs.FileSelector(f"{root}/split={split}", allow_not_found=True)
        )
        if not files and file_system.get_file_info(root).type != fs.FileType.Directory:
            raise FileNotFoundError(f"this executor cannot see {self.uri}")
        tables = [self.schema.empty_table()]
        for path in (file.path for file in files if file.extension == "parquet"):
            with pq.ParquetFile(path, filesystem=file_system) as parquet_file:
                tables.append(parquet_file.read(use_threads=False).cast(self.schema))
        return pa.concat_tables(tables).combine_chunks()

    def beside(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Left join each batch to the stored columns by row locator; unmatched rows get nulls."""
        for split, split_batches in group_by_split(batches):
            lookup = self.read(split)
            for batch in split_batches:
                matched = lookup.drop_columns("row").take(
                    pc.index_in(batch["row"], lookup["row"])
                )
                columns = [
                    *batch.columns,
                    *(column.combine_chunks() for column in matched.columns),
                ]
                yield pa.record_batch(
                    columns, [*batch.column_names, *matched.column_names]
                )


def with_row_locators(docs: DataFrame) -> DataFrame:
    """Add row locators, nesting the original columns in the struct ``doc`` to avoid name clashes.

    Any input other than projections and filters over one Parquet table is materialized first.
    """
    if not _is_parquet_scan(docs):
        docs = materialize(docs, "documents")
    metadata = docs.metadataColumn("_metadata")
    row = metadata["row_index"]
    split = xxhash64(metadata["file_path"], floor(row / SPLIT_ROWS))
    return docs.select(split.alias("split"), row.alias("row"), struct("*").alias("doc"))


def store_by_split(rows: DataFrame, label: str) -> SplitTable:
    """Write ``rows`` to a scratch table partitioned by ``split``."""
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.hint("rebalance", "split").write.partitionBy("split").parquet(path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    scheme = uri.getScheme().replace("s3a", "s3")
    schema = to_arrow_schema(rows.drop("split").schema.toNullable())
    return SplitTable(
        f"{scheme}://{uri.getAuthority() or ''}{quote(uri.getPath())}", schema
    )


def join_by_row_locator(located_docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``located_docs`` to ``results``, which must have at most one row per locator.

    ``located_docs`` is not shuffled, and only its locators pass through Python. A step that
    already runs Python can avoid a second worker by calling :meth:`SplitTable.beside` directly.
    """
    results_table = store_by_split(results, "findings")

    @arrow_udf(results.drop(*ROW_LOCATOR_COLUMNS).schema.toNullable())
    def look_up(locators: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in results_table.beside(
            pa.record_batch(list(arrays), ROW_LOCATOR_COLUMNS) for arrays in locators
        ):
            yield batch.drop_columns(list(ROW_LOCATOR_COLUMNS)).to_struct_array()

    # Mark the UDF nondeterministic, or Spark would evaluate it again for any filter on its output.
    lookup_udf = look_up.asNondeterministic()
    return located_docs.withColumn("_found", lookup_udf(*ROW_LOCATOR_COLUMNS)).select(
        *located_docs.columns, "_found.*"
    )


def group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by ``split``, yielding each split with its batch slices."""
    slices = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(find_run_offsets(batch["split"].to_numpy()))
    )
    return groupby(slices, key=lambda batch_slice: batch_slice["split"][0].as_py())


def _is_parquet_scan(docs: DataFrame) -> bool:
    """Check whether each row maps deterministically to a distinct row of a Parquet file."""
    plan = docs._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation":
        return False
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        return False
    # Detect files passed to the reader more than once: only the DataFrame deduplicates its list.
    return len(plan.relation().inputFiles()) == len(docs._jdf.inputFiles())
