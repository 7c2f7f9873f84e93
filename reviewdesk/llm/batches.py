"""Helpers for vectorized processing of Arrow text batches in size-bounded slices."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from reviewdesk.session import held_setting

MAX_SLICE_BYTES = 8 << 20
_SPLIT_BYTES = 1 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int = 1 << 20
) -> AbstractContextManager:
    """Limit Arrow batches sent to Python to about ``max_bytes`` for jobs run in this context.

    Buffers of that size are reused, whereas larger ones are reallocated by every task.
    """
    return held_setting(spark, _ARROW_BATCH_BYTES_CONF, str(max_bytes))


def release_memory() -> None:
    """Release unused memory to the OS. Reused workers would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_bytes(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized value gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start, consumed_bytes = 0, 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, consumed_bytes + max_bytes, "right")),
        )
        yield slice(start, stop)
        start = stop
        consumed_bytes = end_offsets[stop - 1]


def map_texts(
    texts: Column,
    mapper_factory: Callable[[], Callable[[pa.Array], pa.Array | Iterator[pa.Array]]],
    return_type: pa.DataType,
    slice_bytes: int = MAX_SLICE_BYTES,
    just_once: bool = False,
) -> Column:
    """Map each text to one value with an Arrow UDF, calling ``mapper_factory`` once per task.

    ``just_once`` marks the UDF as nondeterministic so that Spark does not evaluate it again
    for a filter on its result.
    """

    @arrow_udf(from_arrow_type(return_type))
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        mapper = mapper_factory()
        for batch in batches:
            for row_slice in slice_by_bytes(batch, slice_bytes):
                values = mapper(batch[row_slice])
                yield from [values] if isinstance(values, pa.Array) else values
                del values
                release_memory()

    return (map_batches.asNondeterministic() if just_once else map_batches)(texts)


def flat_map_texts(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Sequence[tuple]],
    output_schema: pa.Schema,
    preprocess: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> DataFrame:
    """Apply ``func`` to each row's ``input_cols`` and emit one row per returned tuple.

    The output has the remaining columns of ``df`` followed by ``output_schema``. The first input
    column is the text, and numeric arrays are passed as NumPy arrays. Each task's batches first
    go through ``preprocess``, which may drop rows or add input columns.
    """
    passthrough_fields = [field for field in df.schema if field.name not in input_cols]
    passthrough_cols = [field.name for field in passthrough_fields]

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in preprocess(batches):
            for chunk in (
                batch[row_slice] for row_slice in slice_by_bytes(batch[input_cols[0]])
            ):
                results = list(
                    map(func, *(_to_python_values(chunk[name]) for name in input_cols))
                )
                parent_indices = np.repeat(
                    np.arange(len(results)), [len(result) for result in results]
                )
                values = pa.array(
                    [value for result in results for value in result],
                    pa.struct(output_schema),
                )
                columns = [
                    *(chunk[name].take(parent_indices) for name in passthrough_cols),
                    *values.flatten(),
                ]
                yield pa.record_batch(
                    columns, names=[*passthrough_cols, *output_schema.names]
                )

    return df.mapInArrow(
        flat_map_batches,
        StructType([*passthrough_fields, *from_arrow_schema(output_schema)]),
    )


def _to_python_values(column: pa.Array) -> list:
    if pa.types.is_list(column.type):
        return [cell.values.to_numpy() for cell in column]
    return column.to_pylist()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their start offsets, plus a final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split UTF-8 texts before each space that follows a character known not to be whitespace.

    Returns all the parts, and the index of each text's first part followed by the total part
    count. An empty text has no parts.
    """
    data, offsets = flatten_bytes(texts)
    space_indices = np.flatnonzero(data == 0x20)
    prev1, prev2, prev3 = (
        data.take(space_indices - lag, mode="clip") for lag in (1, 2, 3)
    )
    # All non-ASCII whitespace and the word boundary marker U+2581 have lead byte C2, E1, E2 or E3.
    follows_non_space = (prev1 > 0x20) & (prev1 < 0x7F)
    follows_non_space |= (prev2 >= 0xC3) & (prev2 <= 0xDF)
    follows_non_space |= (prev3 == 0xE0) | (prev3 >= 0xE4) & (prev3 <= 0xEF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices[follows_non_space]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    parts = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return parts, np.searchsorted(boundaries, offsets)


def dictionary_encode_parts(
    texts: pa.Array,
) -> tuple[pa.Array, list[tuple[slice, np.ndarray, np.ndarray]]]:
    """Dictionary-encode the parts produced by :func:`split_before_spaces`, in small chunks of texts.

    Returns the shared dictionary and, for each chunk, its row slice, the dictionary index of
    each part, and the offset of each text's first part.
    """
    slices = list(slice_by_bytes(texts, _SPLIT_BYTES))
    splits = (split_before_spaces(texts[row_slice]) for row_slice in slices)
    encoded_chunks, part_offsets = zip(
        *((parts.dictionary_encode(), offsets) for parts, offsets in splits)
    )
    unified_chunks = pa.chunked_array(encoded_chunks).unify_dictionaries().chunks
    part_ids = (chunk.indices.to_numpy() for chunk in unified_chunks)
    return unified_chunks[0].dictionary, list(zip(slices, part_ids, part_offsets))


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sum_by_offsets(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between each pair of consecutive offsets. Empty segments sum to 0."""
    is_non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros(len(is_non_empty), values.dtype)
    sums[is_non_empty] = np.add.reduceat(values, offsets[:-1][is_non_empty])
    return sums
