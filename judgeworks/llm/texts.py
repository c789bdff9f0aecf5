"""Text batches as flat NumPy arrays, so tasks can vectorise instead of looping over bytes or words."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from judgeworks.runtime.shipping import ship_package

BLOCK_BYTES = 1 << 20
_ARROW_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]


class Spans(NamedTuple):
    """Sorted byte ranges. Text ``i`` has spans ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Texts concatenated into one buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, treating null as empty."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offset_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def words(self) -> Spans:
        """Split the texts on ASCII whitespace and return the word spans."""
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def number(self, spans: Spans) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the spans. Returns each span's code and the dictionary of values."""
        n_spans = len(spans.starts)
        if not n_spans:
            return np.zeros(0, np.int64), pa.array([], pa.large_binary())
        # Interleave the spans and the gaps between them in one Arrow array, marking the gaps null.
        offsets = np.column_stack([spans.starts, spans.ends]).ravel()
        validity_bitmap = np.full(n_spans // 4 + 1, 0b01010101, np.uint8)
        buffers = [
            pa.py_buffer(array) for array in (validity_bitmap, offsets, self.data)
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), 2 * n_spans - 1, buffers
        ).dictionary_encode()
        codes = np.frombuffer(encoded.indices.buffers()[1], np.int32, len(encoded))[::2]
        return codes.astype(np.int64), encoded.dictionary


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    indices = (starts + sizes - sizes.cumsum()).repeat(sizes)
    indices += np.arange(len(indices))
    return indices


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each group of consecutive rows. Empty groups sum to 0."""
    dtype = np.result_type(values, np.int64)
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=dtype)
    return sums


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing step to unsigned 64-bit hashes."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sanitised_text() -> Column:
    """Return ``text`` with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def split_into_blocks(
    batches: Batches, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about ``block_bytes`` bytes of ``text``."""
    for batch in batches:
        byte_offsets = sizes_to_bounds(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        block_starts = np.flatnonzero(np.diff(byte_offsets // block_bytes, prepend=-1))
        for start, end in pairwise([*block_starts, len(batch)]):
            yield batch.slice(start, end - start)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to workers and cap Arrow batches at 4 MB unless a limit is already set.

    Both the JVM and the Python worker hold several off-heap copies of each batch of full texts.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_MAX_BATCH_BYTES_KEY, "4m")


def map_arrow_columns(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns in schema order."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused, and the next task may need this memory for NumPy instead.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each block of texts independently to produce the output columns."""
    return map_arrow_columns(
        df, lambda batches: map(func, split_into_blocks(batches)), schema
    )


def matrix_to_list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def list_column_to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)
