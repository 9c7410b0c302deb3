"""Helpers for vectorized text processing in Python tasks with bounded memory."""

import ctypes
import platform
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_SLICE_BYTES = 2**21
_ROW_OVERHEAD_BYTES = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = 2_000_000

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` while leaving as much executor memory as possible to the JVM.

    Sets a small Arrow batch size on the session if none is configured, since both the JVM and the
    Python worker hold several copies of each batch.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, str(_BATCH_SIZE))

    def process_batches(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused across tasks and would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()
        if platform.libc_ver()[0] == "glibc":
            ctypes.CDLL(None).malloc_trim(0)

    return df.mapInArrow(process_batches, schema)


def map_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Sequence],
    output_ddl: str,
) -> DataFrame:
    """Replace `input_cols` with the columns returned by `func`, whose schema is `output_ddl`.

    `func` takes and returns one array per column. It is called on slices of a few megabytes,
    measured on the first input column, which must hold strings or lists. Rows are never split.
    """
    # Rename columns to their positions, because Spark's Python APIs mishandle dots in names.
    positional_df = df.toDF(*map(str, range(len(df.columns))))
    input_names = [str(df.columns.index(name)) for name in input_cols]
    passthrough_schema = positional_df.drop(*input_names).schema
    output_schema = StructType.fromDDL(output_ddl)
    schema = StructType([*passthrough_schema, *output_schema])

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in iter_batch_slices(batch, input_names[0]):
                outputs = func(*chunk.select(input_names).columns)
                yield pa.record_batch(
                    [*chunk.select(passthrough_schema.names).columns, *outputs],
                    schema.names,
                )

    return map_batches(positional_df, process_batches, schema).toDF(
        *df.drop(*input_cols).columns, *output_schema.names
    )


def iter_batch_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows that each hold a few megabytes of `column`."""
    if pa.types.is_list(batch[column].type):
        row_bytes = 4 * np.diff(get_list_offsets(batch[column]))
    else:
        row_bytes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
    boundaries = (
        np.flatnonzero(
            np.diff(np.cumsum(row_bytes + _ROW_OVERHEAD_BYTES) // _SLICE_BYTES)
        )
        + 1
    )
    for start, end in pairwise([0, *boundaries, len(batch)]):
        if end > start:
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of each list within `lists.flatten()`."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` between consecutive offsets. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `strings` and their offsets, treating nulls as empty."""
    binary = strings.cast(pa.large_binary()).fill_null(b"")
    single_list = to_list_array(binary, np.array([0, len(binary)]))
    joined = pc.binary_join(single_list, pa.scalar(b"", binary.type))
    offsets = lengths_to_offsets(pc.binary_length(binary).to_numpy())
    return np.frombuffer(joined[0].as_buffer(), np.uint8), offsets


class TokenizedTexts:
    """Texts split on ASCII whitespace and dictionary-encoded, so each word is processed only once.

    Attributes:
        distinct: The vocabulary of unique words.
        codes: All words of all texts in order, as indices into `distinct`.
        offsets: The boundaries of each text within `codes`.
        counts: The number of words in each text.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(non_empty).dictionary_encode()
        self.distinct = encoded.dictionary.cast(pa.string())
        self.codes = encoded.indices.to_numpy()
        self.offsets = lengths_to_offsets(non_empty)[get_list_offsets(token_lists)]
        self.counts = np.diff(self.offsets)

    def totals(self, values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum `values` over the words of each text, given one value per word in `distinct`."""
        return segment_sums(np.asarray(values).take(self.codes), self.offsets)
