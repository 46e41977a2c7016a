"""Utilities for running NumPy code on size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Texts are processed in slices of about this size so that intermediate arrays fit in the CPU
# cache. A longer text is never split across slices.
SLICE_BYTES = 1 << 18

Columns = Mapping[str, np.ndarray | pa.Array]


def apply_batched(
    func: Callable[[pa.Array], pa.Array | list],
    column: Column | str,
    result_type: str,
    slice_size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a string or array column. It must return one result per value."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_to_slices(batch: pa.Array) -> pa.Array:
        chunks = slices(_sizes(batch), slice_size)
        return pa.concat_arrays(
            [pa.array(func(batch[chunk]), arrow_type) for chunk in chunks]
        )

    return arrow_udf(apply_to_slices, result_type)(column)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns that match ``schema``."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if (batch := pa.record_batch(dict(columns), schema=arrow_schema)).num_rows:
                yield batch

    return df.mapInArrow(map_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each slice of rows with a ``text`` column to any number of rows of ``schema``."""
    return map_batches(
        df, lambda batches: map(func, slice_text_batches(batches)), schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Repartition by an integer key and apply ``func`` to key-sorted batches of complete groups.

    Unlike ``applyInArrow``, this avoids one call per group, which matters when there are millions
    of tiny groups. The caller must split hot keys so that every group is bounded in size.
    """

    def rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            keys = batch[key].to_numpy()
            if last_group_start := int(np.searchsorted(keys, keys[-1])):
                yield pa.concat_batches([*pending, batch[:last_group_start]])
                pending = []
            pending.append(batch[last_group_start:])
        if pending:
            yield pa.concat_batches(pending)

    sorted_df = df.repartition(key).sortWithinPartitions(key)
    return map_batches(
        sorted_df, lambda batches: map(func, rebatch_by_group(batches)), schema
    )


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        yield from (
            batch[chunk] for chunk in slices(_sizes(batch["text"]), SLICE_BYTES)
        )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge batches into larger ones that exceed ``n_bytes`` by less than one input batch."""
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= n_bytes:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def encode_texts(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def decode_texts(texts: pa.Array) -> list[str]:
    """Return each text as a string. Null is treated as empty and malformed bytes become U+FFFD."""
    return [text.decode(errors="replace") for text in encode_texts(texts)]


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices that exceed ``target_size`` by less than one item."""
    bounds = [
        0,
        *(np.flatnonzero(np.diff(offsets(sizes)[:-1] // target_size)) + 1).tolist(),
        len(sizes),
    ]
    return map(slice, bounds, bounds[1:])


def offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return each item's start offset when concatenated, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers between consecutive bounds. An empty segment sums to zero."""
    return np.diff(offsets(values)[bounds])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Group flat values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)


def packed(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Like :func:`to_list_array`, but pack each list as binary, which Spark moves much faster."""
    buffers = [
        None,
        pa.py_buffer(offsets(sizes) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def unpack_arrays(
    binaries: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`packed`, returning the flat values and the list sizes."""
    large_binaries = binaries.cast(pa.large_binary())
    _, offset_buffer, data_buffer = large_binaries.buffers()
    bounds = np.frombuffer(
        offset_buffer, np.int64, large_binaries.offset + len(large_binaries) + 1
    )[large_binaries.offset :]
    values = np.frombuffer(data_buffer, np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, np.diff(bounds) // values.itemsize


def _sizes(values: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy() + 1
