"""Helpers for running NumPy code on Arrow batches in slices of bounded size."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Built = TypeVar("Built")

# Intermediate arrays use tens of bytes per byte of text, so limit how much text a worker processes at once.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048


def chunk_by_size(
    sizes: np.ndarray, max_size: int, max_rows: int | None = None
) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        stop = min(stop, start + max_rows) if max_rows else stop
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row slice, texts)`` chunks without splitting any text, replacing nulls with empty strings."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for row_slice in chunk_by_size(sizes, slice_bytes, SLICE_ROWS):
        yield row_slice, texts[row_slice].fill_null("").cast(pa.string())


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``kernel`` to slices of valid UTF-8 text. Other columns stay in the JVM."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(chunk) for _, chunk in iter_text_slices(texts)])

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and evaluate it twice.
    udf = F.arrow_udf(apply, result_type).asNondeterministic()
    return lambda text: udf(F.make_valid_utf8(text))


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.Array], dict],
    added_schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns in ``added_schema``, which ``kernel`` returns by name for each text slice."""
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    names = [field.name for field in passthrough_fields]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"], slice_bytes):
                yield pa.record_batch(
                    {name: batch[name][row_slice] for name in names} | kernel(texts)
                )

    return df.mapInArrow(
        apply,
        ", ".join(
            [
                *(f"{f.name} {f.dataType.simpleString()}" for f in passthrough_fields),
                added_schema,
            ]
        ),
    )


def broadcast_lazy_singleton(
    spark: SparkSession, factory: Callable[..., Built], *data
) -> Callable[[], Built]:
    """Broadcast plain ``data`` of bounded size and return a getter that caches ``factory(*data)`` per Python worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_instance() -> Built:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["data"])
        return state["built"]

    return get_instance


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start, ..., start + size - 1`` of all spans."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array. The input must not contain nulls."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment of ``values``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.view(np.uint8))],
    )


def from_binary_array(
    array: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a null-free string or binary array as a flat ``dtype`` array, with each row's offsets."""
    array = array.cast(pa.binary())
    _, offsets_buffer, data_buffer = array.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int32, len(array) + 1, 4 * array.offset
    ).astype(np.int64)
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
