"""Helpers for applying vectorized functions to a column in size-bounded Arrow slices."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_SIZE = 1 << 20


def with_batch_columns(
    df: DataFrame,
    input_col: Column,
    output_ddl: str,
    batch_fn: Callable[[pa.Array], Sequence],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns declared in ``output_ddl``, replacing any with the same name.

    ``batch_fn`` takes a slice of ``input_col`` and returns one array per output column. No shuffle
    is needed, and only ``input_col`` is sent to the Python worker.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slices(batch, slice_size):
                results = zip(batch_fn(batch_slice), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Wrap the UDF in a generator (explode) so it is evaluated once. With a plain column, a
    # downstream filter would be rewritten in terms of ``input_col`` and evaluate the UDF again.
    result = explode(array(arrow_udf(process_batches, schema)(input_col)))
    struct_col = schema.names[0]
    output_cols = {name: col(struct_col)[name] for name in schema.names}
    return df.withColumn(struct_col, result).withColumns(output_cols)


def slices(values: pa.Array, max_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield slices of at most ``max_size`` bytes for strings, or ``max_size`` elements for lists.

    A value that exceeds the limit gets its own slice.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        )
        yield values[start:end]
        start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, end)`` into one array."""
    lengths = ends - starts
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets for an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def prepend_space(texts: pa.Array) -> pa.Array:
    """Cast each string to bytes and prepend a space. Null and empty strings become empty bytes."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    prefixes = pc.if_else(pc.equal(pc.binary_length(texts), 0), b"", b" ")
    return pc.binary_join_element_wise(prefixes, texts, b"")
