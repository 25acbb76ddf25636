"""Helpers for applying Python functions to columns in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

T = TypeVar("T")


def make_row_udf(
    func: Callable[..., object], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to each row's values, passing nulls as None.

    Rows are converted to Python objects one at a time, so memory scales with the longest text, not
    the batch size. The closure of `func` is sent to the executors once, as a broadcast if large.
    """

    def process_batch(*columns: pa.Array) -> pa.Array:
        rows = ([scalar.as_py() for scalar in row] for row in zip(*columns))
        return pa.array([func(*row) for row in rows], return_type)

    return arrow_udf(process_batch, from_arrow_type(return_type))


def iter_chunks(
    items: Iterable[T], limit: int, size_fn: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Yield consecutive chunks of `items`, ending each once its total size reaches `limit`."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
