"""Helpers for Arrow UDFs whose working memory depends on the largest value rather than Spark's batch size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20


def map_slices(
    col: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the column in slices of a few megabytes. It must return one result per input value."""

    @F.arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, _iter_slices(batch))
            # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so that Spark does not inline it into every downstream filter on its result.
    return apply_to_slices.asNondeterministic()(col)


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    if len(values) <= 1 or values.nbytes <= SLICE_BYTES:
        yield values
    else:
        mid = len(values) // 2
        yield from _iter_slices(values[:mid])
        yield from _iter_slices(values[mid:])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each element, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
