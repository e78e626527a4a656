"""Helpers for tasks that process Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches until each holds at most `max_bytes` or a single row, skipping empty batches."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            midpoint = batch.num_rows // 2
            yield from split_batches(
                (batch.slice(0, midpoint), batch.slice(midpoint)), max_bytes
            )
        elif batch.num_rows:
            yield batch


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Spark keeps idle Python workers, which count toward executor memory."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def with_memory_release(
    map_fn: Callable[..., Iterator[pa.RecordBatch]], **kwargs: object
) -> Callable:
    """Wrap `map_fn` for `mapInArrow`, binding `kwargs` and releasing memory when the task finishes."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map_fn(batches, **kwargs)
        release_memory()

    return wrapper


def list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array from one or more NumPy arrays of the same dtype."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list. The column must have no nulls."""
    combined = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return combined.flatten().to_numpy(), combined.value_lengths().to_numpy().astype(
        np.int64
    )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
