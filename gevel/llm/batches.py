"""Utilities for processing Arrow batches of text inside a task with bounded memory."""

import gc
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gevel.session import use_small_arrow_batches

_SLICE_BYTES = 2 << 20
_MEMO_BYTES = 24 << 20


def release_memory_after(results: Iterator) -> Iterator:
    """Yield a task's results, then release unused memory, since the Python worker is reused for the next task."""
    yield from results
    gc.collect()
    pa.default_memory_pool().release_unused()


def map_batches(rows: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow`` with small batches and memory cleanup, to suit low-memory executors."""
    use_small_arrow_batches(rows.sparkSession)
    return rows.mapInArrow(lambda batches: release_memory_after(func(batches)), schema)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], columns: Iterable[str] = ("text",)
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with a few megabytes in the text columns. Individual texts are never split."""
    for batch in batches:
        sizes = sum(pc.binary_length(batch[name]).to_numpy() for name in columns)
        slice_ids = np.cumsum(sizes, dtype=np.int64) // _SLICE_BYTES
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes between consecutive offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within its segment, given the segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


class WordCache:
    """Memoize a vectorized function from words to values. Each word is computed once until the cache fills and resets."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._forget()

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._values.nbytes > _MEMO_BYTES:
            self._forget()
        encoded = words.cast(pa.large_binary()).dictionary_encode()
        # Build the hash table on the batch's words and probe it with the cached words, as the batch side is far smaller.
        codes = pc.index_in(self._words, encoded.dictionary)
        cached_codes = codes.drop_null().to_numpy()
        new_codes = np.flatnonzero(
            np.bincount(cached_codes, minlength=len(encoded.dictionary)) == 0
        )
        new_words = encoded.dictionary.take(new_codes)
        new_values = self._compute(new_words)

        values = pa.concat_arrays(
            [*self._values.filter(codes.is_valid()).chunks, new_values]
        )
        self._words = pa.chunked_array([*self._words.chunks, new_words])
        self._values = pa.chunked_array([*self._values.chunks, new_values])
        return values.take(
            np.argsort(np.concatenate([cached_codes, new_codes]))[
                encoded.indices.to_numpy()
            ]
        )

    def _forget(self) -> None:
        self._words = pa.chunked_array([[]], pa.large_binary())
        self._values = pa.chunked_array([self._compute(self._words.chunk(0))])
