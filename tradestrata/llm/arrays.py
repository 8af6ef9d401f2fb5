"""Vectorised helpers for executors. They use Arrow buffers to avoid per-word Python objects."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


class HashedWords(NamedTuple):
    """The 64-bit hash and first eight bytes of each word, and the word count of each text."""

    hashes: np.ndarray
    heads: np.ndarray
    counts: np.ndarray


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return slices that group texts into batches of about ``max_bytes``, never splitting one."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` between consecutive offsets into one Arrow binary value."""
    buffers = [
        (offsets * values.itemsize).astype(np.int32),
        np.ascontiguousarray(values),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_segments(sizes: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return first * _HASH_MULTIPLIER + second


def hash_words(texts: pa.Array, is_word_byte: np.ndarray) -> HashedWords:
    """Hash every word in the texts; ``is_word_byte`` is a 256-entry boolean lookup table."""
    data, offsets = get_bytes_and_offsets(texts)
    in_word = np.concatenate([[False], is_word_byte.take(data), [False]])
    is_continuation = in_word[:-1] & in_word[1:]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~is_continuation)
    ends = np.flatnonzero(in_word[:-1] & ~is_continuation)

    # Read words in eight-byte chunks and hash each chunk with its distance from the word's end.
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    chunk_counts = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * positions_in_segments(
        chunk_counts
    )
    bytes_left = np.repeat(ends, chunk_counts) - chunk_starts
    chunks = uint64_view[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    word_offsets = sizes_to_offsets(chunk_counts)
    sums = np.cumsum(mix64(combine_hashes(bytes_left.view(np.uint64), chunks)))[
        word_offsets[1:] - 1
    ]
    hashes = np.diff(sums, prepend=np.uint64(0))
    return HashedWords(
        hashes, chunks[word_offsets[:-1]], np.diff(np.searchsorted(starts, offsets))
    )


def hash_prefixes(words: HashedWords, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and prefix hashes of words at least ``n_bytes`` long (maximum 8)."""
    indices = np.flatnonzero(words.heads > _LOW_BYTE_MASKS[n_bytes - 1])
    return indices, mix64(words.heads[indices] & _LOW_BYTE_MASKS[n_bytes])


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by a numeric key into one batch per key value."""
    pending, current_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        boundaries = (np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()
        for start, end in zip([0, *boundaries], [*boundaries, len(keys)], strict=True):
            if pending and keys[start] != current_key:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch[start:end])
            current_key = keys[start]
    if pending:
        yield pa.concat_batches(pending)


def list_array_to_matrix(lists: pa.Array) -> np.ndarray:
    """View an Arrow array of equal-length lists as a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
