"""Executor-side Arrow and NumPy array helpers that keep a task's memory use independent of its input size."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_SIZE = 1 << 19
# For steps that build a large lookup table for every chunk.
LARGE_CHUNK_SIZE = 1 << 21


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the element count of each list or the byte length of each string. Nulls have length 0."""
    length_fn = (
        pc.list_value_length if hasattr(values.type, "value_type") else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def get_string_bytes(strings: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of all ``strings``."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array with one field each."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def chunks(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield slices of about ``size`` bytes or elements, without splitting any value."""
    chunk_ids = lengths_to_offsets(get_lengths(values))[:-1] // size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    yield from (slice(start, end) for start, end in pairwise([*starts, len(values)]))
    # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning the flattened words and the word count per text."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = parts.flatten()
    is_word = get_lengths(words) > 0
    return words.filter(is_word), np.diff(
        lengths_to_offsets(is_word)[lengths_to_offsets(get_lengths(parts))]
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


def hash_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all ``width``-word shingles and the count per text. A shorter text is one shingle."""
    pad_offsets = np.arange(len(word_counts)) * (width - 1)
    padded = np.zeros(
        len(word_hashes) + (len(word_counts) + 1) * (width - 1), np.uint64
    )
    padded[np.arange(len(word_hashes)) + np.repeat(pad_offsets, word_counts)] = (
        word_hashes
    )
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        shingles = mix64(shingles + padded[shift : shift + len(shingles)])
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return (
        shingles[
            np.repeat(
                lengths_to_offsets(word_counts)[:-1] + pad_offsets, shingle_counts
            )
            + positions_in_runs(shingle_counts)
        ],
        shingle_counts,
    )


def sorted_unique_per_run(
    values: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the distinct values of each consecutive run in ascending order."""
    for start, end in pairwise(lengths_to_offsets(lengths).tolist()):
        run = np.sort(values[start:end])
        is_new = np.ones(len(run), bool)
        is_new[1:] = run[1:] != run[:-1]
        yield run[is_new]


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component, given edges ``left``-``right``."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root
