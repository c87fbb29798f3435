"""Shared NumPy and Arrow utilities for processing texts in blocks of bounded size."""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays use tens of bytes per byte of text. At this block size they fit in the cache.
BLOCK_BYTES = 2**20

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_ANY_BYTE_BOUNDARY = re.compile(rb"(?s)(?=.)")


def encode_utf8(text: Column | str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` as an Arrow UDF to blocks of whole texts encoded by :func:`encode_utf8`."""

    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[block_slice]) for block_slice in iter_block_slices(texts)]
        )

    return F.arrow_udf(apply_to_blocks, return_type)(encode_utf8(text))


def iter_block_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over slices of whole texts, each at most ``BLOCK_BYTES`` excluding its first text."""
    ends = np.cumsum(np.asarray(pc.binary_length(texts)), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(ends // BLOCK_BYTES)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def starts_with_long_text(block: pa.Array) -> bool:
    """Return whether a block from :func:`iter_block_slices` starts with a text over ``BLOCK_BYTES``."""
    return len(byte_buffer(block[:1])[0]) > BLOCK_BYTES


def iter_chunks(
    block: pa.Array, boundary_pattern: re.Pattern = _ANY_BYTE_BOUNDARY
) -> Iterator[pa.Array]:
    """Split a block from :func:`iter_block_slices` into bounded chunks with one element per text.

    Only a block's first text can be oversized. Each chunk takes ``BLOCK_BYTES`` of it, plus any
    bytes that ``boundary_pattern`` matches to complete the last word. The other texts are empty in
    every chunk except the last.
    """
    data, offsets = byte_buffer(block)
    start, first_end = 0, offsets[:2].max()
    while boundary := boundary_pattern.match(data, start + BLOCK_BYTES, first_end):
        yield from_byte_buffer(data, offsets.clip(start, boundary.end()))
        start = boundary.end()
    yield from_byte_buffer(data, offsets.clip(start, len(data)))


def byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of :func:`byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, using replacement characters for invalid UTF-8."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def sum_by_offsets(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment delimited by ``offsets``, which must span all ``values``. Empty ones sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Look up the value of each query key in the sorted ``keys``, using ``default`` if missing."""
    if not len(keys):
        return np.full(query_keys.shape, default)
    indices = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which each output bit depends on all input bits."""
    mixed = values.astype(np.uint64) + HASH_MULTIPLIER
    for _ in range(2):
        mixed ^= mixed >> 31
        mixed *= HASH_MULTIPLIER
    return mixed ^ (mixed >> 29)


class RollingHash:
    """Polynomial rolling hash over arbitrary ranges of a sequence of well-mixed 64-bit values."""

    def __init__(self, values: np.ndarray) -> None:
        self._powers = np.cumprod(np.broadcast_to(HASH_MULTIPLIER, len(values) + 1))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[:-1], out=self._sums[1:])
        self._unscale = np.uint64(pow(int(self._powers[-1]), -1, 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a signed hash of each range's contents, independent of its position."""
        aligned = (self._sums[ends] - self._sums[starts]) * self._powers[-1 - starts]
        return mix64(aligned * self._unscale).view(np.int64)
