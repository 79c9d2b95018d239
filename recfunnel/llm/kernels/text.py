"""Vectorized byte- and word-level operations on a batch of texts stored in a single buffer."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive whole texts, each exceeding ``target_bytes`` by at most one text."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)
    byte_offsets = np.cumsum(lengths) - lengths
    slice_starts = np.flatnonzero(
        np.diff(byte_offsets // target_bytes, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(texts)]))


def to_utf8_buffer(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, each followed by ``terminator``, and their n + 1 boundary offsets."""
    texts = texts.cast(pa.large_binary())
    if terminator:
        texts = pc.binary_join_element_wise(
            texts, pa.scalar(terminator, texts.type), pa.scalar(b"", texts.type)
        )
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into an Arrow binary array without copying it."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def make_translation_table(mapping: dict[bytes, int], default: int = 0) -> bytes:
    """Build a lookup table for ``translate`` that maps every byte of each key to that key's value."""
    table = bytearray([default]) * 256
    for key_bytes, value in mapping.items():
        for byte in key_bytes:
            table[byte] = value
    return bytes(table)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Replace each byte with its entry in ``table``."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always true."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span's full contents, read in 8-byte chunks."""
    chunks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = splitmix64(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    counts = (lengths[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(np.ones_like(counts), counts)
    remaining = np.repeat(lengths[long_spans], counts) - offsets
    tail_chunks = (
        chunks[np.repeat(starts[long_spans], counts) + offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        splitmix64(splitmix64(tail_chunks) + offsets.astype(np.uint64)),
        np.cumsum(counts) - counts,
    )
    return hashes


def lookup_sorted_hashes(
    sorted_hashes: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``queries`` found in ``sorted_hashes``, and their positions in ``sorted_hashes``."""
    prefilter = np.zeros(1 << 16, bool)
    prefilter[sorted_hashes.astype(np.uint16)] = True
    candidates = np.flatnonzero(prefilter[queries.astype(np.uint16)])
    positions = np.minimum(
        np.searchsorted(sorted_hashes, queries[candidates]), len(sorted_hashes) - 1
    )
    is_match = sorted_hashes[positions] == queries[candidates]
    return candidates[is_match], positions[is_match]


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment delimited by ``offsets``, returning the values and their new offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = change_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    distinct_indices = np.flatnonzero(is_first)
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)
