"""Array utilities shared by Spark tasks: hashing, run-length operations and NumPy/Arrow conversion."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Map integers to uniformly distributed, collision-free 64-bit hashes."""
    hashes = values.astype(np.uint64) + _GOLDEN
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    hashes ^= hashes >> np.uint64(31)
    return hashes.view(np.int64)


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each sequence's hash with the hash of its next element. Both arguments are 64-bit hashes."""
    return prefix_hashes * _GOLDEN.view(np.int64) + next_hashes


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of elements that are equal in all ``keys``."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = run_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Return the value for each of ``query_keys``, or ``default`` if it is missing. ``keys`` must be sorted."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def to_blobs(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive runs of ``values`` into binary blobs, avoiding per-element serialisation in Spark."""
    offsets = pa.array(run_offsets(lengths) * values.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], data]
    )


def from_blobs(blobs: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Concatenate binary blobs and decode them as a single int64 array."""
    return np.frombuffer(b"".join(blob.as_buffer() for blob in blobs), np.int64)
