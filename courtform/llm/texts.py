"""Executor-side Arrow and NumPy helpers for size-bounded text slices, runs and hashing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

# Odd 64-bit multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def byte_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a batch into balanced slices of whole texts, each up to ``max_bytes`` plus one text."""
    if len(texts) == 0:
        return
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
    num_slices = -(-end_offsets[-1] // max_bytes)
    bounds = np.searchsorted(
        end_offsets,
        end_offsets[-1] * np.arange(num_slices + 1) // num_slices,
        side="right",
    )
    for start, stop in pairwise(np.unique(bounds).tolist()):
        yield slice(start, stop)


def as_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over the texts as UTF-8 bytes."""
    return (text.as_buffer().to_pybytes() for text in texts)


def flatten_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_runs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each run delimited by ``bounds`` into one binary value, which Spark transfers whole."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_runs(packed: pa.Array, dtype: DTypeLike) -> np.ndarray:
    """Unpack the output of :func:`pack_runs` into a flat array of ``dtype``."""
    return flatten_utf8(packed)[0].view(dtype)


def split_lowercase_words(text: bytes) -> list[bytes]:
    """Lowercase A-Z and split on ASCII whitespace."""
    return text.lower().split()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Split each batch wherever the numeric value in ``key_col`` changes."""
    for batch in batches:
        for start, stop in pairwise(run_bounds(batch[key_col].to_numpy()).tolist()):
            yield batch[start:stop]


def hash_combine(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of 64-bit values."""
    mixed = first * GOLDEN_RATIO_64 + second
    mixed ^= mixed >> np.uint64(31)
    mixed *= MIX_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))
