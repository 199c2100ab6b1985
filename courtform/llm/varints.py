"""Varint encoding (seven bits per byte) for runs of unsigned integers, to reduce shuffle size.

Ascending runs are delta-encoded, as the deltas of sorted hashes are much smaller than the hashes.
"""

import zlib

import numpy as np
import pyarrow as pa

from courtform.llm.texts import as_bytes, flatten_utf8, lengths_to_offsets, pack_runs

CONTINUATION_BIT = 0x80
BYTE_LENGTH_THRESHOLDS = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)


def encode_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Varint-encode each run delimited by ``bounds`` into one binary value."""
    values = values.astype(np.uint64)
    thresholds = BYTE_LENGTH_THRESHOLDS[BYTE_LENGTH_THRESHOLDS <= values.max(initial=0)]
    if len(thresholds) == 0:
        return pack_runs(values.astype(np.uint8), bounds)
    offsets = lengths_to_offsets(
        sum((values >= threshold for threshold in thresholds), np.uint8(1))
    )
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values >= CONTINUATION_BIT
        data[positions] = values.astype(np.uint8) | has_more * np.uint8(
            CONTINUATION_BIT
        )
        remaining = np.flatnonzero(has_more)
        values, positions = values[remaining] >> np.uint64(7), positions[remaining] + 1
    return pack_runs(data, offsets[bounds])


def decode_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`encode_varints` into values and run bounds."""
    data, offsets = flatten_utf8(packed)
    if data.max(initial=0) < CONTINUATION_BIT:
        return data.astype(np.uint64), offsets
    ends = np.flatnonzero(data < CONTINUATION_BIT)
    values = data[ends].astype(np.uint64)
    byte_lengths = np.diff(ends, prepend=-1)
    for offset_from_end in range(1, byte_lengths.max(initial=0)):
        low_bits = data.take(ends - offset_from_end, mode="clip") & (
            CONTINUATION_BIT - 1
        )
        values = np.where(
            byte_lengths > offset_from_end, values << np.uint64(7) | low_bits, values
        )
    return values, np.searchsorted(ends, offsets)


def encode_delta_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode each ascending run, then apply :func:`encode_varints`."""
    deltas = values.astype(np.uint64)
    run_starts = bounds[bounds < len(values)]
    deltas[1:] -= values[:-1]
    deltas[run_starts] = values[run_starts]
    return encode_varints(deltas, bounds)


def decode_delta_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`encode_delta_varints` into values and run bounds."""
    deltas, bounds = decode_varints(packed)
    prefix_sums = np.cumulative_sum(deltas, include_initial=True)
    return prefix_sums[1:] - prefix_sums[bounds[:-1]].repeat(np.diff(bounds)), bounds


def deflated(packed: pa.Array) -> pa.Array:
    """Compress each value with Huffman-only DEFLATE, so small, frequent numbers take 1-2 bits."""

    def deflate(value: bytes) -> bytes:
        compressor = zlib.compressobj(
            wbits=-zlib.MAX_WBITS, strategy=zlib.Z_HUFFMAN_ONLY
        )
        return compressor.compress(value) + compressor.flush()

    return pa.array(map(deflate, as_bytes(packed)), pa.binary())


def decompress_values(compressed: pa.Array) -> pa.Array:
    """Decompress the output of :func:`deflated`."""
    return pa.array(
        (zlib.decompress(value, -zlib.MAX_WBITS) for value in as_bytes(compressed)),
        "binary",
    )
