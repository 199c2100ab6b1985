"""A log-frequency Bloom filter (Talbot and Osborne, 2007), built in independent shards.

A count ``c`` is quantised to ``1 + floor(log2(c))`` levels, and each (key, level) pair is inserted
as a separate event. A lookup probes levels 1, 2, ... until one is absent. Levels are never
underestimated, and each level of overestimation requires another false positive.

The upper 32 bits of a 64-bit key select its shard. The lower 32 bits are its tag, which identifies
it within the shard. Tag collisions within a shard are far rarer than false positives.
"""

from dataclasses import dataclass

import numpy as np

from courtform.llm.texts import hash_combine, positions_in_runs

# These give a false positive rate of about 1 in 200.
BITS_PER_EVENT = 12
NUM_HASHES = 5

MIN_SHARD_BYTES = 1024
MAX_LEVEL = 63
TAG_BATCH_SIZE = 1 << 16
HALF_HASH_BITS = np.uint64(32)


def quantise(counts: np.ndarray) -> np.ndarray:
    """Return the log-scale level of each count. A count of 0 maps to level 0."""
    return np.frexp(counts)[1]


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    midpoints = (3 * 2.0 ** np.arange(MAX_LEVEL) - 1) / 2
    return np.concatenate([[0], midpoints])[levels]


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id of each uint64 key. Shards cover equal, ascending key ranges."""
    return ((keys >> HALF_HASH_BITS) * np.uint64(n_shards) >> HALF_HASH_BITS).astype(
        np.int64
    )


def get_key_tags(keys: np.ndarray) -> np.ndarray:
    """Return the lower 32 bits of each key, which identify it within its shard."""
    return keys.astype(np.uint32)


def build_shard(tags: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a shard's bit array from tags and their counts, sized by the number of events."""
    levels = quantise(counts)
    n_bits = 8 * max(MIN_SHARD_BYTES, int(levels.sum()) * BITS_PER_EVENT // 8)
    bits = np.zeros(n_bits // 8, np.uint8)
    for batch in _batch_slices(len(tags)):
        event_hashes = _hash_events(
            tags[batch].repeat(levels[batch]), positions_in_runs(levels[batch]) + 1
        )
        for hash_index in range(NUM_HASHES):
            positions = _bit_positions(event_hashes, hash_index, np.uint64(n_bits))
            np.bitwise_or.at(
                bits, positions >> 3, np.uint8(1) << (positions.astype(np.uint8) & 7)
            )
    return bits.tobytes()


def is_overestimated(shard: bytes, tags: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a mask of the tags that have a false positive one level above their true level."""
    bits = np.frombuffer(shard, np.uint8)
    is_false_positive = np.ones(len(tags), bool)
    for batch in _batch_slices(len(tags)):
        event_hashes = _hash_events(tags[batch], quantise(counts[batch]) + 1)
        for hash_index in range(NUM_HASHES):
            positions = _bit_positions(
                event_hashes, hash_index, np.uint64(8 * len(bits))
            )
            is_false_positive[batch] &= (
                bits.take(positions >> 3) >> (positions.astype(np.uint8) & 7) & 1 == 1
            )
    return is_false_positive


@dataclass(frozen=True)
class LogFrequencyFilter:
    """The concatenated ``bits`` of all shards, and the byte ``offsets`` of the shard boundaries."""

    bits: np.ndarray
    offsets: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the highest level up to which all of each key's events are present."""
        batch_levels = (self._probe(keys[batch]) for batch in _batch_slices(len(keys)))
        return np.concatenate([np.zeros(0, np.int8), *batch_levels])

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        shard_ids = get_shard_ids(keys, len(self.offsets) - 1)
        tags = get_key_tags(keys)
        starts = self.offsets[shard_ids]
        sizes = (8 * np.diff(self.offsets)).astype(np.uint64)[shard_ids]
        levels = np.zeros(len(keys), np.int8)
        active = np.arange(len(keys))
        for level in range(1, MAX_LEVEL + 1):
            event_hashes = _hash_events(tags[active], level)
            start = starts[active]
            n_bits = sizes[active]
            is_present = np.ones(len(active), np.uint8)
            for hash_index in range(NUM_HASHES):
                positions = _bit_positions(event_hashes, hash_index, n_bits)
                is_present &= self.bits.take(start + (positions >> 3)) >> (
                    positions.astype(np.uint8) & 7
                )
            active = active.compress(is_present.view(bool))
            if len(active) == 0:
                break
            levels[active] = level
        return levels


def _batch_slices(count: int) -> list[slice]:
    return [
        slice(start, start + TAG_BATCH_SIZE)
        for start in range(0, count, TAG_BATCH_SIZE)
    ]


def _hash_events(tags: np.ndarray, level: np.ndarray | int) -> np.ndarray:
    return hash_combine(tags.astype(np.uint64), np.uint64(level))


def _bit_positions(
    event_hashes: np.ndarray, hash_index: int, n_bits: np.ndarray | np.uint64
) -> np.ndarray:
    """Return one bit position per event, by double hashing with the two halves of its hash."""
    hashes = event_hashes * np.uint64(1 + (hash_index << 32))
    hashes >>= HALF_HASH_BITS
    hashes *= n_bits
    hashes >>= HALF_HASH_BITS
    return hashes.view(np.int64)
