"""Byte-level byte-pair encoding (BPE), implemented as a fold over native Spark expressions.

A word starts with one segment per byte. Each step merges the adjacent pair with the lowest rank,
choosing the leftmost on ties, until no pair is in the vocabulary.

This is quadratic in the word length, so long words are encoded in windows. A token sequence is the
word's encoding if and only if every adjacent pair is the encoding of its own bytes. Each window
therefore starts at the last token accepted from the previous window and must reproduce it. On a
mismatch, encoding restarts from the beginning of the word with double the window width.
"""

import json
from base64 import b64encode
from collections.abc import Callable, Mapping
from typing import NamedTuple
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtform.llm.columns import let

Ranks = Mapping[bytes, int]
RankLookup = Callable[[Column], Column]

# Spark map lookups are linear scans, so ranks are hash-bucketed into an array of small maps.
RANK_BUCKETS = 1 << 15

MAX_DOUBLINGS = 32


class _BitLayout(NamedTuple):
    """Layout of a segment packed into one integer: the rank of merging it with the next segment in
    the high bits, its start position in the low bits. The minimum is the leftmost best merge.
    """

    number: str
    place_bits: int


NARROW = _BitLayout("int", 9)
WIDE = _BitLayout("long", 31)
NO_RANK = 2 ** (31 - NARROW.place_bits) - 1
MAX_SHORT_BYTES = 2**NARROW.place_bits - 2


def encode_words(
    words: Column | str, ranks: Ranks, max_short_bytes: int = MAX_SHORT_BYTES
) -> Column:
    """Encode each binary word in an array as token ids, using windows above ``max_short_bytes``."""
    window_width = max(max_short_bytes, 4 * max(map(len, ranks)))
    buckets = [[] for _ in range(RANK_BUCKETS)]
    for token, rank in ranks.items():
        buckets[crc32(token) % RANK_BUCKETS].append({"k": _base64(token), "v": rank})
    entries = _literal(buckets, "array<array<struct<k:binary, v:int>>>")

    def encode_all(rank_map: Column) -> Column:
        def lookup_rank(piece: Column) -> Column:
            bucket = F.crc32(piece).bitwiseAND(RANK_BUCKETS - 1).cast("int")
            return F.get(rank_map, bucket)[piece]

        def encode_word(word: Column) -> Column:
            short_word_ids = let(
                _token_bounds(word, lookup_rank, NARROW),
                lambda bounds: _lookup_token_ids(word, bounds, lookup_rank),
            )
            return (
                F.when(lookup_rank(word).isNotNull(), F.array(lookup_rank(word)))
                .when(F.octet_length(word) <= max_short_bytes, short_word_ids)
                .otherwise(_encode_long_word(word, lookup_rank, window_width))
            )

        return F.transform(words, encode_word)

    return let(
        F.transform(entries, lambda bucket: F.map_from_entries(bucket)), encode_all
    )


def decode_ids(ids: Column | str, ranks: Ranks) -> Column:
    """Decode an array of token ids to concatenated bytes. An unknown id raises an error."""
    tokens = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = _base64(token)
    # Casts between binary and string are lossless, and only strings concatenate in linear time.
    vocabulary = _literal(tokens, "array<binary>").cast("array<string>")
    unknown_id_error = F.raise_error(F.lit("a token id is not in the vocabulary"))
    decoded = F.transform(
        ids, lambda token_id: F.coalesce(F.get(vocabulary, token_id), unknown_id_error)
    )
    return F.array_join(decoded, "").cast("binary")


def _token_bounds(word: Column, lookup_rank: RankLookup, layout: _BitLayout) -> Column:
    """Return the 1-based start of each token in a word, followed by the end of the last token."""
    size = F.octet_length(word)
    unmergeable = NO_RANK << layout.place_bits

    def pack_segment(start: Column, pair_bytes: Column) -> Column:
        rank_bits = F.shiftleft(
            lookup_rank(pair_bytes).cast(layout.number), layout.place_bits
        )
        return F.coalesce(rank_bits, F.lit(unmergeable)) + start

    def unpack_start(packed: Column) -> Column:
        return packed.bitwiseAND(2**layout.place_bits - 1).cast("int")

    def get_span_bytes(segments: Column, first: Column, stop: Column) -> Column:
        start = unpack_start(F.get(segments, first))
        return F.substring(word, start, unpack_start(F.get(segments, stop)) - start)

    def merge_after(segments: Column, prev_idx: Column) -> Column:
        """Merge the two segments after ``prev_idx`` and rank the two new adjacent pairs."""
        starts = F.array(
            unpack_start(F.get(segments, prev_idx)),
            unpack_start(F.get(segments, prev_idx + 1)),
        )
        pairs = F.array(
            get_span_bytes(segments, prev_idx, prev_idx + 3),
            get_span_bytes(segments, prev_idx + 1, prev_idx + 4),
        )
        head = F.slice(segments, 1, prev_idx)
        tail = F.slice(segments, prev_idx + 4, size)
        return F.concat(head, F.zip_with(starts, pairs, pack_segment), tail)

    def merge_best_pair(segments: Column, _: Column) -> Column:
        best = F.array_min(segments)
        prev_idx = F.array_position(segments, best).cast("int") - 2
        merged = let(prev_idx, lambda idx: merge_after(segments, idx))
        return F.when(best < unmergeable, merged).otherwise(segments)

    def extract_bounds(segments: Column) -> Column:
        return F.transform(F.slice(segments, 2, size + 1), unpack_start)

    # Pad both ends with an empty, unmergeable sentinel so every real segment has two neighbours.
    sentinel = size + (unmergeable + 1)
    positions = F.sequence(F.lit(1), size - 1)
    ranked_pairs = F.transform(
        positions, lambda start: pack_segment(start, F.substring(word, start, 2))
    )
    initial_segments = F.concat(
        F.array(sentinel), ranked_pairs, F.array(size + unmergeable, sentinel)
    )
    return F.aggregate(positions, initial_segments, merge_best_pair, extract_bounds)


def _lookup_token_ids(
    word: Column, bounds: Column, lookup_rank: RankLookup, limit: Column | None = None
) -> Column:
    """Return the ids of the tokens delimited by ``bounds``, optionally only the first ``limit``."""
    starts = F.slice(bounds, 1, F.size(bounds) - 1 if limit is None else limit)
    tokens = F.transform(
        starts, lambda start, i: F.substring(word, start, bounds[i + 1] - start)
    )
    return F.transform(tokens, lookup_rank)


def _encode_long_word(
    word: Column, lookup_rank: RankLookup, initial_width: int
) -> Column:
    """Encode a long word in windows. No token may be longer than a quarter of the window width."""
    size = F.octet_length(word)
    empty_ids = F.array().cast("array<array<int>>")

    def make_state(
        start: Column, width: Column, expected_end: Column, ids: Column
    ) -> Column:
        """Build the fold state: the next window, its first token's expected end, and ids so far."""
        fields = {"start": start, "width": width, "expected": expected_end, "ids": ids}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def init_state(width: Column) -> Column:
        return make_state(F.lit(1), width, F.lit(None).cast("int"), empty_ids)

    def step(state: Column, _: Column) -> Column:
        start, width = state["start"], state["width"]

        def advance(window: Column, bounds: Column) -> Column:
            n_first_half = F.size(F.filter(bounds, lambda bound: 2 * bound <= width))
            n_tokens = (
                F.when(start + width > size, F.size(bounds)).otherwise(n_first_half) - 1
            )
            ids = F.array_append(
                state["ids"], _lookup_token_ids(window, bounds, lookup_rank, n_tokens)
            )
            consumed_bytes = bounds[n_tokens] - 1
            next_state = make_state(
                start + consumed_bytes,
                width,
                F.get(bounds, n_tokens + 1) - consumed_bytes,
                ids,
            )
            return F.when(
                bounds[1] != state["expected"], init_state(2 * width)
            ).otherwise(next_state)

        def encode_window(window: Column) -> Column:
            return let(
                _token_bounds(window, lookup_rank, WIDE),
                lambda bounds: advance(window, bounds),
            )

        return F.when(start > size, state).otherwise(
            let(F.substring(word, start, width), encode_window)
        )

    # Each step advances at least a quarter window, and each restart needs half as many steps.
    steps = F.sequence(F.lit(0), F.ceil(size / initial_width * 8) + 2 * MAX_DOUBLINGS)
    return F.flatten(F.aggregate(steps, init_state(F.lit(initial_width)), step)["ids"])


def _base64(token: bytes) -> str:
    return b64encode(token).decode()


def _literal(value: list, data_type: str) -> Column:
    """Send a large constant to Spark as JSON in one call. The optimizer folds it into a literal."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)
