"""Count every n-gram in a corpus and store the counts in a sharded log-frequency Bloom filter.

Tasks pre-aggregate their counts, so frequent n-grams and duplicate texts cause no skew, and shuffle
them as packed arrays. The shard count grows with the corpus to keep shard size bounded. Each shard
stores its part of the filter, its exact unigram counts, and the true levels (quantised counts) of
the few stored n-grams that the filter would overestimate.

Text is lowercased (A-Z only) and split on ASCII whitespace, and words are identified by 64-bit
hashes. An end token is appended to every text and also serves as the context of its first word.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from courtform.llm.bloom import (
    LogFrequencyFilter,
    build_shard,
    quantise,
    is_overestimated,
    get_shard_ids,
    get_key_tags,
)
from courtform.llm.texts import (
    as_bytes,
    byte_slices,
    split_batches_by_key,
    flatten_utf8,
    split_lowercase_words,
    hash_combine,
    positions_in_runs,
    run_bounds,
    unpack_runs,
)
from courtform.llm.varints import (
    encode_delta_varints,
    encode_varints,
    decode_delta_varints,
    decode_varints,
)

# Safe as the end token because words never contain a line feed.
END = b"\n"

COUNT_BATCH_BYTES = 2 << 20
MERGE_BATCH_BYTES = 1 << 20
PARTIAL_COUNT_COLUMNS = ("tags", "tokens", "tag_counts", "token_counts")
SHARD_SCHEMA = """shard int, bits binary, tokens binary, token_counts binary,
    misread binary, true_levels binary, n_tokens long, n_distinct long, size_bytes long"""


class Tally(NamedTuple):
    """A mapping from unique, ascending ``keys`` to numeric ``values``."""

    keys: np.ndarray
    values: np.ndarray

    def of(self, lookup_keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is missing."""
        if len(self.keys) == 0:
            return np.zeros(len(lookup_keys), self.values.dtype)
        positions = np.minimum(
            np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
        )
        return np.where(self.keys[positions] == lookup_keys, self.values[positions], 0)

    def plus(self, keys: np.ndarray, values: np.ndarray) -> "Tally":
        """Return a copy with ``values`` added by key. Sorts only the input keys, which may repeat."""
        sort_order = np.argsort(keys)
        group_starts = run_bounds(keys[sort_order])[:-1]
        keys = keys[sort_order[group_starts]].astype(self.keys.dtype)
        positions = np.searchsorted(self.keys, keys)
        is_new = positions == len(self.keys)
        is_new[~is_new] = self.keys[positions[~is_new]] != keys[~is_new]
        totals = np.insert(self.values, positions[is_new], 0)
        merged_positions = positions + np.cumsum(is_new) - is_new
        totals[merged_positions] += np.add.reduceat(
            values[sort_order], group_starts
        ).astype(totals.dtype)
        return Tally(np.insert(self.keys, positions[is_new], keys[is_new]), totals)


@dataclass(frozen=True)
class Counts:
    """In-memory counts: a Bloom ``filter`` of all n-grams and exact unigram counts in ``tokens``.

    ``misread`` holds the true level of each overestimated stored n-gram, keyed by shard and tag.
    """

    filter: LogFrequencyFilter
    tokens: Tally
    misread: Tally

    @classmethod
    def of(cls, shards: pa.RecordBatch) -> "Counts":
        """Load all shards in order, or a single shard that is only queried for its own keys."""
        keys = unpack_runs(shards["tokens"], np.uint64)
        tokens = Tally(keys, unpack_runs(shards["token_counts"], np.int64))
        data, offsets = flatten_utf8(shards["misread"])
        tags = data.view(np.uint32)
        shard_ids = np.repeat(np.arange(len(shards)), np.diff(offsets) // tags.itemsize)
        corrections = Tally(
            shard_ids << 32 | tags, unpack_runs(shards["true_levels"], np.int8)
        )
        return cls(
            LogFrequencyFilter(*flatten_utf8(shards["bits"])), tokens, corrections
        )

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's level. Bloom filter false positives affect only unseen n-grams."""
        levels = self.filter.levels(keys)
        # An overestimated stored n-gram always has an estimated level of at least 2.
        candidates = np.flatnonzero(levels > 1)
        true_levels = self.misread.of(
            pack_shard_and_tag(keys[candidates], len(self.filter.offsets) - 1)
        )
        levels[candidates[true_levels > 0]] = true_levels[true_levels > 0]
        return levels

    def of_ngrams(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's level, deduplicating the keys so that each is probed once."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return self.levels(unique_keys)[inverse]

    def of_tokens(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact count and the level of each unigram."""
        return self.tokens.of(keys), self.levels(keys)


@dataclass(frozen=True)
class TextCounts:
    """Counts for a batch of texts: unigram ``tokens`` by key, longer ``ngrams`` by shard and tag."""

    tokens: Tally
    ngrams: Tally
    n_shards: int

    @classmethod
    def of(
        cls, keys_by_order: list[np.ndarray], lengths: np.ndarray, n_shards: int
    ) -> "TextCounts":
        """Build counts from the output of :func:`ngram_keys`."""
        (unigrams, *higher_orders), positions = keys_by_order, positions_in_runs(
            lengths
        )
        complete_ngrams = np.concatenate(
            [
                unigrams[:0],
                *(keys[positions > n] for n, keys in enumerate(higher_orders)),
            ]
        )
        occurrences = unigrams[positions > 0], pack_shard_and_tag(
            complete_ngrams, n_shards
        )
        return cls(
            *(Tally(*np.unique(keys, return_counts=True)) for keys in occurrences),
            n_shards,
        )

    def by_shard(self, with_counts: bool) -> pa.RecordBatch:
        """Return one row per non-empty ``shard``, with its encoded ``tags`` and ``tokens``."""
        shard_ids = self.ngrams.keys >> 32, get_shard_ids(
            self.tokens.keys, self.n_shards
        )
        shards = np.union1d(*(ids[run_bounds(ids)[:-1]] for ids in shard_ids))
        tag_offsets, token_offsets = (
            ids.searchsorted(np.append(shards, self.n_shards)) for ids in shard_ids
        )
        columns = {
            "shard": shards.astype(np.int32),
            "tags": encode_delta_varints(get_key_tags(self.ngrams.keys), tag_offsets),
            "tokens": encode_delta_varints(self.tokens.keys, token_offsets),
        }
        if with_counts:
            columns["tag_counts"] = encode_varints(self.ngrams.values, tag_offsets)
            columns["token_counts"] = encode_varints(self.tokens.values, token_offsets)
        return pa.record_batch(columns)


def pack_shard_and_tag(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Pack each key's shard id and its tag within that shard into one integer."""
    return get_shard_ids(keys, n_shards) << 32 | get_key_tags(keys)


def ngram_keys(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return, per order, the key of the n-gram ending at each token, plus each text's token count.

    Texts are padded on both sides with the end token. N-grams that would start earlier get key 0.
    """
    token_hashes = [
        np.fromiter(
            map(xxh3_64_intdigest, [END, *split_lowercase_words(text), END]), np.uint64
        )
        for text in as_bytes(texts)
    ]
    ngrams = [np.concatenate(token_hashes)]
    while len(ngrams) < order:
        ngrams.append(hash_combine(np.roll(ngrams[-1], 1), ngrams[0]))
    lengths = np.fromiter(map(len, token_hashes), np.int64)
    positions = positions_in_runs(lengths)
    for context_length, keys in enumerate(ngrams):
        keys[positions < context_length] = 0
    return ngrams, lengths


def build_count_shards(texts: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Build one row per shard, storing every n-gram up to ``order`` with no frequency cutoff."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in byte_slices(batch["text"], COUNT_BATCH_BYTES):
                counts = TextCounts.of(
                    *ngram_keys(batch["text"][row_slice], order), n_shards
                )
                yield counts.by_shard(with_counts=True)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed_batches = split_batches_by_key(batches, "shard")
        for shard_id, shard_batches in groupby(
            keyed_batches, lambda batch: batch["shard"][0].as_py()
        ):
            yield merge_shard_counts(shard_id, shard_batches)

    schema = ", ".join(
        ["shard int", *(f"{name} binary" for name in PARTIAL_COUNT_COLUMNS)]
    )
    empty_shards = texts.sparkSession.range(n_shards).selectExpr(
        "int(id)", *["X''"] * 4
    )
    partial_counts = texts.mapInArrow(count_partition, schema).union(empty_shards)
    return repartition_by_shard(partial_counts, n_shards).mapInArrow(
        merge_partition, SHARD_SCHEMA
    )


def repartition_by_shard(df: DataFrame, n_shards: int) -> DataFrame:
    """Repartition to one partition per shard, which groups the rows without a sort."""
    return df.repartitionById(n_shards, "shard")


def merge_shard_counts(
    shard_id: int, batches: Iterable[pa.RecordBatch]
) -> pa.RecordBatch:
    """Merge all partial counts for a shard into a single shard row."""
    ngrams, tokens = (
        Tally(np.zeros(0, key_dtype), np.zeros(0, np.int64))
        for key_dtype in ("u4", "u8")
    )
    for batch in batches:
        for row_slice in byte_slices(batch["tags"], MERGE_BATCH_BYTES):
            tags, token_keys, tag_counts, token_counts = batch[row_slice].select(
                PARTIAL_COUNT_COLUMNS
            )
            ngrams = ngrams.plus(
                decode_delta_varints(tags)[0], decode_varints(tag_counts)[0]
            )
            tokens = tokens.plus(
                decode_delta_varints(token_keys)[0], decode_varints(token_counts)[0]
            )
    tags, counts = ngrams.plus(get_key_tags(tokens.keys), tokens.values)
    bits = build_shard(tags, counts)
    needs_correction = is_overestimated(bits, tags, counts)
    binary_columns = {
        "bits": bits,
        "tokens": tokens.keys.tobytes(),
        "token_counts": tokens.values.tobytes(),
        "misread": tags[needs_correction].tobytes(),
        "true_levels": quantise(counts[needs_correction]).astype(np.int8).tobytes(),
    }
    totals = {
        "n_tokens": tokens.values.sum(),
        "n_distinct": len(tokens.keys),
        "size_bytes": sum(map(len, binary_columns.values())),
    }
    return pa.RecordBatch.from_pylist(
        [{"shard": np.int32(shard_id), **binary_columns, **totals}]
    )
