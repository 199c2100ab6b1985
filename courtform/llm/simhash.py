"""Near-duplicate detection using SimHash (Charikar, 2002) and an inverted index of fingerprints.

Fingerprints within Hamming distance ``d`` share at least ``8 - d`` of their eight bytes. The index
keys posting lists by byte position and value. Pairs in the same list become candidates if they
share enough bytes and are then verified by Hamming distance. The resulting edges group documents
into connected components.

A single-byte key would give only 2,048 posting lists, each growing with the corpus. Lists are
therefore intersected: a list is keyed by as many of a pair's first shared bytes as are needed to
keep it short. A list that is still oversized with all ``8 - d`` bytes is partitioned into tiles.
Neither step loses an edge, and tasks emit a spanning forest of their edges, so output stays linear
in the size of a near-duplicate cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from courtform.llm.columns import clean_text, text_key, row_as_struct
from courtform.llm.joins import prepare_build_side
from courtform.llm.texts import as_bytes, split_lowercase_words, positions_in_runs
from courtform.operators.components import connected_components
from courtform.operators.keyed import join_lookup, union_by_name
from courtform.session import snapshot

FINGERPRINT_BYTES = 8
HASH_SEED = 42

# Initial keys use enough bytes that posting lists average at most this many random fingerprints.
USUAL_LIST_ROWS = 32


@dataclass(frozen=True)
class SimHash:
    """Clusters texts by transitively linking fingerprints within Hamming distance ``max_distance``.

    ``list_rows`` limits how many fingerprints are compared together. It does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    list_rows: int = 2048

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.list_rows < 2
            or not 0 <= self.max_distance < FINGERPRINT_BYTES
        ):
            raise ValueError(f"invalid settings: {self}")

    @property
    def min_shared_bytes(self) -> int:
        """The minimum number of bytes shared by two fingerprints within ``max_distance``."""
        return FINGERPRINT_BYTES - self.max_distance

    def fingerprint(self, text: Column) -> Column:
        """Return the SimHash: a long with the bits set in over half of the shingles' XXH64 hashes.

        A text shorter than a shingle is treated as one shingle. A text without words gets zero.
        """

        @F.arrow_udf("long")
        def simhash(texts: pa.Array) -> pa.Array:
            packed = b"".join(map(self._fingerprint, as_bytes(texts)))
            return pa.array(np.frombuffer(packed, np.int64))

        return simhash(text)

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

        The component id is the smallest id in the cluster, and is null only if all its ids are.
        Null and empty texts have fingerprint zero and are clustered like any other text.
        """
        members = self._members(docs, F.col("doc_id"))
        component_ids = members.groupBy("root").agg(F.min("key").alias("component_id"))
        labelled = join_lookup(members, component_ids, ["root"])
        return labelled.select(
            F.col("key").alias("doc_id"), "fingerprint", "component_id"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per cluster: the one with the smallest id, with nulls last.

        Ties are broken by text digest, and arbitrarily for rows with the same id and text.
        Texts are shuffled only if the set of keys to drop is too large to broadcast.
        """
        key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", text_key())
        members = self._members(docs, key).groupBy("root", "key").count()
        min_keys = members.groupBy("root").agg(F.min("key").alias("first"))
        flagged = join_lookup(members, min_keys, ["root"]).withColumn(
            "stays", F.expr("key <=> first")
        )
        duplicate_keys = snapshot(
            flagged.filter("count > 1 OR NOT stays").select("key", "stays")
        )

        rows = docs.select(key.alias("key"), row_as_struct())
        deduplicated = rows.join(
            prepare_build_side(duplicate_keys.select("key")), "key", "left_anti"
        )
        if not (tied_keys := duplicate_keys.filter("stays").select("key")).isEmpty():
            tied_rows = rows.join(prepare_build_side(tied_keys), "key", "left_semi")
            deduplicated = deduplicated.union(tied_rows.dropDuplicates(["key"]))
        return deduplicated.select("row.*")

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges ``a``, ``b`` between the distinct fingerprints.

        The edges yield the same connected components as the full set of near-duplicate pairs.
        """
        posting_lists = self._postings(fingerprints).groupBy("list", "tile")
        members = posting_lists.agg(
            F.collect_list("fingerprint").alias("members")
        ).select("members")
        return members.filter(F.size("members") > 1).mapInArrow(
            self._link_lists, "a long, b long"
        )

    def _fingerprint(self, text: bytes) -> bytes:
        words = split_lowercase_words(text)
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_size)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def _members(self, docs: DataFrame, key: Column) -> DataFrame:
        """Return each row's ``key`` and ``fingerprint``, and its cluster's ``root`` fingerprint."""
        fingerprint = self.fingerprint(clean_text()).alias("fingerprint")
        fingerprints = snapshot(docs.select(key.alias("key"), fingerprint))
        edges = self.links(snapshot(fingerprints.select("fingerprint").distinct()))
        roots = connected_components(edges, "a", "b").withColumnRenamed(
            "node", "fingerprint"
        )
        members = join_lookup(fingerprints, roots, ["fingerprint"])
        return members.withColumn("root", F.coalesce("root", "fingerprint"))

    def _postings(self, fingerprints: DataFrame) -> DataFrame:
        """Build short posting lists such that every near-duplicate pair shares at least one."""
        num_fingerprints = fingerprints.count()
        postings = fingerprints.selectExpr(
            "fingerprint", "0L AS mask", "-1 AS position"
        )
        short_lists = []
        for depth in range(1, self.min_shared_bytes + 1):
            postings = self._key_by_next_byte(postings, depth)
            if (
                depth < self.min_shared_bytes
                and num_fingerprints > USUAL_LIST_ROWS * 256**depth
            ):
                continue
            sizes = postings.groupBy("list").agg(F.count("*").alias("size"))
            oversized_lists = snapshot(sizes.filter(F.col("size") > self.list_rows))
            if oversized_lists.isEmpty():
                return union_by_name([*short_lists, postings]).withColumn(
                    "tile", F.lit(0)
                )
            with_sizes = join_lookup(postings, oversized_lists, ["list"])
            short_lists.append(with_sizes.filter("size IS NULL"))
            postings = snapshot(with_sizes.filter("size IS NOT NULL"))
        return union_by_name([*short_lists, self._spread_over_tiles(postings)])

    def _key_by_next_byte(self, postings: DataFrame, depth: int) -> DataFrame:
        """Extend the list key with each byte that could be a match's ``depth``-th shared byte."""
        next_positions = F.sequence(
            F.col("position") + 1, F.lit(self.max_distance + depth - 1)
        )
        return (
            postings.select(
                "fingerprint", "mask", F.explode(next_positions).alias("position")
            )
            .withColumn("mask", F.expr("mask | shiftleft(255L, 8 * position)"))
            .withColumn("list", F.expr("xxhash64(mask, fingerprint & mask)"))
        )

    def _spread_over_tiles(self, postings: DataFrame) -> DataFrame:
        """Hash-partition each posting list into blocks and create a tile for each block pair."""
        num_blocks = F.ceil(2 * F.col("size") / self.list_rows)
        block = F.pmod(F.xxhash64("fingerprint"), num_blocks)
        replicated = postings.withColumn(
            "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
        )
        tile = F.least(block, "other") * num_blocks + F.greatest(block, "other")
        return replicated.filter(block != F.col("other")).withColumn("tile", tile)

    def _link_lists(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten().to_numpy()
            nodes, node_idx = np.unique(members, return_inverse=True)
            roots = np.arange(len(nodes))
            sizes = batch["members"].value_lengths().to_numpy()
            for left, right in self._close_pairs(members.view(np.uint64), sizes):
                roots = _union_components(roots, node_idx[left], node_idx[right])
            is_non_root = nodes != nodes[roots]
            yield pa.record_batch(
                {"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]}
            )

    def _close_pairs(self, members: np.ndarray, sizes: np.ndarray) -> Iterator[tuple]:
        """Yield near-duplicate index pairs at offsets 1, 2, ..., vectorized across all lists."""
        num_following = np.repeat(sizes, sizes) - positions_in_runs(sizes) - 1
        left = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            left = left[num_following[left] >= offset]
            diff_bits = members[left] ^ members[left + offset]
            shared_bytes = np.bitwise_count(
                (diff_bits.view(np.uint8) == 0).view(np.uint64)
            )
            candidates = np.flatnonzero(shared_bytes >= self.min_shared_bytes)
            matches = left[
                candidates[np.bitwise_count(diff_bits[candidates]) <= self.max_distance]
            ]
            yield matches, matches + offset


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each node's root, the smallest node in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
