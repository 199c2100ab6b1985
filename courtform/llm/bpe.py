"""Byte-level BPE encoding and decoding using Spark's higher-order functions.

Each block of texts becomes one dictionary-encoded row: the block's distinct words, and each text as
indices into them. Spark applies the ranked merges to the bytes of each distinct word, looking up
ranks in a literal map, and concatenates the words' token ids.

Words shared by many blocks are encoded once up front and broadcast, up to a size limit; the rest
are encoded within their block. Only each task's distinct words are shuffled, never the texts, so
frequent words and duplicate texts cannot cause skew.
"""

from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtform.llm.columns import clean_text, let
from courtform.llm.merges import (
    MAX_SHORT_BYTES,
    NO_RANK,
    Ranks,
    decode_ids,
    encode_words,
)
from courtform.llm.pretokenize import split_words
from courtform.llm.texts import byte_slices
from courtform.session import snapshot

MERGE_BYTES_PER_TASK = 4 << 20


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE encoder and decoder whose ``ranks`` give each token's id and merge priority.

    A block holds about ``block_bytes`` of text, and the broadcast of common words and their ids is
    capped at ``max_broadcast_bytes``. Merging is quadratic in word length, so words longer than
    ``long_word_bytes`` are merged in overlapping windows. These settings never affect the ids.
    """

    ranks: Ranks
    block_bytes: int = 4 << 20
    max_broadcast_bytes: int = 128 << 20
    long_word_bytes: int = MAX_SHORT_BYTES

    def __post_init__(self):
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        if self.long_word_bytes > MAX_SHORT_BYTES:
            raise ValueError(f"at most {MAX_SHORT_BYTES} bytes can be folded at once")
        if max(self.ranks.values()) >= NO_RANK:
            raise ValueError(f"ranks must be below {NO_RANK}")

    @classmethod
    def from_file(cls, path: str, **settings) -> "BytePairCodec":
        """Load a codec from a file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls({b64decode(token): int(rank) for token, rank in lines}, **settings)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and token ``ids``. Null or empty text produces no ids.

        Special tokens are not recognized; their names are encoded as ordinary text.
        """
        texts = docs.select(F.col("doc_id").alias("doc_id"), clean_text().alias("text"))
        broadcast_words = docs.sparkSession.sparkContext.broadcast(
            self._common_words(texts)
        )
        doc_type = f"struct<doc_id:{texts.schema[0].dataType.simpleString()}, words:array<int>>"
        blocks = texts.mapInArrow(
            lambda batches: self._blocks(batches, broadcast_words.value),
            f"docs array<{doc_type}>, words array<binary>, known array<array<int>>",
        )

        def encode_docs(word_token_ids: Column) -> Column:
            def encode_doc(doc: Column) -> Column:
                ids = F.transform(
                    doc["words"], lambda word_index: word_token_ids[word_index]
                )
                return F.struct(doc["doc_id"].alias("doc_id"), ids.alias("ids"))

            return F.transform("docs", encode_doc)

        word_token_ids = F.concat(
            encode_words("words", self.ranks, self.long_word_bytes), "known"
        )
        # Flatten outside the lambdas, where Spark uses codegen and avoids boxing each id.
        encoded_docs = blocks.select(F.inline(let(word_token_ids, encode_docs)))
        return encoded_docs.withColumn("ids", F.flatten("ids"))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. Null or unknown ids raise an error."""
        return decode_ids(ids, self.ranks)

    def _common_words(self, texts: DataFrame) -> pa.RecordBatch:
        """Return each ``word`` that occurs in multiple blocks, with its token ``ids``.

        If they exceed the broadcast limit, only the most frequent are kept.
        """

        def count_blocks_per_word(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                blocks = byte_slices(batch["text"], self.block_bytes)
                words = [split_words(batch["text"][block])[1] for block in blocks]
                block_counts = pa.chunked_array(words, pa.binary()).value_counts()
                yield pa.record_batch(block_counts.flatten(), ["word", "blocks"])

        words = texts.select("text").mapInArrow(
            count_blocks_per_word, "word binary, blocks long"
        )
        words = words.filter(F.octet_length("word") <= self.long_word_bytes).groupBy(
            "word"
        )
        words = snapshot(
            words.agg(F.expr("floor(log2(sum(blocks))) AS tier")).filter("tier > 0")
        )

        # Size upper bound: the word, one 4-byte id per byte, and an offset each for word and ids.
        tier_sizes = words.groupBy("tier").agg(F.sum(5 * F.octet_length("word") + 8))
        tier_sizes = dict(sorted(tier_sizes.collect(), reverse=True))
        cumulative_sizes = accumulate(tier_sizes.values())
        tiers = [
            tier
            for tier, total in zip(tier_sizes, cumulative_sizes)
            if total <= self.max_broadcast_bytes
        ]

        n_tasks = max(1, sum(map(tier_sizes.get, tiers)) // MERGE_BYTES_PER_TASK)
        task_id = F.pmod(F.hash("word"), F.lit(n_tasks)).alias("task")
        bucketed_words = words.filter(F.col("tier").isin(tiers)).select("word", task_id)
        words_by_task = bucketed_words.repartitionById(n_tasks, "task").groupBy("task")
        words_by_task = words_by_task.agg(F.collect_list("word").alias("word"))
        encoded = words_by_task.withColumn("ids", encode_words("word", self.ranks))
        table = encoded.select(F.inline(F.arrays_zip("word", "ids"))).toArrow()
        return pa.record_batch(
            [column.combine_chunks() for column in table], table.column_names
        )

    def _blocks(
        self, batches: Iterator[pa.RecordBatch], common_words: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in byte_slices(batch["text"], self.block_bytes):
                doc_ids, texts = batch[block].columns
                yield _build_block_row(doc_ids, *split_words(texts), common_words)


def _build_block_row(
    doc_ids: pa.Array,
    word_indices: pa.ListArray,
    words: pa.Array,
    common_words: pa.RecordBatch,
) -> pa.RecordBatch:
    """Build a block's row, reindexed with unencoded words first, then runs of pre-encoded words."""
    positions = pc.index_in(common_words["word"], words)
    known_indices = positions.drop_null().to_numpy()
    unknown_indices = np.delete(np.arange(len(words)), known_indices)
    index_map = pa.array(
        np.argsort(np.concatenate([unknown_indices, known_indices])), pa.int32()
    )
    word_indices = pa.ListArray.from_arrays(
        word_indices.offsets, index_map.take(word_indices.values)
    )
    word_indices, run_token_ids = _collapse_known_word_runs(
        word_indices,
        len(unknown_indices),
        common_words["ids"].filter(positions.is_valid()),
    )
    docs = pa.record_batch({"doc_id": doc_ids, "words": word_indices}).to_struct_array()
    columns = [docs, words.take(unknown_indices), run_token_ids]
    list_columns = [
        pa.ListArray.from_arrays([0, len(column)], column) for column in columns
    ]
    return pa.record_batch(list_columns, ["docs", "words", "known"])


def _collapse_known_word_runs(
    word_indices: pa.ListArray, first_known_index: int, known_ids: pa.ListArray
) -> tuple:
    """Return the texts with one index per run of pre-encoded words, and each run's token ids."""
    flat_indices = word_indices.values.to_numpy()
    doc_offsets = word_indices.offsets.to_numpy()
    is_known = flat_indices >= first_known_index
    is_boundary = np.ones(len(flat_indices) + 1, bool)
    is_boundary[1:-1] = ~(is_known[:-1] & is_known[1:])
    is_boundary[doc_offsets] = True
    is_run_start = is_boundary[:-1]

    ids = known_ids.take(flat_indices[is_known] - first_known_index)
    id_offsets = ids.offsets.filter(np.append(is_run_start[is_known], True))
    run_token_ids = pa.ListArray.from_arrays(id_offsets, ids.values)
    collapsed_indices = flat_indices[is_run_start]
    collapsed_indices[is_known[is_run_start]] = first_known_index + np.arange(
        len(run_token_ids)
    )
    offsets = pa.array(
        np.searchsorted(np.flatnonzero(is_boundary), doc_offsets), pa.int32()
    )
    return pa.ListArray.from_arrays(offsets, collapsed_indices), run_token_ids
