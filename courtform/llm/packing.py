"""Pack documents into training sequences of equal length and balanced attention cost.

With attention masked to each chunk, the cost of a sequence is the sum of
``n + n * n / parity_tokens`` over its chunks of ``n`` tokens. Chunks are assigned in descending
order of length, each to the lowest-cost sequence with enough remaining capacity (Graham's
longest-processing-time rule with a capacity constraint).

Each block of a partition is packed independently into the fewest sequences that hold its tokens.
This avoids a shuffle, and a block of millions of tokens has less than one sequence of padding.
"""

import heapq
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtform.llm.columns import clean_text
from courtform.llm.texts import (
    byte_slices,
    split_batches_by_key,
    lengths_to_offsets,
    pack_runs,
)
from courtform.llm.tokens import load_tokenizer, token_ids

ID_TYPE = np.dtype("<u4")
SEQUENCES_PER_PARTITION = 1 << 33
PIECES_PER_BATCH = 2048
TOKENIZE_BATCH_BYTES = 4 << 20

# Added to each document's text size so that the number of documents per block is also bounded.
DOCUMENT_OVERHEAD_BYTES = 256


@dataclass(frozen=True)
class SequencePacker:
    """Pack documents into sequences of at most ``max_tokens``, appending ``end_id`` per document.

    ``parity_tokens`` is the length at which attention costs as much as the linear layers, about six
    times the model's hidden size. A block holds about ``block_bytes`` of text.
    """

    max_tokens: int = 1024
    end_id: int = 0
    parity_tokens: float = 4608
    block_bytes: int = 16 << 20

    def __post_init__(self):
        if self.max_tokens < 1 or self.parity_tokens <= 0:
            raise ValueError(f"invalid settings: {self}")

    def cost(self, num_tokens):
        """Estimate the compute cost of a chunk; ``num_tokens`` may be a number or a Column."""
        return num_tokens + num_tokens * num_tokens / self.parity_tokens

    def pack(self, docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
        """Tokenize and pack documents, returning one row per chunk.

        Each row has the ``doc_id``, the chunk's ``start`` and ``length`` within the document's
        ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, and its token
        ``ids`` as little-endian 32-bit integers.

        Null or empty text yields only the end id, and rows are not deduplicated. Documents are
        split every ``max_tokens``, and again when a chunk fits in no sequence. Ties are broken by
        the lowest document id and sequence id. Sequence ids are unique but not consecutive. Rows
        are sorted within partitions first so that task retries are deterministic.
        """
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tokenizer = load_tokenizer(tokenizer_json)
            sequence_count = 0
            block_batches = split_batches_by_key(self._with_blocks(batches), "block")
            for (partition_id, _), block in groupby(
                block_batches, _partition_and_block
            ):
                doc_ids, doc_lengths, flat_ids = self._tokenized(block, tokenizer)
                first_sequence_id = (
                    partition_id * SEQUENCES_PER_PARTITION + sequence_count
                )
                sequence_count += self._sequences_for(len(flat_ids))
                chunks = self._pieces(doc_ids, doc_lengths, flat_ids, first_sequence_id)
                yield from chunks.to_batches(PIECES_PER_BATCH)

        texts_df = docs_df.select(
            F.col("doc_id").alias("doc_id"), clean_text().alias("text")
        )
        schema = f"""doc_id {texts_df.schema[0].dataType.simpleString()}, start long, length long,
            doc_tokens long, sequence_id long, offset long, ids binary"""
        sorted_df = texts_df.sortWithinPartitions("doc_id", "text")
        with_partition_df = sorted_df.withColumn("partition", F.spark_partition_id())
        return with_partition_df.mapInArrow(pack_partition, schema)

    def sequences(self, chunks_df: DataFrame, pad_id: int = 0) -> DataFrame:
        """Aggregate chunks into each sequence's ``ids``, ``doc_ids``, ``lengths`` and ``cost``.

        A sequence is padded to ``max_tokens`` unless its length is a power of two. ``padding`` is
        the number of pad tokens added.
        """
        chunk = F.struct("offset", "doc_id", "length", "ids")
        sequences_df = chunks_df.groupBy("sequence_id").agg(
            F.sort_array(F.collect_list(chunk)).alias("pieces"),
            F.sum("length").alias("n_tokens"),
            F.sum(self.cost(F.col("length"))).alias("cost"),
        )
        pad_length = F.expr(
            f"int(if(bit_count(n_tokens) = 1, 0, {self.max_tokens} - n_tokens))"
        )
        pad_bytes = F.unhex(
            F.repeat(F.lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length)
        )
        ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
        return sequences_df.select(
            "sequence_id",
            F.concat(ids, pad_bytes).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            "cost",
            pad_length.alias("padding"),
        )

    def assign(
        self, doc_lengths: Sequence[int]
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Split documents of the given token lengths into chunks and assign them to sequences.

        Yields ``(doc_idx, start, length, seq_idx, offset)`` for each chunk.
        """
        capacity = self.max_tokens
        chunk_heap = [
            (-min(capacity, num_tokens - start), doc_idx, start)
            for doc_idx, num_tokens in enumerate(doc_lengths)
            for start in range(0, num_tokens, capacity)
        ]
        heapq.heapify(chunk_heap)
        # Chunk lengths never increase, so a sequence that fits this chunk fits any later one.
        eligible = [
            (0.0, seq_idx, 0)
            for seq_idx in range(self._sequences_for(sum(doc_lengths)))
        ]
        deferred = []
        while chunk_heap:
            neg_length, doc_idx, start = heapq.heappop(chunk_heap)
            length = -neg_length
            while deferred and deferred[0][0] + length <= capacity:
                offset, seq_idx, cost = heapq.heappop(deferred)
                heapq.heappush(eligible, (cost, seq_idx, offset))
            if eligible:
                cost, seq_idx, offset = heapq.heappop(eligible)
            else:
                offset, seq_idx, cost = heapq.heappop(deferred)
                remaining = capacity - offset
                heapq.heappush(
                    chunk_heap, (remaining - length, doc_idx, start + remaining)
                )
                length = remaining
            yield doc_idx, start, length, seq_idx, offset
            if offset + length < capacity:
                heapq.heappush(
                    deferred, (offset + length, seq_idx, cost + self.cost(length))
                )

    def _sequences_for(self, num_tokens: int) -> int:
        return -(-num_tokens // self.max_tokens)

    def _with_blocks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Add a ``block`` column from cumulative byte offsets, independent of batch boundaries."""
        byte_offset = 0
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy() + np.int64(
                DOCUMENT_OVERHEAD_BYTES
            )
            *starts, byte_offset = byte_offset + lengths_to_offsets(sizes)
            yield batch.append_column(
                "block", pa.array(np.int64(starts) // self.block_bytes)
            )

    def _tokenized(
        self, block: Iterable[pa.RecordBatch], tokenizer: Tokenizer
    ) -> tuple:
        """Tokenize a block and return its document ids, token counts and flattened token ids.

        Only these stay in memory; the texts and their words are processed in small slices.
        """
        doc_ids = []
        doc_lengths = []
        flat_ids = array("I")
        for batch in block:
            doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
            for row_slice in byte_slices(batch["text"], TOKENIZE_BATCH_BYTES):
                ids = token_ids(tokenizer, batch["text"][row_slice])
                doc_lengths.append(ids.value_lengths().to_numpy().astype(np.int64) + 1)
                with_eos = np.insert(
                    ids.values.to_numpy(), ids.offsets.to_numpy()[1:], self.end_id
                )
                flat_ids.frombytes(with_eos.tobytes())
                pa.default_memory_pool().release_unused()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(doc_lengths),
            np.asarray(flat_ids, ID_TYPE),
        )

    def _pieces(
        self,
        doc_ids: pa.Array,
        doc_lengths: np.ndarray,
        flat_ids: np.ndarray,
        first_seq_id: int,
    ) -> pa.Table:
        # Sorted by document and start, the chunks cover flat_ids without gaps or overlaps.
        assignments = np.array(sorted(self.assign(doc_lengths.tolist())), np.int64)
        doc_idx, start, length, seq_idx, offset = assignments.T
        return pa.table(
            {
                "doc_id": doc_ids.take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": doc_lengths[doc_idx],
                "sequence_id": first_seq_id + seq_idx,
                "offset": offset,
                "ids": pack_runs(flat_ids, lengths_to_offsets(length)),
            }
        )


def _partition_and_block(run: pa.RecordBatch) -> tuple[int, int]:
    return run["partition"][0].as_py(), run["block"][0].as_py()
