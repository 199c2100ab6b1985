"""Tests for sequence packing against the tokenizers library and a reference assignment algorithm."""

import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courtform.llm.packing import SequencePacker
from courtform.llm.queries import packed_pieces
from courtform.llm.tables import get_tokenizer_path
from courtform.llm.tokens import token_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    documents,
    get_executed_plan,
    prose,
    write_tables,
)


def make_reference_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_with_reference(tokenizer: Tokenizer, texts: list) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_assignment(packer: SequencePacker, lengths: list[int]) -> list[tuple]:
    capacity = packer.max_tokens
    pieces = [
        (min(capacity, n - offset), i, offset)
        for i, n in enumerate(lengths)
        for offset in range(0, n, capacity)
    ]
    token_counts = [0] * -(-sum(lengths) // capacity)
    costs, assignments = [0.0] * len(token_counts), []
    while pieces:
        pieces.sort(key=lambda piece: (-piece[0], *piece[1:]))
        length, doc_index, start = pieces.pop(0)
        if candidates := [
            i for i, used in enumerate(token_counts) if used + length <= capacity
        ]:
            sequence = min(candidates, key=costs.__getitem__)
        else:
            sequence = token_counts.index(min(token_counts))
            free_tokens = capacity - token_counts[sequence]
            pieces.append((length - free_tokens, doc_index, start + free_tokens))
            length = free_tokens
        assignments.append((doc_index, start, length, sequence, token_counts[sequence]))
        token_counts[sequence] += length
        costs[sequence] += length + length**2 / packer.parity_tokens
    return assignments


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(st.integers(1, 50), max_size=30))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    packer = SequencePacker(max_tokens=20, parity_tokens=4)
    assert list(packer.assign(lengths)) == reference_assignment(packer, lengths)


def test_balances_costs_better_than_sequential_packing():
    packer = SequencePacker(parity_tokens=256)
    lengths = np.random.default_rng(1).integers(10, 500, 3_000)
    balanced_costs = defaultdict(float)
    for _, _, length, sequence, _ in packer.assign(lengths.tolist()):
        balanced_costs[sequence] += packer.cost(length)
    boundaries = np.union1d(lengths.cumsum(), np.arange(0, lengths.sum(), 1024))
    sequential_costs = np.bincount(
        boundaries[:-1] // 1024, packer.cost(np.diff(boundaries))
    )
    assert len(balanced_costs) == len(sequential_costs)
    assert np.std(list(balanced_costs.values())) < sequential_costs.std()
    assert max(balanced_costs.values()) < sequential_costs.max()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    rng = random.Random(2)
    tokenizer = make_reference_tokenizer(name)
    noise = [
        "".join(chr(rng.randrange(1, 0x800)) for _ in range(300)) for _ in range(20)
    ]
    texts = [*EDGE_CASE_TEXTS[1:], *noise, prose(1), "z" * 20_000]
    assert token_ids(tokenizer, pa.array(texts)).to_pylist() == encode_with_reference(
        tokenizer, texts
    )


def test_query_packs_every_token_once_with_minimal_padding(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(n, 7 * n) for n in range(1, 120)),
        prose(1, 20_000),
        prose(5, 35),
    ]
    result_df = packed_pieces(spark, write_tables(tmp_path, documents=documents(texts)))
    pieces_pdf = result_df.toArrow().to_pandas()
    assert "Exchange" not in get_executed_plan(result_df)

    for doc_id, ids in enumerate(
        encode_with_reference(make_reference_tokenizer(), texts)
    ):
        ids = np.array([*ids, 0], "<u4")
        group = pieces_pdf[pieces_pdf.doc_id == doc_id].sort_values("start")
        assert [*group.start, len(ids)] == [0, *group.length.cumsum()]
        assert set(group.doc_tokens) == {len(ids)}
        assert list(group.ids_crc32) == list(
            map(crc32, np.split(ids, group.start.to_numpy()[1:]))
        )
    for _, group in pieces_pdf.sort_values("offset").groupby("sequence_id"):
        assert (
            list(group.offset) == [0, *group.length.cumsum()][:-1]
            and group.length.sum() <= 1024
        )
    assert pieces_pdf.sequence_id.nunique() * 1024 - pieces_pdf.length.sum() < 1024


def test_sequence_ids_are_unique_across_blocks_and_partitions(spark):
    texts = [prose(n % 20, 30) for n in range(60)]
    docs_df = make_docs_df(
        spark, texts, [None if n % 7 == 0 else n % 20 for n in range(60)]
    )
    packer = SequencePacker(max_tokens=64, end_id=50_256, block_bytes=1_500)
    pieces_df = packer.pack(docs_df, get_tokenizer_path("byte_bpe_50k.json"))
    sequences = packer.sequences(pieces_df.coalesce(1), pad_id=50_000).collect()

    actual = []
    for row in sequences:
        ids, n_tokens = np.frombuffer(row.ids, "<u4").tolist(), sum(row.lengths)
        assert (
            len(ids)
            == n_tokens + row.padding
            == (n_tokens if n_tokens.bit_count() == 1 else 64)
        )
        assert ids[n_tokens:] == [50_000] * row.padding
        assert row.cost == pytest.approx(sum(map(packer.cost, row.lengths)))
        actual += ids[:n_tokens]
    expected = [
        token
        for ids in encode_with_reference(make_reference_tokenizer(), texts)
        for token in (*ids, 50_256)
    ]
    assert sorted(actual) == sorted(expected)
