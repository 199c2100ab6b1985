"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random
import string
from dataclasses import replace

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from courtform.llm.bpe import BytePairCodec
from courtform.llm.pretokenize import SPLIT_PATTERN, split_words
from courtform.llm.queries import byte_pair_round_trip
from courtform.llm.tables import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted_by_id,
    documents,
    get_executed_plan,
    prose,
    write_tables,
)


def encode_with_reference(codec: BytePairCodec, texts: list) -> list[list[int]]:
    ranks = dict(codec.ranks)
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


FRAGMENTS = [
    *" \n\t'stla1.é語𝒳½\xa0\u3000\x85\x1c",
    "'re",
    "'ve",
    "'m",
    "'ll",
    "'d",
    "  ",
]


@settings(deadline=None, max_examples=600, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=5)
)
def test_split_words_matches_split_pattern(texts):
    word_indices, words = split_words(pa.array(texts, pa.string()))
    words = words.cast(pa.string()).to_pylist()
    assert len(words) == len(set(words))
    actual = [
        [words[index] for index in indices] for indices in word_indices.to_pylist()
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_query_matches_tiktoken_and_round_trips(spark, tmp_path):
    rng = random.Random(3)
    long_words = [
        "a" * 50_000,
        "".join(rng.choices(string.ascii_letters, k=9_000)),
        " " * 999,
    ]
    noise = "".join(chr(rng.randrange(0x20, 0x800)) for _ in range(3_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *long_words,
        "=" * 510,
        noise,
        prose(1, 30_000),
        prose(1),
        prose(1),
    ]
    codec = BytePairCodec.from_file(get_tokenizer_path("byte_bpe_50k.tiktoken"))

    result_df = byte_pair_round_trip(
        spark, write_tables(tmp_path, documents=documents(texts))
    )
    assert [tuple(row.values()) for row in collect_sorted_by_id(result_df)] == [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(texts[doc_id] or ""))
        for doc_id, ids in enumerate(encode_with_reference(codec, texts))
    ]
    assert "partitioning(" not in get_executed_plan(result_df)


@pytest.fixture(scope="module")
def tangled() -> BytePairCodec:
    """Return a synthetic codec where merges can outrank their parts and some tokens have none."""
    rng = random.Random(4)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    byte_tokens = [bytes([value]) for value in range(256)]
    return BytePairCodec(
        {token: rank for rank, token in enumerate([*byte_tokens, *tokens])}
    )


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"long_word_bytes": 3, "block_bytes": 1_000},
        {"block_bytes": 500, "max_broadcast_bytes": 80},
    ],
)
def test_whole_word_and_windowed_encoding_support_arbitrary_ranks(
    spark, tangled, changes
):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(300)]
    texts += ["".join(rng.choices("abc", k=600)) for _ in range(5)]
    texts += [token.decode() for token in tangled.ranks if len(token) > 1]
    codec = replace(tangled, **changes)
    rows = collect_sorted_by_id(
        codec.encode(make_docs_df(spark, texts)).withColumn("back", codec.decode("ids"))
    )
    assert [row["ids"] for row in rows] == encode_with_reference(codec, texts)
    assert [row["back"].decode() for row in rows] == texts


def test_window_expands_when_trailing_merge_determines_first_token(spark):
    # Synthetic ranks: each letter pair has a higher merge priority than the previous pair.
    pairs = [string.ascii_letters[i : i + 2].encode() for i in reversed(range(51))]
    tokens = [*(bytes([value]) for value in range(256)), *pairs]
    codec = BytePairCodec(
        {token: rank for rank, token in enumerate(tokens)}, long_word_bytes=4
    )
    texts = [string.ascii_letters[:length] for length in range(1, 53)]
    rows = collect_sorted_by_id(codec.encode(make_docs_df(spark, texts)))
    assert [row["ids"] for row in rows] == encode_with_reference(codec, texts)


def test_known_word_runs_end_at_new_words_and_document_boundaries(spark, tangled):
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(30)),
        prose(1),
        "",
        None,
        prose(1),
        *EDGE_CASE_TEXTS,
    ]
    codec = replace(tangled, block_bytes=3_000)
    rows = collect_sorted_by_id(codec.encode(make_docs_df(spark, texts)))
    assert [row["ids"] for row in rows] == encode_with_reference(codec, texts)


def test_decode_preserves_invalid_utf8_and_rejects_unknown_ids(spark, tangled):
    def decode_ids(ids: str) -> bytes:
        return (
            spark.sql(f"SELECT array({ids}) AS ids")
            .select(tangled.decode("ids"))
            .first()[0]
        )

    assert decode_ids("255, 195, 0") == b"\xff\xc3\x00"
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode_ids("97, 99999")


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec({b"a": 0})
