"""End-to-end pipeline tests, plus query tests for empty tables and duplicate or null IDs.

All PII in this file is synthetic.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from courtform.llm import queries, tables
from courtform.session import snapshot
from tests.llm.corpus import LABEL_SCHEMA, documents, junk, prose, write_tables

PER_DOCUMENT_QUERIES = [
    queries.near_duplicate_groups,
    queries.byte_pair_round_trip,
    queries.personal_data_spans,
    queries.language_model_scores,
    queries.packed_pieces,
    queries.compression_quality,
    queries.document_languages,
    queries.rule_verdicts,
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    long_text = prose(100, 5_000)
    rows = [(n, junk(n) if n % 4 == 0 else prose(n)) for n in range(80)]
    rows += [
        (100, long_text),
        (101, long_text.replace(" the ", " a ", 1)),
        (102, prose(1)),
    ]
    rows += [(103, None), (104, prose(104, 12)), (105, "\n".join([prose(105, 30)] * 5))]
    rows += [
        (106, f"{prose(106)}\nWrite to jo@example.com or +1 555 010 0199."),
        (2, prose(2)),
    ]
    ids, texts = zip(*rows)
    labels = pa.table(
        [range(60), [int(n % 4 > 0) for n in range(60)]], schema=LABEL_SCHEMA
    )
    data_dir = write_tables(tmp_path, documents=documents(texts, ids), labels=labels)

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = snapshot(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    clean_ids = [n for n in range(80) if n % 4]
    assert sorted(set(ids_by_stage[0]) - {103, 104, 105}) == [
        *clean_ids,
        100,
        101,
        102,
        106,
    ]
    assert ids_by_stage[1] == sorted([*clean_ids, 2, 100, 101, 102, 106])
    assert ids_by_stage[2] == ids_by_stage[3] == [*clean_ids, 100, 106]

    pieces_pdf = (
        corpus_pipeline.run(spark, data_dir).toArrow().to_pandas().sort_values("start")
    )
    tokenizer = Tokenizer.from_file(tables.get_tokenizer_path("byte_bpe_50k.json"))
    decoded_texts = {
        doc_id: tokenizer.decode(
            np.frombuffer(b"".join(group.ids), "<u4")[:-1].tolist()
        )
        for doc_id, group in pieces_pdf.groupby("doc_id")
    }
    redacted_text = f"{prose(106)}\nWrite to [EMAIL] or [PHONE]."
    assert decoded_texts == {n: dict(rows)[n] for n in ids_by_stage[3]} | {
        106: redacted_text
    }


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, small_dir) -> str:
    names = ("documents", "labels", "embeddings", "conversations")
    empty_tables = {
        name: pq.read_schema(f"{small_dir}/{name}.parquet").empty_table()
        for name in names
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **empty_tables)


@pytest.mark.parametrize(
    "query",
    [
        *PER_DOCUMENT_QUERIES,
        queries.chat_perspectives,
        queries.nearest_embeddings,
        corpus_pipeline.run,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_query_preserves_rows_with_duplicate_null_or_negative_ids(
    spark, tmp_path, query
):
    ids = [1, 1, 1, None, None, -5]
    langs = [None, "en", "en", None, "de", None]
    table = documents(["a b", "a b", None, "", "c", None], ids, langs)
    labels = pa.table([[1, 1, None, -5], [1, 1, 0, 0]], schema=LABEL_SCHEMA)
    rows = query(
        spark, write_tables(tmp_path, documents=table, labels=labels)
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    assert not any(None in row[1:] for row in rows if row.doc_id)


def test_documents_are_repartitioned_only_when_configured(spark, small_dir, configured):
    def get_num_partitions() -> int:
        return tables.read_corpus_table(
            spark, small_dir, "documents"
        ).rdd.getNumPartitions()

    assert get_num_partitions() == 1
    with configured({tables.PARTITIONS_SETTING: 5}):
        assert get_num_partitions() == 5


def test_pipeline_handles_null_ids_and_empty_texts(spark, tmp_path):
    texts = [prose(1), prose(2), prose(2), "", "", prose(3)]
    table = documents(texts, [None, None, None, 4, None, 6])
    data_dir = write_tables(
        tmp_path, documents=table, labels=LABEL_SCHEMA.empty_table()
    )
    first_pieces = corpus_pipeline.run(spark, data_dir).where("start = 0").collect()
    assert Counter(row.doc_id for row in first_pieces) == {None: 2, 6: 1}
