"""Tests for the manifest against a reference Merkle tree built in a single process."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from courtform.llm.manifest import Manifest, MerkleScheme, fold, siblings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    documents,
    get_executed_plan,
    prose,
)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reference_leaf_hash(row: dict) -> str:
    values = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return digest(
        "".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values)
    )


def reference_merkle_tree(nodes: list[str], fan_out: int) -> tuple[str, list[str]]:
    """Return the root hash and the concatenated sibling hashes on each input node's proof path."""
    paths, positions = [""] * len(nodes), range(len(nodes))
    while len(nodes) > 1:
        for i, position in enumerate(positions):
            group_start = position - position % fan_out
            paths[i] += "".join(
                nodes[group_start:position]
                + nodes[position + 1 : group_start + fan_out]
            )
        starts = range(0, len(nodes), fan_out)
        nodes = [digest("".join(nodes[start : start + fan_out])) for start in starts]
        positions = [position // fan_out for position in positions]
    return nodes[0], paths


def reference_manifest(rows: list[dict], fan_out: int = 2) -> list[tuple]:
    """Return the expected (doc_id, leaf, subroot, root, siblings) tuple for each row."""
    langs = sorted(
        {row["lang"] for row in rows}, key=lambda x: (x is not None, (x or "").encode())
    )
    groups = [
        sorted(
            (row["doc_id"] is not None, row["doc_id"], reference_leaf_hash(row))
            for row in rows
            if row["lang"] == lang
        )
        for lang in langs
    ]
    subtrees = [
        reference_merkle_tree([leaf for *_, leaf in group], fan_out) for group in groups
    ]
    root, outer_paths = reference_merkle_tree(
        [subtree_root for subtree_root, _ in subtrees], fan_out
    )
    return sorted(
        (
            (doc_id, leaf, subroot, root, inner_path + outer_path)
            for group, (subroot, inner_paths), outer_path in zip(
                groups, subtrees, outer_paths
            )
            for (_, doc_id, leaf), inner_path in zip(group, inner_paths)
        ),
        key=str,
    )


def make_edge_case_documents():
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 50_000),
        *(f"text {n}" for n in range(44)),
        "copy",
        "copy",
        "x",
    ]
    ids = [None, None, -5, 2**62 + 1, *range(100, 153), 7, 7, 7]
    langs = [None, "", "ＦUL", "𝐁IG", "de", "de", "de", *["fr"] * 16, *["en"] * 37]
    return documents(texts, ids, langs)


@pytest.mark.parametrize("fan_out, block_levels", [(2, 12), (2, 2), (3, 2)])
def test_proofs_match_reference_tree_for_any_superblock_size(
    spark, fan_out, block_levels
):
    table = make_edge_case_documents()
    docs_df = spark.createDataFrame(table).repartition(3)
    verification_df = (
        MerkleScheme(fan_out=fan_out, block_levels=block_levels)
        .build(docs_df)
        .verify(docs_df)
    )
    rows = verification_df.withColumn("siblings", siblings("proof")).collect()
    actual = sorted(((*row[:4], row.siblings) for row in rows), key=str)
    assert actual == reference_manifest(table.to_pylist(), fan_out)
    assert all(row.verified and fold(row.leaf, row.proof) == row.root for row in rows)
    assert "FlatMapCoGroupsInPandas" in get_executed_plan(verification_df)


def test_saved_manifest_detects_modified_missing_and_added_rows(spark, tmp_path):
    docs_df = make_docs_df(spark, [f"text {n}" for n in range(9)])
    MerkleScheme().build(docs_df.where("doc_id < 8")).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    # Simulate one corrupted text and one missing row.
    received_df = docs_df.where("doc_id != 5").withColumn(
        "text", F.expr("if(doc_id = 2, 'x', text)")
    )

    verification_df = manifest.verify(received_df)
    failures = dict(
        verification_df.where("NOT verified")["doc_id", "folded_root"].collect()
    )
    assert failures.keys() == {2, 5}
    assert failures[5] is None and failures[2] not in (None, manifest.root())
    assert sorted(row.doc_id for row in manifest.unlisted(received_df).collect()) == [
        2,
        8,
    ]


def test_root_matches_full_rebuild_after_upserts_and_deletes(spark):
    changes = documents(["moved", None, "new"], [7, 100, 999], ["de", "", "x"])
    table = make_edge_case_documents()
    upserts_df = spark.createDataFrame(changes)
    deletes_df = spark.createDataFrame(
        [(None,), (100,), (120,), (120,), (5_000,)], "doc_id long"
    )
    updated = (
        MerkleScheme()
        .build(spark.createDataFrame(table))
        .updated(upserts_df, deletes_df)
    )
    unchanged_rows = [
        row for row in table.to_pylist() if row["doc_id"] not in (None, 7, 100, 120)
    ]
    assert (
        updated.root() == reference_manifest(unchanged_rows + changes.to_pylist())[0][3]
    )


def test_detects_tampered_manifest_and_duplicate_count_mismatches(spark):
    docs_df = make_docs_df(spark, ["a", "a", "b", None], [1, 1, 2, None])
    manifest = MerkleScheme().build(docs_df)
    assert manifest.authenticated(manifest.root()).miscounted(docs_df).isEmpty()

    received_df = make_docs_df(spark, ["a", "b", "b", None], [1, 2, 2, None])
    assert sorted(manifest.miscounted(received_df).drop("leaf").collect()) == [
        (1, 2, 1),
        (2, 1, 2),
    ]
    # Simulate tampering: remove a leaf so that its row would not be reported as missing.
    tampered = Manifest(
        manifest.scheme, manifest.leaves.where("NOT doc_id <=> 2"), manifest.outer
    )
    with pytest.raises(ValueError, match="the leaves give the root"):
        tampered.authenticated(manifest.root())


def test_root_is_leaf_for_single_row_and_none_for_empty_table(spark):
    docs_df = make_docs_df(spark, ["alone"])
    (row,) = MerkleScheme().build(docs_df).verify(docs_df).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof == []

    empty_manifest = MerkleScheme().build(docs_df.limit(0))
    assert (
        empty_manifest.root() is None and empty_manifest.verify(docs_df).collect() == []
    )
