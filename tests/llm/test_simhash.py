"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random

import pytest
from xxhash import xxh64_intdigest

from courtform.llm.joins import BROADCAST_SETTING
from courtform.llm.queries import near_duplicate_groups
from courtform.llm.simhash import SimHash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted_by_id,
    documents,
    split_lowercase_words,
    get_executed_plan,
    prose,
    write_tables,
)


def plain_fingerprint(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_near_duplicate_pairs(fingerprints: dict, max_distance: int) -> list[tuple]:
    def hamming_distance(a, b) -> int:
        return ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()

    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and hamming_distance(a, b) <= max_distance
    ]


def test_near_duplicate_groups_match_brute_force(spark, tmp_path):
    original = prose(1, 900)
    edited = [
        original.replace(word, "changed", 1) for word in original.split()[10:400:20]
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edited,
        original,
        original.upper(),
        prose(2),
        "a b c " * 20_000,
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    components = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )

    rows = collect_sorted_by_id(
        near_duplicate_groups(spark, write_tables(tmp_path, documents=documents(texts)))
    )
    assert [tuple(row.values()) for row in rows] == [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    ]
    assert len(set(components.values())) < len(set(fingerprints.values())) < len(texts)


@pytest.mark.parametrize("distance, list_rows", [(3, 2048), (3, 12), (6, 40)])
def test_bucket_refinement_and_tiling_preserve_components(spark, distance, list_rows):
    rng = random.Random(distance)
    random_walk = [rng.getrandbits(64)]
    for _ in range(150):
        flipped_bits = rng.sample(
            range(64), rng.choice([distance, distance, distance + 1])
        )
        random_walk.append(random_walk[-1] ^ sum(1 << bit for bit in flipped_bits))
    # These fingerprints share five bytes, so refining by another byte cannot shrink their bucket.
    skewed_values = [rng.getrandbits(20) for _ in range(300)]
    signed_values = {
        value - 2**64 * (value >> 63) for value in random_walk + skewed_values
    }
    fingerprints = {value: value for value in signed_values}

    df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )
    links = SimHash(max_distance=distance, list_rows=list_rows).links(df).collect()
    expected = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )
    assert reference_connected_components(fingerprints, links) == expected
    assert 20 < len(set(expected.values())) < len(fingerprints) - 50


def test_clique_yields_spanning_forest_instead_of_all_pairs(spark):
    df = spark.createDataFrame([(1 << bit,) for bit in range(63)], "fingerprint long")
    assert SimHash().links(df).distinct().count() < 4 * 63


@pytest.mark.parametrize("changes", [{}, {BROADCAST_SETTING: 0}])
def test_deduplicate_keeps_one_row_per_group(spark, configured, changes):
    first = prose(1)
    second = prose(2)
    third = prose(3)
    rows = [(7, first), (3, first), (3, first), (None, first), (3, second)]
    rows += [(None, third), (None, third), (9, None), (8, "")]
    ids, texts = zip(*rows)
    docs_df = make_docs_df(spark, texts, ids)

    with configured(changes):
        deduplicated_df = SimHash().deduplicate(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    actual = [(row.doc_id, row.text) for row in deduplicated_df.collect()]
    assert len(actual) == 4 and set(actual) == {
        (3, first),
        (3, second),
        (None, third),
        (8, ""),
    }
    components = [row.component_id for row in SimHash().groups(docs_df).collect()]
    assert sorted(components, key=str) == [3, 3, 3, 3, 3, 8, 8, None, None]


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    deduplicated_df = SimHash().deduplicate(
        make_docs_df(spark, [prose(1), prose(2), prose(1)])
    )
    assert "hashpartitioning" not in get_executed_plan(deduplicated_df)
    assert [row["doc_id"] for row in collect_sorted_by_id(deduplicated_df)] == [0, 1]


def test_rejects_distance_too_large_to_guarantee_shared_byte():
    with pytest.raises(ValueError):
        SimHash(max_distance=8)
