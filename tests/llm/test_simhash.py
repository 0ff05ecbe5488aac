"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random

import pytest
import xxhash

from countinghouse.llm.simhash import find_near_duplicate_edges, group_near_duplicates
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    with_edge_case_texts,
)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_hamming_distance(
    fingerprints: dict, max_distance: int
) -> list[tuple]:
    pairs = (
        (left, right) for left in fingerprints for right in fingerprints if left < right
    )
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_groups_match_brute_force_connected_components(spark):
    texts = with_edge_case_texts(
        [
            *(
                f"{generate_text(n % 6, 300)} {generate_text(100 + n, n % 9)}"
                for n in range(60)
            ),
            generate_text(0, 300).upper().replace("É", "é").replace(" ", "\n"),
            generate_text(7, 20_000),
        ]
    )
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    expected = reference_connected_components(
        texts, find_pairs_within_hamming_distance(fingerprints, 4)
    )
    result = collect_by_doc_id(group_near_duplicates(make_documents_df(spark, texts)))
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in result.items()
    } == fingerprints
    assert {doc_id: row.component_id for doc_id, row in result.items()} == expected
    assert len(set(expected.values())) < len(set(fingerprints.values()))


@pytest.mark.parametrize(
    ("distance", "variants_per_stem"), [(4, 20_000), (3, 10**6), (0, 10**6)]
)
def test_edges_produce_exact_components_for_chains_and_dense_clusters(
    spark, distance, variants_per_stem
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(4)]
    for _ in range(300):
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = {value - 2**63: value - 2**63 for value in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, distance, variants_per_stem
    ).collect()
    expected = reference_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, distance)
    )
    assert reference_connected_components(fingerprints, edges) == expected


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents_df(spark, {})).count() == 0
