import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from starmill.llm.queries import simhash_near_dedup
from starmill.llm.simhash import (
    choose_segment_count,
    drop_near_duplicates,
    build_hamming_edges,
)
from tests.compare import assert_rows
from tests.llm.corpora import (
    deduplicate_and_sort,
    add_typos,
    edge_case_documents,
    generate_text,
    rows,
)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def pairs_within_hamming_distance(values, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_and_clusters_match_brute_force(spark, corpus_folder):
    rng = random.Random(0)
    versions = [generate_text(50, 300)]
    for _ in range(25):
        versions.append(add_typos(versions[-1], rng, 1))
    documents = [
        *edge_case_documents(),
        *enumerate(versions, 10),
        (50, "One"),
        (51, "one\ttwo THREE"),
        (52, "a b c d " * 2),
    ]
    simhashes = {
        doc_id: fingerprint(text) for doc_id, text in deduplicate_and_sort(documents)
    }
    components = reference_components(
        simhashes.values(), pairs_within_hamming_distance(simhashes.values(), 4)
    )
    canonical_ids = {
        doc_id: next(
            other
            for other in simhashes
            if simhashes[other] in components[simhashes[doc_id]]
        )
        for doc_id in simhashes
    }
    assert max(map(len, components.values())) > 3
    assert_rows(
        simhash_near_dedup(spark, corpus_folder(documents)),
        [
            (
                doc_id,
                f"{simhashes[doc_id]:016x}",
                canonical_ids[doc_id],
                canonical_ids[doc_id] == doc_id,
            )
            for doc_id, _ in documents
        ],
    )


@pytest.mark.parametrize(
    ("max_distance", "segment_count"), [(4, 2), (4, 3), (1, 1), (2, 5), (7, 4)]
)
def test_connected_components_are_independent_of_segment_count(
    frame, max_distance, segment_count
):
    rng, values = random.Random(1), [-1, 0]
    for _ in range(300):
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(
                range(64), rng.randint(max_distance, max_distance + 1)
            )
        )
        values.append(((rng.choice(values) ^ flip_mask) + 2**63) % 2**64 - 2**63)
    edges = build_hamming_edges(
        frame(zip(set(values)), "fingerprint long"), max_distance, segment_count
    ).collect()
    assert reference_components(values, edges) == reference_components(
        values, pairs_within_hamming_distance(values, max_distance)
    )


def test_connects_dense_cluster_without_emitting_all_pairs(frame):
    values = range(1500)
    edges = build_hamming_edges(frame(zip(values), "fingerprint long"), 4).collect()
    assert len(reference_components(values, edges)[0]) == len(values)
    assert len(edges) < len(pairs_within_hamming_distance(values, 4)) / 10


def test_larger_corpora_use_longer_segments():
    assert [choose_segment_count(count, 4) for count in (0, 10**6, 10**11)] == [3, 3, 2]


def test_keeps_one_row_per_cluster(corpus):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 50)
    documents = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (None, other_text),
        (9, None),
        (8, ""),
    ]
    assert_rows(
        drop_near_duplicates(corpus(documents)),
        rows([(3, text + " more"), (None, other_text), (8, "")]),
    )
