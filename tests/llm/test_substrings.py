import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmill.llm.substrings import remove_repeated_substrings
from starmill.llm.suffix_array import compute_lcp_array, build_suffix_array
from tests.llm.corpora import (
    deduplicate_and_sort,
    add_typos,
    edge_case_documents,
    generate_text,
)


def brute_force(documents, width: int) -> dict:
    seen, results = set(), {}
    for doc_id, text in deduplicate_and_sort(documents):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                duplicate_mask[start : start + width] = b"x" * width
            seen.add(data[start : start + width])
        deduped_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"x+", duplicate_mask)],
            deduped_bytes,
        )
    return results


def assert_matches_brute_force(corpus, documents, width: int, **options) -> None:
    actual = remove_repeated_substrings(corpus(documents), width, **options).collect()
    expected = brute_force(documents, width)
    assert len(actual) == len(documents)
    for row in actual:
        assert (row.n_bytes, list(map(tuple, row.removed)), row.kept) == expected[
            row.doc_id
        ]


@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), min_size=1).map(bytes), st.integers(1, 40)
)
def test_suffix_array_is_sorted_to_requested_depth(data, depth):
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8), depth).tolist()
    assert sorted(suffix_array) == list(range(len(data)))
    assert [data[start : start + depth] for start in suffix_array] == sorted(
        data[start : start + depth] for start in suffix_array
    )


def test_computes_lcp_of_adjacent_suffixes():
    data = np.frombuffer(b"bananas", np.uint8)
    assert compute_lcp_array(data, np.array([1, 3, 0, 2, 4]), 3).tolist() == [
        0,
        3,
        0,
        0,
        2,
    ]


def test_handles_edge_cases_and_duplicates_near_minimum_length(corpus):
    shared = "".join(random.Random(0).choices("abcdefgh", k=300))
    boundary_docs = [
        (10, shared),
        (11, f"<{shared[:99]}>"),
        (12, f"<{shared[150:250]}>"),
        (13, shared[200:] + shared[:100]),
    ]
    assert_matches_brute_force(corpus, [*edge_case_documents(), *boundary_docs], 100)


@pytest.mark.parametrize("width", [8, 20, 100])
def test_splits_skewed_anchors_without_missing_duplicates(corpus, width):
    rng = random.Random(width)
    passage = generate_text(7, 25)
    documents = [
        (doc_id, f"{generate_text(doc_id, 3)} {add_typos(passage, rng, doc_id % 3)}")
        for doc_id in range(40)
    ]
    assert_matches_brute_force(corpus, documents, width, block_passages=4)
