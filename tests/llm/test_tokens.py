from hashlib import sha256
from struct import pack

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm.bpe import (
    TreeEncoder,
    decode_documents,
    encode_documents,
    merge_pairs,
)
from starmill.llm.queries import bpe_round_trip
from starmill.llm.token_counts import ForwardTrie, count_tokens, zipf_scores
from starmill.llm.vocabulary import PRETOKEN_PATTERN
from tests.compare import assert_rows
from tests.llm.corpora import edge_case_documents

BYTES = [bytes([byte]) for byte in range(256)]
LETTERS = st.text("abc", min_size=1, max_size=40).map(str.encode)
PIECES = st.lists(
    st.text("abc", min_size=2, max_size=4).map(str.encode),
    unique=True,
    min_size=5,
    max_size=40,
)


def best_segmentation(data: bytes, scores: dict[bytes, float]) -> tuple[float, int]:
    best = [(0.0, 0)]
    for end in range(1, len(data) + 1):
        starts = [
            start
            for start in range(max(0, end - 128), end)
            if data[start:end] in scores
        ]
        best.append(
            max(
                (best[start][0] + scores[data[start:end]], best[start][1] - 1)
                for start in starts
            )
        )
    return best[-1]


@settings(max_examples=300, deadline=None)
@given(PIECES, LETTERS, LETTERS)
def test_joined_encodings_match_encoding_of_concatenated_input(pieces, left, right):
    ranks = {piece: rank for rank, piece in enumerate([*BYTES, *pieces])}
    encoder = TreeEncoder(ranks)
    assert encoder.join(encoder.reduce(left), encoder.reduce(right)) == merge_pairs(
        left + right, ranks
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus_folder, ranks):
    reference_encoder = tiktoken.Encoding(
        "plain", pat_str=PRETOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    chars = map(chr, [*range(0x500), *range(0x2000, 0x2070), 0x3000, 0xFEFF])
    english_text = "It's <|endoftext|> unbelievably  internationalised\r\n" + "=" * 777
    documents = [
        *edge_case_documents(),
        (10, english_text),
        (11, " ".join(f"{char}a1{char * 2}" for char in chars)),
    ]

    def build_expected_row(doc_id, text):
        ids = reference_encoder.encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            sha256(pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    result_df = bpe_round_trip(spark, corpus_folder(documents))
    assert_rows(
        result_df,
        [build_expected_row(doc_id, text or "") for doc_id, text in documents],
    )


def test_token_ids_decode_to_original_text(corpus, ranks):
    decoded_df = decode_documents(
        encode_documents(corpus(edge_case_documents()), ranks), ranks
    )
    assert_rows(
        decoded_df,
        [(doc_id, (text or "").encode()) for doc_id, text in edge_case_documents()],
    )


def test_null_token_ids_decode_to_empty_bytes(frame, ranks):
    encoded_df = frame(
        [(1, None), (2, [ranks[b"a"], None, ranks[b"b"]])],
        "doc_id long, ids array<int>",
    )
    assert_rows(decode_documents(encoded_df, ranks), [(1, b""), (2, b"ab")])


def test_rejects_vocabulary_with_missing_bytes(corpus):
    with pytest.raises(ValueError, match="256 bytes"):
        encode_documents(corpus([]), {b"a": 0})


@settings(deadline=None)
@given(PIECES, st.lists(LETTERS, max_size=20), st.sampled_from([5, 1000]))
def test_trie_finds_best_segmentation_and_breaks_ties_by_fewest_tokens(
    pieces, words, max_nodes
):
    scores = {piece: -float(i % 4 + 1) for i, piece in enumerate([*BYTES, *pieces])}
    trie = ForwardTrie(scores, max_nodes)
    assert [trie[word.decode() * 2] for word in words] == [
        best_segmentation(word * 2, scores) for word in words
    ]


def test_shared_prefix_is_scored_once():
    trie = ForwardTrie(dict.fromkeys(BYTES, -1.0), 100)
    assert [trie[word] for word in ("tokens", "token", "tokenise")] == [
        (-6, -6),
        (-5, -5),
        (-8, -8),
    ]
    assert len(trie.forward) == 1 + len("tokens") + len("ise")


def test_token_counts_match_reference_on_edge_cases(corpus, ranks):
    scores = zipf_scores(ranks)
    texts = dict(edge_case_documents())
    results = count_tokens(corpus(edge_case_documents()), scores).collect()
    assert len(results) == len(edge_case_documents())
    for doc_id, *counts in results:
        text = texts[doc_id] or ""
        best = [
            best_segmentation(pretoken.encode(), scores)
            for pretoken in regex.findall(PRETOKEN_PATTERN, text)
        ]
        n_tokens, score = -sum(negated_count for _, negated_count in best), sum(
            score for score, _ in best
        )
        assert counts == [len(text.encode()), len(best), n_tokens, pytest.approx(score)]
