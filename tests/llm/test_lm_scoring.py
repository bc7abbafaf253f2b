from collections import defaultdict
from fractions import Fraction
from math import log10, prod

import pytest
from pyspark.sql import functions as F

from starmill.llm.lm_scoring import score_documents
from tests.compare import assert_rows
from tests.llm.corpora import generate_text


def bit_contexts(text: str | None, depth: int):
    """Yield (current byte's bit prefix, preceding bytes in reverse, next bit) for the text and its end marker."""
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:i], data[offset - depth : offset][::-1], bits[i]) for i in range(8)
        )


def weighted(seen: list[tuple[bytes, str]]) -> Fraction:
    """Compute the exact context tree weighting (CTW) probability of (context, bit) pairs from the definition."""
    bits = [bit for _, bit in seen]
    kt_estimate = prod(
        Fraction(2 * bits[:count].count(bit) + 1, 2 * count + 2)
        for count, bit in enumerate(bits)
    )
    if not seen or not seen[0][0]:
        return Fraction(kt_estimate)
    children = defaultdict(list)
    for context, bit in seen:
        children[context[0]].append((context[1:], bit))
    return (kt_estimate + prod(map(weighted, children.values()))) / 2


@pytest.mark.parametrize(
    ("depth", "broadcast_units"), [(0, 1), (2, 20), (4, 1_000_000)]
)
def test_scores_match_reference_regardless_of_broadcast_size(
    corpus, depth, broadcast_units
):
    training_docs = [
        (1, "abracadabra abra"),
        (2, "Cadabra é"),
        (2, "Cadabra é"),
        (3, ""),
    ]
    documents = [*training_docs, (10, "ABRA zebra 😀"), (11, None), (None, "abra")]
    trees = defaultdict(list)
    for _, text in training_docs:
        for prefix, *event in bit_contexts(text, depth):
            trees[prefix].append(tuple(event))
    expected = {
        doc_id: sum(
            log10(weighted([*trees[p], event]) / weighted(trees[p]))
            for p, *event in bit_contexts(text, depth)
        )
        for doc_id, text in documents
    }
    results = score_documents(
        corpus(documents), F.col("doc_id") < 10, depth, broadcast_units
    ).collect()
    assert len(results) == len(documents)
    assert {row.doc_id: row.score for row in results} == pytest.approx(
        expected, abs=1e-7
    )
    (held_out,) = [row for row in results if row.doc_id == 10]
    assert (held_out.n_tokens, held_out.n_known, held_out.train_tokens) == (4, 2, 10)
    assert held_out.unigram_score == pytest.approx(log10(2 * 1 * 1 * 5 / 16**4))


def test_held_out_text_has_fewer_bits_per_byte_than_reversed_text(corpus):
    documents = [
        *((doc_id, generate_text(doc_id, 200)) for doc_id in range(21)),
        (21, generate_text(20, 200)[::-1]),
    ]
    bits_per_byte = dict(
        score_documents(corpus(documents), F.col("doc_id") < 20)
        .select("doc_id", "bits_per_byte")
        .collect()
    )
    assert bits_per_byte[20] < 2 and bits_per_byte[21] > 6


def test_untrained_model_scores_eight_bits_per_byte(corpus):
    scored_df = score_documents(corpus([(1, "some text"), (2, None)]), F.lit(False))
    assert_rows(
        scored_df.select("bits_per_byte", "unigram_score", "n_known"),
        [(8.0, 0.0, 0)] * 2,
    )
