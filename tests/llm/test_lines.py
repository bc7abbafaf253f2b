import random

import pytest
from pyspark.sql import functions as F

from starmill.llm import lines
from starmill.llm.edit_distance import within_edits
from starmill.llm.lines import dedup_lines, drop_repeated_lines
from tests.compare import assert_rows
from tests.llm.corpora import (
    deduplicate_and_sort,
    add_typos,
    edge_case_documents,
    generate_text,
    rows,
)


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if max_edits < abs(len(a) - len(b)):
        return False
    mismatch = next(
        (pos for pos, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), None
    )
    return mismatch is None or any(
        is_within_edit_distance(a[mismatch + i :], b[mismatch + j :], max_edits - 1)
        for i, j in [(0, 1), (1, 0), (1, 1)]
    )


def brute_force(documents, max_edits=2, min_chars=1, min_near_chars=20) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in deduplicate_and_sort(documents):
        input_lines, output_lines = (text or "").split("\n"), []
        for line in input_lines:
            content = line.strip(" \t\r")
            candidates = (
                other
                for other in seen
                if min(len(other), len(content)) >= min_near_chars
            )
            is_duplicate = content in seen or any(
                is_within_edit_distance(content, other, max_edits)
                for other in candidates
            )
            if len(content) < min_chars or not is_duplicate:
                output_lines.append(line)
            seen.add(content)
        emptied = output_lines != input_lines and all(
            len(line.strip(" \t\r")) < min_chars for line in output_lines
        )
        results[doc_id] = (
            doc_id,
            text and "\n".join(output_lines),
            len(input_lines),
            len(input_lines) - len(output_lines),
            emptied,
        )
    return [results[document[0]] for document in documents]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_bit_parallel_edit_distance_matches_levenshtein(frame, max_edits):
    rng = random.Random(max_edits)
    texts = [
        "".join(rng.choices("ab😀.", k=rng.choice([0, 1, 3, 8, 90])))
        for _ in range(3000)
    ]
    pairs_df = frame(
        [(text, add_typos(text, rng, rng.randint(0, 9))) for text in texts],
        "a string, b string",
    )
    comparison_df = pairs_df.select(
        within_edits(F.col("a"), F.col("b"), max_edits),
        F.levenshtein("a", "b") <= max_edits,
    )
    assert_rows(comparison_df.distinct(), [(True, True), (False, False)])


def test_dedup_matches_brute_force_on_edge_cases_and_typos(corpus):
    rng = random.Random(1)
    originals = [generate_text(seed, 1 + seed % 9) for seed in range(100, 130)]
    texts = [
        "\n".join(add_typos(line, rng, rng.randint(0, 4)) for line in originals)
        for _ in range(8)
    ]
    long_line = edge_case_documents()[-1][1].split("\n")[0]
    documents = [
        *edge_case_documents(),
        *enumerate(texts, 10),
        (20, f" x{long_line[1:-1]}y\r"),
        (21, f"\t{texts[0]} "),
    ]
    assert_rows(dedup_lines(corpus(documents)), brute_force(documents))


def test_deduplicates_short_lines_by_exact_match_and_preserves_blank_lines(corpus):
    documents = [
        (1, "Share\n\nx\nShare\n \nSign in"),
        (2, " Share\r\n\nShares\nx\ny"),
        (3, "Sign in\n \nx"),
    ]
    assert_rows(
        dedup_lines(corpus(documents)),
        [
            (1, "Share\n\nx\n \nSign in", 6, 1, False),
            (2, "\nShares\ny", 5, 2, False),
            (3, " ", 3, 2, True),
        ],
    )


@pytest.mark.parametrize("max_edits", [1, 3])
def test_handles_lines_shorter_than_segment_count(corpus, max_edits):
    rng = random.Random(2)
    documents = [
        (doc_id, "".join(rng.choices("abcdefgh", k=1 + doc_id * 5 % 9)))
        for doc_id in range(150)
    ]
    options = {"max_edits": max_edits, "min_chars": 1, "min_near_chars": 1}
    assert_rows(
        dedup_lines(corpus(documents), bucket_size=30, **options),
        brute_force(documents, **options),
    )


def test_splits_templated_lines_into_bounded_buckets(corpus, monkeypatch):
    rng = random.Random(3)
    max_bucket_sizes = []
    original_near_repeats = lines._near_repeats
    template = "Your order number is {}, thank you for shopping here"
    documents = [
        (doc_id, template.format(rng.randrange(10**7))) for doc_id in range(500)
    ]

    def spy_near_repeats(entries_df, *args):
        max_bucket_sizes.append(entries_df.agg(F.max("index_size")).first()[0])
        return original_near_repeats(entries_df, *args)

    monkeypatch.setattr(lines, "_near_repeats", spy_near_repeats)
    assert_rows(dedup_lines(corpus(documents), bucket_size=60), brute_force(documents))
    assert max_bucket_sizes[0] <= 60


def test_drop_repeated_lines_preserves_columns_and_drops_emptied_documents(corpus):
    footer = "Subscribe to our newsletter"
    documents = [
        (1, f"First story\n{footer}"),
        (2, f"Second story\n\n{footer}s!"),
        (3, f"Hi\n{footer}"),
        (4, None),
    ]
    deduped_df = drop_repeated_lines(corpus([*documents, (5, f"Hi\n\n{footer}")]))
    assert_rows(
        deduped_df, rows([documents[0], (2, "Second story\n"), (3, "Hi"), (4, None)])
    )
