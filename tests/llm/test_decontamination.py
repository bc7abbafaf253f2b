import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmill.llm.decontamination import (
    align,
    alignment_upper_bound,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_rows
from tests.llm.corpora import edge_case_documents, generate_text, rows

ITEM = generate_text(900, 40).split()
OTHER = generate_text(901, 20).split()
ITEMS = [
    (1, " ".join(ITEM)),
    (1, " ".join(ITEM)),
    (None, " ".join(OTHER)),
    (3, None),
    (4, ""),
    (5, generate_text(0, 5)),
]
WORDS = st.lists(st.sampled_from("abc"), min_size=1, max_size=25)


def reference_alignment_score(a: list[str], b: list[str]) -> int:
    matrix = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            diagonal_score = matrix[i][j] + (2 if x == y else -1)
            matrix[i + 1][j + 1] = max(
                0, diagonal_score, matrix[i][j + 1] - 1, matrix[i + 1][j] - 1
            )
    return max(map(max, matrix))


def detect_planted_leaks(
    corpus, frame, passages: dict[int, list[str]], items: list[list[str]], **options
) -> dict:
    """Inject each passage into a synthetic document at word offset 77 and return the detected leaks by document ID."""
    documents = [
        (n, f"{generate_text(n, 77)} {' '.join(words)} {generate_text(n + 50, 9)}")
        for n, words in passages.items()
    ]
    benchmark_df = frame(
        [(n, " ".join(words)) for n, words in enumerate(items)],
        "item_id long, text string",
    )
    results = find_contamination(corpus(documents), benchmark_df, **options).collect()
    return {row.doc_id: [*map(tuple, row.leaks)] for row in results if row.leaks}


@given(WORDS, WORDS)
def test_alignment_matches_full_matrix_reference(item, passage):
    score, start, end = align(item, passage)
    assert round(score * 2 * len(item)) == reference_alignment_score(item, passage)
    assert reference_alignment_score(
        item, passage[start:end]
    ) == reference_alignment_score(item, passage)
    assert alignment_upper_bound(item, passage) >= score


@pytest.mark.parametrize("block_words", [30, 1000])
def test_detects_verbatim_and_edited_items_without_false_positives(
    corpus, frame, block_words
):
    passages = {
        10: ITEM,
        11: [f"{word.upper()},\n" for word in ITEM],
        12: ["other" if i % 5 == 2 else word for i, word in enumerate(ITEM)],
        13: [*ITEM[:10], "two", "more", *ITEM[10:25], *ITEM[28:]],
        14: ITEM[:12],
        15: ITEM[::-1],
        16: [*ITEM[:30], *OTHER, *OTHER],
    }
    documents = [
        (n, f"{generate_text(n, 77)} {' '.join(words)} {generate_text(n + 50, 9)}")
        for n, words in passages.items()
    ]
    documents += [*edge_case_documents(), documents[0]]
    benchmark_df = frame(ITEMS, "item_id long, text string")
    results = find_contamination(
        corpus(documents), benchmark_df, block_words=block_words
    ).collect()
    assert len(results) == len(documents)
    leaks = [(row.doc_id, *map(tuple, row.leaks)) for row in results if row.leaks]
    assert sorted(leaks, key=lambda leak: (leak[0] is None, leak[0])) == [
        *[(doc_id, (5, 1.0, 0, 5)) for doc_id in (3, 3, 4)],
        *[(10, (1, 1.0, 77, 117))] * 2,
        (11, (1, 1.0, 77, 117)),
        (12, (1, (2 * 32 - 8) / 80, 77, 117)),
        (13, (1, (2 * 37 - 5) / 80, 77, 116)),
        (16, (None, 1.0, 107, 127), (1, 0.75, 77, 107)),
        (2**40, (5, 1.0, 20_000, 20_005)),
        (None, (5, 1.0, 30, 35)),
    ]


def test_detects_long_passage_regardless_of_item_coverage(corpus, frame):
    item = generate_text(902, 300).split()
    # The last document makes the second passage's words the item's most frequent in the corpus.
    passages = {
        5: item[:140],
        2: item[200:213],
        3: item[250:262],
        4: item[230:180:-1] * 20,
    }
    assert detect_planted_leaks(corpus, frame, passages, [item]) == {
        5: [(0, 140 / 300, 77, 217)],
        2: [(0, 13 / 300, 77, 90)],
    }


def test_detects_short_verbatim_items_unless_likely_to_match_by_chance(corpus, frame):
    items = [["solo"], ["two", "words"], ITEM[:7], ["so", "so"]]
    passages = {
        1: ["SOLO!"],
        2: items[1] * 2,
        3: items[2],
        4: ITEM[:6],
        5: ["so"] * 500,
    }
    leaks = detect_planted_leaks(corpus, frame, passages, items, rare_bits=8)
    assert leaks == {
        1: [(0, 1.0, 77, 78)],
        2: [(1, 1.0, 77, 79)],
        3: [(2, 1.0, 77, 84)],
    }


def test_detects_copies_with_no_intact_trigram(corpus, frame):
    item = [f"w{i}" for i in range(60)]
    # Each pattern repeats over the item: keep (=), replace (x), delete (-) or insert after (+) a word.
    edits = {"=": "{}", "x": "other", "-": "", "+": "{} other"}
    patterns = ["==x", "=x=", "x==", "==-", "=+", "+", "=x", "==xx"]
    passages = {
        n: " ".join(
            edits[pattern[i % len(pattern)]].format(word) for i, word in enumerate(item)
        ).split()
        for n, pattern in enumerate(patterns)
    }
    expected = {
        n: [(0, *align(item, ["filler"] * 77 + words))] for n, words in passages.items()
    }
    assert detect_planted_leaks(corpus, frame, passages, [item]) == expected


def test_detects_copy_with_all_rare_words_replaced(corpus, frame):
    item = [f"w{i}" for i in range(15)]
    edited_item = ["other" if i % 3 == 2 else word for i, word in enumerate(item)]
    passages = {
        1: edited_item,
        2: [word for word in reversed(edited_item) for _ in range(30)],
    }
    assert detect_planted_leaks(corpus, frame, passages, [item]) == {
        1: [(0, (2 * 10 - 4) / 30, 77, 91)]
    }


def test_detects_item_present_in_most_documents(corpus, frame):
    documents = [
        (doc_id, " ".join(ITEM) if doc_id % 10 else generate_text(doc_id + 1, 10))
        for doc_id in range(200)
    ]
    clean_df = drop_contaminated(
        corpus(documents), frame(ITEMS, "item_id long, text string")
    )
    assert_rows(clean_df, rows(documents[::10]))
