"""Small synthetic corpora covering edge cases that operators often mishandle."""

import random

#: The extra column names deliberately collide with columns that the operators create.
SCHEMA = "doc_id long, text string, source string, words string, row int, doc_rank int, kept string, spans int"

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "té", "vö", "Xi", "ЖУ", "語", "😀"]


def rows(documents) -> list[tuple]:
    """Build ``SCHEMA`` rows from (doc_id, text) or (doc_id, text, source) tuples."""
    return [
        (*document, None)[:3] + ("clash", 1, None, "clash", 2) for document in documents
    ]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[:-1], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def add_typos(
    text: str, rng: random.Random, num_edits: int, alphabet: str = "abé😀"
) -> str:
    """Apply random insertions, deletions and substitutions to ``text``."""
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def edge_case_documents() -> list[tuple]:
    """Return documents with null, empty, blank and very long text, null and 64-bit IDs, and duplicate rows and text."""
    base_text = "\n".join(generate_text(seed, 30) for seed in range(4))
    return [
        (-5, None),
        (0, ""),
        (1, " \t\r\n\x0b\x0c "),
        (2, "İKK   x\x00y\x1c 'S 'll  \n\n 😀😀"),
        (3, base_text),
        (3, base_text),
        (4, base_text),
        (None, f"{generate_text(5, 30)}\n{base_text}"),
        (2**40, f"{generate_text(6, 20_000)} {base_text} {'a' * 3000}"),
    ]


def deduplicate_and_sort(documents) -> list[tuple]:
    """Return the distinct (doc_id, text) pairs sorted by ID, nulls last. Each ID must have exactly one text."""
    return sorted(
        {document[:2] for document in documents},
        key=lambda document: (document[0] is None, document[0]),
    )
