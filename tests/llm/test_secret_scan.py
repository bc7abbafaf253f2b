import random
import re
from collections import Counter
from hashlib import sha256
from math import log2

import pytest
from pyspark.sql import functions as F

from starmill.llm.queries import secret_scan
from starmill.llm.secret_scan import AllowList, max_window_entropy, scan_secrets
from tests.compare import assert_rows
from tests.llm.corpora import edge_case_documents

# Fake credentials for testing only.
BASE64 = "q7Zp0Xv+Lm3Tk9/RbW2yHs8Dn5Ge"
HEX = "9F3A7C1E5B0D8462FA3C9E71B5D02864"
FRAGMENTS = [
    *[
        "password",
        "PassWD",
        "secret",
        "Token",
        "API_KEY",
        "apikey",
        "toKen",
        "AKIA",
        "akia",
    ],
    *["=", " = ", ":", '": "', "'='", " ", "\n", "😀", "é"],
    *["abc", "x.y/z", "A1B2C3D4", "0123456789ab", "fedcba987654321"],
]

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def scan_known_patterns(doc_id, text: str) -> tuple:
    spans_by_kind = {
        "assign": [
            match.span()
            for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(match[2]) >= 6
        ],
        "access": [
            match.span()
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ],
        "hex": [
            match.span()
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ],
    }
    spans = sorted(
        ((kind, *span) for kind in spans_by_kind for span in spans_by_kind[kind]),
        key=lambda span: span[1],
    )
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    return (
        doc_id,
        *map(len, spans_by_kind.values()),
        sha256(serialized_spans.encode()).hexdigest(),
    )


def test_known_patterns_match_regex_reference(spark, corpus_folder):
    rng = random.Random(0)
    fuzzed_docs = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=2000))) for doc_id in range(10, 50)
    ]
    documents = [
        *edge_case_documents(),
        *fuzzed_docs,
        fuzzed_docs[0],
        (50, "secret=token = abcdefgh"),
    ]
    expected = [scan_known_patterns(doc_id, text or "") for doc_id, text in documents]
    assert all(any(row[kind] for row in expected) for kind in (1, 2, 3))
    assert_rows(secret_scan(spark, corpus_folder(documents)).drop("spans"), expected)


def test_max_window_entropy_matches_brute_force(frame):
    def compute_entropy(window: str) -> float:
        return -sum(count / 8 * log2(count / 8) for count in Counter(window).values())

    rng = random.Random(1)
    runs = [
        ("".join(rng.choices("abcdef"[: 1 + size % 6], k=size)),)
        for size in range(1, 80)
    ]
    for run, max_entropy in (
        frame(runs, "run string")
        .select("run", max_window_entropy(F.col("run"), "abcdef", 8))
        .collect()
    ):
        entropies = [
            compute_entropy(run[start : start + 8]) for start in range(len(run) - 7)
        ]
        assert max_entropy == (
            pytest.approx(max(entropies), abs=1e-8) if entropies else None
        )


def test_detects_high_entropy_strings_unless_allowlisted(corpus):
    texts = [
        f"😀 {BASE64}.",
        f"{'z' * 200}{BASE64}{'z' * 200}",
        f"key {HEX}",
        f"SHA-256: {HEX}",
        f"{BASE64}EXAMPLE",
        "docs/v2/quickBrownFox-jumps_over/lazy-dog",
        "Donaudampfschifffahrtsgesellschaft " + "A1" * 40,
    ]

    def collect_spans(**options) -> list:
        results = (
            scan_secrets(corpus(enumerate(texts)), **options)
            .orderBy("doc_id")
            .collect()
        )
        return [
            [(span.kind, span.start, span.end) for span in row.spans] for row in results
        ]

    assert collect_spans() == [
        [("entropy_base64", 2, 30)],
        [("entropy_base64", 0, 428)],
        [("entropy_hex", 4, 36)],
        *[[]] * 4,
    ]
    assert list(map(len, collect_spans(allow_list=AllowList()))) == [
        1,
        1,
        1,
        1,
        1,
        1,
        0,
    ]
