from string import ascii_letters, digits

from pyspark.sql import functions as F

from starmill.llm.license_templates import NOTICES, Template
from starmill.llm.licenses import WORD, scan_licenses
from starmill.llm.queries import license_scan
from tests.compare import assert_rows
from tests.llm.corpora import generate_text

MIT_NOTICE = NOTICES[0].text.replace("and/or", "and or").split()


def test_counts_license_names_matching_consecutive_words(spark, corpus_folder):
    documents = [
        (1, "MIT-License; mit\nlicense. The GNU General_Public LICENSE"),
        (
            2,
            "mit licenses, permit license, mit é license, MİT license, general license public",
        ),
        (3, "Licensed under CC BY-NC 4.0. All rights reserved."),
        (4, "apache license"),
        (4, "apache license"),
        (None, None),
    ]
    assert_rows(
        license_scan(spark, corpus_folder(documents)),
        [
            (1, 9, 3, 0, 6, "gpl,mit", "gpl,mit", 1.0),
            (2, 12, 0, None, None, "", "", 0.0),
            (3, 10, 0, None, None, "", "cc-by-nc,proprietary", 1.0),
            *[(4, 2, 1, 0, 0, "apache", "apache", 1.0)] * 2,
            (None, 0, 0, None, None, "", "", 0.0),
        ],
    )


def test_detects_notices_across_adjacent_alignment_diagonals(corpus):
    n_words = len(MIT_NOTICE)
    documents = {
        1: [*generate_text(1, 7).split(), *MIT_NOTICE, "end"],
        2: [
            *MIT_NOTICE[:20],
            "three",
            "more",
            "words",
            *MIT_NOTICE[20:45],
            *MIT_NOTICE[47:],
        ],
        3: MIT_NOTICE[: n_words // 2],
        4: [
            *MIT_NOTICE[: n_words // 2],
            *generate_text(2, 40).split(),
            *MIT_NOTICE[n_words // 2 :],
        ],
        5: MIT_NOTICE * 2,
    }
    results = scan_licenses(
        corpus((doc_id, " ".join(words)) for doc_id, words in documents.items())
    ).collect()
    assert {
        row.doc_id: [(s.label, s.start, s.end, s.similarity) for s in row.spans]
        for row in results
    } == {
        1: [("mit", 7, 7 + n_words, 1.0)],
        2: [("mit", 0, n_words + 1, (n_words - 2) / (n_words + 1))],
        3: [],
        4: [],
        5: [("mit", 0, n_words, 1.0), ("mit", n_words, 2 * n_words, 1.0)],
    }


def test_supports_single_word_and_overlapping_custom_templates(corpus):
    templates = [Template("one", "La"), Template("two", "la la")]
    (row,) = scan_licenses(corpus([(1, "la la la")]), templates).collect()
    assert [f"{span.start} {span.label}" for span in row.spans] == [
        "0 one",
        "0 two",
        "1 one",
        "1 two",
        "2 one",
    ]


def test_word_pattern_has_no_ascii_ranges():
    assert set(ascii_letters + digits) <= set(WORD) and WORD.count("-") == 1


def test_splits_words_only_on_non_alphanumeric_ascii(corpus):
    code_points = [
        *range(300),
        0x2028,
        0x3000,
        0xD7FF,
        0xE000,
        0xFFFF,
        0x10000,
        0x1F600,
        0x10FFFF,
    ]
    scanned_df = scan_licenses(
        corpus([(code, f"a{chr(code)}b") for code in code_points])
    )
    expected = [
        (code, 1 if code > 127 or chr(code).isalnum() else 2) for code in code_points
    ]
    assert_rows(scanned_df.select("doc_id", "n_words"), expected)


def test_matching_is_case_insensitive_for_ascii_only(corpus):
    texts = ["CAFé KIT", "CAFÉ kit", "café \N{KELVIN SIGN}it"]
    scanned_df = scan_licenses(
        corpus(list(enumerate(texts))), [Template("own", "Café Kit")]
    )
    assert_rows(scanned_df.select("doc_id", F.size("spans")), [(0, 1), (1, 0), (2, 0)])


def test_preserves_duplicate_null_and_empty_rows(corpus):
    matching_docs = [*[(1, "MIT License")] * 2, *[(None, "the MIT License")] * 2]
    unmatched_docs = [
        (1, "General Public"),
        (None, "MIT"),
        (2, ""),
        (2, None),
        (3, " - "),
    ]
    assert_rows(
        scan_licenses(corpus(matching_docs + unmatched_docs)).select(
            "doc_id", "n_words", F.size("spans")
        ),
        [*[(1, 2, 1), (None, 3, 1), (2, 0, 0)] * 2, (1, 2, 0), (None, 1, 0), (3, 0, 0)],
    )


def test_reads_each_document_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    def read_document(doc_id: int) -> tuple[int, str]:
        read_count.add(1)
        return doc_id, "under the MIT License"

    docs_df = (
        spark.sparkContext.range(3, numSlices=1)
        .map(read_document)
        .toDF("doc_id long, text string")
    )
    assert [
        (row.n_words, len(row.spans)) for row in scan_licenses(docs_df).collect()
    ] == [(4, 1)] * 3
    assert read_count.value == 3
