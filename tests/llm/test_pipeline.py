import pytest

import corpus_pipeline
from starmill.llm.sources import read_documents
from starmill.runtime import materialize
from tests.compare import assert_rows
from tests.llm.corpora import edge_case_documents, generate_text, rows

#: IDs each stage retains from the edge-case documents plus two documents with ID 7, one of them a benchmark item.
EXPECTED_EDGE_CASE_IDS = {
    "quality_rules": [None, 3, 3, 4, 7, 7, 2**40],
    "line_dedup": [None, -5, 0, 1, 2, 3, 3, 7, 7, 2**40],
    "simhash_near_dedup": [None, -5, 2, 3, 7, 7, 2**40],
    "benchmark_decontamination": [None, -5, 0, 1, 2, 3, 3, 4, 7, 2**40],
    "bpe_encoding": [None, -5, 0, 1, 2, 3, 3, 4, 7, 7, 2**40],
}


def test_each_stage_removes_expected_content(spark, corpus_folder):
    item = generate_text(900, 30)
    footer = generate_text(901, 8)
    article = generate_text(902, 3000)
    input_texts = {
        10: f"{generate_text(10, 50)}\n{footer}",
        11: f"{generate_text(11, 50)}\n{footer}!",
        12: " | ".join(generate_text(12, 50).split()),
        13: article,
        14: f"{article} updated",
        15: f"{generate_text(15, 50)} {item}",
    }
    folder = corpus_folder([*edge_case_documents(), *input_texts.items()], [(1, item)])
    docs_df, ids_by_stage = read_documents(spark, folder), {}
    schema = docs_df.schema
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == schema
        docs_df = materialize(stage(spark, docs_df, folder))
        ids_by_stage[name] = [
            row.doc_id for row in docs_df.select("doc_id").orderBy("doc_id").collect()
        ]
    assert ids_by_stage == {
        "quality_rules": [None, 3, 3, 4, 10, 11, 13, 14, 15, 2**40],
        "line_dedup": [None, 3, 3, 10, 11, 13, 14, 15, 2**40],
        "simhash_near_dedup": [None, 3, 10, 11, 13, 15, 2**40],
        "benchmark_decontamination": [None, 3, 10, 11, 13, 2**40],
        "bpe_encoding": [None, 3, 10, 11, 13, 2**40],
    }
    output_texts = dict(docs_df.select("doc_id", "text").collect())
    assert (output_texts[10], output_texts[11]) == (
        input_texts[10],
        generate_text(11, 50),
    )


@pytest.mark.parametrize("name", EXPECTED_EDGE_CASE_IDS)
def test_each_stage_handles_unfiltered_edge_cases(spark, corpus_folder, name):
    item = generate_text(71, 30)
    expected_ids = EXPECTED_EDGE_CASE_IDS[name]
    folder = corpus_folder(
        [*edge_case_documents(), (7, generate_text(70, 30)), (7, item)],
        [(1, item), (None, None)],
    )
    docs_df = read_documents(spark, folder)
    result_df = materialize(dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder))
    assert_rows(result_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids])
    if name != "bpe_encoding":
        assert result_df.schema == docs_df.schema
        assert_rows(
            result_df.drop("doc_id", "text"),
            [row[2:] for row in rows((doc_id, None) for doc_id in expected_ids)],
        )


def test_empty_corpus_returns_no_rows(spark, corpus_folder):
    assert corpus_pipeline.run(spark, corpus_folder([])).collect() == []
