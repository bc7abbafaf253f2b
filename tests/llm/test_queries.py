"""Tests for the built-in corpus queries: parity with reference SQL where available, empty inputs and query plans."""

import re
import zlib

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from starmill.portable_sql import statement
from starmill.registry import discover_queries
from starmill.session import session_settings
from tests.compare import assert_scalable, to_multiset, physical_plan
from tests.llm.corpora import edge_case_documents

QUERIES = discover_queries("llm")
BUILT_IN_ONLY = ("license_scan", "line_dedup", "secret_scan", "quality_verdicts")

#: Maps a query to the reference SQL statement for its algorithm-independent columns.
REFERENCE_SQL_NAMES = {
    "license_scan": "license_phrase_places",
    "quality_verdicts": "text_measures",
    "language_model_scores": "unigram_scores",
}


@pytest.fixture(scope="module")
def mixed_folder(corpus_folder, small_folder) -> str:
    sample = duckdb.sql(
        f"SELECT doc_id + 100, text, source FROM '{small_folder}/documents.parquet'"
    ).fetchall()
    return corpus_folder([*edge_case_documents(), *sample])


@pytest.mark.parametrize("name", REFERENCE_SQL_NAMES)
def test_query_matches_reference_sql(spark, mixed_folder, name):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        connection.read_parquet(f"{mixed_folder}/documents.parquet").create_view(
            "documents"
        )
        expected = (
            connection.sql(statement(REFERENCE_SQL_NAMES[name]))
            .to_arrow_table()
            .sort_by("doc_id")
        )
    actual = (
        QUERIES[name](spark, mixed_folder)
        .select(expected.column_names)
        .toArrow()
        .sort_by("doc_id")
    )
    assert actual.schema.types == expected.schema.types
    for column, values in expected.to_pydict().items():
        assert actual[column].to_pylist() == (
            pytest.approx(values, rel=1e-9) if "score" in column else values
        )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows_and_all_plans_are_scalable(
    spark, corpus_folder, monkeypatch, name
):
    original_write = DataFrameWriter.parquet

    def check_plan(df) -> None:
        assert_scalable(df)
        assert name not in BUILT_IN_ONLY or not re.search(
            "Python|Pandas|Arrow", physical_plan(df)
        )

    def check_plan_and_write(writer, *args) -> None:
        check_plan(writer._df)
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
    result_df = QUERIES[name](spark, corpus_folder([]))
    check_plan(result_df)
    assert result_df.collect() == []


@pytest.mark.parametrize("name", ["line_dedup", "substring_dedup"])
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, small_folder, request, name
):
    baseline = to_multiset(QUERIES[name](spark, small_folder))
    request.getfixturevalue("as_if_large")
    retried_stages = request.getfixturevalue("retried_stages")
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                3 * spark.sparkContext.defaultParallelism
            )
        },
    ):
        assert to_multiset(QUERIES[name](spark, small_folder)) == baseline
    assert retried_stages
