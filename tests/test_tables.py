"""Tests for versioned tables, CSV exports and scratch storage."""

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starmill.jobs.queries import export_sales_extract
from starmill.runtime import (
    checkpoint_root,
    run_in_parallel,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from starmill.sources import tables
from starmill.sources.exports import CsvExport
from starmill.sources.folders import Folder, Journal
from starmill.sources.tables import Layer, Table
from starmill.sources.views import create_views
from tests.compare import assert_matches_sql, assert_rows
from tests.workload import recorded_writes


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def numbers(frame):
    return lambda *values: frame([(value,) for value in values], "n int")


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_preserves_snapshot_for_existing_readers(table, numbers):
    original_df = table.replace(numbers(1, 2)).read()
    table.replace(table.read().filter("n > 1"))
    assert_rows(table.read(), [(2,)])
    assert_rows(original_df, [(1,), (2,)])
    assert table.unused_folders(kept_versions=1) == table.snapshot(1).paths()
    assert table.unused_folders(kept_versions=2) == []


def test_failed_write_leaves_table_unchanged(spark, table, numbers):
    table.replace(numbers(1))
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            spark.range(100).selectExpr(
                "int(if(id = 99, raise_error('broken row'), id)) AS n"
            )
        )
    assert_rows(table.read(), [(1,)])


def test_append_preserves_existing_files_until_compaction(table, numbers):
    initial_files = set(table.append(numbers(1), batch_id=4).read().inputFiles())
    assert initial_files < set(table.append(numbers(1, 2)).read().inputFiles())
    compacted = table.compact()
    assert (len(compacted.paths()), compacted.notes) == (1, {"batch_id": 4})
    assert_rows(table.read(), [(1,), (1,), (2,)])


def test_auto_compaction_limits_folder_count_without_rewriting_first_folder(
    table, numbers, monkeypatch
):
    monkeypatch.setattr(tables, "_FAN_IN", 3)
    initial_paths = table.append(numbers(0)).paths()
    assert [len(table.append(numbers(n)).paths()) for n in range(1, 11)] == [
        2,
        3,
        2,
        3,
        4,
        3,
        4,
        5,
        2,
        3,
    ]
    assert table.snapshot().paths()[:1] == initial_paths
    assert_rows(table.read(), zip(range(11)))


def test_journal_reports_length_without_directory_listing(spark, tmp_path):
    journal = Journal(Folder(spark, str(tmp_path)))
    for length in range(20):
        assert len(journal) == length
        journal.append({})


def test_append_rejects_schema_mismatch(table, numbers):
    table.append(numbers(1))
    with pytest.raises(ValueError, match="holds"):
        table.append(numbers(1).toDF("other"))


def test_replace_partitions_overwrites_only_specified_partitions(table, numbers):
    partition_expr = F.floor(F.col("n") / 10)
    before = table.replace(table.stage(numbers(1, 11, 21), partition_expr))
    after = table.replace_partitions(
        table.stage(numbers(12), partition_expr), ["1", "2"]
    )
    assert after.folders["0"] == before.folders["0"]
    assert_rows(table.read(), [(1,), (12,)])
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(table.stage(numbers(2), partition_expr), ["1"])


def test_two_writers_cannot_commit_same_version(spark, tmp_path):
    journal = Journal(Folder(spark, str(tmp_path)))
    journal.write(1, {"by": "first"})
    with pytest.raises(OSError):
        journal.write(1, {"by": "second"})
    assert journal.latest() == {"by": "first"}


def test_views_expose_appended_and_empty_tables(spark, tmp_path, numbers):
    layer = Layer(spark, str(tmp_path))
    layer.table("unwritten").create_if_missing("n int")
    for value in (1, 2):
        layer.table("grown").append(numbers(value))
    create_views(layer, "shown")
    assert_rows(
        spark.newSession().sql("TABLE shown.grown UNION ALL TABLE shown.unwritten"),
        [(1,), (2,)],
    )


def test_materialize_writes_to_shared_checkpoint_folder(spark, numbers):
    root = Folder(spark, checkpoint_root(spark)).encoded_path()
    assert all(root in file for file in materialize(numbers(1)).inputFiles())


def test_scratch_scope_deletes_only_folders_created_within_it(spark):
    path_before = create_scratch_folder(spark, "before")
    with scratch_scope():
        scoped_paths = [
            create_scratch_folder(spark, "inside"),
            *run_in_parallel(spark, lambda: create_scratch_folder(spark, "thread")),
        ]
    path_after = create_scratch_folder(spark, "after")
    assert [
        Folder(spark, path).exists()
        for path in (path_before, *scoped_paths, path_after)
    ] == [True, False, False, True]


def test_csv_export_round_trips_and_overwrites_previous_export(spark, frame, tmp_path):
    # Synthetic strings covering CSV edge cases.
    texts = [
        None,
        "",
        " a ",
        "a,b",
        '"',
        '""',
        "a\nb",
        "a\r\nb",
        "\r",
        "\t",
        "\\",
        '\\"',
        "#a",
        "null",
        "Иван😀",
    ]
    df = frame(
        [(text, i, text) for i, text in enumerate(texts)],
        "first string, n int, last string",
    )
    export = CsvExport(spark, str(tmp_path))
    export.replace(df.limit(2), "half", F.lit("old"))
    folder = Path(export.replace(df, "half", F.col("n") % 2))

    assert_rows(
        export.read(df.schema), [(text, i, text) for i, text in enumerate(texts)]
    )
    assert folder == tmp_path / "current"
    assert (
        spark.read.csv(str(tmp_path), recursiveFileLookup=True).inputFiles()
        == export.read(df.schema).inputFiles()
    )
    assert sorted(path.name for path in folder.glob("half=*")) == ["half=0", "half=1"]
    parsed_values = {}
    for file in folder.glob("*/*.csv"):
        with file.open(encoding="utf-8", newline="") as csv_file:
            parsed_values |= {
                int(row["n"]): row["last"] for row in csv.DictReader(csv_file)
            }
    assert parsed_values == {i: text or "" for i, text in enumerate(texts)}


def test_large_export_is_partitioned_by_year_without_bulk_shuffle(
    spark, busy_folder, few_broadcasts
):
    with recorded_writes() as workload:
        extract_df = export_sales_extract(spark, busy_folder)
    assert workload.bulk_shuffles() == []
    assert {Path(file).parent.name for file in extract_df.inputFiles()} == {
        "year=2024",
        "year=2025",
    }
    assert_matches_sql(extract_df, "export_sales_extract", busy_folder)
