"""End-to-end CLI tests that invoke commands as a scheduler would."""

from datetime import datetime

import pyarrow.parquet as pq

from starmill.cli import main
from starmill.registry import discover_queries
from starmill.sources.schemas import EXTRACT_SCHEMAS, SALES_DELIVERIES
from tests.compare import assert_rows
from tests.datasets import LANDED_FILES, write_files


def test_loads_validates_queries_and_exports_layers(spark, tmp_path, capsys):
    source = write_files(tmp_path / "landing", LANDED_FILES)
    warehouse = str(tmp_path / "warehouse")
    assert [
        main([command, f"{source}/crm", warehouse])
        for command in ("landing", "bronze", "refresh")
    ] == [1, 1, 1]
    assert main(["landing", source, warehouse]) == 0
    assert main(["bronze", source, warehouse, "--max-bad-lines", "0"]) == 1
    assert "has 1 bad lines" in capsys.readouterr().err
    assert main(["bronze", source, warehouse, "--resume"]) == 0
    assert main(["silver", warehouse, "--today", "2026-01-01"]) == 0
    assert main(["gold", warehouse]) == 0
    assert main(["check", warehouse]) == 1

    capsys.readouterr()
    assert main(["audit", warehouse, "bronze"]) == 0
    assert "TooManyBadLines" in capsys.readouterr().out

    statement = "SELECT sum(sales_amount) AS gold, (SELECT sum(sls_sales) FROM bronze.crm_sales_details) AS bronze"
    assert (
        main(
            [
                "sql",
                warehouse,
                f"{statement} FROM gold.fact_sales",
                "--output",
                str(tmp_path / "sums"),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "sums").to_pylist() == [{"gold": 105, "bronze": 45}]

    assert main(["export", warehouse, str(tmp_path / "export")]) == 0
    assert {path.parent.name for path in tmp_path.glob("export/**/*.csv")} == {
        "year=2025",
        "year=undated",
    }


def test_merged_deliveries_persist_in_star_schema_until_bronze_reload(
    spark, frame, tmp_path
):
    source = write_files(tmp_path / "landing", LANDED_FILES)
    warehouse = str(tmp_path / "warehouse")

    def merge_delivery(order: str, product: str, amount: int) -> None:
        row = (
            order,
            product,
            10,
            20250301,
            0,
            0,
            amount,
            1,
            amount,
            datetime(2025, 12, 1),
        )
        frame([row], EXTRACT_SCHEMAS[SALES_DELIVERIES]).write.parquet(
            f"{tmp_path}/{order}/{SALES_DELIVERIES}.parquet"
        )
        assert main(["merge", str(tmp_path / order), warehouse]) == 0

    def assert_amounts(**amounts: int) -> None:
        assert_rows(
            spark.sql("SELECT order_number, sales_amount FROM fact_sales"),
            list(amounts.items()),
        )

    assert main(["ingest", source, warehouse]) == 0
    merge_delivery("SO1", "T-1", 70)
    assert main(["compact", warehouse]) == 0
    merge_delivery("SO4", "T-1", 9)
    assert_amounts(SO1=70, SO2=40, SO3=5, SO4=9)

    assert main(["bronze", source, warehouse]) == 0
    merge_delivery("SO5", "R-2", 3)
    assert_amounts(SO1=60, SO2=40, SO3=5, SO5=3)


def test_reports_missing_landing_folder_or_layer(spark, tmp_path, capsys):
    assert main(["bronze", str(tmp_path / "nowhere"), str(tmp_path)]) == 1
    assert "no landing folder" in capsys.readouterr().err
    assert main(["gold", str(tmp_path)]) == 1
    assert "No table has been written" in capsys.readouterr().err


def test_lists_and_runs_built_in_queries(spark, small_folder, capsys):
    assert main(["queries"]) == 0
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_queries())
    assert main(["query", "dq_gender_values", small_folder]) == 0
    assert "Female" in capsys.readouterr().out
