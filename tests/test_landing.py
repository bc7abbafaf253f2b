"""Test discovery, line numbering and parsing of landing files. The malformed lines are synthetic."""

import gzip
from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from starmill.jobs.bronze import REJECTED_LINES, load_bronze, read_ledger
from starmill.jobs.landing_check import check_landing
from starmill.session import session_settings
from starmill.sources.feeds import parse_lines
from starmill.sources.landing import Landing, restore_files
from starmill.sources.schemas import (
    CATEGORIES,
    DEMOGRAPHICS,
    EXTRACT_SCHEMAS,
    FEED_LINES,
    LOCATIONS,
)
from starmill.sources.tables import Table
from tests.compare import assert_rows, physical_plan
from tests.datasets import write_files

FEED_LINES_SCHEMA = EXTRACT_SCHEMAS[FEED_LINES]


def test_parse_lines_casts_valid_lines_and_reports_first_rejection_reason(frame):
    valid_cases = {
        ' +007 , "a" ,2024-02-29 ,2024-03-10\r': (
            7,
            ' "a" ',
            date(2024, 2, 29),
            datetime(2024, 3, 10),
        ),
        "-1,😀😀😀😀😀,,2025-03-09 02:30:00": (
            -1,
            "😀😀😀😀😀",
            None,
            datetime(2025, 3, 9, 2, 30),
        ),
        ",,,\r": (None, None, None, None),
    }
    invalid_by_reason = {
        "field_count": ["", "\r", "1,a,", '1,"a,b",,', "x,too long,,,"],
        "bad_value": [
            " ,,,",
            "1.0,,,",
            "٣,,,",
            "2147483648,,,",
            "7\t,,,",
            "x,too long,,",
            ",,,\r\r",
        ]
        + [
            ",,2023-02-29,",
            ",,2024-1-1,",
            ",,,2024-01-01T00:00:00",
            ",,,2024-01-01 24:00:00",
        ],
        "too_long": [",a     ,,"],
    }
    raw_lines = [
        "a header",
        *valid_cases,
        *[line for lines in invalid_by_reason.values() for line in lines],
    ]
    lines_df = frame(
        [("f.csv", line_no, "feed", text) for line_no, text in enumerate(raw_lines, 1)],
        FEED_LINES_SCHEMA,
    )
    parsed_df = parse_lines(
        lines_df,
        StructType.fromDDL("n int, name string, day date, at timestamp_ntz"),
        text_width=5,
    )

    assert_rows(
        parsed_df.filter("rejection IS NULL").drop("rejection"),
        list(valid_cases.values()),
    )
    rejected_df = parsed_df.filter("rejection IS NOT NULL").select(
        "rejection.line", "rejection.reason"
    )
    assert_rows(
        rejected_df,
        [
            (line, reason)
            for reason, lines in invalid_by_reason.items()
            for line in lines
        ],
    )


def assert_loaded(
    spark, source: str, location: str, files: dict[str, list[str]]
) -> None:
    """Load bronze and assert that data lines with one comma are loaded and the rest quarantined with line numbers."""
    bronze = load_bronze(
        spark, source, location, feeds=[LOCATIONS], max_bad_lines=None
    ).layer
    data = [
        (name, line_no, LOCATIONS, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines[1:], 2)
    ]
    valid_rows = [
        tuple(line.removesuffix("\r").split(",")) for *_, line in data if "," in line
    ]
    assert_rows(bronze.read(LOCATIONS), valid_rows)
    assert_rows(
        bronze.read(REJECTED_LINES).drop("reason"),
        [row for row in data if "," not in row[-1]],
    )
    assert_rows(read_ledger(bronze).select("file_name"), zip(files))


@pytest.mark.parametrize("block_bytes", [10**6, 500])
def test_lines_are_numbered_per_file_across_input_splits(spark, tmp_path, block_bytes):
    large_file = [
        f"\ufeffCU-{number},DE\r" if number % 50 else "" for number in range(1, 400)
    ]
    files = {
        "erp/LOC_A101.csv": large_file,
        "new é+%/erp_loc_a101_2.csv": ["cid,cntry", "", "a\rb", "cid,cntry"],
    }
    files |= {
        f"many/loc_a101_{number}.csv": ["any,header", f"CU-{number},US", "bad"]
        for number in range(40)
    }
    source = write_files(
        tmp_path / "in", {name: "\n".join(lines) for name, lines in files.items()}
    )
    write_files(
        tmp_path / "in",
        {
            "erp/loc_a101_empty.csv": "",
            "erp/cust_az12.csv": "other",
            "loc_a101.txt": "other",
        },
    )
    files["loc_a101.csv.gz"] = large_file
    (tmp_path / "in/loc_a101.csv.gz").write_bytes(
        gzip.compress("\n".join(large_file).encode())
    )
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes)}
    ):
        lines_df = Landing(spark, source).lines(LOCATIONS)
        assert "Exchange" not in physical_plan(lines_df)
        assert lines_df.filter("block > 0").isEmpty() == (block_bytes > 10_000)
        assert_loaded(spark, source, str(tmp_path / "out"), files)


def test_restore_files_preserves_archived_lines_and_file_names(spark, frame, tmp_path):
    names = (
        "a/b.csv",
        "_hidden é+%20*=.csv",
        "../up.csv",
        "",
        "crm/выгрузка_клиентов_за_декабрь.csv" * 20,
    )
    lines = [
        f"\ufeffline,{line_no}\r" if line_no % 3 else "" for line_no in range(1, 12)
    ]
    archive = [
        (name, line_no, LOCATIONS, line)
        for name in names
        for line_no, line in enumerate(lines, 1)
    ]
    restore_files(
        frame(archive[::-1], FEED_LINES_SCHEMA),
        str(tmp_path / "landing"),
        piece_lines=4,
    )
    assert_loaded(
        spark,
        str(tmp_path / "landing"),
        str(tmp_path / "out"),
        dict.fromkeys(names, lines),
    )


def test_check_landing_reports_every_file_and_missing_feed(spark, tmp_path):
    files = {
        "loc_a101_1.csv": "\ufeffCID,cntry\r\nCU-1,DE\r\n\r\n",
        "loc_a101_2.csv": "cid,cntry\n",
        "loc_a101_3.csv": "cntry,cid\nDE,CU-1",
        "loc_a101_4.csv": "",
        "px_cat_g1v2.csv": "id,cat,subcat,maintenance\n",
        "cust_az12.csv.zip": "made up\n",
    }
    findings = Table(spark, str(tmp_path / "findings"))
    check_landing(
        spark, write_files(tmp_path / "in", files), findings, [LOCATIONS, DEMOGRAPHICS]
    )
    assert_rows(
        findings.read(),
        [
            (LOCATIONS, "loc_a101_1.csv", 2, "ready", False),
            (LOCATIONS, "loc_a101_2.csv", 0, "no_data", False),
            (LOCATIONS, "loc_a101_3.csv", 1, "wrong_header", False),
            (LOCATIONS, "loc_a101_4.csv", 0, "wrong_header", False),
            (CATEGORIES, "px_cat_g1v2.csv", 0, "unknown_feed", False),
            (None, "cust_az12.csv.zip", 0, "unknown_feed", False),
            (DEMOGRAPHICS, None, 0, "absent", True),
        ],
    )
