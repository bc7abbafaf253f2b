"""Small, deliberately corrupted extracts. All names and values are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starmill.sources import schemas

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

CUSTOMER_IDS = [None, -5, 0, 2**62, *range(1, 60)]
FIRST_NAMES = [
    None,
    "",
    "  ",
    "Ana",
    " ana ",
    "Bo",
    "Éli",
    "éli",
    "Tab\t",
    'Q"uote',
    "Иван",
]
LAST_NAMES = [
    None,
    "",
    "Lund",
    "LUND",
    "Lunds",
    "Lind",
    "Lnud",
    "und",
    "a,b",
    "a\nb",
    "c\r\nr",
    "\\",
    "x😀",
    "x",
]
ORDER_DATES = [
    20231231,
    20240229,
    20240301,
    20241215,
    20250105,
    20250106,
    20250301,
    20250530,
    20250601,
    20251201,
]
INVALID_DATES = [
    None,
    0,
    -1,
    1234,
    -1234567,
    20230229,
    20231301,
    20230100,
    20230199,
    202301011,
]
EXTREME_DATES = [10000101, 15821010, 18991231, 99991231]
MEASURES = [
    None,
    0,
    -7,
    -10,
    1,
    2,
    3,
    10,
    20,
    25,
    50,
    100_001,
    1_000_001,
    INT_MIN,
    INT_MAX,
]
BIRTHDATES = [
    None,
    date(1899, 12, 31),
    date(1900, 1, 1),
    date(1925, 12, 31),
    date(2026, 1, 1),
    date(9999, 1, 1),
]

#: A landing folder small enough to verify by hand. The third order line is malformed.
LANDED_FILES = {
    "crm/cust_info.csv": (
        "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\r\n"
        "10,CU10,Ana,Berg,S,F,2020-01-01\r\n"
        "10,CU10, Ana,Lund ,M,,2024-05-05\r\n"
        "20,CU20,Bo,Okafor,S,M,2021-01-01\r\n"
        ",CU30,No,Id,,,\r\n"
    ),
    "crm/prd_info.csv": (
        "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\r\n"
        "1,SH-TE-T-1,Tent,12,M ,2020-07-01,2007-12-28\r\n"
        "2,SH-TE-T-1,Tent,14,M ,2023-07-01,\r\n"
        "3,ZZ-ZZ-R-2,Rope,,,2022-01-01,\r\n"
    ),
    "crm/sales_details.csv": (
        "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price\r\n"
        "SO1,T-1,10,20250301,20250305,20250315,,2,30\r\n"
        "SO2,r-2,20,0,20250305,20250315,40,2,\r\n"
        "SO9,T-1,10\r\n"
        "SO3,X-9,99,20250302,0,20250316,5,1,5\r\n"
    ),
    "erp/CUST_AZ12.csv": "CID,BDATE,GEN\r\nNASCU10,1980-02-03,Female\r\nCU20,2999-01-01,F\r\n",
    "erp/LOC_A101.csv": "CID,CNTRY\r\nCU-10,DE\r\nCU-20, USA\r\n",
    "erp/PX_CAT_G1V2.csv": "ID,CAT,SUBCAT,MAINTENANCE\r\nSH_TE,Shelter,Tents,No",
}


def nulls_first(row: tuple) -> list[tuple]:
    """Return a sort key that orders rows as Spark does, with nulls first."""
    return [(value is not None, value) for value in row]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all tables from small value pools, so nulls, ties, duplicates and near-duplicates are common."""
    rng = random.Random(seed)
    choice = rng.choice

    def perturb_key(key: str) -> str | None:
        return choice(
            [key] * 12 + [key.lower(), key + "  ", " " + key, key + "\t", "", " ", None]
        )

    def make_delivery_time() -> datetime:
        # This range spans the start of daylight saving time in the test session's time zone.
        return datetime(2025, 3, 5, 2) + timedelta(
            hours=3 * rng.randrange(64), microseconds=choice([0, 0, 0, 1])
        )

    def make_customer() -> tuple:
        return (
            choice(CUSTOMER_IDS[:45]),
            perturb_key(f"CU{rng.randrange(90)}"),
            choice(FIRST_NAMES + ["Ana"] * 12),
            choice(LAST_NAMES),
            choice([None, "S", " m", "Single", ""]),
            choice([None, "F", "m ", "Female", "X"]),
            choice(
                [None, date(2020, 1, 1), date(2020, 1, 2), date(2024, 5, 5)] * 5
                + [date.min, date.max]
            ),
        )

    def make_product() -> tuple:
        start_dates = [
            None,
            datetime(2020, 1, 1),
            datetime(2024, 3, 1),
            datetime(2024, 3, 1, 9),
            datetime(2025, 1, 6),
        ]
        return (
            choice([None, *range(70)]),
            choice(
                [
                    perturb_key(
                        f"{choice(['AA-01', 'AA-02', 'BB-01', 'ZZ-99'])}-P{rng.randrange(12)}"
                    )
                ]
                * 9
                + ["AB"]
            ),
            choice([None, "", " Tent Blue", "Rope Red ", "Tent, Large", "Rope\t"]),
            choice([None, 0, -1, 5, 40, 1000]),
            choice([None, "M ", "r", "S", "T", "Z"]),
            choice(
                start_dates * 6
                + [datetime(1000, 1, 1), datetime(9999, 12, 31, 23, 59, 59)]
            ),
            choice(start_dates),
        )

    def make_sale() -> tuple:
        quantity = rng.randint(1, 3)
        price = choice([10, 10, 30, 31, 3])
        measures = choice(
            [
                (quantity * price, quantity, price),
                (choice(MEASURES), choice(MEASURES), choice(MEASURES)),
            ]
        )
        dates = [
            choice(ORDER_DATES * 4 + INVALID_DATES + EXTREME_DATES) for _ in range(3)
        ]
        customer_id = choice([7, choice(CUSTOMER_IDS), choice(CUSTOMER_IDS + [77, 78])])
        return (
            perturb_key(f"SO{rng.randrange(70)}"),
            perturb_key(f"P{rng.randrange(14)}"),
            customer_id,
            *dates,
            *measures,
        )

    def make_demographic() -> tuple:
        customer_number = perturb_key(
            f"{choice(['', 'NAS', 'NAS', 'nas', 'NASNAS'])}CU{rng.randrange(95)}"
        )
        return (
            customer_number,
            choice(BIRTHDATES + [date(1980, 2, 3)] * 12),
            choice([None, "F", "female ", " M", "MALE", "", "X"]),
        )

    def make_location() -> tuple:
        countries = [
            None,
            "",
            "  ",
            "DE",
            "de ",
            " USA ",
            "Norway",
            "NORWAY ",
            "Österreich",
            "ÖSTERREICH",
            "Kenya\t",
        ]
        return (
            choice([perturb_key(f"CU-{rng.randrange(95)}")] * 20 + ["--"]),
            choice(countries),
        )

    def generate_with_duplicates(make_row, count: int) -> list[tuple]:
        rows = [make_row() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 8)

    tables = {
        schemas.CUSTOMERS: generate_with_duplicates(make_customer, 70),
        schemas.PRODUCTS: generate_with_duplicates(make_product, 60),
        schemas.SALES: generate_with_duplicates(make_sale, 500),
        schemas.DEMOGRAPHICS: generate_with_duplicates(make_demographic, 130),
        schemas.LOCATIONS: generate_with_duplicates(make_location, 90),
        schemas.CATEGORIES: [
            ("AA_01", "Shelter", "Tents", "No"),
            ("aa_02 ", "shelter ", "Tarps", None),
            ("BB_01", "Climbing", "Ropes", "Yes"),
            ("BB_01", "Climbing", "Cords", "Yes"),
            (None, "Unsorted", None, None),
        ],
        schemas.CUSTOMER_DELIVERIES: generate_with_duplicates(
            lambda: (choice(CUSTOMER_IDS), *make_customer()[1:], make_delivery_time()),
            110,
        ),
        schemas.PRODUCT_DELIVERIES: generate_with_duplicates(
            lambda: (*make_product(), make_delivery_time()), 30
        ),
        schemas.SALES_DELIVERIES: generate_with_duplicates(
            lambda: (*make_sale(), make_delivery_time()), 400
        ),
    }
    resent_rows = rng.choices(tables[schemas.SALES_DELIVERIES], k=30)
    tables[schemas.SALES_DELIVERIES] += [
        (*row[:-1], make_delivery_time()) for row in resent_rows
    ]
    tables[schemas.FEED_LINES] = _generate_feed_lines(tables, rng)
    return tables


def _generate_feed_lines(
    tables: dict[str, list[tuple]], rng: random.Random
) -> list[tuple]:
    dirty_values = [
        " ",
        "1.5",
        "1e3",
        "+007",
        " -3 ",
        "٣",
        "99999999999",
        "2023-02-29",
        "2020-1-1",
        "2020-01-01 24:00:00",
    ]
    dirty_values += [
        "2020-01-01T00:00:00",
        " 2020-01-01 ",
        "2020-01-01 01:02:03",
        "7\t",
        "x" * 51,
        "😀" * 50,
        "a\rb",
        '"',
    ]

    def to_dirty_csv_line(row: tuple) -> str:
        fields = [
            "" if value is None else str(value).replace("\n", "").replace(",", "")
            for value in row
        ]
        if rng.random() < 0.06:
            fields[rng.randrange(len(fields))] = rng.choice(dirty_values)
        return rng.choice(
            [",".join(fields)] * 60 + ["", ",".join(fields) + ","]
        ) + rng.choice(["\r", "\r", ""])

    lines = [("misc/notes.csv", 1, "notes", "a"), ("misc/notes.csv", 2, "notes", "b")]
    for feed, schema in schemas.RAW_SCHEMAS.items():
        rows = tables[feed]
        for part, offset in enumerate(range(0, len(rows) + 60, 60)):
            file_lines = [
                "\ufeff" + ",".join(schema.names).upper(),
                *map(to_dirty_csv_line, rows[offset : offset + 60]),
            ]
            lines += [
                (f"in box/é+{feed}%{part}*.csv", line_no, feed, text)
                for line_no, text in enumerate(file_lines, 1)
            ]
    rng.shuffle(lines)
    return lines


def write_extracts(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each extract to ``folder`` as Parquet. Extracts missing from ``tables`` are written empty."""
    for name, schema in schemas.EXTRACT_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_files(folder: Path, files: dict[str, str]) -> str:
    """Write each text to its relative path under ``folder``, without newline translation."""
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)
