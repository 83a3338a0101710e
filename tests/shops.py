"""Small retail datasets and row builders for tests. All names, purchases and malformed lines are synthetic."""

import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from tillmark.schema import HEADERS, RAW_COLUMNS, TYPES

_INT = pa.int64()
_REAL = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_RAW_SCHEMA = {
    name: {"bigint": _INT, "double": _REAL, "string": _TEXT}[TYPES[name]]
    for name in RAW_COLUMNS
}
SCHEMAS = {
    "purchases": {"row_id": _INT} | _RAW_SCHEMA,
    "export_lines": {"file_id": _INT, "line_no": _INT, "line": _TEXT},
    "purchase_feed": {"row_id": _INT, "sent_at": _TIME} | _RAW_SCHEMA,
    "purchase_corrections": {
        "change_id": _INT,
        "changed_at": _TIME,
        "row_id": _INT,
        "is_delete": pa.bool_(),
    }
    | _RAW_SCHEMA,
    "churn_scores": {"row_id": _INT, "actual_churn": _INT, "predicted_churn": _INT},
    "clv_scores": {"row_id": _INT, "actual_clv": _REAL, "predicted_log_clv": _REAL},
    "tuning_trials": {
        "trial_id": _INT,
        "model_type": _TEXT,
        "n_estimators": _INT,
        "max_depth": _INT,
    }
    | {"learning_rate": _REAL, "subsample": _REAL},
    "tuning_scores": {
        "trial_id": _INT,
        "fold": _INT,
        "row_id": _INT,
        "actual": _REAL,
        "predicted": _REAL,
    },
    "lookup_requests": {"request_id": _INT, "customer_id": _INT},
}


def create_arrow_table(table_name: str, rows: list) -> pa.Table:
    """Create an Arrow table with the schema of `table_name` from dicts or tuples in column order."""
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(SCHEMAS[table_name], row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(SCHEMAS[table_name]))


def create_df(spark, table_name: str, rows: list):
    """Create a DataFrame with the schema of `table_name` from dicts or tuples in column order."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), _schema_ddl(table_name)
    )


def _schema_ddl(table_name: str) -> str:
    spark_types = {
        _INT: "bigint",
        _REAL: "double",
        _TEXT: "string",
        _TIME: "timestamp_ntz",
        pa.bool_(): "boolean",
    }
    return ", ".join(
        f"{column} {spark_types[arrow_type]}"
        for column, arrow_type in SCHEMAS[table_name].items()
    )


def write_dataset(data_dir: Path, tables: dict[str, list]) -> str:
    """Write each table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def make_purchase(row_id: int, customer_id: int | None, **overrides) -> dict:
    """Build a purchase row from default values and `overrides`."""
    defaults = (
        customer_id,
        "2023-06-01 10:00:00",
        "Books",
        10.0,
        2,
        20.0,
        "Card",
        30,
        0.0,
        "Name",
        30,
        "Female",
        0,
    )
    return {"row_id": row_id} | dict(zip(RAW_COLUMNS, defaults)) | overrides


def make_feed_row(
    row_id: int, customer_id: int | None, sent_at: str = "2024-01-05 12:00", **overrides
) -> dict:
    """Build a purchase feed row."""
    defaults = {
        "purchase_date": "2024-01-05 11:00:00",
        "sent_at": datetime.fromisoformat(sent_at),
    }
    return make_purchase(row_id, customer_id, **(defaults | overrides))


def make_correction(
    change_id: int,
    day: int,
    row_id: int,
    customer_id: int | None,
    is_delete=False,
    **overrides,
) -> dict:
    """Build a correction row effective on the given day of January 2024."""
    change_metadata = {
        "change_id": change_id,
        "changed_at": datetime(2024, 1, day),
        "is_delete": is_delete,
    }
    return make_purchase(row_id, customer_id, **change_metadata, **overrides)


HAND_COMPUTED_ROWS = [
    (
        0,
        1,
        "2023-01-01 10:00:00",
        "Books",
        10.0,
        2,
        20.0,
        "Card",
        24,
        None,
        "Name 1",
        24,
        "Female",
        0,
    ),
    (
        1,
        1,
        "2023-12-30 23:00:00",
        "Home",
        50.0,
        1,
        50.0,
        "Cash",
        24,
        1.0,
        "Name 1",
        24,
        "Female",
        0,
    ),
    (
        2,
        1,
        "2023-06-01 00:00:00",
        "Books",
        15.0,
        2,
        30.0,
        "Card",
        24,
        0.0,
        "Name 1",
        24,
        "Female",
        0,
    ),
    (
        3,
        2,
        "2023-12-31 13:00:00",
        "Home",
        25.0,
        4,
        100.0,
        "Wallet",
        25,
        2.0,
        "Name 2",
        25,
        "Male",
        1,
    ),
    (4, 3, None, "Books", 5.0, 0, 0.0, "Cash", 55, 1.0, "Name 3", 55, "Female", 0),
    (
        5,
        4,
        "2023-12-01 12:00:00",
        None,
        8.0,
        1,
        None,
        "Card",
        None,
        None,
        "Name 4",
        None,
        "Male",
        1,
    ),
    (
        6,
        None,
        "2023-11-01 00:00:00",
        "Home",
        20.0,
        2,
        40.0,
        "Cash",
        44,
        0.0,
        "Name 5",
        44,
        "Male",
        0,
    ),
]

_EDGE_CASE_DATES = [
    "2023-03-12 02:30:00",
    "2023-03-13 02:29:59",
    "2023-11-05 01:30:00",
    "2020-02-29 00:00:00",
    "2022-03-01 00:00:00",
    "1969-12-31 23:59:59",
    "2031-01-01 00:00:00",
    "2023-02-29 10:00:00",
    "2023-01-01 24:00:00",
    "2023-01-01 10:00:60",
    "0000-01-01 00:00:00",
    "2023-01-01T10:00:00",
    "2023-1-1 10:00:00",
    "2023-01-01 10:00:00\n",
    " 2023-01-01 10:00:00",
    "2023-01-01",
    "",
]
_EDGE_CASE_STRINGS = [
    "books",
    "Books ",
    "Café",
    "Café",
    "a.b`c'd\"e\\",
    "Gender Reveal",
    "\U0001f4e6",
    "Ａ",
    "",
    "NaN",
]
_EDGE_CASE_STRINGS += [
    "All",
    "Unknown",
    "nan",
    "two\nlines",
    "dos\r\nline",
    "#, \t",
    "x" * 5000,
]

HEADER = ",".join(HEADERS[name] for name in RAW_COLUMNS)


def make_export_line(**overrides) -> str:
    """Build a CSV export line for the default purchase, replacing field text with `overrides`."""
    return ",".join(
        str(value) for value in list((make_purchase(0, 7) | overrides).values())[1:]
    )


_MALFORMED_LINES = [
    make_export_line(),
    make_export_line(),
    "",
    HEADER,
    " ",
    make_export_line()[:25],
    make_export_line() + ",",
    "," * 12,
    make_export_line(
        product_category='"Toys, ""Games"""',
        payment_method=" a\\b ",
        customer_name='""',
        gender="NaN",
    ),
    make_export_line(product_category='12" Discs'),
    make_export_line(product_category='"open'),
    make_export_line(product_category='"a"b'),
    make_export_line(
        customer_name='"' + 'long "", ' * 3000 + '"', purchase_date="soon"
    ),
    *(
        make_export_line(quantity=text)
        for text in (
            "24.0",
            "+3",
            "1e2",
            "2.50e1",
            "2.5",
            "1e-30",
            "two",
            " 2",
            "NaN",
            "",
        )
    ),
    *(
        make_export_line(customer_id=text)
        for text in ("9007199254740993.0", "9223372036854775808", "1e19", '"8"')
    ),
    *(
        make_export_line(product_price=text)
        for text in ("-1.5E2", "1.2.3", "Infinity", "1d", "0x10", '"1,5"', "٣")
    ),
]
_EXPORT_FILES = {
    1: [HEADER, *_MALFORMED_LINES],
    2: [
        ",".join(f'"{field}"' for field in reversed(line.split(",")))
        for line in (HEADER, make_export_line(churn=1))
    ],
    3: [f"Till,{HEADER},Till,Quantity", f"a,{make_export_line(customer_id=9)},b,many"],
    4: [HEADER.replace("Churn", "churn"), make_export_line()],
    5: [HEADER],
    6: ['"' + HEADER, make_export_line()],
    7: ["", HEADER, make_export_line()],
    8: [HEADER, *_MALFORMED_LINES],
    9: [HEADER, *reversed(_MALFORMED_LINES)],
    10: [HEADER],
    11: [HEADER.replace("Churn", "churn"), make_export_line()],
}

EDGE_CASE_DATASET = {
    "purchases": [
        *HAND_COMPUTED_ROWS,
        *(
            make_purchase(10 + n, 10 + n // 2, purchase_date=text, churn=n % 2)
            for n, text in enumerate(_EDGE_CASE_DATES)
        ),
        *(
            make_purchase(
                40 + n,
                30 + n % 3,
                product_category=text,
                payment_method=text,
                gender=text,
                customer_name=text,
            )
            for n, text in enumerate(_EDGE_CASE_STRINGS)
        ),
        *(
            make_purchase(70 + n, 40 + n, customer_age=age)
            for n, age in enumerate([-1, 34, 35, 44, 45, 54, 121])
        ),
        *(make_purchase(80 + n, 50) for n in range(3)),
        make_purchase(83, 50, returns=None, customer_age=34),
        make_purchase(
            84,
            50,
            purchase_date="2023-06-02 10:00:00",
            product_category=None,
            churn=None,
        ),
        make_purchase(
            85, 51, quantity=-1, total_purchase_amount=-19.99, churn=2, gender=None
        ),
        make_purchase(86, None, product_category="Sold to nobody"),
        *(dict.fromkeys(RAW_COLUMNS) | {"row_id": row_id} for row_id in (87, 88)),
        make_purchase(-5, -(2**63), quantity=None, total_purchase_amount=123456.78),
        make_purchase(2**63 - 1, 2**63 - 1, churn=1),
    ],
    "export_lines": [
        (file_id, file_id * (index + 1), line)
        for file_id, lines in _EXPORT_FILES.items()
        for index, line in enumerate(lines)
    ],
    "purchase_feed": [
        *[make_feed_row(200, 2)] * 3,
        make_feed_row(201, 2, "2024-01-06 11:00:00"),
        make_feed_row(202, 2, "2024-01-06 11:00:00.000001", total_purchase_amount=0.0),
        make_feed_row(3, 4, "2024-01-20 00:00", total_purchase_amount=999.0),
        make_feed_row(
            203,
            4,
            "2024-01-21 00:00",
            purchase_date="2022-03-13 02:30:00",
            gender="New",
            product_category="New",
        ),
        make_feed_row(
            204, 3, "2024-02-01 00:00", purchase_date="2031-01-01 00:00:00", churn=None
        ),
        make_feed_row(
            205, 900, "2024-02-02 00:00", purchase_date="pending", returns=None
        ),
        make_feed_row(206, 901, "2024-02-03 00:00", product_category=None, returns=3.0),
        make_feed_row(207, None, "2024-02-04 00:00"),
        make_feed_row(
            208, 1, "2024-02-05 00:00", purchase_date="2024-02-04 00:00:00", quantity=0
        ),
    ],
    "purchase_corrections": [
        make_correction(1, 9, 0, 2, total_purchase_amount=21.0),
        make_correction(2, 9, 1, 1, is_delete=True),
        make_correction(3, 2, 2, 1, is_delete=True),
        *[make_correction(4, 5, 3, 2, total_purchase_amount=1.0)] * 2,
        make_correction(5, 5, 300, 902),
        make_correction(6, 5, 301, 3, is_delete=True),
        make_correction(
            7, 5, 3, None, total_purchase_amount=None, purchase_date="never"
        ),
        make_correction(8, 3, 2, 1, quantity=7),
        make_correction(9, 1, 1, 1),
        make_correction(10, 1, 0, 1, total_purchase_amount=22.0),
        make_correction(11, 1, 301, 3),
        make_correction(12, 1, 6, 50),
    ],
    "churn_scores": [
        (0, 0, 0),
        (0, 0, 0),
        (1, 0, 1),
        (3, 1, 1),
        (3, None, 1),
        (5, 1, 0),
        (6, 0, 0),
        (80, 1, None),
    ]
    + [(None, 1, 1), (None, 1, 2), (999, 0, 1), (85, 0, 0)],
    "clv_scores": [
        (0, 297.0, 5.5),
        (0, 297.0, 5.5),
        (2, None, -0.25),
        (3, 170000.0, math.log(200001)),
        (3, 1.0, 900.0),
    ]
    + [(4, -3.0, 0.0), (6, 5.0, 1.0), (81, 5.0, None), (999, 7.0, 2.0)],
    "tuning_trials": [
        (n, "classifier" if n < 5 else "regressor", 50, 5, 0.1, 1.0)
        for n in range(1, 8)
    ],
    "tuning_scores": [
        *(
            (trial, fold, row, row % 2, 1.0)
            for trial in (1, 2)
            for fold in range(3)
            for row in range(2 + fold)
        ),
        *((3, fold, 0, 1.0, 1.0 if fold else None) for fold in range(3)),
        *((5, fold, row, row, 0.9 * row) for fold in range(3) for row in (1, 2, 2, 4)),
        *(
            (6, fold, row, 0.1 + fold * row, 1.0)
            for fold in range(3)
            for row in range(3)
        ),
        (99, 0, 0, 1.0, 1.0),
    ],
    "lookup_requests": list(enumerate([1, 1, 3, None, 999, 10, -(2**63), 2**63 - 1])),
}
