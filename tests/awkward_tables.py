"""Generate a small synthetic test dataset by sampling from lists of edge-case values."""

import csv
import io
import random
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import CSV_HEADER
from tillhouse.schemas import SOURCE_COLUMNS, FOREIGN_KEYS
from tillhouse.sources.tables import DECLARED_SCHEMAS, get_table_path

TEXT_VALUES = [
    None,
    "",
    "a",
    "A",
    " a\t",
    "a||b",
    'é, "x"',
    "a\xa0 b",
    "Unknown",
    "\N{FULLWIDTH DIGIT ONE}",
    "🛒",
]
DATE_VALUES = [
    None,
    date(1969, 12, 31),
    date(2016, 2, 29),
    date(2016, 12, 31),
    date(2017, 1, 1),
    date(2019, 6, 30),
]
AMOUNT_VALUES = [None, 0.0, 0.1, 0.2, -0.3, 0.005, -1.005, 0.0004, 12345678.9]
KEY_VALUES = [None, -1, 0, 1, 2, 3, 4, 5, 6, 2**40]

TYPED_VALUES = {
    "order_id": [None, "", *(f"o{number}" for number in range(60))],
    "customer_id": [None, "", " c1", *(f"c{number}" for number in range(40))],
    "product_id": [None, "", "P1", *(f"p{number}" for number in range(40))],
    "country": ["N"] * 5 + [None],
    "state": ["S"] * 5 + [None],
    "city": ["C", "c", None],
    "postal_code": [None, "", "00501", "501.0"],
    "region": [None, "West", "West", "South", "South", "west "],
    "category": [None, "Furniture", "Technology", "technology"],
    "order_date": DATE_VALUES,
    "ship_date": DATE_VALUES,
    "load_date": DATE_VALUES,
    "sales": AMOUNT_VALUES,
    "profit": AMOUNT_VALUES,
    "discount": [None, -0.1, 0.0, 0.2, 0.2001, 1.0, 20.0],
    "quantity": [None, -(2**31), 0, 1, 100, 101, 2**31 - 1],
    "ship_days": [None, -3, 2, 3, 5, 6],
    "order_year": [None, 1, 2017],
    "order_month": [None, 13],
} | dict.fromkeys(["row_id", "fact_sk", *FOREIGN_KEYS], KEY_VALUES)

DATE_STRINGS = [
    None,
    "",
    "pending",
    "2/30/2016",
    "2016-2-3",
    "1500-01-01",
    " 1/2/2017 ",
    "2017-01-02",
    "12/31/2016",
]
PLAIN_VALUES = TYPED_VALUES | {
    "row_id": [None, *range(-3, 40)],
    "order_date": DATE_STRINGS,
    "ship_date": DATE_STRINGS,
    "quantity": [None, "0", "-7", "99999999999", "two"],
    **dict.fromkeys(
        ["sales", "discount", "profit"], [None, "0", "0.10", "-.5", "1e3", "n/a"]
    ),
}
RAW_VALUES = PLAIN_VALUES | {
    "quantity": [None, "", "3.0", "+7 pcs", "1-2", "2147483647", "99999999999"],
    **dict.fromkeys(
        ["sales", "discount", "profit"],
        [None, "", "-", "5.", "$1,234.50", "(0.1)", "-0.1", "20%", "１"],
    ),
}


def _generate_rows(
    rng: random.Random, columns: list[str], values: dict[str, list], num_rows: int
) -> list[dict]:
    return [
        {name: rng.choice(values.get(name, TEXT_VALUES)) for name in columns}
        for _ in range(num_rows)
    ]


def _generate_archive_table(
    rng: random.Random, values: dict[str, list], encoding: str, extra_header: str = ""
) -> pa.Table:
    contents = [b"", (CSV_HEADER + extra_header).encode()]
    for line_end in ("\n", "\r\n", "\r\n"):
        buffer = io.StringIO()
        records = [
            list(row.values())
            for row in _generate_rows(rng, SOURCE_COLUMNS, values, 40)
        ]
        ragged_records = [
            records[0][:2],
            [],
            records[1][:-1],
            [*records[2], "", "surplus"],
        ]
        csv.writer(buffer, lineterminator=line_end).writerows(records + ragged_records)
        contents.append(
            (CSV_HEADER + extra_header + line_end + buffer.getvalue()).encode(
                encoding, errors="ignore"
            )
        )
    files = [
        {
            "file_id": n,
            "file_name": f"../_{n}*",
            "landed_at": datetime(2026, 6 + n, 1, tzinfo=UTC),
            "content": content,
        }
        for n, content in enumerate([*contents, contents[-1]])
    ]
    return pa.Table.from_pylist(files)


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write order-line, star-schema and file tables to ``folder`` and return its path. Only primary keys are unique."""
    rng = random.Random(seed)
    tables = {
        "landing_files": _generate_archive_table(rng, RAW_VALUES, "utf-8"),
        "extract_files": _generate_archive_table(
            rng, PLAIN_VALUES, "latin-1", extra_header=",Remarks"
        ),
    }
    for name, schema in DECLARED_SCHEMAS.items():
        if name == "bronze_lines":
            rows = _generate_rows(rng, schema.names, RAW_VALUES, 100) * 2
        else:
            rows = _generate_rows(rng, schema.names, TYPED_VALUES, 120)
            for primary_key, row in enumerate(rows):
                row[schema.names[0]] = primary_key
        if name.endswith("_lines"):
            rows.append({})
        tables[name] = pa.Table.from_pylist(rows, to_arrow_schema(schema))
    for name, table in tables.items():
        pq.write_table(table, get_table_path(folder, name))
    return str(folder)
