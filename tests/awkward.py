"""Generate a small dataset in which almost every value is an edge case.

All data is synthetic, and the malformed lines and bytes are intentional.
"""

import math
import random
from pathlib import Path

import pyarrow as pa

from paylens.schemas import (
    GENERAL,
    LAYOUTS,
    MODEL_INPUTS,
    OWNERSHIP,
    RESEARCH,
    FileLayout,
)
from tests.builders import (
    build_arrow_table,
    header,
    line,
    build_numbered_lines,
    write_parquet,
)

# "Aa" and "BB" have the same 32-bit hash, and "polygenelubricants" hashes to the minimum int32.
_TEXTS = [
    None,
    "",
    " ",
    "Aa",
    "BB",
    "aa",
    "polygenelubricants",
    "Zoë",
    "～",
    "😀",
    'a,"b"\\',
]
_DATES = [
    None,
    "",
    "01/05/2022",
    "11/05/2022",
    "12/31/2021",
    "02/29/2024",
    "02/29/2023",
    "13/01/2022",
    "1/5/2022",
    "2022-01-05",
    "01/05/2022 ",
    "01/01/0000",
    "10/10/1582",
]
_AMOUNTS = [
    None,
    0,
    0.01,
    -0.99,
    -19.99,
    10,
    10,
    20,
    49.99,
    50,
    99.99,
    100,
    999.99,
    1000,
    -1000.5,
]
_VALUES = {
    "record": [None, "", "01", *map(str, range(1, 40))],
    "physician": [
        None,
        "",
        "7",
        "7",
        "7",
        "07",
        "7 ",
        "8",
        "9",
        "Aa",
        "BB",
        "～",
        "😀",
    ],
    "amount": [*_AMOUNTS, 16777217.01, 99999999.99],
    "status": [
        "No",
        "No",
        "No",
        "Yes",
        "no",
        "NO",
        "No ",
        "yEs",
        "",
        None,
        '"No"',
        "No\n",
    ],
    "published": _DATES,
    "specialty": _TEXTS,
    "state": [None, "", "CA", "ca", "NY", "TX"],
    "zip": [None, "", "123", "12345", "12345-6789", "😀2345678"],
    "year": [None, "", "2021", "2022"],
}
_PAYMENT_VALUES = {"paid": _DATES, "recipient_type": _TEXTS[:5], "drug": _TEXTS}
_RAW_AMOUNTS = [
    "N/A",
    "$5",
    "1e3",
    " 5",
    "5.",
    ".5",
    "+5",
    "1.005",
    "-1.0005",
    '"7.5"',
    '""',
]


def generate_random_rows(layout: FileLayout, count: int, seed: int = 0) -> list[dict]:
    rng = random.Random(f"{layout.name}{seed}")
    values = _VALUES if layout is OWNERSHIP else _VALUES | _PAYMENT_VALUES
    return [
        {name: rng.choice(pool) for name, pool in values.items()} for _ in range(count)
    ]


def generate_file_lines(layout: FileLayout, seed: int = 1) -> list[str]:
    """Generate a header, some valid lines, and every kind of malformed line."""
    valid_lines = [
        line(layout, **row).replace("\n", "")
        for row in generate_random_rows(layout, 40, seed)
    ]
    base_line = line(layout, record="900", physician="7", amount=5, status="No")
    return [
        header(layout),
        *valid_lines,
        *(line(layout, physician="8", amount=amount) for amount in _RAW_AMOUNTS),
        line(layout, physician="8", amount="9" * 20),
        line(layout, physician="8", amount="99999999.995"),
        line(
            layout, physician="9", amount=3, status="No", physician_last_name="A, B, C"
        ),
        line(
            layout,
            physician="9",
            amount=4,
            change_type='"quoted", \\',
            payer_name="x" * 30_000,
        ),
        base_line,
        base_line,
        "",
        "   ",
        "\t",
        "#not a comment",
        header(layout),
        base_line + ",surplus",
        base_line + "," * 25_000,
        base_line[: base_line.index('"7"') + 3],
        base_line[: base_line.index('"7"') + 2],
        base_line.replace('"7"', '7"'),
        base_line.replace('"7"', '"7" '),
    ]


def delivery() -> dict[str, list[str]]:
    return {
        "OP_DTL_GNRL_PGYR2022.csv": generate_file_lines(GENERAL),
        "OP_DTL_GNRL_P 100%+more.csv": generate_file_lines(GENERAL, seed=2),
        "OP_DTL_GNRL_P.csv": [header(GENERAL).replace("Record_Id", "Record_No")],
        "OP_DTL_RSRCH_PGYR2022.csv": generate_file_lines(RESEARCH),
        "OWNRSHP_.csv": generate_file_lines(OWNERSHIP),
        "OWNRSHP_blank_header.csv": ["", line(OWNERSHIP, physician="7", amount=1)],
        "OP_DTL_RSRCH_P_OWNRSHP_both.csv": generate_file_lines(OWNERSHIP, seed=2),
        "OP_DTL_GNRL_PGYR2022.csv.bak": generate_file_lines(GENERAL),
        "op_dtl_gnrl_pgyr2021.csv": generate_file_lines(GENERAL),
        "OP-DTL-GNRL-PGYR2022.csv": generate_file_lines(GENERAL),
        "notes.txt": ["", 'a "note'],
    }


def build_edge_case_tables() -> dict[str, pa.Table]:
    rng = random.Random(0)

    def sample_column(pool: list, dtype: pa.DataType) -> pa.Array:
        return pa.array([rng.choice(pool) for _ in range(200)], dtype)

    inputs = [0.0, 1e-10, 2e-16, 3e-12] * 6 + [None, math.nan, math.inf, -4.0, 5.0]
    scores = [
        None,
        math.nan,
        math.inf,
        -0.1,
        1.1,
        0.0,
        1.0,
        0.5,
        0.5,
        5e-324,
        0.25,
        0.75,
    ]
    runs = pa.table(
        {
            "run_id": sample_column([1, 1, 2, 3], pa.int64()),
            "disputed": sample_column([0, 0, 1, 1, None, 2], pa.int32()),
            "probability": sample_column(scores, pa.float64()),
        }
    )
    single_class_runs = {
        "run_id": [4, 5, 6],
        "disputed": [0, 1, None],
        "probability": [0.5, 0.5, 0.5],
    }
    row_counts = dict(zip(LAYOUTS, (300, 40, 12)))
    return {
        **{
            layout.table: build_arrow_table(generate_random_rows(layout, n), layout)
            for layout, n in row_counts.items()
        },
        "payment_file_lines": build_numbered_lines(delivery()),
        "scoring_requests": pa.table(
            {"idx": sample_column([None, "a", "b"], pa.string())}
            | {name: sample_column(inputs, pa.float64()) for name in MODEL_INPUTS}
        ),
        "past_run_scores": pa.concat_tables(
            [runs, pa.table(single_class_runs, runs.schema)]
        ),
    }


def write_data_folder(folder: Path, empty: bool = False) -> str:
    for name, table in build_edge_case_tables().items():
        write_parquet(folder / f"{name}.parquet", table.slice(0, 0) if empty else table)
    return str(folder)
