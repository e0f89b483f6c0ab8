"""Test CSV parsing with synthetic lines, some of which are deliberately malformed."""

import gzip
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from paylens.operators import parsing
from paylens.plans.quarantine import validate_delivery
from paylens.queries.deliveries import FILE_VALIDATION_SQL
from paylens.schemas import AMOUNT, GENERAL, LAYOUTS, FileLayout
from paylens.sources.delivery import (
    compute_fingerprint,
    from_numbered_lines,
    read_lines,
)
from paylens.sources.snapshots import Snapshots
from paylens.sources.tables import table_path
from tests import awkward, brute_force
from tests.builders import header, line, build_numbered_lines, write_files
from tests.comparing import assert_matches_sql, assert_same_rows

THREE_COLUMN_LAYOUT = FileLayout(
    "small", "small", "*.csv", AMOUNT, ("id", "name", AMOUNT)
)


def create_lines_df(spark, lines):
    return from_numbered_lines(
        spark.createDataFrame(build_numbered_lines({"a.csv": lines}))
    )


@pytest.mark.parametrize("layout", LAYOUTS, ids=lambda layout: layout.name)
def test_declared_schema_matches_parquet_schema(spark, data_dir, layout):
    assert (
        spark.read.parquet(table_path(data_dir, layout.table)).schema == layout.schema
    )


def test_plain_split_and_csv_parsing_differ_on_same_lines(spark):
    lines = [
        "id,name,amt",
        '"1","A, Inc",5.50',
        '"2",,7.25',
        '"3","",1.00,extra',
        '"4"',
        "",
        '"5',
    ]
    lines_df = create_lines_df(spark, lines)
    assert_same_rows(
        parsing.split_plain_lines(lines_df, THREE_COLUMN_LAYOUT),
        [
            ("id", "name", None),
            ('"1"', '"A', None),
            ('"2"', "", Decimal("7.25")),
            ('"3"', '""', Decimal("1.00")),
            ('"4"', None, None),
            ("", None, None),
            ('"5', None, None),
        ],
    )
    assert_same_rows(
        parsing.parse_records(lines_df, THREE_COLUMN_LAYOUT),
        [
            ("1", "A, Inc", Decimal("5.50")),
            ("2", None, Decimal("7.25")),
            ("3", None, Decimal("1.00")),
            ("4", None, None),
        ],
    )


@pytest.mark.parametrize(
    ("alphabet", "longest"), [('",a', 9), ('",\\ #\t\0é\ufeff\u2028', 4)]
)
def test_parser_matches_strict_reference_on_all_short_lines(spark, alphabet, longest):
    lines = [
        "".join(t)
        for length in range(longest + 1)
        for t in product(alphabet, repeat=length)
    ]
    layout = FileLayout("text", "text", "*.csv", "c", ("a", "b", "c"))
    result_df = parsing.parse_with_rejects(
        create_lines_df(spark, ["header", *lines]), layout
    )

    reference = {
        text: brute_force.parse_line(text) for text in lines if text.strip(" ")
    }
    loaded = [
        (*fields, None, None)[:3] for fields in reference.values() if fields is not None
    ]
    rejected = [("a.csv", text) for text, fields in reference.items() if fields is None]
    assert_same_rows(parsing.filter_loaded_rows(result_df), loaded)
    assert_same_rows(parsing.filter_rejected_lines(result_df), rejected)


def test_numeric_parsing_handles_rounding_overflow_and_invalid_values(spark):
    cases = {
        "12": ("12.00", 12),
        "+007": ("7.00", 7),
        "1.005": ("1.01", None),
        "-1.005": ("-1.01", None),
        "0.004" + "9" * 60: ("0.00", None),
        "0" * 60 + "3": ("3.00", 3),
        "99999999.994": ("99999999.99", None),
        "2147483647": (None, 2147483647),
        **dict.fromkeys(
            ["99999999.995", "2147483648", "1e2", ".5", "5.", " 5", "$5", "-", "٣"]
        ),
    }
    layout = FileLayout(
        "n", "n", "*.csv", AMOUNT, ("text", AMOUNT, "number_of_payments_included")
    )
    lines_df = create_lines_df(
        spark, ["header", *(",".join([text] * 3) for text in cases)]
    )
    expected = [(text, *(values or (None, None))) for text, values in cases.items()]
    parsed_df = parsing.parse_records(lines_df, layout).withColumn(
        AMOUNT, F.col(AMOUNT).cast("string")
    )
    assert_same_rows(parsed_df, expected)


def test_long_field_is_not_truncated(spark):
    long_value = 'say "hi", ' * 100_000
    lines_df = create_lines_df(
        spark, ["header", line(THREE_COLUMN_LAYOUT, name=long_value, amount=1)]
    )
    assert parsing.parse_records(lines_df, THREE_COLUMN_LAYOUT).collect() == [
        (None, long_value, 1)
    ]


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
@pytest.mark.parametrize("split_bytes", [300, 1_000_000])
def test_only_first_line_of_each_file_is_header(
    spark, tmp_path, session_settings, newline, split_bytes
):
    files = {
        "long.csv": ["head", *["head", "", "row"] * 200],
        "nested/a b+c%.csv": ["", "row"],
        **{f"short-{number}.csv": ["head", "row"] for number in range(20)},
    }
    input_dir = write_files(tmp_path, files, newline)
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b"head\nrow\n"))
    session_settings(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 1,
            "spark.sql.files.minPartitionNum": 1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
    expected = [
        (name.rpartition("/")[2], line_index == 0, text)
        for name, lines in (files | {"packed.gz": ["head", "row"]}).items()
        for line_index, text in enumerate(lines)
    ]
    lines_df = read_lines(spark, f"{input_dir}/**").drop("file_path")
    assert_same_rows(lines_df, expected)
    assert_same_rows(
        lines_df.filter("line_text = 'row'"),
        [row for row in expected if row[2] == "row"],
    )


def test_directory_validation_matches_sql_over_lines_table(
    spark, tmp_path, awkward_dir
):
    input_dir = write_files(tmp_path / "in", awkward.delivery())
    report_df = validate_delivery(
        read_lines(spark, input_dir), str(tmp_path / "quarantine")
    )
    assert_matches_sql(report_df.drop("file_path"), FILE_VALIDATION_SQL, awkward_dir)


def test_malformed_lines_are_quarantined_with_file_name_and_error_type(spark, tmp_path):
    file_name = "OP_DTL_GNRL_P1.csv"
    valid_line = line(amount=1)
    bad_amount = line(amount="N/A")
    lines = [
        header(),
        valid_line,
        " ",
        " ",
        '"cut',
        "a,b",
        valid_line + ",",
        bad_amount,
    ]
    input_dir = write_files(
        tmp_path / "in", {file_name: lines, "notes.txt": ["a", '"']}
    )

    validate_delivery(read_lines(spark, input_dir), str(tmp_path / "quarantine"))

    assert_same_rows(
        Snapshots(spark, str(tmp_path / "quarantine")).read().drop("file_path"),
        [
            (file_name, "blank", " ", 2),
            (file_name, "broken_quoting", '"cut', 1),
            (file_name, "too_few", "a,b", 1),
            (file_name, "too_many", valid_line + ",", 1),
            (file_name, "bad_amount", bad_amount, 1),
        ],
    )


def test_fingerprint_depends_only_on_matching_files(spark, tmp_path):
    def write_and_fingerprint(name):
        return compute_fingerprint(
            spark, write_files(tmp_path, {name: [header()]}), GENERAL.file_pattern
        )

    initial_fingerprint = write_and_fingerprint("OP_DTL_GNRL_P1.csv")
    assert write_and_fingerprint("notes.txt") == initial_fingerprint
    assert write_and_fingerprint("OP_DTL_GNRL_P2.csv") != initial_fingerprint


def test_fingerprint_includes_hidden_files_and_ignores_subdirectories(spark, tmp_path):
    def write_and_fingerprint(name, text="x"):
        return compute_fingerprint(
            spark, write_files(tmp_path, {name: [text]}), "*.csv"
        )

    first = write_and_fingerprint("a.csv")
    second = write_and_fingerprint("_b.csv")
    assert (
        first
        != second
        == write_and_fingerprint("backup/a.csv")
        == write_and_fingerprint("backup/_b.csv")
    )
    assert write_and_fingerprint("_b.csv", "longer") != second
