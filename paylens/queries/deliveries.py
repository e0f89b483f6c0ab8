"""Data quality checks for delivered files stored as a table of numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, StringType

from paylens.operators.validation import (
    LINE_CLASSES,
    count_label_shifts,
    validate_lines,
)
from paylens.plans.quarantine import validate_delivery
from paylens.schemas import GENERAL, LAYOUTS, FileLayout
from paylens.sources.delivery import from_numbered_lines
from paylens.sources.tables import read_table
from paylens.workspace import create_scratch_folder

_FIELD = '"(?:[^"]|"")*"|[^",]*'

IS_RECORD_SQL = "line_no > 1 AND trim(line_text, ' ') <> ''"
WELL_QUOTED_SQL = f"regexp_full_match(line_text || ',', '(?:(?:{_FIELD}),)+')"
PLAIN_FIELDS_SQL = "string_split(line_text, ',')"
PARSED_FIELDS_SQL = f"""[
    nullif(if(written[1] = '"', replace(written[2:-2], '""', '"'), written), '')
    FOR written IN regexp_extract_all(line_text || ',', '({_FIELD}),', 1)]"""


def typed_field_sql(field_sql: str, data_type: DataType) -> str:
    """Return SQL that casts a text field to the given data type."""
    if isinstance(data_type, StringType):
        return field_sql
    pattern = (
        r"[+-]?[0-9]+(\.[0-9]+)?"
        if isinstance(data_type, DecimalType)
        else "[+-]?[0-9]+"
    )
    cast_sql = f"try_cast({field_sql} AS {data_type.simpleString()})"
    return f"CASE WHEN regexp_full_match({field_sql}, '{pattern}') THEN {cast_sql} END"


def amount_sql(fields_sql: str, layout: FileLayout) -> str:
    """Return SQL that extracts and casts the layout's amount from a list of fields."""
    position = layout.columns.index(layout.amount) + 1
    return typed_field_sql(
        f"{fields_sql}[{position}]", layout.schema[layout.amount].dataType
    )


def _read_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return from_numbered_lines(read_table(spark, data_dir, "payment_file_lines"))


def validate_payment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid lines per delivered file, and quarantine the invalid ones."""
    return validate_delivery(
        _read_file_lines(spark, data_dir), create_scratch_folder(spark, "quarantine")
    )


def _classify_line_sql(layout: FileLayout) -> str:
    num_columns = len(layout.columns)
    amount_position = layout.columns.index(layout.amount) + 1
    return f"""
    WHEN file_name GLOB '{layout.file_pattern}' THEN struct_pack(
        target := '{layout.name}',
        names_columns := lower(line_text) = '{",".join(layout.columns)}',
        line_class := CASE
            WHEN line_no = 1 THEN 'header'
            WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN NOT {WELL_QUOTED_SQL} THEN 'broken_quoting'
            WHEN len(fields) < {num_columns} THEN 'too_few'
            WHEN len(fields) > {num_columns} THEN 'too_many'
            WHEN fields[{amount_position}] IS NOT NULL AND {amount_sql("fields", layout)} IS NULL
                THEN 'bad_amount'
            ELSE 'good' END)"""


_CLASSIFIED_LINES_SQL = f"""
    SELECT *, CASE {" ".join(_classify_line_sql(layout) for layout in LAYOUTS)} END AS verdict
    FROM (SELECT *, {PARSED_FIELDS_SQL} AS fields FROM payment_file_lines)"""

FILE_VALIDATION_SQL = f"""
    SELECT file_name, count(*) AS line_count, verdict.target AS target,
           bool_or(verdict.names_columns) FILTER (line_no = 1) AS header_ok,
           {", ".join(f"sum((verdict.line_class = '{name}')::INTEGER)::BIGINT AS {name}"
                      for name in LINE_CLASSES)},
           sum((verdict.line_class = 'good')::INTEGER
               * coalesce(array_to_string(fields, '') LIKE '%,%', false)::INTEGER)::BIGINT
               AS inner_commas
    FROM ({_CLASSIFIED_LINES_SQL})
    GROUP BY ALL"""


def faulty_payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid line with its source file and error class, to report to the sender."""
    return validate_lines(_read_file_lines(spark, data_dir)).faulty_lines


FAULTY_LINES_SQL = f"""
    SELECT file_name, verdict.line_class AS line_class, line_text, count(*) AS copies
    FROM ({_CLASSIFIED_LINES_SQL})
    WHERE verdict.line_class NOT IN ('header', 'good')
    GROUP BY ALL"""


def label_shift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dispute labels and amounts that a plain comma split parses incorrectly."""
    return count_label_shifts(_read_file_lines(spark, data_dir))


LABEL_SHIFTS_SQL = f"""
    WITH readings AS (
        SELECT {PARSED_FIELDS_SQL} AS parsed, {PLAIN_FIELDS_SQL} AS plain
        FROM payment_file_lines
        WHERE file_name GLOB '{GENERAL.file_pattern}' AND {IS_RECORD_SQL} AND {WELL_QUOTED_SQL})
    SELECT coalesce(len(regexp_extract_all(array_to_string(parsed[:46], ''), ',')), 0)::INTEGER
               AS shift,
           if(parsed[47] = 'No', 0, 1) AS parsed_label,
           if(plain[47] = '"No"', 0, 1) AS plain_label,
           count(*) AS line_count,
           count(*) FILTER ({amount_sql("parsed", GENERAL)}
                            IS DISTINCT FROM {amount_sql("plain", GENERAL)}) AS amounts_changed
    FROM readings
    GROUP BY ALL"""
