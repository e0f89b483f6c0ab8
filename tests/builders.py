"""Builders for small test inputs. All names, ids and amounts in the tests are synthetic."""

from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StringType

from paylens.schemas import (
    DISPUTE_STATUS,
    GENERAL,
    PAYMENT_DATE,
    PHYSICIAN_ID,
    PUBLICATION_DATE,
    RECORD_ID,
    FileLayout,
)

_COLUMN_ALIASES = {
    "record": RECORD_ID,
    "physician": PHYSICIAN_ID,
    "status": DISPUTE_STATUS,
    "paid": PAYMENT_DATE,
    "published": PUBLICATION_DATE,
    "specialty": "physician_specialty",
    "recipient_type": "covered_recipient_type",
    "drug": "associated_drug_ndc_1",
    "state": "recipient_state",
    "zip": "recipient_zip_code",
    "year": "program_year",
}


def build_arrow_table(
    rows: Iterable[Mapping], layout: FileLayout = GENERAL
) -> pa.Table:
    """Build a full-schema table from partial rows keyed by column alias. Other columns are null."""

    def coerce_row(row: Mapping) -> dict:
        values = _resolve_column_aliases(row, layout)
        for name, value in values.items():
            if value is not None and isinstance(
                layout.schema[name].dataType, DecimalType
            ):
                values[name] = Decimal(str(value))
        return values

    return pa.Table.from_pylist(
        [coerce_row(row) for row in rows], to_arrow_schema(layout.schema)
    )


def payments(
    spark: SparkSession, rows: Iterable[Mapping], layout: FileLayout = GENERAL
) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(rows, layout))


def write_parquet(path: Path, table: pa.Table) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)
    return str(path)


def header(layout: FileLayout = GENERAL) -> str:
    return ",".join(layout.columns).title()


def line(layout: FileLayout = GENERAL, **values) -> str:
    """Build a source CSV line with strings quoted, numbers unquoted and missing values empty."""
    column_values = _resolve_column_aliases(values, layout)

    def format_field(field) -> str:
        value = column_values.get(field.name)
        if value is None:
            return ""
        is_string = isinstance(field.dataType, StringType)
        return '"' + value.replace('"', '""') + '"' if is_string else str(value)

    return ",".join(format_field(field) for field in layout.schema)


def write_files(
    folder: Path, files: Mapping[str, Iterable[str]], newline: str = "\n"
) -> str:
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes("".join(text + newline for text in lines).encode())
    return str(folder)


def build_numbered_lines(files: Mapping[str, Iterable[str]]) -> pa.Table:
    rows = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    schema = pa.schema(
        {"file_name": pa.string(), "line_no": pa.int64(), "line_text": pa.string()}
    )
    return pa.Table.from_pylist(rows, schema)


def _resolve_column_aliases(values: Mapping, layout: FileLayout) -> dict:
    aliases = {**_COLUMN_ALIASES, "amount": layout.amount}
    return {aliases.get(name, name): value for name, value in values.items()}
