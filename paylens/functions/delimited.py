"""Parsing and validation for the CSV dialect of the source files.

Fields are comma-separated. Each either contains no double quotes or is fully quoted, with inner
quotes doubled. Backslash is not an escape character. Any other line has malformed quoting.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType

from paylens.functions.quoting import string_literal

# Atomic groups and possessive quantifiers keep matching linear and avoid stack growth.
_FIELD = r'(?>(?:"[^"]*")++|[^",]*)'
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"

# charToEscapeQuoteEscaping defaults to NUL, so set it to a character that no line can contain.
_MAX_CSV_FIELDS = 20480
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": "\r",
    "maxColumns": str(_MAX_CSV_FIELDS),
}


def matches_pattern(file_name: Column, pattern: str) -> Column:
    """Check whether the full file name matches a case-sensitive pattern with ``*`` wildcards."""
    return file_name.like(re.sub(r"([\\%_])", r"\\\1", pattern).replace("*", "%"))


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def is_well_quoted(line: Column) -> Column:
    """Check whether every field either contains no double quotes or is fully quoted."""
    return line.rlike(rf"\A{_FIELD}(?:,+{_FIELD})*+\z")


def has_more_fields(line: Column, n_fields: int) -> Column:
    """Check whether a correctly quoted line has more than ``n_fields`` fields."""
    return line.rlike(rf"\A(?:{_FIELD},){{{n_fields}}}+")


def extract_field_strict(line: Column, position: int, n_fields: int) -> Column:
    """Extract the raw field at a zero-based position.

    Returns null unless the line is correctly quoted and has exactly ``n_fields`` fields.
    """
    n_trailing = n_fields - position - 1
    pattern = (
        rf"\A(?:{_FIELD},){{{position}}}+({_FIELD})(?:,{_FIELD}){{{n_trailing}}}+\z"
    )
    return F.get(F.regexp_extract_all(line, F.lit(pattern), 1), 0)


def parse_fields(line: Column, field_names: tuple[str, ...]) -> Column:
    """Parse a correctly quoted line into a struct of strings. Empty and missing fields are null."""
    leading_fields = rf"\A{_FIELD}(?:,{_FIELD}){{0,{len(field_names) - 1}}}+"
    bounded_line = F.when(F.octet_length(line) < _MAX_CSV_FIELDS, line).otherwise(
        F.regexp_extract(line, leading_fields, 0)
    )
    schema = ", ".join(f"{name} string" for name in field_names)
    return F.from_csv(bounded_line, schema, _CSV_OPTIONS)


def count_commas(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(",")))


def build_cast_sql(expr: str, dtype: DataType) -> str:
    """Build SQL that casts the string expression ``expr`` to ``dtype``.

    Numbers must be digits with an optional sign. Decimals may also have a fractional part, and are
    rounded half away from zero. Malformed values and values that overflow the type become null.
    Wide rows are projected with SQL strings because each Column object costs several JVM calls.
    """
    if isinstance(dtype, StringType):
        return expr
    pattern = string_literal(_DECIMAL if isinstance(dtype, DecimalType) else _INTEGER)
    return f"CASE WHEN {expr} RLIKE {pattern} THEN try_cast({expr} AS {dtype.simpleString()}) END"
