"""Parse raw input lines into typed rows, for both batch and streaming DataFrames.

There are two modes. *Quote-aware* parsing handles quoted fields. *Plain* parsing splits on every
comma, like legacy warehouse text tables: values keep their quotes, and a quoted comma shifts all
later fields. Both map columns by position, drop extra fields and leave missing ones null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paylens.functions.delimited import (
    is_blank,
    is_well_quoted,
    matches_pattern,
    parse_fields,
    build_cast_sql,
)
from paylens.schemas import FileLayout

OUTCOME = "outcome"
LOADED = "loaded"
REJECTED = "rejected"


def filter_layout_lines(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Return lines from files whose names match the layout's pattern."""
    return lines.filter(matches_pattern(F.col("file_name"), layout.file_pattern))


def filter_record_lines(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Apply :func:`filter_layout_lines`, then drop headers and empty or space-only lines."""
    return filter_layout_lines(lines, layout).filter(
        ~F.col("is_header") & ~is_blank(F.col("line_text"))
    )


def split_plain_lines(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Split on every comma, returning one row per line, including headers and empty lines."""
    split_df = filter_layout_lines(lines, layout).select(
        F.split("line_text", ",").alias("fields")
    )
    return split_df.selectExpr(*plain_columns_sql(layout))


def plain_columns_sql(layout: FileLayout) -> list[str]:
    """Build SQL that extracts and casts each column from a plain split's ``fields`` array."""
    return [
        f"{build_cast_sql(f'get(fields, {position})', field.dataType)} AS {field.name}"
        for position, field in enumerate(layout.schema)
    ]


def parse_records(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse records in quote-aware mode, dropping those with malformed quoting."""
    line = F.col("line_text")
    valid_df = filter_record_lines(lines, layout).filter(is_well_quoted(line))
    # Without the explode, Spark would parse the line again for each filter on one of its fields.
    parsed_df = valid_df.select(
        F.explode(F.array(parse_fields(line, layout.columns))).alias("fields")
    )
    return parsed_df.selectExpr(*_build_cast_exprs(layout))


def parse_with_rejects(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse in quote-aware mode, returning records and rejects so one pass can write both.

    Rows whose ``outcome`` is ``loaded`` have the layout's columns populated. ``rejected`` rows
    have malformed quoting and keep their raw ``line_text`` instead. Both include ``file_name``.
    """
    line = F.col("line_text")
    is_valid = F.col("sound")
    validated_df = filter_record_lines(lines, layout).withColumn(
        "sound", is_well_quoted(line)
    )
    parsed_df = validated_df.select(
        F.when(is_valid, parse_fields(line, layout.columns)).alias("fields"),
        "file_name",
        F.when(~is_valid, line).alias("line_text"),
        F.when(is_valid, LOADED).otherwise(REJECTED).alias(OUTCOME),
    )
    return parsed_df.selectExpr(
        *_build_cast_exprs(layout), "file_name", "line_text", OUTCOME
    )


def outcome_schema(layout: FileLayout) -> StructType:
    """Return the output schema of :func:`parse_with_rejects`."""
    metadata_fields = [
        StructField(name, StringType()) for name in ("file_name", "line_text", OUTCOME)
    ]
    return StructType(layout.schema.fields + metadata_fields)


def filter_loaded_rows(outcomes: DataFrame) -> DataFrame:
    """Return the loaded rows with only the layout's columns."""
    return outcomes.filter(F.col(OUTCOME) == LOADED).drop(
        "file_name", "line_text", OUTCOME
    )


def filter_rejected_lines(outcomes: DataFrame) -> DataFrame:
    """Return the lines rejected for malformed quoting, with their file names."""
    return outcomes.filter(F.col(OUTCOME) == REJECTED).select("file_name", "line_text")


def count_outcomes_by_file(outcomes: DataFrame, layout: FileLayout) -> DataFrame:
    """Count loaded rows and rejected lines per file, and sum the loaded amounts."""
    return outcomes.groupBy(F.lit(layout.name).alias("table_name"), "file_name").agg(
        F.count_if(F.col(OUTCOME) == LOADED).alias(LOADED),
        F.count_if(F.col(OUTCOME) == REJECTED).alias(REJECTED),
        F.sum(layout.amount).cast("decimal(38,3)").alias("amount_total"),
    )


def _build_cast_exprs(layout: FileLayout) -> list[str]:
    return [
        f"{build_cast_sql(f'fields.{field.name}', field.dataType)} AS {field.name}"
        for field in layout.schema
    ]
