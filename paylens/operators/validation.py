"""Validate input files and measure the parsing errors a naive comma split would cause."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions import delimited
from paylens.functions.fields import dispute_label
from paylens.operators.parsing import filter_record_lines
from paylens.schemas import DISPUTE_STATUS, GENERAL, LAYOUTS, FileLayout
from paylens.workspace import materialize

# Each non-header line is assigned the first of these classes that it matches.
ERROR_CLASSES = ("blank", "broken_quoting", "too_few", "too_many", "bad_amount")
LINE_CLASSES = (*ERROR_CLASSES, "good")


@dataclass(frozen=True)
class ValidationResult:
    """Per-file line counts by class (``files``) and the invalid lines (``faulty_lines``)."""

    files: DataFrame
    faulty_lines: DataFrame


def validate_lines(lines_df: DataFrame) -> ValidationResult:
    """Validate each file's header and classify its remaining lines in a single pass.

    Files that match no layout pattern get only a line count. ``inner_commas`` counts the valid
    lines that a naive split would misparse. Invalid lines are deduplicated per file, with the
    number of occurrences in ``copies``.
    """
    file_cols = lines_df.drop("is_header", "line_text").columns
    line_class = F.col("line_class")
    invalid_text = F.when(line_class.isin(*ERROR_CLASSES), F.col("line_text")).alias(
        "line_text"
    )
    line_counts_df = materialize(
        _classify_lines(lines_df)
        .groupBy(
            *file_cols, "target", "line_class", "header_ok", "inner_comma", invalid_text
        )
        .agg(F.count("*").alias("copies")),
        "tally",
    )

    def count_lines_if(condition: Column) -> Column:
        line_count = F.sum(F.when(condition, F.col("copies")).otherwise(0))
        return F.when(F.col("target").isNotNull(), line_count)

    file_stats_df = line_counts_df.groupBy(*file_cols, "target").agg(
        F.sum("copies").alias("line_count"),
        F.max("header_ok").alias("header_ok"),
        *(count_lines_if(line_class == name).alias(name) for name in LINE_CLASSES),
        count_lines_if((line_class == "good") & F.col("inner_comma")).alias(
            "inner_commas"
        ),
    )
    return ValidationResult(
        file_stats_df.select(
            *file_cols,
            "line_count",
            "target",
            "header_ok",
            *LINE_CLASSES,
            "inner_commas",
        ),
        line_counts_df.filter(line_class.isin(*ERROR_CLASSES)).select(
            *file_cols, "line_class", "line_text", "copies"
        ),
    )


def count_label_shifts(lines_df: DataFrame, layout: FileLayout = GENERAL) -> DataFrame:
    """Count label and amount mismatches between quote-aware parsing and a naive comma split.

    Only well-formed records are compared. ``shift`` is the number of commas embedded in the fields
    before the dispute status, which is how many positions the naive split shifts it.
    """
    line = F.col("line_text")
    status_index = layout.columns.index(DISPUTE_STATUS)
    amount_index = layout.columns.index(layout.amount)
    amount_type = layout.schema[layout.amount].dataType
    preceding_fields_sql = ", ".join(
        f"parsed.{name}" for name in layout.columns[:status_index]
    )
    comparison_df = (
        filter_record_lines(lines_df, layout)
        .filter(delimited.is_well_quoted(line))
        .select(
            delimited.parse_fields(line, layout.columns).alias("parsed"),
            F.split(line, ",").alias("plain"),
        )
        .selectExpr(
            f"concat_ws('', {preceding_fields_sql}) AS earlier_text",
            f"parsed.{DISPUTE_STATUS} AS parsed_status",
            f"get(plain, {status_index}) AS plain_status",
            f"{delimited.build_cast_sql(f'parsed.{layout.amount}', amount_type)} AS parsed_amount",
            f"{delimited.build_cast_sql(f'get(plain, {amount_index})', amount_type)} AS plain_amount",
        )
    )
    amounts_match = F.col("parsed_amount").eqNullSafe(F.col("plain_amount"))
    return comparison_df.groupBy(
        delimited.count_commas(F.col("earlier_text")).alias("shift"),
        dispute_label("parsed_status").alias("parsed_label"),
        dispute_label("plain_status", quoted=True).alias("plain_label"),
    ).agg(
        F.count("*").alias("line_count"),
        F.count_if(~amounts_match).alias("amounts_changed"),
    )


def _classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``target`` and ``line_class``. Lines with the expected field count need one regex match."""
    line = F.col("line_text")
    target_exprs = (
        F.when(
            delimited.matches_pattern(F.col("file_name"), layout.file_pattern),
            layout.name,
        )
        for layout in LAYOUTS
    )

    def extract_amount_text(layout: FileLayout) -> Column:
        amount_index = layout.columns.index(layout.amount)
        num_fields = len(layout.columns)
        return F.regexp_replace(
            delimited.extract_field_strict(line, amount_index, num_fields), '^"|"$', ""
        )

    def classify_line(layout: FileLayout) -> Column:
        amount = F.expr(
            delimited.build_cast_sql(
                "amount_text", layout.schema[layout.amount].dataType
            )
        )
        return (
            F.when(F.col("is_header"), "header")
            .when((F.col("amount_text") == "") | amount.isNotNull(), "good")
            .when(F.col("amount_text").isNotNull(), "bad_amount")
            .when(delimited.is_blank(line), "blank")
            .when(~delimited.is_well_quoted(line), "broken_quoting")
            .when(delimited.has_more_fields(line, len(layout.columns)), "too_many")
            .otherwise("too_few")
        )

    def is_valid_header(layout: FileLayout) -> Column:
        expected_header = ",".join(layout.columns)
        return F.when(F.col("is_header"), line.rlike(rf"(?i)\A{expected_header}\z"))

    def has_embedded_comma(layout: FileLayout) -> Column:
        return delimited.count_commas(line) >= len(layout.columns)

    return (
        lines_df.withColumn("target", F.coalesce(*target_exprs))
        .withColumn("amount_text", _lookup_by_layout(extract_amount_text))
        .select(
            "*",
            _lookup_by_layout(classify_line).alias("line_class"),
            _lookup_by_layout(is_valid_header).alias("header_ok"),
            _lookup_by_layout(has_embedded_comma).alias("inner_comma"),
        )
    )


def _lookup_by_layout(build_expr: Callable[[FileLayout], Column]) -> Column:
    """Select the expression for each line's file layout, or null if no layout matches."""
    target = F.col("target")
    return F.coalesce(
        *(F.when(target == layout.name, build_expr(layout)) for layout in LAYOUTS)
    )
