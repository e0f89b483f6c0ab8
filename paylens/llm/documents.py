"""Helpers for keying documents and isolating input columns from an operator's internal columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.quoting import identifier

DOC_KEY = ["id", "variant"]

_SURROGATE_ID_START = 1 << 62


def to_keyed_rows(docs: DataFrame, **derived_columns: Column) -> DataFrame:
    """Return ``id``, ``variant``, ``text``, derived columns, and a ``row`` struct of other columns.

    ``id`` is ``doc_id``, or a large surrogate id hashed from the text if ``doc_id`` is null.
    ``variant`` is a hash of the text. Both are non-null and independent of partitioning.
    """
    text = F.col("text").cast("string")
    surrogate_id = F.shiftrightunsigned(F.xxhash64(text), 2) + F.lit(
        _SURROGATE_ID_START
    )
    return docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), surrogate_id).alias("id"),
        F.hash(text).alias("variant"),
        text.alias("text"),
        *(value.alias(name) for name, value in derived_columns.items()),
        columns_to_struct(docs, but="text").alias("row"),
    )


def columns_to_struct(df: DataFrame, but: str | None = None) -> Column:
    """Pack all columns except ``but`` into a struct, quoting names to handle special characters."""
    return F.struct(*(identifier(name) for name in df.columns if name.lower() != but))


def from_keyed_rows(
    keyed_df: DataFrame, docs: DataFrame, /, **result_columns: Column
) -> DataFrame:
    """Reverse :func:`to_keyed_rows`, restoring the columns of ``docs`` in their original order.

    Result columns replace input columns of the same name and are otherwise appended.
    """
    columns = []
    for name in docs.columns:
        original = F.col("text") if name.lower() == "text" else F.col("row")[name]
        columns.append(result_columns.pop(name.lower(), original).alias(name))
    return keyed_df.select(
        *columns, *(value.alias(name) for name, value in result_columns.items())
    )


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
