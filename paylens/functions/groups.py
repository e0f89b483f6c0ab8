"""Pack any number of grouping columns into a single composite key column, ``group``.

Struct comparison is null-safe, so joining on ``group`` preserves groups with null keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP = "group"


def build_group_key(group_cols: Sequence[str]) -> Column:
    """Combine ``group_cols`` into one key. If there are none, all rows form a single group."""
    return (F.struct(*group_cols) if group_cols else F.lit(0)).alias(GROUP)


def expand_group_key(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Expand the group key into its original columns, placed before the other columns."""
    return df.select(*(f"{GROUP}.{key}" for key in group_cols), *df.drop(GROUP).columns)
