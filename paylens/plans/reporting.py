"""End-to-end reporting pipeline that builds the four physician rankings from delivered files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paylens.operators import reports
from paylens.operators.features import SOURCE_COLUMNS
from paylens.plans.feature_tables import build_validated_features
from paylens.plans.warehouse import FEATURE_TABLE, create_external_tables
from paylens.schemas import AMOUNT, GENERAL, LAYOUTS, PHYSICIAN_ID, RESEARCH
from paylens.sources.catalog import replace_table
from paylens.workspace import kept_on_disk

REPORT_TABLE = "reports"

# Map each report name to its function and input tables.
_RAW_TABLES = tuple(layout.name for layout in LAYOUTS)
REPORTS = {
    "top_encoded_payees": (reports.top_encoded_payees, (FEATURE_TABLE,)),
    "top_physicians": (reports.top_physicians, (GENERAL.name,)),
    "physician_totals_joined": (reports.totals_joined, _RAW_TABLES),
    "research_exceeds_general": (reports.research_exceeds_general, _RAW_TABLES),
}

# Columns to select from the wide, text-backed tables that multiple steps read.
_SHARED_COLUMNS = {GENERAL.name: SOURCE_COLUMNS, RESEARCH.name: (PHYSICIAN_ID, AMOUNT)}

_COLUMNS = (
    "report string, rank_no int, physician double, physician_profile_id string, "
    "general_total decimal(38,2), payments bigint, research_total decimal(38,2), "
    "invested_total decimal(38,3)"
)


def build_warehouse_reports(
    spark: SparkSession, folder: str, database: str
) -> DataFrame:
    """Create the external tables, build and validate the features, and write all reports.

    The general and research files are scanned once; the required columns are cached for the run.
    """
    create_external_tables(spark, folder, database)
    general_df, research_df = (
        _read_catalog_table(spark, database, layout.name)
        for layout in (GENERAL, RESEARCH)
    )
    with kept_on_disk(general_df), kept_on_disk(research_df, eager=True):
        build_validated_features(general_df, f"{database}.{FEATURE_TABLE}", quoted=True)
        return replace_table(
            build_catalog_reports(spark, database), f"{database}.{REPORT_TABLE}"
        )


def build_catalog_reports(
    spark: SparkSession, database: str, k: int = reports.REPORT_ROWS
) -> DataFrame:
    """Union all :data:`REPORTS` into one DataFrame, filling missing columns with nulls.

    Tables are resolved by name, so this can run in any session that shares the catalog.
    """
    schema = StructType.fromDDL(_COLUMNS)
    report_dfs = (
        build_report(
            *(_read_catalog_table(spark, database, table) for table in tables), k
        )
        .withColumnRenamed("total", "general_total")
        .withColumn("report", F.lit(name))
        .to(schema)
        for name, (build_report, tables) in REPORTS.items()
    )
    return reduce(DataFrame.union, report_dfs)


def _read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a catalog table with a fixed projection, so every step reuses the same cache."""
    return spark.table(f"{database}.{table}").select(*_SHARED_COLUMNS.get(table, ["*"]))
