"""Load delivered files of one layout into a typed Parquet table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paylens.operators import parsing
from paylens.operators.reports import REPORT_ROWS, totals_per_source
from paylens.plans.warehouse import read_files
from paylens.schemas import LAYOUTS, FileLayout
from paylens.sources.catalog import create_external_table
from paylens.sources.delivery import compute_fingerprint, read_lines
from paylens.sources.snapshots import Snapshots


@dataclass(frozen=True)
class LoadResult:
    """The output of a load, stored at ``path``."""

    path: str
    layout: FileLayout
    outcomes: DataFrame

    @property
    def rows(self) -> DataFrame:
        return parsing.filter_loaded_rows(self.outcomes)

    @property
    def rejected(self) -> DataFrame:
        """Lines rejected for malformed quoting, with their source file names."""
        return parsing.filter_rejected_lines(self.outcomes)

    @property
    def counts(self) -> DataFrame:
        """Parse outcome counts per source file."""
        return parsing.count_outcomes_by_file(self.outcomes, self.layout)


def load_files(
    spark: SparkSession,
    folder: str,
    layout: FileLayout,
    location: str,
    table: str | None = None,
    skip_if_unchanged: bool = False,
) -> LoadResult:
    """Parse the folder's files for one layout and publish a snapshot replacing any previous load.

    Parsed rows and rejected lines are written in a single pass. If ``table`` is set, the rows are
    registered as an external table. ``skip_if_unchanged`` reuses a completed load of the same files.
    """

    def write_snapshot(path: str) -> None:
        lines = read_lines(spark, folder, layout.file_pattern)
        outcomes = parsing.parse_with_rejects(lines, layout)
        outcomes.write.parquet(path, mode="append", partitionBy=parsing.OUTCOME)

    store = Snapshots(spark, location)
    loaded_partition = f"{parsing.OUTCOME}={parsing.LOADED}"
    if skip_if_unchanged:
        fingerprint = compute_fingerprint(spark, folder, layout.file_pattern)
        snapshot = store.publish_once(
            write_snapshot, main=loaded_partition, layout=layout.name, files=fingerprint
        )
    else:
        snapshot = store.publish(
            write_snapshot, main=loaded_partition, layout=layout.name
        )
    if table is not None:
        create_external_table(
            spark, table, f"{snapshot.path}/{loaded_partition}", layout.schema
        )
    snapshot_df = spark.read.schema(parsing.outcome_schema(layout)).parquet(
        snapshot.path
    )
    return LoadResult(snapshot.path, layout, snapshot_df)


def physician_totals_from_files(
    spark: SparkSession, folder: str, k: int = REPORT_ROWS
) -> DataFrame:
    """Return the top physicians with totals from all three file layouts, without writing data."""
    sources = (
        read_files(spark, folder, layout, plain_split=False) for layout in LAYOUTS
    )
    return totals_per_source(*sources, k)
