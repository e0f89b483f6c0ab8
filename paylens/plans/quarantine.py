"""Validate a delivery before loading and quarantine invalid lines to report to the sender."""

from pyspark.sql import DataFrame

from paylens.operators.validation import validate_lines
from paylens.sources.snapshots import Snapshots


def validate_delivery(lines: DataFrame, quarantine_location: str) -> DataFrame:
    """Publish invalid lines to ``quarantine_location`` and return per-file counts by line class."""
    validation = validate_lines(lines)
    Snapshots(lines.sparkSession, quarantine_location).publish(validation.faulty_lines)
    return validation.files
