"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the columns of ``docs``, including extra ones. Null text is treated as empty,
and empty input produces empty output. See :mod:`paylens.llm` for null ids, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import decontamination, host_rules, line_dedup, lsh_forest, queries
from paylens.llm.storage import stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and entire sources where most documents fail."""
    return host_rules.drop_rejected(docs, "source")


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop documents that contained only duplicates."""
    deduplicated = line_dedup.drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document per near-duplicate group (5-word shingle similarity >= 80%)."""
    return lsh_forest.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the benchmark in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, queries.benchmark_items(spark, sf_dir)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return queries.build_packing_summary(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
