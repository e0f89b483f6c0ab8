"""Check how each operator step processes text by inspecting its physical plan."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from paylens.llm import queries
from tests.comparing import get_physical_plan
from tests.llm.corpora import random_text, table


@pytest.fixture
def plans_of(spark, data_root, monkeypatch):
    """Return a function that runs a query and concatenates the physical plans of all its steps."""
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def collect_plans(query) -> str:
        final_plan = get_physical_plan(query(spark, str(data_root / "sf0.001")))
        return "".join([*plans, final_plan])

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return collect_plans


@pytest.mark.parametrize("query", [queries.deduplicated_lines, queries.secret_spans])
def test_plans_have_no_python_execution_or_cross_joins(plans_of, query):
    plans = plans_of(query)
    assert plans.count("== Physical Plan ==") > 3
    for node in ("Python", "Arrow", "Pandas", "ExistingRDD", "Cartesian", "NestedLoop"):
        assert node not in plans


@pytest.mark.parametrize(
    "query", [queries.packed_documents, queries.contaminated_documents]
)
def test_treats_invalid_utf8_as_replacement_characters(spark, tmp_path, query):
    def run_with_suffix(name: str, suffix: bytes) -> list:
        text = F.concat("text", F.lit(suffix).cast("string"))
        docs = table(spark, [(1, random_text(1))]).withColumn("text", text)
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        docs.withColumn("item_id", F.lit(1)).write.parquet(
            f"{tmp_path}/{name}/benchmark.parquet"
        )
        return query(spark, f"{tmp_path}/{name}").collect()

    # The invalid byte is synthetic test data.
    assert run_with_suffix("broken", b" \xff x") == run_with_suffix(
        "mended", " \ufffd x".encode()
    )
