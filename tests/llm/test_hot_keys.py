"""Check that the code paths for large corpora give the same results as those for small ones."""

import inspect
import random

import pytest
from pyspark.sql import functions as F

from paylens.llm import queries
from paylens.operators import joins
from paylens.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpora import apply_random_edits, random_text, table


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory) -> str:
    """Write synthetic tables with a hot text, source, credential and thread (each >= 1/3 of rows)."""
    rng = random.Random(0)
    output_dir = tmp_path_factory.mktemp("skewed")
    original = f"{random_text(0, 120)} token=Hq47xTn2Vb"

    def generate_text(n: int) -> str:
        near_duplicate = " ".join(
            apply_random_edits(rng, original.split(), rng.randrange(1, 5))
        )
        with_signature = f"{random_text(n)}\nSent by user{n} from a phone on a train"
        return (original, near_duplicate, with_signature)[n % 3]

    docs = table(
        spark,
        [(n, generate_text(n), ("hot", None, f"s{n}")[n % 3]) for n in range(150)],
    )
    quote = f"> {random_text(1)}\n"
    turns = [
        (None if n < 8 else n % 5, n, quote * (n > 1) + random_text(n))
        for n in range(24)
    ]
    messages = create_local_dataframe(
        spark, turns, "conv_id int, turn int, text string"
    )
    tables = {
        "documents": docs,
        "pages": docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html"),
        "benchmark": docs.filter("doc_id = 0").withColumn("item_id", F.lit(0)),
        "conversations": messages.withColumn("role", F.lit("user")),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def patch_defaults(monkeypatch, function, **overrides) -> None:
    parameters = inspect.signature(function).parameters.values()
    defaults = {
        p.name: p.default for p in parameters if p.default is not p.empty
    } | overrides
    monkeypatch.setattr(function, "__defaults__", tuple(defaults.values()))


@pytest.mark.parametrize(
    "query",
    [
        queries.formatted_conversations,
        queries.deduplicated_lines,
        queries.contaminated_documents,
        queries.archived_pages,
        queries.deduplicated_passages,
        queries.rule_verdicts,
        queries.near_duplicate_groups,
        queries.secret_spans,
    ],
)
def test_salting_and_small_arrow_batches_preserve_results(
    spark, skewed_dir, monkeypatch, session_settings, query
):
    expected = query(spark, skewed_dir).collect()
    patch_defaults(monkeypatch, joins.salted_join, rows_per_slice=4)
    patch_defaults(monkeypatch, joins.balanced_join, max_broadcast_bytes=-1)
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    assert_same_rows(query(spark, skewed_dir), expected)
