from collections import Counter

import numpy as np
import pytest

from paylens.llm import host_rules, queries
from paylens.sources.tables import create_local_dataframe
from tests.llm.corpora import edge_case_texts, random_text, table, with_clashing_columns


def build_corpus() -> list[tuple]:
    """Build documents for 20 good hosts, a spam host, a small host (2 of 3 bad) and a null host."""
    host_counts = {f"good{n}.example": (40, n % 5) for n in range(20)}
    host_counts |= {
        "https://www.Farm.example/page": (60, 50),
        "small.example": (3, 2),
        None: (30, 29),
    }
    pages = [
        (host, n < failures)
        for host, (total, failures) in host_counts.items()
        for n in range(total)
    ]
    return [
        (n, "junk" if is_junk else random_text(n), host)
        for n, (host, is_junk) in enumerate(pages)
    ]


@pytest.mark.parametrize(
    "docs", [None, [], edge_case_texts()], ids=["given", "empty", "odd"]
)
def test_query_matches_sql(spark, data_dir, data_folder, assert_matches_sql, docs):
    if docs is not None:
        data_dir = data_folder(documents=table(spark, docs))
    result = queries.rule_verdicts(spark, data_dir)
    assert_matches_sql(result, queries.RULE_COUNTS_SQL, data_dir, "documents")


def test_rejects_host_only_with_sufficient_evidence(spark):
    rows = host_rules.evaluate_documents(table(spark, build_corpus())).collect()
    assert {row.host for row in rows if row.host_rejected} == {"farm.example"}
    assert all(
        row.kept == (not row.base_failed and row.host != "farm.example") for row in rows
    )
    rates = {row.host: row.host_failure_rate for row in rows}
    assert (
        0
        < rates["good0.example"]
        < rates["small.example"]
        < 0.5
        < rates["farm.example"]
        < 5 / 6
    )
    assert rates[None] is None


def test_drop_rejected_matches_evaluation_on_edge_cases(spark):
    rows = [
        *build_corpus(),
        *edge_case_texts(),
        (None, random_text(1)),
        (7, random_text(7)),
        (7, random_text(7)),
    ]
    docs = with_clashing_columns(table(spark, rows))
    filtered_df = host_rules.drop_rejected(docs)
    evaluated_rows = host_rules.evaluate_documents(docs).collect()
    assert filtered_df.dtypes == docs.dtypes and len(evaluated_rows) == len(rows)
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        row.doc_id for row in evaluated_rows if row.kept
    )


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 5000)
    counts = zip(sizes.tolist(), rng.binomial(sizes, rng.beta(3, 12, 5000)).tolist())
    hosts = create_local_dataframe(spark, counts, "documents bigint, failures bigint")
    assert host_rules.fit_beta_prior(hosts) == pytest.approx((3, 12), rel=0.1)


def test_keeps_clean_host_in_low_quality_corpus(spark):
    docs = table(
        spark, [(0, random_text(0), "clean"), *((n, None, "bad") for n in range(1, 50))]
    )
    assert [row.doc_id for row in host_rules.drop_rejected(docs).collect()] == [0]
