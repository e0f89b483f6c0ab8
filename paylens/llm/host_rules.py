"""Filter documents using per-document quality rules and per-host failure rates.

If most of a host's pages fail the rules, its remaining pages are likely to include low-quality
content too. Raw failure rates are unreliable for hosts with few pages, so they are shrunk towards
the corpus-wide rate using a beta prior estimated from all hosts (empirical Bayes).

Null or blank text fails the rules. Documents without a host are subject only to the per-document
rules. Every row is counted and evaluated on its full text, including duplicates and rows with a
null id. A rate equal to its threshold passes. Empty input produces no rows, and extra columns do
not affect the result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.documents import as_column, to_keyed_rows, from_keyed_rows
from paylens.llm.storage import stored
from paylens.llm.text_statistics import text_statistics
from paylens.operators.joins import balanced_join

RULE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Bounds on the prior's effective sample size, in documents.
_MIN_PRIOR_WEIGHT, _MAX_PRIOR_WEIGHT = 5.0, 1000.0

_HOST_IN_URL = (
    r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?(\[[^\]]*\]|[^/?#:]*)"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document word count, document repetition and host failure rate."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_host_failure_rate: float = 0.5

    def fail(self, counts: Column) -> Column:
        too_repetitive = (
            100 * counts.n_repeat_words > self.max_repeat_percent * counts.n_words
        )
        return (counts.n_words < self.min_words) | too_repetitive


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host, without ``www.``, from a URL or hostname; null if missing."""
    host = F.regexp_extract(F.lower(as_column(url).cast("string")), _HOST_IN_URL, 1)
    return F.nullif(F.trim(host), F.lit(""))


def evaluate_documents(
    docs: DataFrame, url: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics and pass/fail flags for each row of ``docs``, omitting the text.

    The columns are ``doc_id``, :data:`RULE_COUNTS`, ``base_failed``, ``kept``, ``host``,
    ``host_failure_rate`` and ``host_rejected``. The texts are read once and never shuffled.
    """
    rule_results = stored(_check(docs, url, rules), "rule-counts")
    hosts = evaluate_hosts(rule_results, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    is_rejected = F.coalesce("host_rejected", F.lit(False))
    return balanced_join(rule_results, hosts, ["host"], "left").select(
        "doc_id",
        *RULE_COUNTS,
        "base_failed",
        (~F.col("base_failed") & ~is_rejected).alias("kept"),
        "host",
        "host_failure_rate",
        is_rejected.alias("host_rejected"),
    )


def drop_rejected(
    docs: DataFrame, url: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`evaluate_documents` marks as ``kept``.

    Text statistics are computed twice, which is cheaper than shuffling the texts to join them with
    the rule results.
    """
    hosts = evaluate_hosts(_check(docs, url, rules), rules)
    rejected_hosts = hosts.filter("host_rejected").select("host", "host_rejected")
    df = balanced_join(
        to_keyed_rows(docs, host=extract_host(url)), rejected_hosts, ["host"], "left"
    )
    df = df.filter(F.col("host_rejected").isNull()).withColumn(
        "counts", text_statistics("text")
    )
    return from_keyed_rows(df.filter(~rules.fail(F.col("counts"))), docs)


def evaluate_hosts(
    rule_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``documents``, ``failures``, ``host_failure_rate`` and ``host_rejected`` per host.

    ``rule_results`` must have ``host`` and ``base_failed`` for each document. The reported rate is
    the posterior mean. A host is rejected only if both its posterior mean and its raw rate exceed
    the threshold, so the prior can prevent a rejection but never cause one.
    """
    documents = F.col("documents")
    failures = F.col("failures")
    host_counts = rule_results.groupBy("host").agg(
        F.count("*").alias("documents"), F.count_if("base_failed").alias("failures")
    )
    hosts = stored(host_counts.filter(F.col("host").isNotNull()), "hosts")
    alpha, beta = fit_beta_prior(hosts)
    posterior_mean = (failures + alpha) / (documents + alpha + beta)
    is_rejected = (
        F.least(posterior_mean, failures / documents) > rules.max_host_failure_rate
    )
    return hosts.withColumns(
        {"host_failure_rate": posterior_mean, "host_rejected": is_rejected}
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate ``(alpha, beta)`` for the prior on host failure rates by the method of moments.

    Variance not explained by sampling noise is treated as true between-host variance (Kleinman,
    1973). The lower that variance, the stronger the prior.
    """
    n = F.col("documents").cast("double")
    failures = F.col("failures").cast("double")
    n_hosts, n_docs, n_failures, sum_sq_sizes, weighted_sum_sq_rates = hosts.agg(
        F.count("*"),
        F.sum(n),
        F.sum(failures),
        F.sum(n * n),
        F.sum(failures * failures / n),
    ).first()
    if not n_hosts:
        return 1.0, 1.0
    mean = n_failures / n_docs
    variance = mean * (1 - mean)
    excess_variation = (
        weighted_sum_sq_rates - n_docs * mean * mean - variance * (n_hosts - 1)
    )
    max_excess = variance * (n_docs - sum_sq_sizes / n_docs - (n_hosts - 1))
    weight = (
        max_excess / excess_variation - 1
        if min(excess_variation, max_excess) > 0
        else _MAX_PRIOR_WEIGHT
    )
    weight = min(max(weight, _MIN_PRIOR_WEIGHT), _MAX_PRIOR_WEIGHT)
    return mean * weight, (1 - mean) * weight


def _check(docs: DataFrame, url: Column | str, rules: QualityRules) -> DataFrame:
    counts = F.col("counts")
    stats_df = docs.select(
        "doc_id",
        extract_host(url).alias("host"),
        text_statistics("text").alias("counts"),
    )
    return stats_df.select(
        "doc_id",
        "host",
        *(counts[name].alias(name) for name in RULE_COUNTS),
        rules.fail(counts).alias("base_failed"),
    )
