"""Detect credentials in text and separate likely leaks from examples by how widely they occur.

A key found in the repositories of many unrelated owners was copied from documentation. A key that
looks random and occurs under a single owner is likely to be live. Values are compared by SHA-256
digest; raw values are never shuffled, stored or returned.

The scan uses only native Spark expressions. Null text has no matches. Null owners count as one
owner, and an owner's null repositories as one repository. Each input row produces one output row,
and duplicate rows do not inflate a value's counts. Text is never truncated, extra columns are
ignored, and empty input gives empty output. Offsets are zero-based code points, end-exclusive.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.documents import as_column
from paylens.llm.storage import stored, materialize_with_ids
from paylens.operators.joins import salted_join, shuffle_join


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret. ``group`` captures the value and must end with the match."""

    kind: str
    regex: str
    group: int = 0
    min_chars: int = 8
    names_a_credential: bool = True


# Matches of these patterns are always reported.
BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", min_chars=16),
    SecretPattern("hex", r"[0-9a-f]{32,}", names_a_credential=False),
)
# Matches of these patterns are reported only if the value is classified as live: tokens with a
# well-known issuer prefix, passwords in URLs, and long unlabelled strings that contain a digit.
EXTENDED_PATTERNS = (
    SecretPattern(
        "issued",
        r"(?<![\w-])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{16,}",
    ),
    SecretPattern("url", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1),
    SecretPattern(
        "bare",
        r"(?<![\w+/-])(?=[A-Za-z+/_-]*+\d)[\w+/-]{16,}+={0,2}",
        names_a_credential=False,
    ),
)
PATTERNS = BASE_PATTERNS + EXTENDED_PATTERNS
BASE_KINDS = tuple(pattern.kind for pattern in BASE_PATTERNS)

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"
UNLABELLED = "unlabelled"

# Substrings that mark a value as a placeholder.
_PLACEHOLDER_WORDS = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|x{5}"
)
_MIN_BITS_PER_CHAR = 2.5


@dataclass(frozen=True)
class SpreadThresholds:
    """Thresholds for classifying a value as an example.

    Reaching either one is enough, but ``repositories`` applies only to values with multiple owners.
    """

    owners: int = 3
    repositories: int = 20


def find_secrets(
    docs: DataFrame,
    owner: Column | str,
    repository: Column | str,
    example_thresholds: SpreadThresholds = SpreadThresholds(),
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of detected secrets for each row of ``docs``.

    Each span has ``start``, ``end``, ``kind`` and its value's ``verdict``, ``n_owners`` and
    ``n_repositories``. Every match of :data:`BASE_PATTERNS` produces a span, and every occurrence
    of a live value produces a span of kind ``live``. Spans are sorted by start, then by kind.
    """
    scanned = materialize_with_ids(
        _scan_documents(docs, owner, repository), "row_id", "secret-matches"
    )
    candidates = stored(_locate_matches(scanned), "secret-candidates")
    verdicts = stored(
        classify_candidates(candidates, example_thresholds), "secret-verdicts"
    )
    occurrences = candidates.select(
        "digest", "row_id", "pattern", "start", "value_start", "end"
    )
    classified = salted_join(occurrences, verdicts, ["digest"])

    def build_span(start_col: str, rank: Column) -> Column:
        fields = ("end", "verdict", "n_owners", "n_repositories")
        return F.struct(F.col(start_col).alias("start"), rank.alias("rank"), *fields)

    def replace_rank_with_kind(span: Column) -> Column:
        kind = F.lit([*BASE_KINDS, LIVE])[span["rank"]]
        return span.withField("kind", kind).dropFields("rank")

    base_span = F.when(
        F.col("pattern") < len(BASE_KINDS), build_span("start", F.col("pattern"))
    )
    live_span = F.when(
        F.col("verdict") == LIVE, build_span("value_start", F.lit(len(BASE_KINDS)))
    )
    sorted_spans = F.sort_array(
        F.concat(F.collect_list(base_span), F.collect_set(live_span))
    )
    row_spans = classified.groupBy("row_id").agg(
        F.transform(sorted_spans, replace_rank_with_kind).alias("spans")
    )
    joined = shuffle_join(
        scanned.select("row_id", "doc_id"), row_spans, ["row_id"], "left"
    )
    return joined.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def classify_candidates(
    candidates: DataFrame, example_thresholds: SpreadThresholds = SpreadThresholds()
) -> DataFrame:
    """Return ``n_owners``, ``n_repositories`` and a ``verdict`` for each ``digest``.

    The first matching verdict applies: ``example`` if widely copied, ``placeholder`` if it does not
    look random, ``unlabelled`` if never labelled as a credential in the corpus (e.g. a checksum),
    otherwise ``live``. Counts are computed in stages, each with map-side partial aggregation, so a
    frequent value does not skew any task.
    """
    flag_aggs = [F.max(name).alias(name) for name in ("looks_random", "labelled")]
    per_repository = candidates.groupBy("digest", "owner", "repository").agg(*flag_aggs)
    per_owner = per_repository.groupBy("digest", "owner").agg(
        F.count("*").alias("held"), *flag_aggs
    )
    per_digest = per_owner.groupBy("digest").agg(
        F.count("*").alias("n_owners"),
        F.sum("held").alias("n_repositories"),
        *flag_aggs
    )
    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    is_widespread = (n_owners > 1) & (n_repositories >= example_thresholds.repositories)
    verdict = (
        F.when((n_owners >= example_thresholds.owners) | is_widespread, EXAMPLE)
        .when(~F.col("looks_random"), PLACEHOLDER)
        .when(~F.col("labelled"), UNLABELLED)
        .otherwise(LIVE)
    )
    return per_digest.select(
        "digest", "n_owners", "n_repositories", verdict.alias("verdict")
    )


def _scan_documents(
    docs: DataFrame, owner: Column | str, repository: Column | str
) -> DataFrame:
    """Return each row with its ``matches``. Extraction runs only for patterns found in the text."""
    metadata_cols = ["doc_id", "owner", "repository"]
    normalised = docs.select(
        "doc_id",
        as_column(owner).alias("owner"),
        as_column(repository).alias("repository"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    matches = (
        _extract_matches(F.col("text"), pattern_idx)
        for pattern_idx in range(len(PATTERNS))
    )
    return normalised.select(*metadata_cols, F.concat(*matches).alias("matches"))


def _extract_matches(text: Column, pattern_idx: int) -> Column:
    """Extract one pattern's matches, each with the length of the gap since the previous match."""
    pattern = PATTERNS[pattern_idx]
    regex = F.lit(pattern.regex)
    parts = F.arrays_zip(
        F.split(text, regex).alias("gap"),
        F.regexp_extract_all(text, regex, 0).alias("whole"),
        F.regexp_extract_all(text, regex, pattern.group).alias("value"),
    )

    def build_match(part: Column, match_idx: Column) -> Column:
        return F.struct(
            F.lit(pattern_idx).alias("pattern"),
            match_idx.alias("place"),
            F.length(part["gap"]).alias("gap_chars"),
            F.length(part["whole"]).alias("chars"),
            F.length(part["value"]).alias("value_chars"),
            F.unhex(F.sha2(part["value"], 256)).alias("digest"),
            _looks_random(part["value"]).alias("looks_random"),
            F.lit(pattern.names_a_credential).alias("labelled"),
        )

    matches = F.transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()), build_match
    )
    return F.when(text.rlike(pattern.regex), matches).otherwise(F.array())


def _looks_random(value: Column) -> Column:
    """Check that a value mixes character classes, has enough entropy and is not a placeholder."""

    def add_entropy(acc: Column, char: Column) -> Column:
        probability = 1 - F.length(F.replace(value, char)) / F.length(value)
        return acc - probability * F.log2(probability)

    entropy = F.aggregate(F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy)
    has_mixed_chars = value.rlike("[A-Za-z]") & value.rlike("[0-9]|[A-Z]{2}[a-z]|^AKIA")
    return (
        has_mixed_chars
        & ~value.rlike(_PLACEHOLDER_WORDS)
        & (entropy >= _MIN_BITS_PER_CHAR)
    )


def _locate_matches(scanned: DataFrame) -> DataFrame:
    """Return one row per match whose value meets the pattern's minimum length.

    Offsets are computed from the running sum of gap and match lengths.
    """
    matches = scanned.select("row_id", "owner", "repository", F.inline("matches"))
    running_window = Window.partitionBy("row_id", "pattern").orderBy("place")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end = F.col("end")
    return (
        matches.withColumn(
            "end", F.sum(F.col("gap_chars") + F.col("chars")).over(running_window)
        )
        .withColumns(
            {"start": end - F.col("chars"), "value_start": end - F.col("value_chars")}
        )
        .filter(
            F.col("value_chars")
            >= F.lit([p.min_chars for p in PATTERNS])[F.col("pattern")]
        )
        .drop("place", "gap_chars", "chars", "value_chars")
    )
