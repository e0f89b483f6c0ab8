"""Queries that run this package's operators with standard parameters on a data directory.

Each query takes a Spark session and a directory containing ``<table>.parquet``. For operators with
large output, the query returns counts and digests instead. Queries that can be expressed in plain
SQL have reference DuckDB SQL next to them, and the tests compare the results.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import (
    capture_index,
    decontamination,
    discriminant,
    host_rules,
    line_dedup,
    lsh_forest,
    packing,
    quotations,
    secret_scan,
    substring_dedup,
    tokens,
    warc,
)
from paylens.llm.storage import stored
from paylens.sources.tables import table_path
from paylens.workspace import create_scratch_folder

END_OF_DOCUMENT = 0

# Pages have no timestamp, so they are all archived with the same crawl time.
CRAWL_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return decontamination.split_answers(read(spark, data_dir, "benchmark"))


def build_packing_summary(docs: DataFrame) -> DataFrame:
    """Return each document chunk's sequence and offset, with a checksum replacing its token ids."""
    chunks = tokens.tokenize_and_split(
        docs, tokens.tokenizer_path(), packing.SEQUENCE_CAPACITY, END_OF_DOCUMENT
    )
    return packing.pack_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of 2,048 tokens as possible."""
    return build_packing_summary(read(spark, data_dir, "documents"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as chat text, in reply order and with quotes removed."""
    messages = read(spark, data_dir, "conversations")
    return quotations.format_conversations(quotations.link_replies(messages))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that differ from an earlier line by at most one word."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.remove_repeated_lines(docs)
    return cleaned.withColumn("n_removed", F.size("removed_lines").cast("bigint"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document is contaminated with a benchmark item."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.flag_documents(docs, benchmark_items(spark, data_dir)).drop(
        "text"
    )


CAPTURE_KINDS_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda i:
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(sha1(payload), 5 * (i // 4) + 1, 5))::BIGINT
                    >> (15 - 5 * (i % 4))) % 32]), '') AS payload_digest,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back to build a capture index."""
    pages = read(spark, data_dir, "pages")
    folder = create_scratch_folder(spark, "archives")
    index = capture_index.build_index(
        warc.write_archives(pages, folder, F.lit(CRAWL_TIME))
    )
    return index.select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "captured_at", "position", "capture_no"),
    )


DEDUPLICATED_WORDS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS size
    FROM texts
), windows AS (
    SELECT *, CASE WHEN place + 34 <= size THEN string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) END AS passage
    FROM words
), starts AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
), judged AS (
    SELECT doc_id, word, place, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate 35-word windows and hash the remaining text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = substring_dedup.remove_repeated_passages(docs, window=35)
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), whitespace_pattern, " ")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2(text, 256).alias("kept_sha256")
    )


RULE_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS size
    FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS passage
    FROM words QUALIFY place + 4 <= size
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document using the quality rules and the statistics of its source."""
    return host_rules.evaluate_documents(read(spark, data_dir, "documents"), "source")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with a 20% holdout, then score every document."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    features = stored(discriminant.with_features(docs).drop("text"), "features")
    model = discriminant.fit(
        features, read(spark, data_dir, "labels").filter(~held_out)
    )
    scored = discriminant.classify(features, model, threshold=0.3)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    config = lsh_forest.LshForestConfig(shingle_words=3, threshold=0.85)
    return lsh_forest.group_near_duplicates(read(spark, data_dir, "documents"), config)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate secrets in each document, using ``source`` as owner and ``doc_id`` as repository."""
    docs = read(spark, data_dir, "documents")
    findings = secret_scan.find_secrets(docs, owner="source", repository="doc_id")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        texts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(texts, ",")

    base_kinds = secret_scan.BASE_KINDS
    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
