import gzip
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paylens.llm import capture_index, queries, warc
from paylens.sources.tables import create_local_dataframe
from tests.llm.corpora import edge_case_texts, with_clashing_columns


def create_pages_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "page_id bigint, url string, html string, seen timestamp"
    )


def local(archive_uri: str) -> Path:
    return Path(archive_uri.removeprefix("file:"))


@settings(max_examples=200)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted)))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(capture_index.merge_runs(runs)) == sorted(sum(runs, []))


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://WWW.Example.org:443/A/?b=2&a=1#top", "org,example)/a?a=1&b=2"),
        ("http://user@m.example.org:8080", "org,example,m:8080)/"),
        ("example.org.?", "org,example)/"),
        ("about:blank", "about:blank)/"),
        ("", ")/"),
    ],
)
def test_url_key_returns_surt_form(url, key):
    assert capture_index.url_key(url) == key


def test_payloads_round_trip(spark, tmp_path):
    texts = [text for _, text in edge_case_texts()] + [
        "a\r\n\r\nWARC/1.1\r\n\r\n",
        "one",
    ]
    urls = [None, "", "http://example.org/a b\r\nWARC-Type: x", "http://example.org/é"]
    rows = [(n, urls[n % 4], text, None) for n, text in enumerate(texts)]
    pages = with_clashing_columns(create_pages_df(spark, rows))
    manifest = warc.write_archives(
        pages, str(tmp_path / "a folder"), "seen", archive_bytes=600
    )
    records = {row.page_id: row for row in warc.read_archives(manifest).collect()}
    assert manifest.agg(F.sum("records")).first()[0] == len(records) == len(texts)
    for page_id, text in enumerate(texts):
        record = records[page_id]
        payload = (text or "").encode()
        original_id = [other or "" for other in texts].index(text or "")
        assert record.refers_to == (None if original_id == page_id else original_id)
        assert (records[original_id].payload, record.payload_bytes) == (
            payload,
            len(payload),
        )
        gzip_member = local(record.archive).read_bytes()[
            record.offset : record.offset + record.length
        ]
        header_prefix = f"WARC/1.1\r\nWARC-Type: {record.record_type}\r\n"
        assert gzip.decompress(gzip_member).startswith(header_prefix.encode())


def test_revisit_records_with_small_payloads_ties_and_null_ids(spark, tmp_path):
    pages = [
        (1, "s"),
        (2, "s"),
        (None, "large"),
        (7, "large"),
        (7, "large"),
        (8, "large"),
    ]
    pages_df = create_pages_df(spark, [(n, "u", html, None) for n, html in pages])
    manifest = warc.write_archives(pages_df, str(tmp_path), "seen", min_revisit_bytes=2)
    index = capture_index.build_index(manifest).orderBy("position").collect()
    assert [row.page_id for row in index] == [1, 2, 7, 7, 8, None]
    assert [row.refers_to for row in index] == [None, None, None, None, 7, 7]


def test_captures_are_sorted_across_runs_and_shards(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (
            page_id,
            f"http://{rng.choice(['', 'www.'])}s{rng.choice([5, rng.randrange(30)])}.example.org/",
            f"<p>{rng.randrange(200)}",
            datetime(2020, 1, rng.randrange(1, 9), tzinfo=UTC),
        )
        for page_id in range(600)
    ]
    pages = create_pages_df(spark, rows)
    manifest = warc.write_archives(pages, str(tmp_path), "seen", archive_bytes=20_000)
    index = (
        capture_index.build_index(manifest, captures_per_shard=40)
        .orderBy("position")
        .collect()
    )
    expected = sorted(
        (capture_index.url_key(url), captured_at, n) for n, url, _, captured_at in rows
    )
    keys = [key for key, _, _ in expected]
    assert manifest.count() > 5
    assert [(row.position, row.page_id, row.capture_no) for row in index] == [
        (position, n, position - keys.index(key))
        for position, (key, _, n) in enumerate(expected)
    ]


def test_raises_on_truncated_or_corrupt_archive(spark, tmp_path):
    pages = create_pages_df(spark, [(1, "u", "intact", None)])
    archive = local(warc.write_archives(pages, str(tmp_path), "seen").first().archive)
    (record,) = warc.iter_archive_records(str(archive))
    gzip_member = archive.read_bytes()[record["offset"] :]
    # Simulate corruption: first truncate the archive, then modify the payload.
    archive.write_bytes(gzip_member[:-9])
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.iter_archive_records(str(archive)))
    archive.write_bytes(
        gzip.compress(gzip.decompress(gzip_member).replace(b"intact", b"broken"))
    )
    with pytest.raises(ValueError, match="digest"):
        list(warc.iter_archive_records(str(archive)))


@pytest.mark.parametrize(
    "pages", [None, [], [(3, None, None), (2, "u", ""), (1, "u", "é")]]
)
def test_query_matches_sql(spark, data_dir, data_folder, assert_matches_sql, pages):
    if pages is not None:
        data_dir = data_folder(
            pages=create_pages_df(spark, [(*page, None) for page in pages])
        )
    result = queries.archived_pages(spark, data_dir)
    assert_matches_sql(result, queries.CAPTURE_KINDS_SQL, data_dir, "pages")


def test_archives_invalid_utf8_url_and_preserves_payload(spark, tmp_path):
    # Synthetic test data with intentionally invalid UTF-8.
    url = b"http://example.org/caf\xe9"
    html = b"<p>caf\xe9</p>"
    pages = spark.range(1).select(
        F.col("id").alias("page_id"),
        F.lit(url).cast("string").alias("url"),
        F.lit(html).cast("string").alias("html"),
    )
    manifest = warc.write_archives(pages, str(tmp_path), F.lit(None))
    (record,) = warc.read_archives(manifest).collect()
    assert (record.url, record.payload) == ("http://example.org/caf%EF%BF%BD", html)
