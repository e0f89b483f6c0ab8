import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from paylens.llm import queries, substring_dedup
from paylens.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    apply_random_edits,
    edge_case_texts,
    random_words,
    random_text,
    table,
    with_clashing_columns,
    words_of,
)


def brute_force_substring_dedup(docs, window):
    def get_ngrams(words):
        return [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]

    counts = Counter(ngram for _, text in docs for ngram in get_ngrams(words_of(text)))
    for doc_id, text in docs:
        words = words_of(text)
        starts = [i for i, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1]
        removed = {start + offset for start in starts for offset in range(window)}
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, remaining_words, len(words), len(removed), tuple(sorted(removed))


def run_substring_dedup(docs, *args):
    for row in substring_dedup.remove_repeated_passages(docs, *args).collect():
        assert all(a.end < b.first for a, b in pairwise(row.removed_spans))
        removed = tuple(i for span in row.removed_spans for i in range(*span))
        yield row.doc_id, tuple(words_of(row.text)), row.n_words, row.n_removed, removed


@pytest.mark.parametrize(
    ("window", "vocabulary", "suffixes_per_tree"),
    [(1, 9000, 500), (12, 2, 60), (35, 50, 10**6)],
)
def test_substring_dedup_matches_brute_force(
    spark, window, vocabulary, suffixes_per_tree
):
    rng = random.Random(window)
    passages = [
        random_words(rng, rng.randrange(3 * window + 3), vocabulary) for _ in range(25)
    ]

    def generate_text():
        passage = apply_random_edits(
            rng, rng.choice(passages), rng.randrange(3), vocabulary
        )
        padding = [random_words(rng, rng.randrange(20), vocabulary) for _ in range(2)]
        return "".join(
            w + rng.choice([" ", "\n", "\t "])
            for w in padding[0] + passage + padding[1]
        )

    docs = [(n - 20, generate_text()) for n in range(80)]
    actual = sorted(run_substring_dedup(table(spark, docs), window, suffixes_per_tree))
    assert actual == sorted(brute_force_substring_dedup(docs, window))


def test_passage_in_every_document_does_not_skew_partitions(spark):
    rows = [
        (n, 0, 0, 8, f"{random_text(0, 12)} {random_text(n + 1, 7)}".encode())
        for n in range(3000)
    ]
    schema = "id long, variant int, first int, n_suffixes int, text binary"
    segments_df = create_local_dataframe(spark, rows, schema)
    partitioner = substring_dedup._build_partitioner(
        segments_df, 12, suffixes_per_tree=1000
    )
    (suffixes,) = substring_dedup._iter_suffixes(
        segments_df.toArrow().combine_chunks().to_batches(), 12
    )
    assert np.bincount(partitioner.route(suffixes)).max() < 1500
    assert suffixes["settled"].sum() == 3000


def test_handles_edge_cases_and_clashing_columns(spark):
    shared = random_text(1)
    docs = [
        *edge_case_texts(),
        (None, f"a {shared}"),
        (None, random_text(2)),
        (50, random_text(3)),
    ]
    docs += [(50, random_text(3)), (50, f"{random_text(4)} {shared}")]
    actual = Counter(run_substring_dedup(with_clashing_columns(table(spark, docs)), 35))
    assert actual == Counter(brute_force_substring_dedup(docs, 35))


def test_preserves_whitespace_in_remaining_text(spark):
    docs = table(spark, [(1, " a\tb\nx  y\n\nc d "), (2, "e\nx y"), (3, None)])
    result = substring_dedup.remove_repeated_passages(docs, window=2).orderBy("doc_id")
    assert [row.text for row in result.collect()] == [" a\tb\nc d ", "e\n", None]


@pytest.mark.parametrize(
    "docs", [None, [], edge_case_texts()[:-1]], ids=["given", "empty", "odd"]
)
def test_query_matches_sql(spark, data_dir, data_folder, assert_matches_sql, docs):
    if docs is not None:
        data_dir = data_folder(documents=table(spark, docs))
    result = queries.deduplicated_passages(spark, data_dir)
    assert_matches_sql(result, queries.DEDUPLICATED_WORDS_SQL, data_dir, "documents")
