import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from paylens.llm import decontamination, queries
from paylens.llm.bm25 import InvertedIndex
from paylens.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    edge_case_texts,
    random_words,
    random_text,
    table,
    with_clashing_columns,
)

# Synthetic benchmark questions and answers.
QUESTION = random_text(1, 30)
ANSWER = random_text(2, 20)
BENCHMARK_ITEMS = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, "Capital of Zubrowka?", "Lutz"),
    (3, None, None),
    (4, "single", ""),
    (None, random_text(3, 12), None),
    *((n, random_text(n, 25), random_text(n + 1000, 3)) for n in range(10, 40)),
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_local_dataframe(
        spark, items, "item_id bigint, question string, answer string"
    )


def pad_with_random_text(text: str, before: int = 50) -> str:
    return f"{random_text(101, before)} {text} {random_text(102, 90)}"


@pytest.mark.parametrize("block_postings", [1, 3, 16])
@pytest.mark.parametrize("threshold", [0.3, 1.5, 3.0])
def test_search_matches_brute_force_scoring(block_postings, threshold):
    rng = np.random.default_rng(block_postings)
    weights = rng.random((60, 300)) ** 4 * (
        rng.random((60, 300)) < rng.random((60, 1)) ** 2
    )
    query_mask = rng.random((200, 60)) < rng.random((200, 1)) * 0.7
    terms, item_ids = np.nonzero(weights)
    index = InvertedIndex(
        terms.astype(np.uint64), item_ids, weights[terms, item_ids], block_postings
    )
    query_ids, query_terms = np.nonzero(query_mask)
    in_index, term_ids = index.look_up(query_terms.astype(np.uint64))
    query_ids, item_ids, scores = index.search(
        np.tile(query_ids[in_index], 2), np.tile(term_ids, 2), threshold
    )
    expected_scores = query_mask @ weights
    assert (
        sorted(zip(query_ids, item_ids))
        == sorted(zip(*np.nonzero(expected_scores >= threshold)))
        != []
    )
    assert scores == pytest.approx(expected_scores[query_ids, item_ids])


def test_detects_leak_variants_and_ignores_clean_texts(spark):
    words = QUESTION.split()
    reworded = [word if n % 10 else "other" for n, word in enumerate(words, 1)]
    docs = [
        (1, pad_with_random_text(f"{QUESTION}\nAnswer: {ANSWER}")),
        (2, pad_with_random_text("“" + ",\n".join(words).upper() + "”")),
        (3, pad_with_random_text(" ".join(reworded))),
        (4, pad_with_random_text(" ".join(words[5:18]))),
        (5, pad_with_random_text(" ".join(ANSWER.split()[:13]))),
        (6, pad_with_random_text("the capital of Zubrowka is Lutz")),
        (7, pad_with_random_text("the capital of Zubrowka is nice")),
        (8, pad_with_random_text(" ".join(words[5:17]))),
        (9, pad_with_random_text(" ".join(sorted(words)))),
    ]
    leaks = decontamination.find_leaks(
        table(spark, docs), create_benchmark_df(spark)
    ).drop("score")
    assert sorted(map(tuple, leaks.collect())) == [
        (1, 1, 1.0, 1.0),
        (2, 1, 1.0, 0.0),
        (3, 1, 0.9, 0.0),
        (4, 1, 13 / 30, 0.0),
        (5, 1, 0.0, 0.65),
        (6, 2, 1.0, 1.0),
    ]


def test_detects_leaks_regardless_of_passage_offset_and_index_sharding(spark):
    docs = table(
        spark,
        [
            (n, pad_with_random_text(BENCHMARK_ITEMS[6 + n % 30][1], before=n))
            for n in range(200)
        ],
    )
    unsharded, sharded = (
        sorted(
            decontamination.find_leaks(
                docs, create_benchmark_df(spark), shard_bytes=size
            ).collect()
        )
        for size in (10**6, 3000)
    )
    assert [row[:2] for row in unsharded] == [(n, 10 + n % 30) for n in range(200)]
    assert [row[:2] for row in sharded] == [row[:2] for row in unsharded]
    assert [row.score for row in sharded] == pytest.approx(
        [row.score for row in unsharded]
    )


def test_scores_match_bm25_formula(spark):
    rng = random.Random(0)
    texts = [random_words(rng, rng.randrange(20, 40), vocabulary=12) for _ in range(8)]
    term_freqs = [Counter(pairwise(words)) for words in texts]
    doc_freqs = Counter(term for counts in term_freqs for term in counts)
    length_ratio = term_freqs[0].total() / np.mean(
        [counts.total() for counts in term_freqs]
    )
    expected = sum(
        math.log(1 + (8.5 - doc_freqs[term]) / (doc_freqs[term] + 0.5))
        * (2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * length_ratio)))
        for term, tf in term_freqs[0].items()
    )
    items = create_benchmark_df(
        spark, [(n, " ".join(words), None) for n, words in enumerate(texts)]
    )
    (leak,) = decontamination.find_leaks(
        table(spark, [(0, " ".join(texts[0]))]), items
    ).collect()
    assert leak.score == pytest.approx(expected)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    clean = [
        *edge_case_texts(),
        (None, random_text(70)),
        (80, random_text(80)),
        (80, random_text(80)),
    ]
    contaminated = [(None, QUESTION), (80, QUESTION), (80, QUESTION)]
    contaminated.append((81, f"{clean[12][1]} {BENCHMARK_ITEMS[5][1]}"))
    docs = with_clashing_columns(table(spark, clean + contaminated))
    clean_df = decontamination.drop_contaminated(docs, create_benchmark_df(spark))
    assert clean_df.dtypes == docs.dtypes
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(clean)


def test_handles_empty_tables(spark):
    assert (
        decontamination.find_leaks(
            table(spark, []), create_benchmark_df(spark)
        ).collect()
        == []
    )
    flagged = decontamination.flag_documents(
        table(spark, [(1, QUESTION)]), create_benchmark_df(spark, [])
    )
    assert [row.contaminated for row in flagged.collect()] == [False]


def test_splits_question_and_answer_at_answer_label(spark):
    texts = [(1, "Why?\nANSWER: because answer: yes"), (2, "No label"), (3, None)]
    items = decontamination.split_answers(
        create_local_dataframe(spark, texts, "item_id int, text string")
    )
    assert list(map(tuple, items.collect())) == [
        (1, "Why?\n", " because answer: yes"),
        (2, "No label", None),
        (3, None, None),
    ]


def test_query_flags_documents_with_benchmark_ngram_overlap(spark, data_dir):
    def extract_ngrams(text):
        words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        return set(zip(*(words[n:] for n in range(13))))

    docs, items = (
        queries.read(spark, data_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    benchmark_ngrams = set().union(*(extract_ngrams(item.text) for item in items))
    flags = {
        row[0]: row[1]
        for row in queries.contaminated_documents(spark, data_dir).collect()
    }
    assert flags == {
        row.doc_id: bool(extract_ngrams(row.text) & benchmark_ngrams) for row in docs
    }
    assert any(flags.values())
