import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paylens.llm import line_dedup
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


def edit_distance(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, word in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, other in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (word != other))
            )
    return row[-1]


def brute_force_line_dedup(docs, max_edits, min_words):
    def is_duplicate(words, other):
        comparable = min(len(words), len(other)) >= min_words
        comparable = comparable and abs(len(words) - len(other)) <= max_edits
        return words == other or (
            comparable and edit_distance(words, other) <= max_edits
        )

    seen, result = [], {}
    for doc_id, text in sorted(docs):
        lines, removed = (text or "").split("\n"), []
        for line_no, words in enumerate(map(words_of, lines)):
            if words and any(is_duplicate(words, other) for other in seen):
                removed.append(line_no)
            seen.append(words)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        result[doc_id] = (text and deduped_text, removed)
    return result


def run_line_dedup(docs, *args):
    rows = line_dedup.remove_repeated_lines(docs, *args).collect()
    return {row.doc_id: (row.text, row.removed_lines) for row in rows}


@pytest.mark.parametrize(
    ("max_edits", "min_words", "vocabulary"),
    [(0, 1, 3), (1, 4, 3), (1, 8, 500), (2, 6, 30)],
)
def test_line_dedup_matches_brute_force(spark, max_edits, min_words, vocabulary):
    rng = random.Random(max_edits)
    originals = [random_words(rng, rng.randrange(16), vocabulary) for _ in range(60)]

    def generate_line():
        words = apply_random_edits(
            rng, rng.choice(originals), rng.randrange(5), vocabulary
        )
        return rng.choice([" ", " ", "\t "]).join(words) + rng.choice(["", "\r"])

    docs = [
        (n, "\n".join(generate_line() for _ in range(rng.randrange(8))))
        for n in range(90)
    ]
    rng.shuffle(docs)
    assert run_line_dedup(
        table(spark, docs), max_edits, min_words
    ) == brute_force_line_dedup(docs, max_edits, min_words)


def test_keeps_only_first_variant_of_templated_line(spark):
    template = "Posted by user{} in the general forum on Monday\n{}"
    docs = [(n, template.format(n, random_text(n))) for n in range(3000)]
    removed = {
        doc_id: lines
        for doc_id, (_, lines) in run_line_dedup(table(spark, docs)).items()
    }
    assert removed == {0: [], **{n: [0] for n in range(1, 3000)}}


def test_handles_edge_cases_and_long_near_duplicate_lines(spark):
    docs = edge_case_texts()
    expected = brute_force_line_dedup(docs, 1, 8) | {98: ("", [0]), 99: ("", [0])}
    near_duplicates = [(98, "again " * 3001), (99, "first " + docs[-1][1])]
    assert run_line_dedup(table(spark, docs + near_duplicates)) == expected


def test_handles_null_and_duplicate_ids_with_clashing_columns(spark):
    rows = [
        (None, "a\nb"),
        (None, "c"),
        (1, "a\nd"),
        (1, "a\nd"),
        (2, "e\nd"),
        (2, "d\nf"),
    ]
    docs = with_clashing_columns(table(spark, [*rows, (3, "a"), (4, None), (5, " ")]))
    result = line_dedup.drop_repeated_lines(docs)
    assert result.dtypes == docs.dtypes
    assert {value for row in result.collect() for value in row[5:]} == {"extra"}
    expected = [(None, "b"), (None, "c"), (1, "a\nd"), (1, "a\nd"), (2, "e"), (2, "f")]
    assert Counter(row[:2] for row in result.collect()) == Counter(
        [*expected, (4, None), (5, " ")]
    )


def test_edit_distance_filter_matches_reference(spark):
    rng = random.Random(5)
    pairs = [
        tuple(random_words(rng, rng.randrange(1, 7), 2) for _ in "ab")
        for _ in range(300)
    ]
    pairs_df = create_local_dataframe(spark, pairs, "a array<string>, b array<string>")
    matched_df = line_dedup._filter_by_edit_distance(
        pairs_df, F.col("a"), F.col("b"), 2
    ).select("a", "b")
    assert sorted(map(tuple, matched_df.collect())) == sorted(
        p for p in pairs if edit_distance(*p) <= 2
    )


def test_handles_empty_input(spark):
    assert run_line_dedup(table(spark, [])) == {}
