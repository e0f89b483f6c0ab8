import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from paylens.llm import lsh_forest, queries
from paylens.llm.components import connected_components
from paylens.llm.lsh_forest import LshForestConfig
from paylens.llm.shingles import set_sketch
from paylens.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    apply_random_edits,
    edge_case_texts,
    random_words,
    random_text,
    table,
    with_clashing_columns,
)


def smallest_connected(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(
    docs, shingle_words: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingle_sets[doc_id] = {b" ".join(words[i : i + shingle_words]) for i in starts}

    def meets_jaccard_threshold(a: set, b: set) -> bool:
        if not a or 100 * min(len(a), len(b)) < threshold_pct * max(len(a), len(b)):
            return False
        return 100 * (overlap := len(a & b)) >= threshold_pct * (
            len(a) + len(b) - overlap
        )

    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
    ]
    component_ids = smallest_connected(shingle_sets, edges)
    return sorted(
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in shingle_sets
    )


def run_lsh_forest(docs, config: LshForestConfig) -> list[tuple]:
    return sorted(map(tuple, lsh_forest.group_near_duplicates(docs, config).collect()))


def build_adversarial_corpus() -> list[tuple]:
    """Build variants of an omitted original, a chain of edits, boilerplate and small clusters."""
    rng = random.Random(0)
    original, revision, boilerplate = (random_words(rng, 150) for _ in range(3))
    texts = [apply_random_edits(rng, original, rng.randrange(1, 6)) for _ in range(300)]
    for _ in range(100):
        texts.append(revision := apply_random_edits(rng, revision, rng.randrange(6)))
    texts += [
        boilerplate + random_words(rng, rng.randrange(10, 50)) for _ in range(150)
    ]
    for _ in range(60):
        base = random_words(rng, rng.randrange(1, 90))
        texts += [
            apply_random_edits(rng, base, rng.randrange(3))
            for _ in range(rng.randrange(1, 6))
        ]
    rng.shuffle(texts)
    return [(n, " ".join(words)) for n, words in enumerate(texts)]


@pytest.mark.parametrize(
    "forest",
    [
        LshForestConfig(),
        LshForestConfig(
            shingle_words=3, threshold=0.85, neighbours=1, block_size=20_000
        ),
    ],
)
def test_groups_match_brute_force(spark, forest):
    docs = build_adversarial_corpus()
    expected = brute_force_near_duplicates(
        docs, forest.shingle_words, round(100 * forest.threshold)
    )
    assert run_lsh_forest(table(spark, docs), forest) == expected


def test_query_matches_brute_force(spark, data_dir):
    docs = queries.read(spark, data_dir, "documents").select("doc_id", "text").collect()
    actual = sorted(
        map(tuple, queries.near_duplicate_groups(spark, data_dir).collect())
    )
    assert actual == brute_force_near_duplicates(docs, 3, 85)


def test_handles_edge_cases_and_pairs_at_similarity_threshold(spark):
    first = random_text(1, 104).split()
    second = random_text(2, 104).split()
    texts = [first, first[:84], second, second[:83], ["É"], ["é"]]
    docs = [
        *edge_case_texts(),
        *((n, " ".join(words)) for n, words in enumerate(texts, 100)),
    ]
    docs.append((200, docs[12][1] + " end"))
    actual = run_lsh_forest(table(spark, docs), LshForestConfig())
    assert actual == brute_force_near_duplicates(docs, 5, 80)
    assert [row[2] for row in actual[-7:]] == [100, 100, 102, 103, 104, 105, 9]


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a, b, c = (random_text(n, 100) for n in range(3))
    expected = [(5, a), (5, b), (None, c), (8, None), (9, None)]
    duplicates = [(5, a), (None, a), (6, a + " x"), (None, c), (8, None)]
    docs = with_clashing_columns(table(spark, duplicates + expected))
    deduped_df = lsh_forest.drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(expected)


def test_handles_empty_input(spark):
    assert run_lsh_forest(table(spark, []), LshForestConfig()) == []


def test_band_collision_rate_follows_jaccard_similarity(spark):
    rng = random.Random(0)
    originals = [random_words(rng, 100, vocabulary=10**9) for _ in range(400)]
    docs = [(0, " ".join(words[:size])) for words in originals for size in (100, 80)]
    rows = table(spark, docs).select(set_sketch("text", 1, 200)["signature"]).collect()
    signatures = np.frombuffer(b"".join(row[0] for row in rows), "<u2").reshape(
        400, 2, 40, 5
    )
    matching_bands = (signatures[:, 0] == signatures[:, 1]).all(axis=2).sum(axis=1)
    assert matching_bands.mean() == pytest.approx(40 * 0.8**5, rel=0.05)
    assert matching_bands.var() == pytest.approx(40 * 0.8**5 * (1 - 0.8**5), rel=0.25)


def test_prefix_depth_adapts_to_region_density():
    paths = [
        (1, [1, 1]),
        (1, [1, 1]),
        (1, [2, 1]),
        (1, [2, 2]),
        (2, [3, 3]),
        (2, [4, 4]),
    ]
    entries = pa.record_batch(
        {
            "node": list(range(6)),
            "region": [region for region, _ in paths],
            "branch": [np.array(branch, "<u2").tobytes() for _, branch in paths],
        }
    )
    neighbour_lists = lsh_forest._find_subtree_neighbours(
        entries, min_depth=5, neighbours=1
    ).to_pylist()
    actual = [
        (node, *neighbour.values())
        for node, neighbours in enumerate(neighbour_lists)
        for neighbour in neighbours
    ]
    assert actual == [(0, 1, 7), (1, 0, 7), (2, 3, 6), (3, 2, 6), (4, 5, 5), (5, 4, 5)]


def test_connected_components_converges_over_multiple_passes(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(400)] + [(1000, n) for n in range(1001, 1300)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    actual = connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), 250
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(actual) == len(nodes)
    assert smallest_connected(nodes, actual) == (
        expected := smallest_connected(nodes, edges)
    )
    assert len({row.component for row in actual}) == len(set(expected.values()))
