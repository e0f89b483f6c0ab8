import bisect
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paylens.llm import packing, queries, tokens
from paylens.llm.packing_plan import optimise_configurations, plan_layouts
from paylens.sources.tables import create_local_dataframe
from tests.llm.corpora import edge_case_texts, table, with_clashing_columns

FRAGMENTS = [
    *" \n\t\r'sa1.é\u00a0\u2003\u3000\x85\x1c中😀",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokens.tokenizer_path())


def expected_pieces(tokenizer, docs, capacity=2048):
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = list(range(len(ids), 0, -capacity))[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, zlib.crc32(
                np.array(ids[start:end], "<u4")
            )


def count_valid_sequences(rows, capacity=2048) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def best_fit_decreasing(lengths, capacity=2048) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(name):
    tokenizer_json = Path(tokens.tokenizer_path(name)).read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = tokens.CachingEncoder(tokenizer_json)

    @settings(max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
        )
    )
    def assert_same_token_ids(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode([text.encode() for text in texts])
        assert counts.tolist() == [len(token_ids) for token_ids in expected]
        assert ids.tolist() == sum(expected, [])

    assert_same_token_ids()


def test_cache_eviction_preserves_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_KNOWN_WORDS", 3)
    encoder = tokens.CachingEncoder(tokenizer.to_str())
    for text in (
        "one two three four five",
        "five four nine one",
        "nine two eleven five",
    ):
        assert encoder.encode([text.encode()])[0].tolist() == tokenizer.encode(text).ids


@settings(max_examples=200)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=40),
    st.integers(1, 12),
    st.sampled_from([0, 0.1, 0.25, 1]),
)
def test_plan_allocates_one_slot_per_piece(counts, groups, small_share):
    layouts = plan_layouts(np.array([0, *counts]), groups, small_share)
    slots_by_length = Counter()
    for layout in layouts:
        assert layout.count > 0 and 0 < layout.tokens() <= len(counts)
        for length, copies in layout.contents:
            slots_by_length[length] += layout.count * copies
    assert slots_by_length == Counter(dict(enumerate(counts, 1)))


def test_plan_is_optimal_on_best_fit_worst_case():
    lengths = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200
    layouts = plan_layouts(
        np.bincount(lengths, minlength=101), groups=5, small_share=0.1
    )
    assert sum(layout.count for layout in layouts) == 900
    assert best_fit_decreasing(lengths, 100) == 1100


def test_configurations_meet_demand_at_known_optimum():
    sizes = np.array([45, 36, 31, 14])
    demand = np.array([97, 610, 395, 211])
    configurations, multiplicities = optimise_configurations(sizes, demand, 100)
    assert (configurations @ sizes <= 100).all()
    assert multiplicities @ configurations == pytest.approx(demand)
    assert multiplicities.sum() == pytest.approx(452.25)


def test_documents_are_split_correctly_and_packed_efficiently(
    spark, data_dir, tokenizer
):
    docs = queries.read(spark, data_dir, "documents").select("doc_id", "text").collect()
    rows = queries.packed_documents(spark, data_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected_pieces(tokenizer, docs))
    assert count_valid_sequences(rows) <= 1.005 * best_fit_decreasing(
        row.length for row in rows
    )


def test_packs_all_edge_case_and_duplicate_rows(spark, tokenizer):
    docs = [
        *edge_case_texts(),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        (50, "other"),
    ]
    docs += [(60 + extra, " a" * (2046 + extra)) for extra in range(3)]
    rows = queries.build_packing_summary(
        with_clashing_columns(table(spark, docs))
    ).collect()
    assert Counter(row[:5] for row in rows) == Counter(expected_pieces(tokenizer, docs))
    count_valid_sequences(rows)


def test_sequences_decode_to_original_documents(spark, tokenizer):
    docs = {n: f"text {n}" + " more" * n for n in range(20)}
    pieces = tokens.tokenize_and_split(
        table(spark, list(docs.items())), tokens.tokenizer_path(), 32, 0
    )
    decoded = {}
    for row in packing.assemble_sequences(packing.pack_sequences(pieces, 32)).collect():
        parts = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        for doc_id, ids in zip(row.doc_ids, parts, strict=True):
            decoded[doc_id] = tokenizer.decode(ids[:-1].tolist())
    assert decoded == docs


def test_handles_empty_input(spark):
    assert queries.build_packing_summary(table(spark, [])).collect() == []


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack_sequences(
            create_local_dataframe(spark, [(5,), (length,)], "length int"), capacity=10
        )
