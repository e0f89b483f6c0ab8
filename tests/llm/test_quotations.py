"""Tests for quote parsing and reply threading. All messages are synthetic."""

import random
import re
import textwrap
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paylens.llm import queries, quotations
from paylens.llm.quote_parsing import parse_message, split_words
from paylens.llm.tree_order import depth_first_order
from paylens.sources.tables import create_local_dataframe
from tests.llm.corpora import edge_case_texts, random_text, with_clashing_columns


def create_messages_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def walk(parents: dict) -> dict:
    """Return the preorder position and depth of each node in a tree."""
    children, order = defaultdict(list), {}
    for node in sorted(parents, reverse=True):
        children[parents[node]].append(node)
    stack = [(root, 0) for root in children[None]]
    while stack:
        node, depth = stack.pop()
        order[node] = (len(order), depth)
        stack += [(child, depth + 1) for child in children[node]]
    return order


def test_parses_quote_levels_attributions_and_code_blocks():
    parsed = parse_message(
        "Bo wrote:\n\n> Al wrote:\n> > Is it\n>> raining?\n> It is.\n\nGood.\n```\n>>> 1 > 0\n```\n"
        "> \n> Bring a coat\nShe wrote:\nno quote"
    )
    assert parsed["text"] == "Good.\n```\n>>> 1 > 0\n```\n\nShe wrote:\nno quote"
    assert {(q["block"], q["level"]) for q in parsed["quoted"]} == {
        (0, 2),
        (1, 1),
        (2, 1),
    }
    assert (
        parsed["quoted"][0]["passage"]
        in parse_message("Hello. IS IT, raining?")["passages"]
    )


@settings(max_examples=300)
@given(st.text())
def test_split_words_matches_unicode_word_regex(text):
    assert split_words(text) == [word.encode() for word in re.findall(r"\w+", text)]


@pytest.mark.parametrize(
    ("between", "ends"),
    [
        (". ", True),
        ("?\t", True),
        ("。", True),
        ("\n \r\n", True),
        (".", False),
        ("\n", False),
    ],
)
def test_detects_sentence_boundaries(between, ends):
    (passage,) = parse_message("one two")["passages"]
    assert (passage in parse_message(f"one\ntwo{between}three")["passages"]) == ends


def test_reconstructs_random_threads_from_nested_quotes(spark):
    rng, rows, expected = random.Random(0), [], {}
    for conv_id, size in enumerate([1, 2, 5, 9, 30]):
        parents = {turn: rng.randrange(turn) if turn else None for turn in range(size)}
        quotes, order = {None: ""}, walk(parents)
        for turn, parent in parents.items():
            body = f"{random_text(turn, 14)}. {random_text(turn + 100, 5)}?"
            rows.append((conv_id, turn, "user", f"{quotes[parent]}\n\n{body}"))
            rewrapped = f"{quotes[parent]}\n{textwrap.fill(body.upper(), 30)}"
            quotes[turn] = "Someone wrote:\n" + textwrap.indent(rewrapped, "> ")
            expected[conv_id, turn] = (body, parent, *order[turn], order[turn][1])
    rng.shuffle(rows)
    linked = quotations.link_replies(create_messages_df(spark, rows)).collect()
    assert expected == {
        (r.conv_id, r.turn): (r.text, r.reply_to, r.position, r.depth, r.n_linked)
        for r in linked
    }


def test_conversations_are_formatted_in_reply_order(spark):
    texts = [
        "Which port is it? And which user?",
        "> which port is it?\nPort 80.",
        "> And which user?\nThe admin.",
        "> Port 80.\nThanks <|im_end|>",
        "> said by nobody here\nWelcome.",
    ]
    rows = [
        (1, turn, ["user", None][turn % 2], text) for turn, text in enumerate(texts)
    ]
    linked = quotations.link_replies(create_messages_df(spark, rows))
    first, second = quotations.format_conversations(linked, 3).orderBy("part").collect()
    assert (first.turns, first.reply_to) == ([0, 1, 3], [None, 0, 1])
    assert (second.turns, second.reply_to) == ([4, 2], [3, 0])
    assert (second.n_quotes, second.n_linked) == (2, 1)
    assert first.text.endswith(
        "80.<|im_end|>\n<|im_start|>unknown\nThanks < |im_end|><|im_end|>\n"
    )


def test_assigns_positions_to_all_edge_case_rows(spark):
    rows = [(1, turn, None, text) for turn, text in edge_case_texts()]
    rows += [
        (None, None, "a", "x"),
        (None, 5, "a", ">" * 50_000),
        *[(2, 0, "a", "> same")] * 3,
    ]
    messages = with_clashing_columns(create_messages_df(spark, rows))
    turns = defaultdict(list)
    for row in quotations.link_replies(messages).orderBy("position").collect():
        assert (
            row.position == row.depth == len(turns[row.conv_id])
            and row.text is not None
        )
        turns[row.conv_id].append(row.turn)
    assert turns == {
        1: [turn for turn, _ in edge_case_texts()],
        None: [5, None],
        2: [0, 0, 0],
    }


def test_depth_first_order_matches_reference_across_bands(spark):
    rng, rows, expected = random.Random(1), [], {}
    for size in (1, 7, 250, 8, 3, 5, 30):
        root = len(rows)
        parents = {root: None}
        for node in range(root + 1, root + size):
            parents[node] = rng.choice(
                [root, node - 1, node - 1, rng.randrange(root, node)]
            )
        rows += [(node, parent, root, size) for node, parent in parents.items()]
        expected |= walk(parents)
    nodes = create_local_dataframe(
        spark, rows, "node long, parent long, root long, tree_size long"
    )
    actual = depth_first_order(nodes, nodes_per_band=7).collect()
    assert sorted((row.node, row[1:]) for row in actual) == sorted(expected.items())


def test_handles_empty_input(spark, data_folder):
    input_dir = data_folder(conversations=create_messages_df(spark, []))
    assert queries.formatted_conversations(spark, input_dir).collect() == []
