"""Reconstruct clean conversations from email and forum threads using their quoted text.

A message often replies to a much earlier one by quoting it. Quoted passages are hashed and joined
to the message in which they first appeared. The quotes are then removed, and each reply is ordered
under its parent message.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.quote_parsing import parse_message_column
from paylens.llm.storage import numbered, stored, materialize_with_ids
from paylens.llm.tree_order import depth_first_order
from paylens.operators.joins import salted_join, shuffle_join

MESSAGES_PER_PART = 200

_MESSAGE_KEY = ["conv_id", "turn", "role"]


def link_replies(messages: DataFrame, min_words: int = 3) -> DataFrame:
    """Link each row of ``messages`` (``conv_id``, ``turn``, ``role``, ``text``) to its parent.

    Returns one row per input row, with quotes stripped from ``text``. ``position`` is the index in
    reply order and ``depth`` the number of ancestors, both from 0. ``reply_to`` is the parent's
    turn. ``n_quotes`` counts the quote blocks, and ``n_linked`` those matched to a source message.

    A block's source is the earlier message that introduced the largest share of its words. The
    match must cover at least ``min_words`` words or the whole block. A message's parent is the
    source of its least nested matched block, with ties going to the longest match. If no block
    matches, the parent is the previous message.

    Null text is treated as empty, and rows with a null ``conv_id`` form one conversation. Null
    turns sort last. Rows with the same turn, including duplicates, remain separate messages and are
    ordered by content hash. Long texts are not truncated, extra columns are ignored, and empty
    input produces empty output.
    """
    parsed = messages.select(
        *_MESSAGE_KEY,
        F.xxhash64("role", "text").alias("content"),
        parse_message_column("text").alias("own"),
    )
    parsed = materialize_with_ids(
        parsed.select(*_MESSAGE_KEY, "content", "own.*"), "row_id", "messages"
    )
    sort_keys = ["conv_id", F.col("turn").asc_nulls_last(), "content", "row_id"]
    rows = numbered(parsed.drop("role", "text", "n_quotes"), sort_keys, "node")
    # Wrap the id in a struct to make the join key null-safe.
    rows = rows.withColumn("thread", F.struct("conv_id"))

    tree_size = F.count("*").alias("tree_size")
    threads = stored(
        rows.groupBy("thread").agg(F.min("node").alias("root"), tree_size), "threads"
    )
    nodes = salted_join(rows.select("thread", "node", "row_id"), threads, ["thread"])
    nodes = shuffle_join(
        nodes, _find_quoted_originals(rows, min_words), ["node"], "left"
    )
    previous = F.when(F.col("node") > F.col("root"), F.col("node") - 1)
    parent = F.coalesce("original", previous).alias("parent")
    n_linked = F.coalesce("n_linked", F.lit(0)).cast("int").alias("n_linked")
    nodes = stored(
        nodes.select("node", "row_id", parent, "root", "tree_size", n_linked), "replies"
    )

    parent_turns = rows.select(
        F.col("node").alias("parent"), F.col("turn").alias("reply_to")
    )
    with_reply_to = salted_join(nodes, parent_turns, ["parent"], "left")
    with_position = shuffle_join(with_reply_to, depth_first_order(nodes), ["node"])
    return shuffle_join(parsed, with_position, ["row_id"]).select(
        "conv_id",
        "position",
        "turn",
        "role",
        "text",
        "reply_to",
        "depth",
        "n_quotes",
        "n_linked",
    )


def format_chat_turn(role: Column | str, text: Column | str) -> Column:
    """Format a message as ChatML, escaping ``<|`` so that its content cannot inject a turn."""

    def sanitize(value: Column | str, default: str) -> Column:
        return F.replace(F.coalesce(value, F.lit(default)), F.lit("<|"), F.lit("< |"))

    parts = (
        F.lit("<|im_start|>"),
        sanitize(role, "unknown"),
        F.lit("\n"),
        sanitize(text, ""),
    )
    return F.concat(*parts, F.lit("<|im_end|>\n"))


def format_conversations(
    linked_messages: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Format :func:`link_replies` output as training text, one row per ``conv_id`` and ``part``.

    Long conversations are split into parts to limit row size. ``turns`` and ``reply_to`` list the
    part's messages in order, and the quote counts are summed per part.
    """
    part = F.floor(F.col("position") / messages_per_part).alias("part")
    message = F.struct(
        "position", "turn", "reply_to", format_chat_turn("role", "text").alias("text")
    )
    parts = linked_messages.groupBy("conv_id", part).agg(
        F.sort_array(F.collect_list(message)).alias("messages"),
        *(F.sum(name).alias(name) for name in ("n_quotes", "n_linked")),
    )
    return parts.select(
        "conv_id",
        "part",
        F.array_join("messages.text", "").alias("text"),
        F.col("messages.turn").alias("turns"),
        "messages.reply_to",
        "n_quotes",
        "n_linked",
    )


def _find_quoted_originals(rows: DataFrame, min_words: int) -> DataFrame:
    """Return the parent (``original``) of each message with a quote matched to a source."""
    keys = ["thread", "passage"]
    passages = rows.select("thread", F.explode("passages").alias("passage"), "node")
    sources = stored(
        passages.groupBy(*keys).agg(F.min("node").alias("original")), "passages"
    )
    quoted = salted_join(
        rows.select("thread", "node", F.inline("quoted")), sources, keys, "left"
    )

    block_key = ["node", "block", "level"]
    source = F.when(F.col("original") < F.col("node"), F.col("original")).alias(
        "original"
    )
    # Rows per node are bounded by message length, so all three aggregations can share one shuffle.
    votes = (
        quoted.repartition("node")
        .groupBy(*block_key, source)
        .agg(F.sum("words").alias("words"))
    )
    best = F.max(F.when(F.col("original").isNotNull(), F.struct("words", "original")))
    blocks = votes.groupBy(*block_key).agg(
        best.alias("best"), F.sum("words").alias("all_words")
    )
    matched = blocks.filter(
        F.col("best.words") >= F.least("all_words", F.lit(min_words))
    )
    outermost = F.max(F.struct((-F.col("level")).alias("height"), "best"))["best"][
        "original"
    ]
    return matched.groupBy("node").agg(
        outermost.alias("original"), F.count("*").alias("n_linked")
    )
