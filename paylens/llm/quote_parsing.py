"""Split messages into unquoted and quoted text, and fingerprint the passages of both."""

import hashlib
import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_QUOTE_MARKS = re.compile(r" {0,3}>(?:[ \t]*>)*+ ?")
_ATTRIBUTION = re.compile(
    r"(?i)\b(?:wrote|writes|said|schrieb|a écrit|escribió) ?:\s*$"
)
# Starting with a single character class lets the regex engine skip ahead to candidate matches.
_SENTENCE_END = re.compile(
    r"[.!?。！？\n](?:(?<=[.!?])\s+|(?<=[。！？])|(?<=\n)[ \t\r]*\n)"
)
_SEPARATOR_BEYOND_ASCII = re.compile(r"[^\x00-\x7F\w]")
_ASCII_SEPARATORS_AS_SPACES = re.sub(rb"[^\w\x80-\xFF]", b" ", bytes(range(256)))
_CODE_FENCE = "```"

_QUOTED_PASSAGE_TYPE = pa.struct(
    {
        "block": pa.int32(),
        "level": pa.int32(),
        "passage": pa.int64(),
        "words": pa.int32(),
    }
)
_PARSED_MESSAGE_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_quotes": pa.int32(),
        "passages": pa.list_(pa.int64()),
        "quoted": pa.list_(_QUOTED_PASSAGE_TYPE),
    }
)


def parse_message_column(text: Column | str) -> Column:
    """Apply :func:`parse_message` to a column using an Arrow UDF."""

    @F.arrow_udf(from_arrow_type(_PARSED_MESSAGE_TYPE))
    def parse(texts: pa.Array) -> pa.Array:
        return pa.array(
            [parse_message(text or "") for text in texts.to_pylist()],
            _PARSED_MESSAGE_TYPE,
        )

    return parse(F.make_valid_utf8(text))


def parse_message(message: str) -> dict:
    """Return the unquoted ``text`` and ``passages``, and ``quoted`` passages by block and level.

    A line's quote level is its number of leading ``>`` markers, except inside fenced code. A block
    is a run of lines at the same level above 0; ``n_quotes`` counts the blocks that contain words.
    Attribution lines such as "Ann wrote:" before a deeper quote are dropped.
    """
    unquoted, blocks = [], []
    for level, group in groupby(
        _strip_attributions(list(_parse_quote_levels(message))), lambda x: x[0]
    ):
        text = "\n".join(line for _, line in group)
        if level == 0 and text.strip():
            unquoted.append(text.strip("\r\n"))
        elif level and (passages := _fingerprint_passages(text)):
            blocks.append((level, passages))
    text = "\n\n".join(unquoted)
    return {
        "text": text,
        "n_quotes": len(blocks),
        "passages": list(_fingerprint_passages(text)),
        "quoted": [
            {
                "block": block_idx,
                "level": level,
                "passage": fingerprint,
                "words": n_words,
            }
            for block_idx, (level, passages) in enumerate(blocks)
            for fingerprint, n_words in passages.items()
        ],
    }


def split_words(text: str) -> list[bytes]:
    """Return runs of letters, digits and underscores as UTF-8 bytes (faster to split than str)."""
    if not text.isascii():
        text = _SEPARATOR_BEYOND_ASCII.sub(" ", text)
    return text.encode().translate(_ASCII_SEPARATORS_AS_SPACES).split()


def _parse_quote_levels(message: str) -> Iterator[tuple[int, str]]:
    in_code = False
    for line in message.split("\n"):
        quote_prefix = None if in_code else _QUOTE_MARKS.match(line)
        if quote_prefix:
            yield quote_prefix[0].count(">"), line[quote_prefix.end() :]
        else:
            in_code ^= (
                line.lstrip().startswith(_CODE_FENCE) and line.count(_CODE_FENCE) == 1
            )
            yield 0, line


def _strip_attributions(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    non_blank_indices = [idx for idx, (_, line) in enumerate(lines) if line.strip()]
    attribution_indices = {
        idx
        for idx, next_idx in pairwise(non_blank_indices)
        if lines[next_idx][0] > lines[idx][0] and _ATTRIBUTION.search(lines[idx][1])
    }
    return [line for idx, line in enumerate(lines) if idx not in attribution_indices]


def _fingerprint_passages(text: str) -> dict[int, int]:
    """Map the fingerprint of each sentence and each line to its word count.

    Only the words are hashed, after NFKC normalization and case folding. Sentence fingerprints
    match regardless of line wrapping, and line fingerprints cover text without sentence boundaries.
    """
    text = unicodedata.normalize("NFKC", text).casefold()
    word_counts = {}
    for passage in dict.fromkeys([*_SENTENCE_END.split(text), *text.split("\n")]):
        if words := split_words(passage):
            digest = hashlib.blake2b(b" ".join(words), digest_size=8).digest()
            word_counts[int.from_bytes(digest, signed=True)] = len(words)
    return word_counts
