"""Per-document text statistics used by the quality rules and the quality classifier."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.llm.arrays import window_coverage_mask, mix64, find_run_starts
from paylens.llm.words import WHITESPACE, Words, text_chunks

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_stops",
    "n_exclamations",
    "n_short_words",
    "n_distinct_words",
    "n_top_word",
)

REPEAT_WINDOW = 5
SHORT_WORD_BYTES = 3

# Byte values included in each character count. 0x80 to 0xBF are UTF-8 continuation bytes.
_COUNTED_BYTES = {
    "word_chars": bytes(
        b for b in range(256) if b not in WHITESPACE and not 0x80 <= b <= 0xBF
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".,;:",
    "n_exclamations": b"!?",
}


def text_statistics(text: Column | str) -> Column:
    """Return a struct of :data:`STATISTICS`. All fields are 0 for null or blank text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by five-word windows that repeat within the text, including the first occurrence.
    ``n_top_word`` is the number of occurrences of the most frequent word.
    """

    @F.arrow_udf(", ".join(f"{name} bigint" for name in STATISTICS))
    def compute_stats(texts: pa.Array) -> pa.Array:
        chunk_stats = [_compute_statistics(chunk) for _, chunk in text_chunks(texts)]
        columns = [
            np.concatenate([stats[name] for stats in chunk_stats])
            for name in STATISTICS
        ]
        return pa.StructArray.from_arrays(columns, STATISTICS)

    return compute_stats(text)


def _compute_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    words = Words(texts)
    return {
        "n_words": words.counts,
        "n_short_words": words.total_per_text(
            words.ends - words.starts <= SHORT_WORD_BYTES
        ),
        "n_repeat_words": _count_repeat_words(words),
        **_count_characters(texts),
        **_count_lines(texts),
        **_count_vocabulary(words),
    }


def _count_characters(texts: list[bytes]) -> dict[str, np.ndarray]:
    byte_counts = np.stack(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    return {
        name: byte_counts[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _COUNTED_BYTES.items()
    }


def _count_lines(texts: list[bytes]) -> dict[str, np.ndarray]:
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip(WHITESPACE)] for text in texts
    ]
    return {
        "n_lines": np.array([len(lines) for lines in lines_per_text]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
    }


def _count_repeat_words(words: Words) -> np.ndarray:
    window_starts = words.window_starts(REPEAT_WINDOW)
    order, _, counts = _group_fingerprints(
        words.fingerprints(window_starts, REPEAT_WINDOW), words.text_of[window_starts]
    )
    repeated_starts = window_starts[order[np.repeat(counts > 1, counts)]]
    return words.total_per_text(
        window_coverage_mask(repeated_starts, REPEAT_WINDOW, len(words))
    )


def _count_vocabulary(words: Words) -> dict[str, np.ndarray]:
    order, starts, counts = _group_fingerprints(words.hashes, words.text_of)
    text_idx = words.text_of[order[starts]]
    max_counts = np.zeros_like(words.counts)
    np.maximum.at(max_counts, text_idx, counts)
    return {
        "n_distinct_words": np.bincount(text_idx, minlength=len(max_counts)),
        "n_top_word": max_counts,
    }


def _group_fingerprints(
    fingerprints: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group equal fingerprints per text and return the sort order, group starts and group sizes."""
    keys = fingerprints + mix64(text_idx.view(np.uint64))
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    return order, starts, np.diff(starts, append=len(keys))
