"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paylens.llm.arrays import counts_to_offsets, concat_ranges
from paylens.llm.storage import broadcast_lazily
from paylens.llm.words import text_chunks

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 4 << 20
_MAX_KNOWN_WORDS = 600_000
_WORDS_PER_CALL = 1000


def tokenizer_path(name: str = TOKENIZER_FILE, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``eos_id`` is appended to every document, so a null or empty text yields one token. Only
    documents longer than ``capacity`` are split, and only the first piece can be partial. ``ids``
    holds little-endian uint32 values. Rows are processed independently, even if they share an id.

    ``tokenizer_file`` uses the ``tokenizers`` JSON format. It is read on the driver and broadcast,
    so executors need no local copy. Its size depends only on the vocabulary.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    encoder = broadcast_lazily(
        docs.sparkSession, CachingEncoder, Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_batches(batches):
        for batch in batches:
            for row_slice, texts in text_chunks(batch["text"], _CHUNK_BYTES):
                ids, counts = encoder.value.encode(texts)
                ids = np.insert(ids, np.cumsum(counts), eos_id)
                yield _build_piece_batch(
                    batch["doc_id"][row_slice], ids, counts + 1, capacity
                )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(tokenize_batches, schema)


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_idx = concat_ranges(0, n_pieces)
    end = doc_lengths[doc_idx] - capacity * (n_pieces[doc_idx] - 1 - piece_idx)
    length = np.minimum(end, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": _slices(ids, counts_to_offsets(length) * TOKEN_TYPE.itemsize).cast(
                pa.binary()
            ),
        }
    )


def _slices(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word without changing the output.

    In a plain byte-level tokenizer, no token spans a word and the whitespace after it. A text can
    therefore be encoded word by word, with each word including its leading whitespace. Other
    tokenizer types bypass the cache and encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._token_bytes = (
            _token_bytes(config) if _splits_after_words(config) else None
        )
        self._known = pa.array([], pa.large_binary())
        self._known_ids = np.empty(0, TOKEN_TYPE)
        self._known_counts = np.empty(0, np.int64)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if self._token_bytes is None:
            return self._ask(texts)
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = counts_to_offsets([len(text) for text in texts])
        word_offsets = _find_word_boundaries(data, text_offsets)
        cache_idx = self._look_up(_slices(data, word_offsets))
        counts = self._known_counts[cache_idx]
        ids = self._known_ids[
            concat_ranges(counts_to_offsets(self._known_counts)[cache_idx], counts)
        ]
        self._forget_rare_words()
        return ids, np.diff(
            counts_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)]
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any new words."""
        n_cached = len(self._known)
        dict_array = pa.concat_arrays([self._known, words]).dictionary_encode()
        ids, counts = self._ask_for_words(dict_array.dictionary[n_cached:].to_pylist())
        self._known = dict_array.dictionary
        self._known_ids = np.concatenate([self._known_ids, ids])
        self._known_counts = np.concatenate([self._known_counts, counts])
        return dict_array.indices.to_numpy()[n_cached:]

    def _forget_rare_words(self) -> None:
        """Evict the newest entries over the cache limit, as frequent words tend to appear early."""
        if len(self._known) > _MAX_KNOWN_WORDS:
            self._known = self._known[:_MAX_KNOWN_WORDS]
            self._known_counts = self._known_counts[:_MAX_KNOWN_WORDS]
            self._known_ids = self._known_ids[: self._known_counts.sum()]

    def _ask_for_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches, concatenating them only where word boundaries are preserved."""
        data = np.frombuffer(b"".join(words), np.uint8)
        offsets = counts_to_offsets([len(word) for word in words])
        is_batch_boundary = ~_is_word_end(data)[offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        ids, _ = self._ask(_slices(data, offsets[is_batch_boundary]).to_pylist())
        return ids, np.diff(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _ask(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode one text per call to keep the tokenizer on the task's own thread."""
        ids = []
        for text in texts:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN_TYPE))
        counts = np.array([len(token_ids) for token_ids in ids], np.int64)
        return np.concatenate([np.empty(0, TOKEN_TYPE), *ids]), counts


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = _is_word_end(data)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_word_end(data: np.ndarray) -> np.ndarray:
    """Flag offsets where a space or line feed follows a character that cannot be whitespace.

    In UTF-8, non-ASCII whitespace is two bytes with lead byte 0xC2, or three with 0xE1 to 0xE3.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    current = padded[3:]
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    maybe_whitespace = (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    return ((current == 0x20) | (current == 0x0A)) & (prev1 > 0x20) & ~maybe_whitespace


def _splits_after_words(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            token["content"].split() == [token["content"]]
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config["added_tokens"]
        )
    )


def _token_bytes(config: dict) -> np.ndarray:
    """Return token byte lengths indexed by id. Each vocabulary character represents one byte."""
    byte_lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    lookup = np.zeros(max(byte_lengths) + 1, np.int64)
    lookup[list(byte_lengths)] = list(byte_lengths.values())
    return lookup
