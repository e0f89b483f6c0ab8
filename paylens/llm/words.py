"""Vectorized word splitting and 64-bit n-gram fingerprints for batches of texts."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paylens.llm.arrays import mix64, counts_to_offsets, concat_ranges, find_run_starts

# Word separators: space and the five control characters from tab to carriage return.
WHITESPACE = b" \t\n\x0b\x0c\r"

CHUNK_BYTES = 1 << 20

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, UTF-8 texts) chunks of about ``max_bytes``, with at least one text each."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    for start, end in pairwise([*find_run_starts(offsets // max_bytes), len(texts)]):
        yield slice(start, end), texts[start:end].to_pylist()


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``raw[starts[i]:ends[i]]`` and belongs to text ``text_of[i]``. Text ``t`` spans
    word indices ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITESPACE):
        self.raw = b" ".join([b"", *texts, b" " * 8])
        translation_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(self.raw.translate(translation_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = counts_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = self._hash_words()
        # Prefix sums of a polynomial rolling hash give any n-gram's fingerprint in constant time.
        self._sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * self._powers(_HASH_BASE), out=self._sums[1:])
        self._inverse_powers = self._powers(pow(_HASH_BASE, -1, 1 << 64))

    def __len__(self) -> int:
        return len(self.starts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def fingerprints(
        self, start_idx: np.ndarray, width: np.ndarray | int
    ) -> np.ndarray:
        """Return the fingerprint of the ``width``-word window at each index in ``start_idx``."""
        return mix64(
            (self._sums[start_idx + width] - self._sums[start_idx])
            * self._inverse_powers[start_idx]
        )

    def windows_of(self, text_idx: int, width: int) -> np.ndarray:
        """Return the fingerprints of all sliding windows in one text, in order."""
        return self.fingerprints(
            np.arange(self.bounds[text_idx], self.bounds[text_idx + 1] - width + 1),
            width,
        )

    def total_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(counts_to_offsets(values)[self.bounds])

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self), base, np.uint64))

    def _hash_words(self) -> np.ndarray:
        """Hash each word in 8-byte blocks and sum the block hashes."""
        uint64_view = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_blocks)
        block_offsets = 8 * concat_ranges(1, n_extra_blocks)
        blocks = uint64_view[self.starts[word_idx] + block_offsets]
        blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - block_offsets, 8)]
        blocks = mix64(mix64(blocks) + block_offsets.view(np.uint64))
        hashes[long_word_idx] += np.add.reduceat(
            blocks, counts_to_offsets(n_extra_blocks)[:-1]
        )
        return mix64(hashes + lengths.view(np.uint64))
