"""Compute word shingle sets and their MinHash signatures from text."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.llm.arrays import mix64, counts_to_offsets, concat_ranges, find_run_starts
from paylens.llm.words import Words, text_chunks

SIGNATURE_VALUE = np.dtype("<u2")

_SHINGLES_PER_STEP = 1024


def shingle_set(text: Column | str, width: int) -> Column:
    """Return the sorted, distinct fingerprints of the text's ``width``-word shingles.

    ASCII letters are lowercased first. Text with fewer than ``width`` words produces one shingle,
    and text with no words produces none.
    """

    @F.arrow_udf("array<bigint>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = list(_iter_shingle_sets(texts, width))
        offsets = counts_to_offsets(
            [len(shingles) for shingles in shingle_sets]
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(shingle_sets).view(np.int64)
        )

    return compute_shingles(text)


def set_sketch(text: Column | str, width: int, n_hashes: int) -> Column:
    """Return a struct that summarises the text's shingle set.

    It has ``n_shingles``, a 128-bit ``digest`` and a MinHash ``signature`` with 16 bits per hash.
    """
    seeds = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64))
    multipliers = (seeds.astype(np.uint32) | np.uint32(1))[:, None]

    def compute_signature(shingles: np.ndarray) -> bytes:
        min_hashes = np.full(n_hashes, 0xFFFFFFFF, np.uint32)
        values = shingles.astype(np.uint32) | np.uint32(1)
        for start in range(0, len(values), _SHINGLES_PER_STEP):
            hashes = multipliers * values[start : start + _SHINGLES_PER_STEP]
            np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
        return (min_hashes >> np.uint32(1)).astype(SIGNATURE_VALUE).tobytes()

    @F.arrow_udf("n_shingles bigint, digest binary, signature binary")
    def compute_sketch(texts: pa.Array) -> pa.Array:
        rows = [
            (
                len(shingles),
                hashlib.blake2b(shingles, digest_size=16).digest(),
                compute_signature(shingles),
            )
            for shingles in _iter_shingle_sets(texts, width)
        ]
        columns = [pa.array(values) for values in zip(*rows, strict=True)]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "digest", "signature"]
        )

    return compute_sketch(text)


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for _, chunk in text_chunks(texts):
        words = Words([text.lower() for text in chunk])
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        widths = np.repeat(np.minimum(words.counts, width), counts)
        fingerprints = words.fingerprints(
            concat_ranges(words.bounds[:-1], counts), widths
        )
        for shingles in np.split(fingerprints, np.cumsum(counts)[:-1]):
            shingles.sort()
            yield shingles[find_run_starts(shingles)]
