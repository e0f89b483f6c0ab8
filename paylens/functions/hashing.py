"""Two hash functions for encoding categorical values, both computed over UTF-8 bytes.

``poly31``  h = 31 * h + byte with signed bytes, as a signed 32-bit integer. Null hashes to 0.
``fnv1a64`` Standard FNV-1a, as a signed 64-bit integer. Nulls are preserved.

Neither is built into Spark. They can be expressed with ``aggregate``, but it is interpreted byte
by byte, five to ten times slower than hashing each Arrow batch's distinct values with NumPy.
"""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Divisor that scales the absolute value of a hash to a feature value.
HASH_DIVISOR = 1e19

NULL_PRESERVING_METHODS = ("fnv1a64",)

# Standard 64-bit FNV parameters.
_FNV_OFFSET_BASIS = 0xCBF29CE484222325
_FNV_PRIME = 0x100000001B3

# Pickle the batch functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def get_hash_function(method: str) -> Callable[[Column], Column]:
    """Return a column function that hashes strings with ``"poly31"`` or ``"fnv1a64"``."""
    if method == "poly31":
        hash_udf = F.arrow_udf(poly31, "int")
    elif method == "fnv1a64":
        hash_udf = F.arrow_udf(fnv1a64, "bigint")
    else:
        raise ValueError(f"Unknown hash method {method!r}; use 'poly31' or 'fnv1a64'.")
    return lambda text: hash_udf(text.cast("string"))


def scale_hash(hash_value: Column, divisor: float = HASH_DIVISOR) -> Column:
    """Scale a hash to a small non-negative value. Casting avoids ``abs`` overflow on min int."""
    return F.abs(hash_value.cast("double")) / divisor


def poly31(texts: pa.Array) -> pa.Array:
    """Hash a batch, weighting each byte by 31 to the power of the number of bytes after it."""
    encoded = texts.dictionary_encode()
    data, starts, ends = _get_byte_buffer(encoded.dictionary)
    lengths = ends - starts
    powers = np.uint32(31) ** np.arange(lengths.max(initial=0), dtype=np.uint32)
    exponents = np.repeat(ends - 1, lengths) - np.arange(len(data))
    prefix_sums = np.zeros(len(data) + 1, np.uint32)
    np.cumsum(
        data.view(np.int8).astype(np.uint32) * powers[exponents], out=prefix_sums[1:]
    )
    hashes = (prefix_sums[ends] - prefix_sums[starts]).view(np.int32)
    return pa.array(hashes).take(encoded.indices).fill_null(0)


def fnv1a64(texts: pa.Array) -> pa.Array:
    """Hash a batch one byte position at a time, vectorized over all strings long enough."""
    encoded = texts.dictionary_encode()
    data, starts, ends = _get_byte_buffer(encoded.dictionary)
    length_order = np.argsort(ends - starts)
    lengths = (ends - starts)[length_order]
    starts = starts[length_order]
    states = np.full(len(starts), _FNV_OFFSET_BASIS, np.uint64)
    finished_counts = np.searchsorted(
        lengths, np.arange(lengths.max(initial=0)), side="right"
    )
    for position, first_active in enumerate(finished_counts):
        states[first_active:] ^= data[starts[first_active:] + position]
        states[first_active:] *= np.uint64(_FNV_PRIME)
    hashes = np.empty(len(states), np.int64)
    hashes[length_order] = states.view(np.int64)
    return pa.array(hashes).take(encoded.indices)


def _get_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a dictionary's strings and their start and end offsets."""
    _, offset_buffer, data = texts.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets[:-1], offsets[1:]
