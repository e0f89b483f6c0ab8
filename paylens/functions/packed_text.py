"""Pack string columns into one string to reduce shuffle size while preserving their sort order.

A Spark row uses eight bytes per column, even for nulls, plus string data padded to eight-byte
boundaries. Packing is lossless and costs one separator per column. The separator and escape are the
two lowest characters, so null sorts before the empty string, and a prefix before its extensions.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEPARATOR, _ESCAPE = "\x00", "\x01"
_EMPTY = f"{_ESCAPE}0"
_ESCAPED = {_ESCAPE: f"{_ESCAPE}2", _SEPARATOR: f"{_ESCAPE}1"}

# This encoding maps each byte to exactly one character.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"


def pack_texts(columns: Sequence[str]) -> Column:
    """Pack the given string columns into a single non-null string."""

    def escape(text: Column) -> Column:
        escaped = text
        for character, escape_sequence in _ESCAPED.items():
            escaped = F.replace(escaped, F.lit(character), F.lit(escape_sequence))
        return F.when(text == "", _EMPTY).otherwise(escaped)

    return F.array_join(
        F.transform(F.array(*columns), escape), _SEPARATOR, null_replacement=""
    )


def unpack_texts(packed: Column) -> Column:
    """Unpack the output of :func:`pack_texts` into an array of the original values."""

    def unescape(field: Column) -> Column:
        text = field
        for character, escape_sequence in reversed(_ESCAPED.items()):
            text = F.replace(text, F.lit(escape_sequence), F.lit(character))
        return F.when(field == "", None).when(field == _EMPTY, "").otherwise(text)

    return F.transform(_split_fields(packed), unescape)


def _split_fields(packed: Column) -> Column:
    """Split on the separator. Invalid UTF-8 is split bytewise, since ``split`` would alter it."""
    byte_fields = F.split(
        F.decode(packed.cast("binary"), _SINGLE_BYTE_CHARSET), _SEPARATOR
    )
    raw_fields = F.transform(
        byte_fields, lambda field: F.encode(field, _SINGLE_BYTE_CHARSET).cast("string")
    )
    return F.when(F.is_valid_utf8(packed), F.split(packed, _SEPARATOR)).otherwise(
        raw_fields
    )
