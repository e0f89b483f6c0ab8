from itertools import product

from pyspark.sql import functions as F

from paylens.functions.packed_text import pack_texts, unpack_texts
from paylens.sources.tables import create_local_dataframe

# Sorted in ascending order. The control characters and invalid UTF-8 are synthetic test data.
TEXTS = [
    *(
        None,
        b"",
        b"\x00",
        b"\x00\x01",
        b"\x01",
        b"\x010",
        b"\x011",
        b"\x012",
        b"\x02",
        b" ",
    ),
    *(b"a", b"a\x00", b"a\n", b"ab", b"\xc3", "é".encode(), "😀".encode(), b"\xff\x00"),
]


def test_pack_roundtrip_preserves_sort_order_and_bytes(spark):
    pairs = [list(pair) for pair in product(TEXTS, repeat=2)]
    binary_df = create_local_dataframe(
        spark, reversed(pairs), "a binary, b binary"
    ).repartition(2)
    text_df = binary_df.selectExpr("string(a) AS a", "string(b) AS b")
    sorted_df = text_df.select(pack_texts(["a", "b"]).alias("packed")).orderBy("packed")
    unpacked_df = sorted_df.select(unpack_texts(F.col("packed")).cast("array<binary>"))
    assert [row[0] for row in unpacked_df.collect()] == pairs
