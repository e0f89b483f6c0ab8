"""Small synthetic corpora for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from paylens.functions.quoting import identifier
from paylens.sources.tables import create_local_dataframe

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that operators use internally, and some that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "variant",
        "row",
        "row_id",
        "count",
        "node",
        "host",
        "digest",
        "spans",
        "words",
    ),
    *(
        "score",
        "kept",
        "n_words",
        "length",
        "offset",
        "features",
        "line_numbers",
        "a.b",
        "c`d",
    ),
)


def words_of(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def random_words(rng: random.Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}é" for _ in range(n_words)]


def random_text(seed: int, n_words: int = 40) -> str:
    return " ".join(random_words(random.Random(seed), n_words))


def apply_random_edits(
    rng: random.Random, words: list[str], n_edits: int, vocabulary: int = 5000
) -> list[str]:
    """Return a copy of ``words`` with random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        n_removed, n_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        words[position : position + n_removed] = random_words(rng, n_added, vocabulary)
    return words


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    full_rows = [
        (row[0], row[1], None, (*row, "site")[2], len(row[1] or "")) for row in rows
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return create_local_dataframe(spark, full_rows, schema).coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'extra' AS {identifier(name)}" for name in CONFLICTING_COLUMNS)
    )


def edge_case_texts() -> list[tuple[int, str | None]]:
    """Return null, blank, short, very long and special-character texts, each with a unique id."""
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "One",
        "two words",
        "\n\nlead and trail\r\n\r\n",
        "no\u00a0break\u2003space \x00 nul \x1c \x85 😀 中文 İß <|endoftext|> it's  far \n \n x",
        "x" * 100_000,
        "again " * 3000,
        "tick tock " * 40,
        " ".join(random_words(random.Random(1), 200_000, vocabulary=10**6)),
    ]
    return list(enumerate(texts, -3))
