"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Two lines are within ``k`` word edits only if deleting at most ``k`` words from each makes them
equal. These deletion variants are hashed and used as join keys, and the resulting candidate pairs
are verified by edit distance (Bocek, Hunt and Stiller, 2007). Two optimisations limit the join size
without missing any matches:

* Near duplicates must share at least one full segment, so variants are generated only for lines
  that share a segment with a different line.
* Lines that produce a variant from the same deletion positions have the same edit distance to any
  other line through that variant. Using the earliest as their representative avoids an all-pairs
  join on frequent variants.

All steps use native Spark expressions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.documents import DOC_KEY, to_keyed_rows, from_keyed_rows
from paylens.llm.storage import stored
from paylens.operators.joins import salted_join, shuffle_join

_LINE_KEY = [*DOC_KEY, "line_no"]
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 8
) -> DataFrame:
    """Remove duplicate lines from ``text`` and list their line numbers in ``removed_lines``.

    Lines are split on line feeds, numbered from 0 and compared as word sequences. A line is removed
    if any earlier line, even a removed one, has the same words. It is also removed if both lines
    have at least ``min_words`` words and differ by at most ``max_edits`` word insertions, deletions
    or substitutions; shorter lines would match by chance. The cost per line grows as its word count
    to the power of ``max_edits``.

    All rows are returned, even if their text becomes empty. Blank lines and null texts are
    preserved. Rows with the same id and text are treated as one document and get the same result.
    Null ids sort last, and empty input produces no rows. Extra columns are preserved unless an
    output column has the same name.
    """
    deduped_df = _strip_duplicate_lines(to_keyed_rows(docs), max_edits, min_words)
    return from_keyed_rows(
        deduped_df, docs, removed_lines=F.coalesce("line_numbers", F.array())
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 8
) -> DataFrame:
    """Like :func:`remove_repeated_lines`, but adds no column and drops the documents it empties."""
    deduped_df = _strip_duplicate_lines(to_keyed_rows(docs), max_edits, min_words)
    return from_keyed_rows(
        deduped_df.filter(F.col("line_numbers").isNull() | _has_word(F.col("text"))),
        docs,
    )


def _strip_duplicate_lines(
    keyed_df: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return the rows with deduplicated ``text`` and removed ``line_numbers`` (null if none)."""
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than min_words.")
    lines = stored(_fingerprint_lines(keyed_df, max_edits, min_words), "lines")
    distinct_lines = lines.groupBy(*_DIGEST_COLUMNS).agg(
        F.min(F.struct(*_LINE_KEY)).alias("earliest"),
        F.count("*").alias("copies"),
        F.first("segments").alias("segments"),
    )
    distinct_lines = stored(distinct_lines, "distinct-lines")
    duplicates = _find_exact_duplicates(lines, distinct_lines)
    if max_edits:
        candidates = stored(
            _fetch_words(keyed_df, _find_near_duplicate_candidates(distinct_lines)),
            "suspect-lines",
        )
        duplicates = duplicates.union(_find_near_duplicates(candidates, max_edits))
    joined_df = shuffle_join(
        keyed_df,
        stored(_collect_line_numbers(duplicates), "removed-lines"),
        DOC_KEY,
        "left",
    )
    text = F.col("text")
    removed = F.col("line_numbers")
    deduped_text = F.when(removed.isNull(), text).otherwise(
        _remove_lines(text, removed)
    )
    return joined_df.withColumn("text", deduped_text)


def _has_word(text: Column) -> Column:
    return text.rlike(r"[^\x20\x09-\x0D]")


def _words(line: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(line, r"[\x09-\x0D]", " "), " "), "")


def _fingerprint_lines(
    keyed_df: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return the line key, 128-bit digest and segment keys of each non-blank line."""
    lines = keyed_df.select(
        *DOC_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(_has_word(F.col("line")))
    lines = lines.select(*_LINE_KEY, _words(F.col("line")).alias("words"))
    words = F.col("words")
    needs_segments = F.lit(max_edits > 0) & (F.size(words) >= min_words)
    return lines.select(
        *_LINE_KEY,
        F.xxhash64(words).alias("digest_high"),
        F.xxhash64(F.size(words), words).alias("digest_low"),
        F.when(needs_segments, _segment_keys(words, max_edits, min_words)).alias(
            "segments"
        ),
    )


def _segment_keys(words: Column, max_edits: int, min_words: int) -> Column:
    """Build blocking keys such that any two lines within ``max_edits`` share at least one.

    Given ``max_edits + 1`` disjoint segments of the shorter line, at least one is unchanged by the
    edits: the prefix, the suffix, or an interior segment shifted by at most ``max_edits`` words.
    Each line emits segment keys for every possible length of the shorter line.
    """
    n_words = F.size(words)

    def hash_segments(shorter_length: Column) -> Column:
        width = F.floor(shorter_length / (max_edits + 1)).cast("int")
        starts = [(0, F.lit(0)), (max_edits, n_words - width)]
        for segment in range(1, max_edits):
            shifts = range(-max_edits, max_edits + 1)
            starts += [
                (segment, F.greatest(segment * width + shift, F.lit(0)))
                for shift in shifts
            ]
        return F.array(
            *(
                F.xxhash64(F.lit(segment), F.slice(words, start + 1, width))
                for segment, start in starts
            )
        )

    lengths = (F.greatest(n_words - max_edits, F.lit(min_words)), n_words)
    return F.array_distinct(F.concat(*map(hash_segments, lengths)))


def _find_exact_duplicates(lines: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    duplicate_digests = distinct_lines.filter(F.col("copies") > 1).select(
        *_DIGEST_COLUMNS, "earliest"
    )
    matched = salted_join(
        lines.select(*_DIGEST_COLUMNS, *_LINE_KEY), duplicate_digests, _DIGEST_COLUMNS
    )
    return matched.filter(F.struct(*_LINE_KEY) != F.col("earliest")).select(*_LINE_KEY)


def _find_near_duplicate_candidates(distinct_lines: DataFrame) -> DataFrame:
    """Return the earliest line key of each distinct line that shares a segment with another."""
    segments = distinct_lines.select(
        F.explode("segments").alias("segment"), "earliest.*"
    )
    shared_segments = (
        segments.groupBy("segment").count().filter(F.col("count") > 1).select("segment")
    )
    return salted_join(
        segments, stored(shared_segments, "shared-segments"), ["segment"]
    ).select(*_LINE_KEY)


def _collect_line_numbers(line_keys: DataFrame) -> DataFrame:
    return line_keys.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set("line_no")).alias("line_numbers")
    )


def _fetch_words(keyed_df: DataFrame, line_keys: DataFrame) -> DataFrame:
    """Look up the ``words`` for each line key, returning the key as the ``place`` struct."""
    requested_lines = stored(_collect_line_numbers(line_keys), "wanted-lines")
    lines = shuffle_join(keyed_df.select(*DOC_KEY, "text"), requested_lines, DOC_KEY)
    lines = lines.select(*DOC_KEY, "line_numbers", F.split("text", "\n").alias("lines"))
    lines = lines.select(*DOC_KEY, "lines", F.explode("line_numbers").alias("line_no"))
    words = _words(F.col("lines")[F.col("line_no")])
    return lines.select(
        F.struct(*_LINE_KEY).alias("place"), words.alias("words")
    ).distinct()


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the keys of lines verified to be near duplicates of an earlier, different line."""
    variants = stored(
        _generate_deletion_variants(candidates, max_edits), "line-variants"
    )
    groups = variants.groupBy("variant", "gaps").agg(
        F.min("place").alias("earlier"), F.count("*").alias("lines")
    )
    # Each variant has one row per combination of deletion positions, so the line length bounds the
    # size of each window partition.
    groups = groups.withColumn(
        "lines", F.sum("lines").over(Window.partitionBy("variant"))
    )
    groups = groups.filter(F.col("lines") > 1).select(
        "variant", "earlier", groups.gaps.alias("others")
    )
    matched = salted_join(variants, stored(groups, "shared-variants"), ["variant"])
    within_max_edits = (
        _count_edits_from_gaps(F.col("gaps"), F.col("others")) <= max_edits
    )
    pairs = matched.filter(
        (F.col("earlier") < F.col("place")) & within_max_edits
    ).select("place", "earlier")
    pairs = stored(pairs.distinct(), "line-pairs")

    earlier_lines = candidates.select(
        F.col("place").alias("earlier"), F.col("words").alias("other_words")
    )
    pairs_with_words = salted_join(
        shuffle_join(pairs, candidates, ["place"]),
        earlier_lines,
        ["earlier"],
        like=pairs,
    )
    verified = _filter_by_edit_distance(
        pairs_with_words, F.col("words"), F.col("other_words"), max_edits
    )
    return verified.select("place.*")


def _generate_deletion_variants(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the hash (``variant``) and deletion positions (``gaps``) of each line's variants.

    A variant's hash is the XOR of its (word, position) hashes. Deleting a word leaves earlier words
    in place and shifts later words left by one, so prefix and suffix XORs give all variants of a
    line in one pass.
    """
    lines = candidates.withColumn("gaps", F.array().cast("array<int>"))
    line_hash = F.aggregate(
        F.transform("words", lambda word, pos: F.xxhash64(word, pos)),
        F.lit(0).cast("bigint"),
        lambda acc, word_hash: acc.bitwiseXOR(word_hash),
    )
    variants = [lines.select("place", line_hash.alias("variant"), "gaps")]

    pos = F.col("at")
    line_window = Window.partitionBy("place", "gaps").orderBy(pos)
    running_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_hash = F.bit_xor("staying").over(running_window).bitwiseXOR(F.col("staying"))
    suffix_hash = (
        F.bit_xor("moving")
        .over(running_window)
        .bitwiseXOR(F.bit_xor("moving").over(full_window))
    )
    # Delete from left to right so that each combination of words is generated only once.
    in_order = pos >= F.coalesce(F.array_max("gaps"), F.lit(0))
    gaps = F.array_append("gaps", pos).alias("gaps")
    for _ in range(max_edits):
        words = lines.select("place", "gaps", F.posexplode("words").alias("at", "word"))
        hashes = {
            "staying": F.xxhash64("word", pos),
            "moving": F.xxhash64("word", pos - 1),
        }
        words = words.withColumns(hashes).withColumn(
            "variant", prefix_hash.bitwiseXOR(suffix_hash)
        )
        variants.append(words.filter(in_order).select("place", "variant", gaps))
        lines = lines.withColumn(
            "at", F.explode(F.sequence(F.lit(0), F.size("words") - 1))
        )
        remaining_words = F.filter("words", lambda _, word_idx: word_idx != pos)
        lines = lines.filter(in_order).select(
            "place", gaps, remaining_words.alias("words")
        )
    return reduce(DataFrame.union, variants)


def _count_edits_from_gaps(gaps: Column, other_gaps: Column) -> Column:
    """Count the edits between two lines that share a variant, given their deletion positions.

    A deletion from each line at the same position counts as one substitution.
    """

    def count_edits_at(gap: Column) -> Column:
        return F.greatest(
            *(F.size(g) - F.size(F.array_remove(g, gap)) for g in (gaps, other_gaps))
        )

    return F.aggregate(
        F.array_union(gaps, other_gaps),
        F.lit(0),
        lambda acc, gap: acc + count_edits_at(gap),
    )


def _filter_by_edit_distance(
    pairs: DataFrame, a: Column, b: Column, max_edits: int
) -> DataFrame:
    """Keep rows where the edit distance between word arrays ``a`` and ``b`` is <= ``max_edits``.

    After trimming the common prefix and suffix, each distinct word is encoded as one character so
    that ``levenshtein`` computes a word-level distance.
    """

    def common_prefix_length(x: Column, y: Column) -> Column:
        is_equal = F.zip_with(x, y, lambda p, q: p.eqNullSafe(q))
        return (F.array_position(F.array_append(is_equal, False), False) - 1).cast(
            "int"
        )

    def trim_common_affixes(words: Column) -> Column:
        return F.slice(
            words, prefix_len + 1, F.size(words) - prefix_len - F.col("tail")
        )

    def encode_words(words_col: str) -> Column:
        def to_hex_code_point(word: Column) -> Column:
            code_point = 0x10000 + F.array_position(
                F.concat("middle_a", "middle_b"), word
            )
            return F.lpad(F.hex(code_point), 8, "0")

        return F.decode(
            F.unhex(F.array_join(F.transform(words_col, to_hex_code_point), "")),
            "UTF-32",
        )

    prefix_len = F.col("head")
    suffix_len = F.least(
        common_prefix_length(F.reverse(a), F.reverse(b)),
        F.size(a) - prefix_len,
        F.size(b) - prefix_len,
    )
    trimmed = pairs.withColumn("head", common_prefix_length(a, b)).withColumn(
        "tail", suffix_len
    )
    trimmed = trimmed.withColumns(
        {"middle_a": trim_common_affixes(a), "middle_b": trim_common_affixes(b)}
    )
    distance = F.levenshtein(
        encode_words("middle_a"), encode_words("middle_b"), max_edits
    )
    # Filter with explode to prevent predicate pushdown. A plain filter would be pushed into the
    # join, inlining each of the expressions above many times.
    return trimmed.withColumn(
        "verified", F.explode(F.when(distance >= 0, F.array(F.lit(True))))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from ``text``. The one-element array ensures it is split only once."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining, lambda line_no: lines[line_no]), "\n"
        )

    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
