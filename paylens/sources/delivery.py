"""Read a delivery: a folder of text files, or a table of numbered lines from such files.

Both yield a batch or streaming DataFrame with ``file_name``, ``is_header`` and ``line_text``.

By default only top-level files are read, so a copy in ``backup/`` is ignored. Pass the folder as
``/data/delivery/**`` to read recursively. Subfolders whose names start with ``_`` or ``.`` are
always skipped.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from paylens.sources.folders import Folder

RECURSIVE_GLOB_SUFFIX = "/**"

# Spark's readers skip files and folders whose names start with these prefixes.
_HIDDEN_FILE_PREFIXES = ("_", ".")


@dataclass(frozen=True)
class FileSet:
    """Files that Spark reads as one source, with the given reader ``options``.

    ``wanted_sql`` is a predicate that selects the delivery's files, and ``path_sql`` evaluates to
    a file's original path. Both use only file metadata, so excluded files are never opened.
    """

    location: str
    options: dict[str, str]
    wanted_sql: str
    path_sql: str

    def lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read the files as lines using ``spark.read`` or ``spark.readStream``."""
        text_df = (
            reader.options(**self.options).text(self.location).filter(self.wanted_sql)
        )
        split_start = F.col("_metadata.file_block_start")
        is_first_in_split = _differs_from_previous_row(
            F.xxhash64("_metadata.file_path", split_start)
        )
        return text_df.select(
            F.expr(self.path_sql).alias("file_path"),
            F.substring_index(F.expr(self.path_sql), "/", -1).alias("file_name"),
            (is_first_in_split & (split_start == 0)).alias("is_header"),
            F.col("value").alias("line_text"),
        )


def read_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read lines from the files matching a glob pattern. Large files are split across tasks."""
    line_dfs = (
        file_set.lines(spark.read) for file_set in get_file_sets(spark, folder, pattern)
    )
    return reduce(DataFrame.union, line_dfs)


def get_file_sets(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> list[FileSet]:
    """Return a file set for the matching visible files, plus one for any matching hidden files."""
    hidden_files = list_hidden_files(spark, folder, pattern)
    return [
        get_visible_file_set(spark, folder, pattern),
        *([_mount_hidden_files(hidden_files)] if hidden_files else []),
    ]


def get_visible_file_set(spark: SparkSession, folder: str, pattern: str) -> FileSet:
    """Return the files matching a glob pattern that are visible to Spark's file listing."""
    root = folder.removesuffix(RECURSIVE_GLOB_SUFFIX)
    depth_sql = (
        "size(split(regexp_replace(_metadata.file_path, '^[^/]*(//[^/]*)?/', ''), '/'))"
    )
    return FileSet(
        location=root,
        options={"pathGlobFilter": pattern, "recursiveFileLookup": "true"},
        wanted_sql=(
            "true"
            if root != folder
            else f"{depth_sql} <= {Folder(spark, root).depth() + 1}"
        ),
        path_sql="url_decode(replace(_metadata.file_path, '+', '%2B'))",
    )


def list_hidden_files(spark: SparkSession, folder: str, pattern: str) -> list[Folder]:
    """List the files matching a glob pattern that Spark would skip as hidden."""
    root = Folder(spark, folder.removesuffix(RECURSIVE_GLOB_SUFFIX))
    hidden_globs = [pattern] if pattern.startswith(_HIDDEN_FILE_PREFIXES) else []
    if pattern.startswith("*"):
        hidden_globs = [prefix + pattern for prefix in _HIDDEN_FILE_PREFIXES]
        hidden_globs += (
            [pattern[1:]] if pattern[1:].startswith(_HIDDEN_FILE_PREFIXES) else []
        )
    files_by_path, subfolder_glob = {}, ""
    while hidden_globs:
        files_by_path |= {
            file.path: file
            for glob in hidden_globs
            for file in root.matching(subfolder_glob + glob)
        }
        subfolder_glob += "[^_.]*/"
        if not (
            folder.endswith(RECURSIVE_GLOB_SUFFIX)
            and root.matching(subfolder_glob, folders=True)
        ):
            break
    return [files_by_path[path] for path in sorted(files_by_path)]


def from_numbered_lines(lines_df: DataFrame) -> DataFrame:
    """Convert numbered lines to delivery lines, flagging headers by their 1-based ``line_no``."""
    return lines_df.select(
        "file_name", (F.col("line_no") == 1).alias("is_header"), "line_text"
    )


def compute_fingerprint(spark: SparkSession, folder: str, pattern: str = "*") -> str:
    """Hash file metadata to detect added, removed or modified files without reading their content."""
    file_hash_dfs = (
        spark.read.load(file_set.location, "binaryFile", **file_set.options)
        .filter(file_set.wanted_sql)
        .select(
            F.xxhash64(F.expr(file_set.path_sql), "length", "modificationTime").alias(
                "file"
            )
        )
        for file_set in get_file_sets(spark, folder, pattern)
    )
    fingerprint = F.concat_ws(":", F.count("*"), F.hex(F.bit_xor("file")))
    return reduce(DataFrame.union, file_hash_dfs).agg(fingerprint).first()[0]


def _mount_hidden_files(files: list[Folder]) -> FileSet:
    """Expose hidden files to Spark under visible names, without copying them.

    Each file becomes a link in a Hadoop ViewFs mount table, which is passed to executors in the
    reader options. A link's name is the hex-encoded original path plus any compression suffix.
    """
    mount_table = f"delivery-{uuid.uuid4().hex}"

    def build_link_key(file: Folder) -> str:
        suffix = PurePosixPath(file.path).suffix
        link_name = file.path.encode().hex() + (suffix if suffix[1:].isalnum() else "")
        return f"fs.viewfs.mounttable.{mount_table}.link./files/{link_name}"

    return FileSet(
        location=f"viewfs://{mount_table}/files/*",
        options={build_link_key(file): file.uri() for file in files}
        | {"fs.viewfs.mount.links.as.symlinks": "false"},
        wanted_sql="true",
        path_sql="string(unhex(substring_index(_metadata.file_name, '.', 1)))",
    )


def _differs_from_previous_row(column: Column) -> Column:
    """Flag the first row of each task and any row whose value differs from the previous row's.

    The text source has no line numbers, the CSV source treats the first non-blank line as the
    header, and ``lag`` would shuffle all the text. This UDF sends only one numeric column out of
    the JVM. It is marked nondeterministic to prevent Spark from pushing filters below it.
    """

    def flag_changes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = None
        for batch in batches:
            values = batch.to_numpy()
            yield pa.array(np.append(values[0] != previous, values[1:] != values[:-1]))
            previous = values[-1]

    return F.arrow_udf(flag_changes, "boolean").asNondeterministic()(column)
