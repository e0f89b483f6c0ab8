"""Replace a result atomically by publishing each version to its own folder.

A location contains ``v000001``, ``v000002`` and so on. A version is committed once its marker file
exists, so an interrupted job leaves the previous version current and readers never see a mix of
versions. Each location supports only one writer at a time.
"""

import json
import logging
import re
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from paylens.sources.folders import Folder, OwnFolder
from paylens.sources.tables import read_parquet

log = logging.getLogger(__name__)

_MARKER = "_PUBLISHED"
_VERSION_NAME = re.compile(r"v[0-9]{6,}")


@dataclass(frozen=True)
class Version:
    """A published snapshot. ``note`` holds the writer's metadata about how it was produced."""

    number: int
    path: str
    note: dict


class Snapshots:
    """Versioned snapshots of a single result."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._written: dict[int, OwnFolder] = {}

    def path(self, number: int) -> str:
        return f"{self._folder.path}/{_folder_name(number)}"

    def latest(self) -> Version | None:
        """Return the latest published version, or None. Uncommitted folders are skipped."""
        return next(self._published(), None)

    def current(self) -> Version:
        """Return the latest published version. Raise if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(
                f"Nothing has been published at {self._folder.path}."
            )
        return version

    def read(self) -> DataFrame:
        """Read the current version's Parquet table, or its ``main`` table if it has several."""
        version = self.current()
        return self._spark.read.parquet(
            f"{version.path}/{version.note.get('main', '')}"
        )

    def publish(
        self, content: DataFrame | Callable[[str], object], **metadata
    ) -> Version:
        """Publish a version from a DataFrame, or from a callback that writes to an empty folder."""
        number = max(self._numbers(), default=0) + 1
        folder = self._folder.make_child(_folder_name(number))
        self._written[number] = folder
        if isinstance(content, DataFrame):
            content.write.parquet(folder.path, mode="append")
        else:
            content(folder.path)
        folder.write_text(_MARKER, json.dumps(metadata))
        log.info("Published %s", folder.path)
        return Version(number, folder.path, metadata)

    def publish_once(
        self, content: DataFrame | Callable[[str], object], **metadata
    ) -> Version:
        """Publish unless the current version has the same metadata, which must identify the inputs."""
        latest = self.latest()
        if latest is not None and latest.note == json.loads(json.dumps(metadata)):
            log.info("Kept %s, whose inputs are unchanged", latest.path)
            return latest
        return self.publish(content, **metadata)

    def discard_own(self, keep: Collection[int]) -> None:
        """Delete versions written by this instance, except ``keep``. Other runs are unaffected."""
        for number in self._written.keys() - keep:
            self._written.pop(number).remove()

    def superseded(self, retain: int = 2) -> list[str]:
        """List the folders not needed by the latest ``retain`` versions or an in-progress write.

        A version needs its own folder and the ``older_parts`` in its metadata. Nothing is deleted.
        """
        if retain < 1:
            raise ValueError("At least the current version must be retained.")
        retained = list(islice(self._published(), retain))
        referenced = {version.number for version in retained}
        latest_number = max(referenced, default=0)
        referenced |= {
            part["number"] for v in retained for part in v.note.get("older_parts", ())
        }
        return [
            self.path(n)
            for n in sorted(self._numbers())
            if n < latest_number and n not in referenced
        ]

    def _published(self) -> Iterator[Version]:
        for number in sorted(self._numbers(), reverse=True):
            metadata_json = self._folder.read_text(f"{_folder_name(number)}/{_MARKER}")
            if metadata_json is not None:
                yield Version(number, self.path(number), json.loads(metadata_json))

    def _numbers(self) -> list[int]:
        return [
            int(name[1:])
            for name in self._folder.names()
            if _VERSION_NAME.fullmatch(name)
        ]


def read_result(spark: SparkSession, location: str) -> DataFrame:
    """Read the current snapshot at a location, falling back to plain Parquet if there is none."""
    store = Snapshots(spark, location)
    return read_parquet(spark, location) if store.latest() is None else store.read()


def _folder_name(number: int) -> str:
    return f"v{number:06d}"
