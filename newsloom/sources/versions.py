"""Atomic, versioned publishing of plain Parquet folders.

Every write goes to a new folder and is then published by a commit marker with the next version
number. Readers only follow markers, so an interrupted job leaves the previous version in place, a
rerun replaces data instead of duplicating it, and a job may read the table that it replaces. No
data is renamed, overwritten or deleted; expiry is left to the storage's retention policy.

Only one writer can claim a version number, which gives read-modify-write jobs optimistic
concurrency control. This requires atomic directory renames, as on HDFS and local disks. On a plain
object store, run one writer at a time.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from itertools import takewhile
from typing import NamedTuple, TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from newsloom import files, scratch

_MAX_ATTEMPTS = 100

_log = logging.getLogger(__name__)

Result = TypeVar("Result")


class ConflictError(RuntimeError):
    """Raised when a concurrent writer has published since this writer's base version."""


class Version(NamedTuple):
    number: int
    label: str
    path: str


def validate_label(label: str) -> None:
    """Raise `ValueError` if the label is not safe to use in a folder name."""
    if not label.replace("_", "").isalnum():
        raise ValueError(
            f"A label holds letters, digits and underscores, unlike {label!r}."
        )


def _format_next_version(previous: Version | None) -> str:
    return f"{previous.number + 1 if previous else 0:010d}"


def _build_folder_name(previous: Version | None, label: str) -> str:
    validate_label(label)
    return f"{_format_next_version(previous)}.{label}.{uuid4().hex[:12]}"


def parse_label(folder: str) -> str:
    """Extract a version's label from its folder name or path."""
    return folder.split(".")[-2]


class VersionStore:
    """The published versions of the output at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _newest_first(self) -> Iterator[Version]:
        for shard in reversed(files.list_names(self.spark, f"{self.root}/_published")):
            shard_dir = f"{self.root}/_published/{shard}"
            for marker in reversed(files.list_names(self.spark, shard_dir)):
                if marker[0].isdigit():
                    name = min(files.list_names(self.spark, f"{shard_dir}/{marker}"))
                    yield Version(
                        int(marker[:10]), parse_label(name), f"{self.root}/{name}"
                    )

    def published(self, since: int = 0) -> list[Version]:
        """List the versions numbered ``since`` or higher, oldest first.

        A missing output returns an empty list. Other errors propagate.
        """
        return list(
            takewhile(lambda version: version.number >= since, self._newest_first())
        )[::-1]

    def latest(self, label: str | None = None) -> Version | None:
        """Return the latest version, optionally filtered by label, or None if there is none."""
        return next((v for v in self._newest_first() if label in (None, v.label)), None)

    def numbered(self, number: int) -> Version:
        """Look up a version by number without listing later versions."""
        padded_number = f"{number:010d}"
        shard_dir = f"{self.root}/_published/{padded_number[:7]}xxx"
        for folder in (f"{shard_dir}/{padded_number}", shard_dir):
            for name in files.list_names(self.spark, folder):
                if name.startswith(f"{padded_number}."):
                    return Version(number, parse_label(name), f"{self.root}/{name}")
        raise FileNotFoundError(f"{self.root} has no published version {number}.")

    def require(self, label: str | None = None) -> Version:
        """Like `latest`, but raise `FileNotFoundError` if no version matches."""
        version = self.latest(label)
        if version is None:
            raise FileNotFoundError(
                f"{self.root} has no published version {label or 'at all'}."
            )
        return version

    def _claim(self, previous: Version | None, name: str) -> None:
        # Markers are sharded into folders of 1,000, so finding the latest never lists them all.
        number = _format_next_version(previous)
        if not files.try_claim_folder(
            self.spark, f"{self.root}/_published/{number[:7]}xxx/{number}", name
        ):
            raise ConflictError(
                f"Another writer has published version {number} of {self.root}."
            )
        _log.info("Published %s/%s", self.root, name)

    @contextmanager
    def publish(self, label: str = "full") -> Iterator[str]:
        """Yield a new output folder, and publish it if the block exits without an error.

        With concurrent writers, the last to commit becomes the latest version.
        """
        name = _build_folder_name(self.latest(), label)
        yield f"{self.root}/{name}"
        retry_on_conflict(lambda: self._claim(self.latest(), name))

    @contextmanager
    def publish_after(self, previous: Version | None, label: str) -> Iterator[str]:
        """Like `publish`, but raise `ConflictError` if ``previous`` is not the latest at commit."""
        name = _build_folder_name(previous, label)
        yield f"{self.root}/{name}"
        self._claim(previous, name)


def retry_on_conflict(operation: Callable[[], Result]) -> Result:
    """Run a read-modify-write operation, retrying on conflict for up to ``_MAX_ATTEMPTS`` tries."""
    for _ in range(_MAX_ATTEMPTS - 1):
        try:
            return operation()
        except ConflictError as conflict:
            _log.info("%s Trying again.", conflict)
    return operation()


def new_run_id() -> str:
    """Generate a run id from the current time, formatted as ``yyyyMMdd_HHmmss``."""
    return f"{datetime.now():%Y%m%d_%H%M%S}"


def resolve_output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the path of ``name`` in ``out_dir``, or a session-scoped scratch path if unset."""
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else scratch.new_path(spark, name)


def publish_tables(tables: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Atomically publish several tables as the next version of ``root``, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    with VersionStore(spark, root).publish() as folder:
        for name, table in tables.items():
            table.write.parquet(f"{folder}/{name}")
    return {
        name: spark.read.schema(table.schema).parquet(f"{folder}/{name}")
        for name, table in tables.items()
    }


def publish_table(table: DataFrame, root: str) -> DataFrame:
    """Publish one table as the next version of ``root``, and read it back."""
    return publish_tables({"data": table}, root)["data"]


def read_published_tables(
    spark: SparkSession, root: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read a consistent snapshot of several tables from the latest version of ``root``."""
    folder = VersionStore(spark, root).require().path
    return {name: spark.read.parquet(f"{folder}/{name}") for name in names}


def read_published_table(
    spark: SparkSession, root: str, name: str = "data"
) -> DataFrame:
    """Read one table from the latest version of ``root``."""
    return read_published_tables(spark, root, [name])[name]
