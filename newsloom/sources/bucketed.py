"""A bucketed Parquet table that supports incremental updates and splits buckets as they grow.

A row's *address* is a hash of its key followed by a hash of its ``spread`` columns, and a bucket is
a range of addresses. Each key therefore maps to a narrow range: a small key fits in one bucket,
while a hot key ends up with many dedicated buckets, because oversized buckets are split.

An update writes new files for the affected buckets and publishes a manifest of the directories that
now make up the table. Other buckets are neither read nor written, and any Parquet reader can use
the listed directories without merging on read. Updates may run concurrently. On a conflict, an
update reuses its files for the buckets that the other writer did not change and merges only the
rest again, so a long backfill is not starved by a stream.
"""

import json
import logging
import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_set,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from newsloom import files, settings
from newsloom.functions.ranges import bucket_index
from newsloom.scratch import (
    broadcast_if_small,
    materialize,
    scratch_scope,
    stored_bytes,
)
from newsloom.sources.keyed_files import MIN_BUCKETS, read_rows_for_keys, write_buckets
from newsloom.sources.versions import (
    ConflictError,
    Version,
    VersionStore,
    retry_on_conflict,
)

Merge = Callable[[DataFrame], DataFrame]

_MANIFEST_FILE = "_contents.json"
# An append-only bucket is compacted once it spans this many directories.
_MAX_FOLDERS = 16
# An address must be exactly representable as a double, because Spark returns quantiles as doubles.
_KEY_BITS, _SPREAD_BITS = 28, 24
_ADDRESS_SPACE_SIZE = 2 ** (_KEY_BITS + _SPREAD_BITS)

_log = logging.getLogger(__name__)


class Bucket(NamedTuple):
    """The address range ``[start, end)``, with its size in bytes and root-relative directories."""

    start: int
    end: int
    size: int = 0
    folders: tuple[str, ...] = ()


class _Manifest(NamedTuple):
    """The buckets of one table version. ``merged`` is False after `BucketedTable.replace`."""

    buckets: list[Bucket]
    merged: bool = True


_EMPTY_BUCKETS = [
    Bucket(*bounds)
    for bounds in pairwise(
        range(0, _ADDRESS_SPACE_SIZE + 1, _ADDRESS_SPACE_SIZE // MIN_BUCKETS)
    )
]


def _bucket_index(buckets: Sequence[Bucket], address: Column) -> Column:
    return bucket_index([bucket.start for bucket in buckets], address) - 1


class BucketedTable:
    """A table stored at ``root`` and bucketed for lookups by the ``key`` columns.

    The rows of one key may be split across buckets by the ``spread`` columns, so a merge may only
    combine rows that also match on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        spread: Sequence[str] = (),
    ):
        self._spark = spark
        self._versions = VersionStore(spark, root)
        self.schema = StructType.fromDDL(schema)
        self._key = list(key)
        self._spread = list(spread)

    def label(self) -> str | None:
        """Return the label of the latest update, or None if there are no updates."""
        version = self._versions.latest()
        return version and version.label

    def n_updates(self) -> int:
        version = self._versions.latest()
        return version.number + 1 if version else 0

    def _contents(self, version: Version | None) -> _Manifest:
        if version is None:
            return _Manifest(_EMPTY_BUCKETS)
        manifest = json.loads(
            files.read_text(self._spark, f"{version.path}/{_MANIFEST_FILE}")
        )
        if "sizes" in manifest:
            # A legacy table that predates range buckets is one bucket until an update splits it.
            sizes = manifest["sizes"]
            dir_sizes = {
                f"{parent}/{name}": sizes[name][parent]
                for name in sizes
                for parent in sizes[name]
            }
            return _Manifest(
                [
                    Bucket(
                        0,
                        _ADDRESS_SPACE_SIZE,
                        sum(dir_sizes.values()),
                        tuple(dir_sizes),
                    )
                ],
                False,
            )
        buckets = [
            Bucket(*fields, tuple(dirs)) for *fields, dirs in manifest["buckets"]
        ]
        return _Manifest(buckets, manifest["merged"])

    def buckets(self) -> list[Bucket]:
        """Return the current buckets, ordered by address."""
        return self._contents(self._versions.latest()).buckets

    def _paths(self, buckets: Iterable[Bucket]) -> list[str]:
        return [
            f"{self._versions.root}/{name}"
            for bucket in buckets
            for name in bucket.folders
        ]

    def folders(self) -> list[str]:
        """Return the Parquet directories that make up the current version."""
        return self._paths(self.buckets())

    def _scan(self, buckets: Iterable[Bucket]) -> DataFrame:
        return self._spark.read.schema(self.schema).parquet(*self._paths(buckets))

    def _fields(self, names: Sequence[str]) -> StructType:
        return StructType([self.schema[name] for name in names])

    def _key_address(self) -> Column:
        return (
            shiftrightunsigned(xxhash64(*self._key), 64 - _KEY_BITS) * 2**_SPREAD_BITS
        )

    def _address(self) -> Column:
        return self._key_address() + pmod(
            xxhash64(*self._key, *self._spread), 2**_SPREAD_BITS
        )

    def _within(self, buckets: Iterable[Bucket]) -> Column:
        bounds = [
            bound for bucket in sorted(buckets) for bound in (bucket.start, bucket.end)
        ]
        return bucket_index(bounds, self._address()) % 2 == 1

    def read(self, only: DataFrame | Sequence | None = None) -> DataFrame:
        """Read all rows, or the keys in ``only`` with bucket pruning. A missing table is empty."""
        buckets = self.buckets()

        def scan_buckets(keys_df: DataFrame) -> DataFrame:
            bounds = [
                self._key_address() + offset for offset in (0, 2**_SPREAD_BITS - 1)
            ]
            indices = (
                _bucket_index(buckets, bound if self._spread else self._address())
                for bound in bounds
            )
            (ranges,) = keys_df.select(collect_set(struct(*indices))).first()
            return self._scan(
                {b for first, last in ranges for b in buckets[first : last + 1]}
            )

        if only is None:
            return self._scan(buckets)
        return read_rows_for_keys(
            self._spark, scan_buckets, self._fields(self._key), only
        )

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df`` on the key and ``spread`` columns (null-safe).

        Reads at most one bucket per lookup row, even for hot keys.
        """
        buckets = self.buckets()
        join_keys = self._key + self._spread
        keys_df = broadcast_if_small(keys_df.to(self._fields(join_keys)).distinct())
        (indices,) = keys_df.select(
            collect_set(_bucket_index(buckets, self._address()))
        ).first()
        df = self._scan(buckets[index] for index in indices)
        return df.join(
            keys_df, [df[c].eqNullSafe(keys_df[c]) for c in join_keys], "left_semi"
        )

    def differing(self, updates: range) -> tuple[DataFrame, DataFrame]:
        """Return the rows before and after a range of updates, skipping unchanged buckets."""
        bounds = updates.start, updates.stop
        versions = (self._versions.numbered(n - 1) if n else None for n in bounds)
        before, after = (set(self._contents(version).buckets) for version in versions)
        return self._scan(before - after), self._scan(after - before)

    def update(self, df: DataFrame, merge: Merge | None, label: str) -> None:
        """Add ``df``, using ``merge`` to combine it with the existing rows of the affected buckets.

        Missing columns are filled with null. Without ``merge`` the rows are appended. The first
        update after a `replace` merges every bucket.
        """
        replacements: dict[Bucket, list[Bucket]] = {}

        def try_commit() -> None:
            version = self._versions.latest()
            buckets, merged = self._contents(version)
            affected = ({} if merged else dict.fromkeys(buckets, 0)) | self._arriving(
                df, buckets
            )
            pending = {
                bucket: size
                for bucket, size in affected.items()
                if bucket not in replacements
            }
            with self._versions.publish_after(version, label) as version_dir:
                replacements.update(self._write(df, pending, merge, version_dir))
                new_buckets = [
                    new for old in buckets for new in replacements.get(old, [old])
                ]
                self._list(_Manifest(new_buckets), version_dir)

        with scratch_scope(self._spark):
            # Avoid a second copy if the input is already materialized with this schema.
            aligned_df = df if df.schema == self.schema else df.to(self.schema)
            with settings.with_defaults(self._spark, settings.SMALL_BATCHES):
                df = materialize(aligned_df, self._spark)
            retry_on_conflict(try_commit)

    def _fill(self, df: DataFrame, version_dir: str) -> None:
        with scratch_scope(self._spark):
            df = materialize(df.to(self.schema))
            replacements = self._write(
                df, self._arriving(df, _EMPTY_BUCKETS), None, version_dir
            )
        buckets = [
            new for old in _EMPTY_BUCKETS for new in replacements.get(old, [old])
        ]
        self._list(_Manifest(buckets, merged=False), version_dir)

    def replace(self, df: DataFrame, label: str) -> None:
        """Overwrite the whole table with ``df``."""
        with self._versions.publish(label) as version_dir:
            self._fill(df, version_dir)

    def create(self, df: DataFrame, label: str) -> None:
        """Create the table from ``df``, unless it already exists or is created concurrently."""
        if self.label() is None:
            with suppress(ConflictError), self._versions.publish_after(
                None, label
            ) as version_dir:
                self._fill(df, version_dir)

    def _list(self, manifest: _Manifest, version_dir: str) -> None:
        files.create_file(
            self._spark,
            f"{version_dir}/{_MANIFEST_FILE}",
            json.dumps(manifest._asdict()),
        )

    def _arriving(
        self, df: DataFrame, buckets: Sequence[Bucket]
    ) -> dict[Bucket, float]:
        """Estimate the incoming bytes for each bucket affected by the materialized ``df``."""
        counts = dict(
            df.groupBy(_bucket_index(buckets, self._address())).count().collect()
        )
        bytes_per_row = stored_bytes(df) / max(sum(counts.values()), 1)
        return {
            buckets[index]: count * bytes_per_row for index, count in counts.items()
        }

    def _splits(self, df: DataFrame, oversized: Mapping[Bucket, float]) -> set[int]:
        """Return addresses that split oversized buckets into parts of at most half the limit."""
        if not oversized:
            return set()
        num_parts = math.ceil(
            2 * sum(oversized.values()) / settings.bucket_bytes(self._spark)
        )
        probabilities = [part / num_parts for part in range(1, num_parts)]
        addresses_df = df.filter(self._within(oversized)).select(
            self._address().alias("address")
        )
        quantiles = Counter(
            map(
                int,
                addresses_df.approxQuantile("address", probabilities, 0.1 / num_parts),
            )
        )
        # An address that spans several quantiles cannot be split, so it gets a dedicated bucket.
        return {q + 1 for q in quantiles} | {
            q for q, count in quantiles.items() if count > 1
        }

    def _write(
        self,
        df: DataFrame,
        incoming: Mapping[Bucket, float],
        merge: Merge | None,
        version_dir: str,
    ) -> dict[Bucket, list[Bucket]]:
        """Write the rows of the given buckets and map each bucket to its candidate replacements."""
        if not incoming:
            return {}
        max_bytes = settings.bucket_bytes(self._spark)
        expected_sizes = {
            b: b.size + size for b, size in incoming.items() if b.end - b.start > 1
        }
        oversized = {
            bucket: size for bucket, size in expected_sizes.items() if size > max_bytes
        }
        to_rewrite = {
            b
            for b in incoming
            if merge or b in oversized or len(b.folders) >= _MAX_FOLDERS
        }
        df = df.filter(self._within(incoming)).unionByName(self._scan(to_rewrite))
        bounds = sorted(
            self._splits(df, oversized).union(*((b.start, b.end) for b in incoming))
        )
        dir_name = version_dir.rpartition("/")[2]
        bucket_id = bucket_index(bounds, self._address()) - 1
        df = merge(df).to(self.schema) if merge else df
        write_buckets(df, version_dir, bucket_id, self._key + self._spread)
        sizes = files.folder_sizes(self._spark, version_dir)
        _log.info(
            "Wrote %d bytes for %d buckets in %s",
            sum(sizes.values()),
            len(incoming),
            version_dir,
        )

        def build_replacement(old: Bucket, i: int) -> Bucket:
            new = Bucket(*bounds[i : i + 2]) if old in to_rewrite else old
            partition = f"bucket={i}"
            if partition not in sizes:
                return new
            return Bucket(
                *new[:2],
                new.size + sizes[partition],
                (*new.folders, f"{dir_name}/{partition}"),
            )

        bound_index = {bound: i for i, bound in enumerate(bounds)}
        return {
            b: [
                build_replacement(b, i)
                for i in range(bound_index[b.start], bound_index[b.end])
            ]
            for b in incoming
        }
