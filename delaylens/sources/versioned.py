"""Upserts on plain Parquet folders."""

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from delaylens.operators.frames import union_by_name
from delaylens.operators.membership import bloom_semi_join, bloom_anti_join
from delaylens.sources import files
from delaylens.sources.scratch import materialize


class _Version(NamedTuple):
    """A table version. ``base`` is the version number that this delta applies to, or 0 for a full snapshot."""

    number: int
    base: int
    label: str
    path: str


class VersionedTable:
    """A single-writer, merge-on-read table. Each write adds a new folder, so an interrupted write cannot corrupt it.

    A version is committed once its write completes. Each version is a layer whose rows override those with the same keys
    in older layers. A batch writes only its own rows, and compacts layers once their combined size reaches that of the
    next older layer. This keeps both the layer count and write amplification logarithmic.

    Writes are idempotent: a write whose label is already committed is a no-op, so batches can be replayed.
    A writer deletes the data files of its own versions once none of the latest ``kept_versions`` depends on them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = (),
        kept_versions: int = 10,
    ):
        self._spark = spark
        self._folder = folder
        self._keys = list(keys)
        self._kept_versions = max(kept_versions, 1)
        self._seen: list[_Version] = []
        self._own: set[int] = set()

    def exists(self) -> bool:
        return bool(self._newest(1))

    def has(self, label: str) -> bool:
        return any(
            version.label == label and self._is_complete(version)
            for version in self._versions()
        )

    def read(self) -> DataFrame:
        return self._overlay(self._load(self._layers()))

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read rows matching a materialized table of keys. Layers are filtered first so only matches are shuffled."""
        lookup_keys = keys_df.select(*self._keys)
        return self._overlay(
            [
                bloom_semi_join(layer, lookup_keys, self._keys)
                for layer in self._load(self._layers())
            ]
        )

    def replace(self, df: DataFrame, label: str) -> bool:
        """Replace the table's contents with ``df``. Return False if the label is already committed."""
        if self.has(label):
            return False
        self._write(df, 0, label)
        return True

    def upsert(self, df: DataFrame, label: str) -> bool:
        """Upsert ``df``, replacing all rows with matching keys. Return False if the label is already committed."""
        if self.has(label) or not self.exists():
            return self.replace(df, label)
        layers = self._layers()
        sizes = [files.stored_bytes(self._spark, layer.path) for layer in layers]
        compaction_depths = [
            depth
            for depth in range(1, len(layers))
            if sum(sizes[:depth]) >= sizes[depth]
        ]
        if compaction_depths:
            to_compact = layers[: compaction_depths[-1] + 1]
            self._write(
                self._overlay([materialize(df), *self._load(to_compact)]),
                to_compact[-1].base,
                label,
            )
        else:
            self._write(df, layers[0].number, label)
        return True

    def expired_paths(self) -> list[str]:
        """List folders whose Parquet files no retained version needs. Their markers record labels and must be kept."""
        return [version.path for version in self._expired()]

    def _overlay(self, layers: Sequence[DataFrame]) -> DataFrame:
        """Merge layers ordered newest first, taking each key's rows from the newest layer that contains it."""

        def get_live_rows(depth: int) -> DataFrame:
            newer_keys = reduce(
                DataFrame.union, (layer.select(*self._keys) for layer in layers[:depth])
            )
            return bloom_anti_join(layers[depth], newer_keys, self._keys)

        return union_by_name([layers[0], *map(get_live_rows, range(1, len(layers)))])

    def _write(self, df: DataFrame, base: int, label: str) -> None:
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"a label may hold only letters, digits, dots, dashes and underscores: {label!r}"
            )
        number = max((version.number for version in self._versions()), default=0) + 1
        name = (
            f"{number:08d}.{base}-changes-{label}"
            if base
            else f"{number:08d}-full-{label}"
        )
        df.write.parquet(files.join_path(self._folder, name))
        self._own.add(number)
        if len(self._own) > self._kept_versions:
            for version in self._expired():
                if version.number in self._own:
                    files.remove_part_files(self._spark, version.path)
                    self._own.remove(version.number)

    def _expired(self) -> list[_Version]:
        retained = self._newest(self._kept_versions)
        referenced = {
            layer.number for version in retained for layer in self._beneath(version)
        }
        return [
            v
            for v in self._versions()
            if retained
            and v.number < retained[-1].number
            and v.number not in referenced
        ]

    def _load(self, layers: Sequence[_Version]) -> list[DataFrame]:
        latest_df = self._spark.read.parquet(layers[0].path)
        return [
            latest_df,
            *(
                self._spark.read.schema(latest_df.schema).parquet(layer.path)
                for layer in layers[1:]
            ),
        ]

    def _layers(self) -> list[_Version]:
        if latest := self._newest(1):
            return self._beneath(latest[0])
        raise FileNotFoundError(f"no table has been stored in {self._folder}")

    def _beneath(self, version: _Version) -> list[_Version]:
        """Return a version and its chain of base versions, newest first."""
        if not version.base:
            return [version]
        return [
            version,
            *self._beneath(
                next(v for v in reversed(self._seen) if v.number == version.base)
            ),
        ]

    def _newest(self, count: int) -> list[_Version]:
        committed = filter(self._is_complete, reversed(self._versions()))
        return [version for _, version in zip(range(count), committed)]

    def _versions(self) -> list[_Version]:
        """Return all versions, oldest first. Listing is incremental because a stream adds one version per batch."""
        while names := files.find_names(
            self._spark, self._folder, self._unseen_names()
        ):
            for name in names:
                prefix, version_type, label = name.split("-", 2)
                number, _, base = prefix.partition(".")
                if version_type == "changes" and not base:
                    # A delta without an explicit base contains all changes since the last full snapshot.
                    base = next(
                        v.number
                        for v in reversed(self._seen)
                        if not v.base and self._is_complete(v)
                    )
                self._seen.append(
                    _Version(
                        int(number),
                        int(base or 0),
                        label,
                        files.join_path(self._folder, name),
                    )
                )
        return self._seen

    def _unseen_names(self) -> str:
        return (
            f"{self._seen[-1].number + 1:08d}*-*-*"
            if self._seen
            else "[0-9]" * 8 + "*-*-*"
        )

    def _is_complete(self, version: _Version) -> bool:
        return files.is_complete(self._spark, version.path)
