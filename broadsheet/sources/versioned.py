"""Versioned tables stored as immutable, numbered directories.

A write is committed once a small manifest lists its directory as active, so a job that fails midway
leaves the table unchanged, and opening a table needs no directory listing. Superseded directories
remain until the storage retention policy removes them. Each table supports one writer at a time.
"""

import re
import uuid
from collections.abc import Collection, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from broadsheet.session import get_compute_parallelism
from broadsheet.sources import files

# Placeholder partition name for unpartitioned tables.
_UNPARTITIONED = ""


def partition_by_day(timestamp_col: str) -> str:
    """Return a partition expression for the UTC day of a timestamp."""
    return f"unix_date(date({timestamp_col}))"


def partition_by_hash(spark: SparkSession, key: str) -> str:
    """Return a hash partition expression on `key`, with one bucket per task of the first job."""
    return f"pmod(xxhash64({key}), {get_compute_parallelism(spark)})"


class Version(NamedTuple):
    """One version directory of a table: a full snapshot (`whole`) or a delta.

    `merges` maps each active partition to its compaction level: the number of times its rows have
    been compacted.
    """

    path: str
    whole: bool
    merges: dict[str, int]

    def within(self, partitions: Collection[str]) -> "Version":
        """Return a copy of this version restricted to `partitions`."""
        return self._replace(
            merges={p: level for p, level in self.merges.items() if p in partitions}
        )


class VersionedTable:
    """A table that supports overwrite, append and, given a key, upsert.

    With a key, new rows replace all existing rows with the same key. Labelled writes are
    idempotent, which makes retries safe.

    `partition_by` is an integer expression with at most a few thousand distinct values. If the
    table has a key, it must depend only on that key. It is fixed by the first write, and a merge
    then reads only the affected partitions. When a partition has more than `max_parts` directories
    at one compaction level, they are compacted into one, so that read and write amplification both
    grow logarithmically with the number of writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: str | None = None,
        file_format: str = "parquet",
        max_parts: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.file_format = file_format
        self.max_parts = max_parts
        self._known = {
            "number": 0,
            "partition_by": partition_by,
            "label": "",
            "versions": [],
        }

    def versions(self) -> list[Version]:
        """Return the active versions, oldest first."""
        return [self._located(entry) for entry in self._manifest()["versions"]]

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._manifest()["number"] > 0

    def last_label(self) -> str:
        """Return the label of the latest labelled write, or '' if there is none."""
        return self._manifest()["label"]

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(label) and (label == self.last_label() or self._is_filed(label))

    def replace(self, df: DataFrame, label: str = "") -> "VersionedTable":
        """Replace the contents of the table with `df`."""
        if not self.has(label):
            self._commit(df, [], label)
        return self

    def add(self, df: DataFrame, label: str = "") -> "VersionedTable":
        """Append `df`, or upsert it if the table has a key."""
        if not self.has(label):
            self._commit(df, self.versions(), label)
            while self._compact():
                pass
        return self

    def read(
        self, keys_df: DataFrame | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read current rows, optionally filtered by `keys_df` or pruned to `near`'s partitions."""
        if not self.exists():
            raise FileNotFoundError(f"No complete table in {self.path}")
        active_versions, near = self.versions(), near if keys_df is None else keys_df
        if near is not None and (partition_expr := self._partition()):
            partitions = {
                str(row[0])
                for row in near.selectExpr(partition_expr).distinct().collect()
            }
            active_versions = [
                version.within(partitions) for version in active_versions
            ]
        return self._current(active_versions, keys_df)

    def with_stored(self, df: DataFrame) -> DataFrame:
        """Union `df` with the existing rows for the same keys, ready to be merged and upserted."""
        if not self.exists():
            return df
        return df.unionByName(self.read(df).select(*df.columns))

    def read_label(self, label: str) -> DataFrame:
        """Read the rows written under `label`."""
        manifest = self._manifest()
        label_metadata = (
            manifest
            if label == manifest["label"]
            else self._document(f"_labels/{label}")
        )
        return self._current([self._located(label_metadata["labelled"])])

    def _manifest(self) -> dict:
        """Find the latest manifest by exponential search, which relies on gapless numbering."""
        number, stride = self._known["number"], 1
        while stride:
            if files.exists(self.spark, f"{self.path}/_manifests/{number + stride}"):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        if number > self._known["number"]:
            self._known = self._document(f"_manifests/{number}")
        return self._known

    def _document(self, name: str) -> dict:
        if (document := files.read_json(self.spark, f"{self.path}/{name}")) is None:
            raise FileNotFoundError(f"{self.path}/{name} is missing or unreadable")
        return document

    def _is_filed(self, label: str) -> bool:
        return files.exists(self.spark, f"{self.path}/_labels/{label}")

    def _located(self, entry: list) -> Version:
        return Version(f"{self.path}/{entry[0]}", *entry[1:])

    def _partition(self) -> str | None:
        expression = self._known["partition_by"]
        return expression and f"coalesce(bigint({expression}), 0) AS _part"

    def _current(
        self, versions: list[Version], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read `versions`, dropping rows superseded by a later version in the list."""
        versions = [version for version in versions if version.merges]
        schema = StructType.fromJson(self._known["schema"])
        columns = list(schema.names)
        if not versions:
            return self.spark.createDataFrame([], schema)
        paths = [
            f"{v.path}/_part={p}" if p else v.path for v in versions for p in v.merges
        ]
        reader = self.spark.read.schema(schema.add("version", "string"))
        df = reader.load(paths, self.file_format, basePath=self.path)
        if keys_df is not None:
            df = df.join(keys_df.select(*self.key).distinct(), self.key, "semi")
        if self.key and len(versions) > 1:
            rank_expr = f"rank() OVER (PARTITION BY {', '.join(self.key)} ORDER BY version DESC)"
            df = df.selectExpr("*", f"{rank_expr} AS _age").filter("_age = 1")
        return df.select(*columns)

    def _compact(self) -> bool:
        """Compact each partition's latest versions if more than `max_parts` share a level.

        Return whether any partition was compacted.
        """
        active_versions = self.versions()
        entries_by_partition = {}
        for version in reversed(active_versions):
            for partition, level in version.merges.items():
                entries_by_partition.setdefault(partition, []).append(
                    (level, version.path)
                )
        to_compact = {version.path: set() for version in active_versions}
        new_levels = {}
        for partition, entries in entries_by_partition.items():
            same_level_entries = list(
                takewhile(lambda entry: entry[0] == entries[0][0], entries)
            )
            if len(same_level_entries) > self.max_parts:
                new_levels[partition] = entries[0][0] + 1
                for _, path in same_level_entries:
                    to_compact[path].add(partition)
        if new_levels:
            df = self._current(
                [
                    version.within(to_compact[version.path])
                    for version in active_versions
                ]
            )
            retained_versions = [
                v.within(v.merges.keys() - to_compact[v.path]) for v in active_versions
            ]
            self._commit(df, retained_versions, "", new_levels)
        return bool(new_levels)

    def _commit(
        self,
        df: DataFrame,
        retained_versions: list[Version],
        label: str,
        levels: dict[str, int] | None = None,
    ) -> None:
        """Write `df` as a new version, and commit a manifest listing it and `retained_versions`."""
        if not re.fullmatch(r"(\w[\w.-]*)?", label):
            raise ValueError(
                f"A label may hold only letters, digits and '_.-': {label!r}"
            )
        old_manifest = self._manifest()
        number = old_manifest["number"] + 1
        version_dir = f"{self.path}/version={number:010d}-{uuid.uuid4().hex[:8]}"
        partition_levels = {
            name: (levels or {}).get(name, 0) for name in self._write(df, version_dir)
        }
        retained_versions = [version for version in retained_versions if version.merges]
        entries = [
            [version.path.removeprefix(f"{self.path}/"), *version[1:]]
            for version in (
                *retained_versions,
                Version(version_dir, not retained_versions, partition_levels),
            )
        ]
        new_manifest = old_manifest | {
            "number": number,
            "schema": df.schema.jsonValue(),
            "versions": entries,
        }
        if label:
            new_manifest |= {"label": label, "labelled": entries[-1]}
            # A manifest stores only one label, so archive the previous one under _labels first.
            if old_manifest["label"] and not self._is_filed(old_manifest["label"]):
                label_metadata = {"labelled": old_manifest["labelled"]}
                files.write_json(
                    self.spark,
                    f"{self.path}/_labels/{old_manifest['label']}",
                    label_metadata,
                )
        files.write_json(self.spark, f"{self.path}/_manifests/{number}", new_manifest)
        self._known = new_manifest

    def _write(self, df: DataFrame, version_dir: str) -> list[str]:
        """Write one version and return the names of the partitions written."""
        if not (partition_expr := self._partition()):
            df.write.save(version_dir, self.file_format)
            return [_UNPARTITIONED]
        rebalanced_df = df.selectExpr("*", partition_expr).hint("rebalance", "_part")
        rebalanced_df.write.save(version_dir, self.file_format, partitionBy="_part")
        return [
            path.rpartition("=")[2]
            for path in files.glob_paths(self.spark, f"{version_dir}/_part=*")
        ]


def publish(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Replace the table at `path` with `df` and read it back."""
    return (
        VersionedTable(df.sparkSession, path, file_format=file_format)
        .replace(df)
        .read()
    )
