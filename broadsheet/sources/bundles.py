"""Bundles of related Parquet tables that are versioned as a unit, such as a dataset or a model.

Each save creates a new version folder and writes `metadata.json` last, as the commit marker. The
latest version with metadata is the current bundle, and earlier versions are archived.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from broadsheet.session import run_concurrently, configure
from broadsheet.sources import files

Tables = dict[str, DataFrame]


class InvalidBundleError(Exception):
    """Raised when a bundle is missing, incomplete or corrupt."""


@dataclass(frozen=True)
class Bundle:
    """A saved bundle version, with its tables loaded from storage and its metadata."""

    path: str
    tables: Tables
    metadata: dict

    def check_rows(self, **count_keys: str) -> None:
        """Raise unless each named table is readable, non-empty and matches its 'counts' entry."""
        for table_name, count_key in count_keys.items():
            expected = self.metadata.get("counts", {}).get(count_key)
            try:
                actual = self.tables[table_name].count()
            except (PySparkException, Py4JJavaError) as error:
                raise InvalidBundleError(
                    f"{self.path}/{table_name} is unreadable"
                ) from error
            if not actual or actual != expected:
                raise InvalidBundleError(
                    f"{self.path}/{table_name} holds {actual} rows of {expected}"
                )


class BundleStore:
    """Versioned storage for a single bundle under a base path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.path = path

    def save(self, tables: Tables, details: dict | Callable[[Tables], dict]) -> Bundle:
        """Write the tables and publish them as the current version.

        `details` is merged into the metadata. It may be a callable that receives the tables read
        back from storage; if it raises, nothing is published.
        """
        version = 1 + max(self._numbers(), default=0)
        folder = self._folder(version)

        def write_table(name: str) -> dict:
            tables[name].write.parquet(f"{folder}/{name}", compression="snappy")
            n_bytes = files.get_committed_size(self.spark, f"{folder}/{name}")
            return {"columns": dict(tables[name].dtypes), "n_bytes": n_bytes}

        manifest = dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, *(partial(write_table, name) for name in tables)
                ),
            )
        )
        saved_tables = self._open(folder, manifest)
        details = details(saved_tables) if callable(details) else details
        metadata = details | {
            "version": version,
            "saved_at": files.utc_now(),
            "tables": manifest,
        }
        files.write_json(self.spark, f"{folder}/metadata.json", metadata)
        return Bundle(folder, saved_tables, metadata)

    def stages(self) -> dict[int, str]:
        """Map each published version to its stage, 'current' or 'archived'."""
        versions = self._numbers("/metadata.json")
        return {
            version: "current" if version == versions[-1] else "archived"
            for version in versions
        }

    def load(self, version: int | None = None) -> Bundle:
        """Load the current or given version, verifying table sizes against the metadata."""
        version = version or max(self.stages(), default=None)
        if version is None:
            raise InvalidBundleError(f"Nothing has been saved in {self.path}")
        folder = self._folder(version)
        metadata = files.read_json(self.spark, f"{folder}/metadata.json")
        if not metadata or "tables" not in metadata:
            raise InvalidBundleError(
                f"The metadata of {folder} is missing or unreadable"
            )
        for name, table_metadata in metadata["tables"].items():
            if (
                files.get_committed_size(self.spark, f"{folder}/{name}")
                != table_metadata["n_bytes"]
            ):
                raise InvalidBundleError(f"{folder}/{name} is not as it was saved")
        return Bundle(folder, self._open(folder, metadata["tables"]), metadata)

    def load_last_attempt(self) -> Bundle:
        """Load the latest version; unlike `load`, raise if the most recent save is incomplete."""
        return self.load(max(self._numbers(), default=None))

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version:06d}"

    def _numbers(self, suffix: str = "") -> list[int]:
        paths = files.glob_paths(self.spark, f"{self.path}/version=*{suffix}")
        return sorted(
            int(path.removesuffix(suffix).rpartition("=")[2]) for path in paths
        )

    def _open(self, folder: str, manifest: dict) -> Tables:
        def load_table(name: str) -> DataFrame:
            schema = ", ".join(
                f"`{column}` {dtype}"
                for column, dtype in manifest[name]["columns"].items()
            )
            return self.spark.read.schema(schema).parquet(f"{folder}/{name}")

        return {name: load_table(name) for name in manifest}
