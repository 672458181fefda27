"""Spark session configuration, the shared scratch folder and fault-tolerant materialisation."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SQL_SETTINGS = {
    # Use UTC for all date and time operations.
    "spark.sql.session.timeZone": "UTC",
    # Split join partitions skewed by a hot page or user at runtime, even if it adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Exploding or scoring arrays greatly expands the data, so spread small shuffles over all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Checkpoints inherit inflated size estimates, which would trigger extra Bloom filter scans.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    # If a request body has duplicate JSON keys, keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike INT96, this type has Parquet statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "snappy",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Small row groups limit memory use when writing and reading long text and vector columns.
_MATERIALISE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}
_checkpoint_setup_lock = threading.Lock()
_materialised_folders: WeakKeyDictionary[DataFrame, Any] = WeakKeyDictionary()


def build_session(
    name: str = "broadsheet",
    master: str | None = None,
    options: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session; `master` defaults to the spark-submit setting."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(name).config(map=defaults | (options or {}))
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings required by the jobs to an existing session."""
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)
    if spark.conf.get(_SHUFFLE_PARTITIONS, None) is None and _is_local_mode(spark):
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session falls back to a temporary folder of its own.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_local_folder(spark))
        return configured_dir or sc.getCheckpointDir()


def _get_local_folder(spark: SparkSession) -> str:
    if not _is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    folder = tempfile.mkdtemp(prefix="broadsheet-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def resolve_work_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a unique job path under the shared folder."""
    return (
        output_dir or f"{get_shared_folder(spark).rstrip('/')}/job-{uuid.uuid4().hex}"
    ).rstrip("/")


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, so the result survives executor loss.

    This also enables skew join optimisation: Spark splits a skewed partition only when both sides
    are plain shuffles, not when one is an aggregate already partitioned by the join key.
    """
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def set_aside(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, as a `materialise` alternative for large tables.

    This enables column pruning and gives the join planner accurate size statistics. Upstream
    shuffle files are deleted immediately, and the Parquet files when the application exits.
    """
    spark = rows.sparkSession
    folder = f"{get_shared_folder(spark).rstrip('/')}/aside-{uuid.uuid4().hex}"
    with dropping_shuffle_files(spark):
        rows.write.options(**_MATERIALISE_OPTIONS).parquet(folder)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    materialised_df = spark.read.schema(rows.schema).parquet(folder)
    _materialised_folders[materialised_df] = hadoop_path
    return materialised_df


def delete_materialised(df: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by `set_aside`; it must not be read again.

    This is a no-op for any other DataFrame.
    """
    if (hadoop_path := _materialised_folders.pop(df, None)) is not None:
        hadoop_conf = df.sparkSession._jsc.hadoopConfiguration()
        hadoop_path.getFileSystem(hadoop_conf).delete(hadoop_path, True)


def dropping_shuffle_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each query's shuffle files as soon as it finishes."""
    return _override_setting(spark, _SHUFFLE_CLEANUP, "true")


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context that caps Arrow batches, so multi-megabyte rows reach Python one by one."""
    return _override_setting(spark, _ARROW_BATCH_BYTES, str(2 << 20))


@contextmanager
def _override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    if previous_value == value:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def get_compute_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for a stage that is CPU-bound rather than I/O-bound."""
    shuffle_partitions = spark.conf.get(_SHUFFLE_PARTITIONS, None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 1))
