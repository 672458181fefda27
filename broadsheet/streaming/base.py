"""Shared startup, checkpointing and micro-batch handling for streaming jobs."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from broadsheet.plans.serving.service import Service
from broadsheet.sources.versioned import VersionedTable

# Use RocksDB to keep state on executor disks and in the checkpoint, rather than on the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one directory.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID. Each write is
    labelled with that ID, so it is applied exactly once.
    """

    name: str
    feeds: tuple[str, ...]
    file_format = "parquet"
    output_mode = "append"
    stateful = False

    def __init__(self, service: Service, base_dir: str):
        self.service = service
        self.spark = service.spark
        self.folder = f"{base_dir}/{self.name}"
        self.open()

    def stored(
        self, name: str, key: Sequence[str] = (), partition_by: str | None = None
    ) -> VersionedTable:
        """Return the versioned table `name` in this job's directory."""
        return VersionedTable(self.spark, f"{self.folder}/{name}", key, partition_by)

    @abstractmethod
    def open(self) -> None:
        """Open the job's tables and load its inputs from the service before the first batch."""

    def transform(self, *feeds: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        (feed,) = feeds
        return feed

    @abstractmethod
    def write(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch of `transform` output to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(self, *feeds: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or run at trigger interval `every` (e.g. '1 minute')."""
        for key, value in STATE_SETTINGS.items():
            if self.spark.conf.get(key, None) is None:
                self.spark.conf.set(key, value)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(*feeds)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._handle)
            .trigger(**trigger)
            .start()
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch in the job's own Spark session.

        In the stream's session, Spark disables adaptive query execution and its skew join handling.
        """
        view_name = f"{self.name}_{uuid.uuid4().hex}"
        batch_df.createGlobalTempView(view_name)
        df = self.spark.table(f"global_temp.{view_name}")
        try:
            if self.stateful:
                # Consume the full batch so that state is committed, even if every write is skipped.
                df.persist().count()
            self.write(df, f"batch_{batch_id}")
        finally:
            df.unpersist()
            self.spark.catalog.dropGlobalTempView(view_name)
