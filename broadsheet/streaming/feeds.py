"""Stream feeds from landing directories, or replay a stored table as a feed for backfills."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators.deliveries import with_delivery
from broadsheet.session import configure, resolve_work_folder
from broadsheet.sources import exports, files
from broadsheet.sources.tables import SCHEMAS, read_table

# SQL expressions that order each table's rows by arrival.
_ARRIVAL_ORDER_EXPRS = {
    "reading_histories": "record_id",
    "articles": "record_id",
    "page_views": "unix_micros(received_at)",
    "api_requests": "unix_micros(received_at)",
    "rerank_requests": "unix_micros(requested_at)",
}


def read_file_stream(
    spark: SparkSession,
    table: str,
    pattern: str,
    file_format: str = "parquet",
    max_files_per_batch: int = 1000,
) -> DataFrame:
    """Read the files matching `pattern` as a stream, using the declared schema of `table`.

    CSV files may use either schema supported by `exports.open_export`.
    """
    reader = configure(spark).readStream.option(
        "maxFilesPerTrigger", max_files_per_batch
    )
    if file_format == "csv":
        return exports.open_export(spark, reader, pattern, exports.FIELDS[table])
    return reader.schema(SCHEMAS[table]).load(pattern, file_format)


class Replay:
    """Replays a table in arrival order by moving one delivery at a time to a landing directory."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        n_deliveries: int,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.table = table
        self.file_format = file_format
        self.folder = resolve_work_folder(spark)
        df = with_delivery(
            read_table(spark, data_dir, table),
            _ARRIVAL_ORDER_EXPRS[table],
            n_deliveries,
        )
        options = exports.WRITE_OPTIONS if file_format == "csv" else {}
        staging_dir = f"{self.folder}/waiting"
        df.write.save(staging_dir, file_format, partitionBy="delivery", **options)
        if not files.glob_paths(spark, f"{staging_dir}/delivery=*"):
            df.drop("delivery").write.save(
                f"{staging_dir}/delivery=0", file_format, **options
            )

    def land(self, delivery_number: int) -> DataFrame:
        """Move a delivery to the landing directory and return a stream of all landed deliveries."""
        for path in files.glob_paths(
            self.spark, f"{self.folder}/waiting/delivery={delivery_number}"
        ):
            files.move(self.spark, path, f"{self.folder}/landed/{delivery_number}")
        return read_file_stream(
            self.spark, self.table, f"{self.folder}/landed/*", self.file_format
        )
