"""Read and write the CSV exports of reading histories and articles.

Fields are matched by position, and all files in a delivery must have the same header. The header
may start with record_id and file_no; otherwise, record IDs are generated in order of file name and
then row position within the file.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from broadsheet.operators.ordering import with_row_number
from broadsheet.session import configure
from broadsheet.sources import files
from broadsheet.sources.tables import ARTICLE_FIELDS, HISTORY_FIELDS, RECORD_NUMBERS

# RFC 4180: quotes are doubled; backslashes, line breaks and surrounding whitespace are preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = _DIALECT | {"multiLine": True, "enforceSchema": False}
WRITE_OPTIONS = _DIALECT | {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

FIELDS = {"reading_histories": HISTORY_FIELDS, "articles": ARTICLE_FIELDS}

# monotonically_increasing_id stores the row index within a task in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33


def read_histories(spark: SparkSession, pattern: str) -> DataFrame:
    """Read raw history records from matching files, keeping the ten export fields as strings."""
    return _read_export(spark, pattern, HISTORY_FIELDS)


def read_articles(spark: SparkSession, pattern: str) -> DataFrame:
    """Read raw article records from matching files; unparseable timestamps become null."""
    return _read_export(spark, pattern, ARTICLE_FIELDS)


def open_export(
    spark: SparkSession, reader, pattern: str, fields_ddl: str
) -> DataFrame:
    """Load exports with a batch or streaming `reader`, adding `file` if they lack record IDs.

    The first header found determines the schema. If there is none yet, the schema defaults to the
    one `write_export` uses for records with IDs. Reading a file with any other header fails.
    """
    schema_with_ids = StructType.fromDDL(f"{RECORD_NUMBERS}, {fields_ddl}")
    base_schema = StructType.fromDDL(fields_ddl)
    header = _read_first_header(spark, pattern) or schema_with_ids.names
    schema = schema_with_ids if header[0].lower() == "record_id" else base_schema
    if len(header) != len(schema):
        raise ValueError(
            f"Expected the fields {schema.names} in {pattern}, but found {header}"
        )
    csv_schema = StructType(
        [StructField(name, field.dataType) for name, field in zip(header, schema)]
    )
    records_df = reader.schema(csv_schema).options(**READ_OPTIONS).csv(pattern)
    if schema is schema_with_ids:
        return records_df.toDF(*schema.names)
    return records_df.select("*", "_metadata.file_path").toDF(*schema.names, "file")


def assign_file_numbers(files_df: DataFrame, start: int = 1) -> DataFrame:
    """Assign a sequential `file_no` to each distinct `file`, ordered by name."""
    return with_row_number(
        files_df.select("file").distinct(), ["file"], "file_no", start
    )


def with_record_ids(records_df: DataFrame, file_numbers_df: DataFrame) -> DataFrame:
    """Replace `file` in freshly loaded records with record_id and file_no, in delivery order.

    A multi-line CSV file is never split across tasks, so the IDs preserve its row order.
    """
    position_expr = f"monotonically_increasing_id() & {_ROWS_PER_TASK - 1} AS place"
    indexed_df = records_df.selectExpr("*", position_expr).join(file_numbers_df, "file")
    return indexed_df.selectExpr(
        f"file_no * {_ROWS_PER_TASK} + place AS record_id",
        "int(file_no) AS file_no",
        *records_df.drop("file").columns,
    )


def _read_first_header(spark: SparkSession, pattern: str) -> list[str]:
    """Read only the header of an arbitrary non-empty file, or return [] if there is none."""
    try:
        return spark.read.options(**READ_OPTIONS).csv(pattern).columns
    except AnalysisException as error:
        if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            raise
        return []


def _read_export(spark: SparkSession, pattern: str, fields_ddl: str) -> DataFrame:
    if not files.glob_paths(configure(spark), pattern):
        raise FileNotFoundError(f"No file matches {pattern}")
    records_df = open_export(spark, spark.read, pattern, fields_ddl)
    if "file" not in records_df.columns:
        return records_df
    files_df = spark.read.format("binaryFile").load(pattern)
    return with_record_ids(
        records_df,
        assign_file_numbers(files_df.selectExpr("_metadata.file_path AS file")),
    )


def write_export(records_df: DataFrame, output_dir: str) -> str:
    """Write records to a new directory as CSV files with headers, and return their glob pattern.

    Records with a file_no are partitioned by it. Each partition holds one file per write task, so
    that a very large delivery can still be read in parallel.
    """
    if "file_no" not in records_df.columns:
        records_df.write.options(**WRITE_OPTIONS).csv(output_dir)
        return output_dir
    writer = records_df.selectExpr("*", "file_no AS delivery").write.partitionBy(
        "delivery"
    )
    writer.options(**WRITE_OPTIONS).csv(output_dir)
    if not files.glob_paths(records_df.sparkSession, f"{output_dir}/delivery=*"):
        records_df.write.options(**WRITE_OPTIONS).csv(f"{output_dir}/delivery=0")
    return f"{output_dir}/delivery=*"
