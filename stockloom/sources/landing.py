"""Batch and streaming readers for incoming store data: CSV exports and the observation feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from stockloom.schema import EXPORT_FIELDS, FEED_SCHEMA
from stockloom.sources import files


def _with_source_file_name(text_df: DataFrame, landing_dir: str) -> DataFrame:
    """Tag each line with its source: a top-level file or part-file directory in ``landing_dir``."""
    prefix_length = len(files.as_uri(text_df.sparkSession, landing_dir).rstrip("/")) + 1
    relative_path = F.substr("_metadata.file_path", F.lit(prefix_length + 1))
    top_level_name = F.nullif(F.substring_index(relative_path, "/", 1), F.lit(""))
    encoded_name = F.coalesce(top_level_name, "_metadata.file_name")
    # Escape plus signs: they are literal in paths, but url_decode would convert them to spaces.
    file_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    return text_df.select(
        file_name.alias("file_name"), F.col("value").alias("line_text")
    )


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files last modified more than a week before the newest file.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader


def read_export_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read each line of the CSV exports in a directory as ``file_name`` and ``line_text``.

    Exports have no multiline fields, so Spark can split a large file across tasks.
    """
    return _with_source_file_name(
        spark.read.text(landing_dir, recursiveFileLookup=True), landing_dir
    )


def stream_export_lines(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream CSV export lines as files arrive, with the same schema as ``read_export_lines``."""
    return _with_source_file_name(
        _build_stream_reader(spark, files_per_batch).text(landing_dir), landing_dir
    )


def stream_feed(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the observation feed from Parquet files in a landing directory."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(FEED_SCHEMA)
        .parquet(landing_dir)
    )


def read_inventory_csv(
    spark: SparkSession, path: str, infer_schema: bool = False
) -> DataFrame:
    """Read well-formed CSV exports directly as bronze rows for ad hoc analysis.

    A mismatched header or unparseable value fails the query. Scheduled loads use
    ``read_export_lines`` instead so that malformed lines can be quarantined.
    """
    reader = spark.read.options(
        header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    if infer_schema:
        export_df = reader.csv(path, inferSchema=True)
    else:
        schema = StructType(
            [StructField(field.header, field.type) for field in EXPORT_FIELDS]
        )
        export_df = reader.csv(path, schema=schema)
    return export_df.select(
        *(export_df[field.header].alias(field.name) for field in EXPORT_FIELDS)
    )
