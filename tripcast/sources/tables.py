"""Batch and streaming readers for a data directory that stores each table as ``<name>.parquet``."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tripcast.schemas import TABLE_SCHEMAS, TOPICS, TYPED_TABLES, Topic


class TripLogs(NamedTuple):
    """The three typed logs, either all batch or all streaming."""

    pick_ups: DataFrame
    drop_offs: DataFrame
    predictions: DataFrame

    def predictions_of(self, model: str) -> DataFrame:
        return self.predictions.filter(col("model") == model)


def table_file_name(table: str) -> str:
    return f"{table}.parquet"


def read_path(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a Parquet file or directory, partitioned or not, using the schema of ``table``."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[table])
    df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.select(*schema.names)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_path(spark, table, f"{data_dir}/{table_file_name(table)}")


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_logs(spark: SparkSession, data_dir: str) -> TripLogs:
    return TripLogs(*read_tables(spark, data_dir, *TYPED_TABLES))


def read_topics(spark: SparkSession, data_dir: str) -> dict[Topic, DataFrame]:
    return {topic: read_table(spark, data_dir, topic.raw_table) for topic in TOPICS}


def read_path_stream(
    spark: SparkSession, table: str, path: str, **options: str | int
) -> DataFrame:
    """Read existing and newly added files at ``path`` as a stream."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    # The file source rejects a plain path to a single file, but accepts a glob that matches one.
    glob_pattern = f"{parent}{separator}{{{name}}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).options(**options)
    # By default, Spark skips new files modified over a week before the latest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(
        glob_pattern, recursiveFileLookup=True
    )


def read_table_streams(
    spark: SparkSession, data_dir: str, tables: Iterable[str], **options: str | int
) -> dict[str, DataFrame]:
    return {
        table: read_path_stream(
            spark, table, f"{data_dir}/{table_file_name(table)}", **options
        )
        for table in tables
    }
