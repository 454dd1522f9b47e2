"""Kafka alternative to file-based topics. Requires Spark's ``spark-sql-kafka-0-10`` package."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tripcast.functions.times import from_epoch_micros
from tripcast.schemas import Topic
from tripcast.sources.storage import Location


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert Kafka source rows to topic records, with the broker timestamp in UTC."""
    return messages.select(
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        from_epoch_micros(unix_micros("timestamp")).alias("received_at"),
        col("partition").alias("partition_no"),
        col("offset").alias("record_offset"),
    )


def to_kafka(topic: Topic, records: DataFrame) -> DataFrame:
    """Convert topic records to Kafka sink rows. The broker assigns new timestamps and offsets."""
    return records.select(
        lit(topic.name).alias("topic"),
        col("record_key").alias("key"),
        col("record_value").alias("value"),
    )


def read_topic_stream(
    spark: SparkSession, bootstrap_servers: str, topic: Topic
) -> DataFrame:
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "startingOffsets": "earliest",
    }
    return from_kafka(
        spark.readStream.load(format="kafka", subscribe=topic.name, **options)
    )


def write_topic_stream(
    records: DataFrame, bootstrap_servers: str, topic: Topic, checkpoint: Location
) -> StreamingQuery:
    """Stream records to a topic with at-least-once delivery. Consumers keep the first per key."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "checkpointLocation": checkpoint.path,
    }
    return to_kafka(topic, records).writeStream.start(format="kafka", **options)
