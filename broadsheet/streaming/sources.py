"""Streaming sources for text lines and article messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.dates import instant_to_utc_ntz
from broadsheet.sources.tables import file_stream_reader


def stream_lines(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Stream a directory's text files as ``line`` rows, oldest file first. ``files_per_batch=0`` means no limit."""
    return (
        file_stream_reader(spark, files_per_batch)
        .text(path)
        .withColumnRenamed("value", "line")
    )


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream ``line`` rows from a TCP socket. The source is not replayable, so a restart loses data."""
    return (
        spark.readStream.format("socket")
        .options(host=host, port=port)
        .load()
        .withColumnRenamed("value", "line")
    )


def with_processing_time(lines: DataFrame) -> DataFrame:
    """Add ``received_at``, the UTC start time of the row's micro-batch."""
    return lines.withColumn("received_at", instant_to_utc_ntz(F.current_timestamp()))


def stream_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
) -> DataFrame:
    """Stream records from a Kafka topic. Requires the ``spark-sql-kafka`` connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    return spark.readStream.format("kafka").options(**options).load()


def to_feed_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the feed jobs' schema: ``partition_id, msg_offset, arrived_at, payload``."""
    return records.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        instant_to_utc_ntz(F.col("timestamp")).alias("arrived_at"),
        F.try_validate_utf8(F.col("value").cast("string")).alias("payload"),
    )
