"""Stream door messages from a Kafka topic or JSON Lines files.

Both sources use the schema of the `passage_messages` table, so streaming jobs accept any of the three.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from gatehouse.session import configure_session

MAX_TOPIC_PARTITIONS = 2**16


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """Subscribe to a Kafka topic. Spark's Kafka connector must be on the classpath."""
    default_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    reader = (
        configure_session(spark)
        .readStream.format("kafka")
        .options(**default_options | options)
    )
    return from_kafka_records(reader.load())


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, with unique IDs that increase within each partition."""
    return records_df.select(
        (col("offset") * MAX_TOPIC_PARTITIONS + col("partition")).alias("message_id"),
        col("timestamp").alias("published_at"),
        col("value").cast("string").alias("payload"),
    )


def read_json_lines_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream a folder of text files with one message per line.

    The file's modification time is used as the publish time. The message ID is a hash of the payload,
    so a resent line is recognised as a redelivery.
    """
    lines_df = configure_session(spark).readStream.text(path)
    return lines_df.select(
        xxhash64("value").alias("message_id"),
        col("_metadata.file_modification_time").alias("published_at"),
        col("value").alias("payload"),
    )
