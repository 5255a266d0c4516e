"""Kafka topics as sources and sinks.

The Kafka connector is a separate package (``spark-sql-kafka-0-10`` for the
running Spark and Scala versions); these helpers only build the reader and
writer. Anything that works on the message envelope (key, value, topic,
partition, offset, timestamp) works the same on a landed message log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_read_options(bootstrap: str, topic: str, starting_offsets: str = "earliest",
                       min_partitions: int | None = None, fail_on_data_loss: bool = True) -> dict[str, str]:
    """Options of a Kafka source that starts at the earliest retained offset."""
    opts = {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def kafka_write_options(bootstrap: str, topic: str, retries: int = 20) -> dict[str, str]:
    """Options of a Kafka sink; the producer retries transient send failures."""
    return {"kafka.bootstrap.servers": bootstrap, "topic": topic, "kafka.retries": str(retries)}


def read_topic(spark: SparkSession, bootstrap: str, topic: str, stream: bool = True, **kw) -> DataFrame:
    """Message envelope rows of a topic, as a stream or a batch."""
    reader = spark.readStream if stream else spark.read
    return reader.format("kafka").options(**kafka_read_options(bootstrap, topic, **kw)).load()


def write_topic(messages: DataFrame, bootstrap: str, topic: str, checkpoint: str | None = None):
    """Publish (key, value) text rows to a topic.

    A streaming frame needs a checkpoint and returns the started query; a batch
    frame is written at once.
    """
    out = messages.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    opts = kafka_write_options(bootstrap, topic)
    if messages.isStreaming:
        return (out.writeStream.format("kafka").options(**opts)
                .option("checkpointLocation", checkpoint).start())
    out.write.format("kafka").options(**opts).save()
    return None


def publish_messages(messages: DataFrame, target: str, topic: str) -> None:
    """Publish keyed messages: to Kafka for a ``kafka://host:port`` target, else
    append them to a landed message log (a Parquet folder with the envelope's
    key, value and topic columns) at ``target``."""
    if target.startswith("kafka://"):
        write_topic(messages, target[len("kafka://"):], topic)
        return
    (messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                     F.lit(topic).alias("topic"))
     .write.mode("append").parquet(target))
