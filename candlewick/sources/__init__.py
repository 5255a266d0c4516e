"""Readers and writers at the edges: Parquet tables, landed logs read as
streams, Kafka topics, and partitioned table sinks."""

from candlewick.sources.tables import read_table, stream_table
from candlewick.sources.topics import kafka_read_options, kafka_write_options, read_topic, write_topic

__all__ = ["read_table", "stream_table", "kafka_read_options", "kafka_write_options",
           "read_topic", "write_topic"]
