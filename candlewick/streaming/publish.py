"""Streams that turn landed inputs into messages or typed ticks.

Sinks are exactly-once: the Parquet file sink commits each micro-batch in
its log, and the ``foreachBatch`` sinks write each batch to a folder named
by its batch id with overwrite, so a batch replayed after a failure
replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.decode import coin_ticks_of, parse_coin_messages, rejects_of
from candlewick.operators.snapshots import fx_pair_messages, listing_messages
from candlewick.streaming.runner import RunReport, run_available


def publish_stream(messages: DataFrame, target: str, topic: str, checkpoint: str, name: str) -> RunReport:
    """Publish a message stream: to Kafka for a ``kafka://host:port`` target,
    else to a landed message log (Parquet file sink) at ``target``."""
    if target.startswith("kafka://"):
        out = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
        writer = (out.writeStream.format("kafka").option("kafka.bootstrap.servers", target[len("kafka://"):])
                  .option("topic", topic).option("checkpointLocation", checkpoint))
    else:
        writer = (messages.withColumn("topic", F.lit(topic)).writeStream.format("parquet")
                  .option("path", target).option("checkpointLocation", checkpoint))
    return run_available(writer, name)


def publish_fx_snapshots(snapshots: DataFrame, target: str, checkpoint: str) -> RunReport:
    """USDT/TMN tick messages from each newly landed FX snapshot, once."""
    return publish_stream(fx_pair_messages(snapshots), target, "market.fx", checkpoint, "fx_publish")


def publish_listing_snapshots(snapshots: DataFrame, target: str, checkpoint: str) -> RunReport:
    """Coin tick messages from the first two listings of each newly landed listing snapshot, once."""
    return publish_stream(listing_messages(snapshots), target, "market.coins", checkpoint, "listing_publish")


def decode_validate(coin_messages: DataFrame, ticks_path: str, quarantine_path: str, checkpoint: str) -> RunReport:
    """Decode the coin log as a stream: valid ticks to one sink, rejects to a quarantine sink.

    Each message is parsed once per micro-batch; the parsed batch is cached
    while both outputs are written.
    """
    parsed = parse_coin_messages(coin_messages)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            coin_ticks_of(batch).write.mode("overwrite").parquet(f"{ticks_path}/batch={batch_id}")
            rejects_of(batch, "coin").write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = parsed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return run_available(writer, "decode_validate")
