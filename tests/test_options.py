"""Options for Kafka topics and S3-compatible storage, without a server. Keys are made up for the test."""

from candlewick.session import s3a_options
from candlewick.sources.topics import kafka_read_options, kafka_write_options


def test_kafka_options():
    assert kafka_read_options("host:9092", "coins") == {
        "kafka.bootstrap.servers": "host:9092", "subscribe": "coins", "startingOffsets": "earliest", "failOnDataLoss": "true"}
    more = kafka_read_options("a:1,b:2", "fx", starting_offsets="latest", min_partitions=12, fail_on_data_loss=False)
    assert (more["startingOffsets"], more["minPartitions"], more["failOnDataLoss"]) == ("latest", "12", "false")
    assert kafka_write_options("host:9092", "coins", retries=3) == {"kafka.bootstrap.servers": "host:9092", "topic": "coins", "kafka.retries": "3"}


def test_storage_options(monkeypatch):
    for name in ("AWS_ACCESS_KEY_ID", "AWS_SECRET_ACCESS_KEY"):
        monkeypatch.delenv(name, raising=False)
    plain = s3a_options("http://store:9000", ssl=False)
    assert plain["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert plain["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false" and plain["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert not any(k.endswith(".key") for k in plain)
    assert s3a_options("e", "mine", "own")["spark.hadoop.fs.s3a.access.key"] == "mine"
    monkeypatch.setenv("AWS_ACCESS_KEY_ID", "given")
    monkeypatch.setenv("AWS_SECRET_ACCESS_KEY", "hidden")
    options = s3a_options("e", "mine", "own")
    assert (options["spark.hadoop.fs.s3a.access.key"], options["spark.hadoop.fs.s3a.secret.key"]) == ("given", "hidden")
