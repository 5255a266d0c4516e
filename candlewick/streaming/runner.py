"""Starting streaming queries and reading what they did."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from threading import Event

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener

LEAST_PARTITIONS = 24


@dataclass
class RunReport:
    """What one run of a streaming query did, from its progress events.

    The run is over when the report is made; ``complete`` is false if events were still missing then.
    """

    name: str
    batches: int = 0
    input_rows: int = 0
    dropped_late: int = 0
    first_watermark: str | None = None
    watermark: str | None = None
    complete: bool = True


class Progress(StreamingQueryListener):
    """Sums up every micro-batch of the queries with one name, however many there are."""

    def __init__(self, name: str):
        self.report, self.ended, self._run = RunReport(name), Event(), None

    def onQueryStarted(self, event) -> None:
        if event.name == self.report.name:
            self._run = event.runId

    def onQueryProgress(self, event) -> None:
        done, rep = event.progress, self.report
        if done.runId != self._run:
            return
        rep.batches += 1
        rep.input_rows += max(done.numInputRows, 0)
        rep.dropped_late += sum(op.numRowsDroppedByWatermark for op in done.stateOperators)
        rep.watermark = done.eventTime.get("watermark", rep.watermark)
        rep.first_watermark = rep.first_watermark or rep.watermark

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run:
            self.ended.set()


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Let streams that start meanwhile split their state for the cluster's cores, at most as often as the session says.

    In every micro-batch each partition writes several files for each stateful step, however few
    rows they hold. A checkpoint keeps the number that its first run had.
    """
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", min(int(before), max(LEAST_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def run_available(writer: DataStreamWriter, name: str, stateful: bool = True) -> RunReport:
    """Process everything available now, in as many micro-batches as the source
    limits require, then stop. Raises if the query failed."""
    spark = SparkSession.active()
    streams = spark.streams
    progress = Progress(name)
    streams.addListener(progress)
    try:
        with state_partitions(spark) if stateful else nullcontext():  # a stream copies the session's settings as it starts
            query: StreamingQuery = writer.queryName(name).trigger(availableNow=True).start()
        query.awaitTermination()
        # Events come in order but later than the end of the query.
        progress.report.complete = progress.ended.wait(60)
    finally:
        streams.removeListener(progress)
    return progress.report
