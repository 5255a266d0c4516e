"""candlewick: market-tick analytics on Spark.

Turns keyed coin and FX message logs (or landed API snapshots) into typed,
de-duplicated ticks, prices coins in a target currency through a +-30 second
interval join, keeps a day-partitioned tick table up to date in batch or with
Structured Streaming, and derives candles, market-cap totals and data-quality
reports from it.

Layout:
  functions/  column expressions (time parsing, JSON texts, rounding)
  sources/    table, landed-log and message-topic readers and writers
  operators/  DataFrame -> DataFrame building blocks (decode, band join, candles, ...)
  plans/      multi-step batch plans over tables (pricing, refresh, upsert)
  streaming/  Structured Streaming jobs (ingest, dedupe, publish, live aggregates)
  jobs/       one function per named query: (spark, root) -> DataFrame
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
