"""Streaming jobs: equal to batch on on-time input, and restarts add only new rows."""

import datetime as dt

from pyspark.sql import functions as F

from candlewick.jobs import market_cap
from candlewick.jobs import messages as message_jobs
from candlewick.jobs import streams
from candlewick.session import run_folder
from candlewick.streaming.live import read_latest, upsert_latest
from candlewick.streaming.runner import LEAST_PARTITIONS, run_available


def test_stream_dedupe_equals_batch(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    s = streams.stream_dedupe(spark, root)
    b = message_jobs.dedupe_coin_ticks(spark, root)
    assert s.exceptAll(b).count() == 0 and b.exceptAll(s).count() == 0


def test_latest_price_stream_equals_batch_rule(spark, data_dir):
    root = f"{data_dir}/odd"
    got = streams.stream_latest_price(spark, root)
    ticks = message_jobs.decode_coin_messages(spark, root)
    best = ticks.groupBy("cmp_base", "cmp_quote").agg(
        F.max_by(F.struct("cmp_price", "cmp_market_cap", "cmp_last_updated"),
                 F.struct("cmp_last_updated", "partition", "offset")).alias("t")).select("cmp_base", "cmp_quote", "t.*")
    assert got.exceptAll(best).count() == 0 and best.exceptAll(got).count() == 0


def test_latest_table_outlives_a_failed_merge(spark):
    path = run_folder(spark, "latest")
    rows = lambda *r: spark.createDataFrame(r, "coin string, t int, price double")
    found = lambda: sorted(tuple(r) for r in read_latest(spark, path).select("coin", "t", "price").collect())
    upsert_latest(spark, path, rows(("A", 2, 1.0), ("B", 1, 5.0)), ["coin"], ["t"])
    upsert_latest(spark, path, rows(("A", 1, 9.0), ("C", 1, 7.0)), ["coin"], ["t"])
    want = [("A", 2, 1.0), ("B", 1, 5.0), ("C", 1, 7.0)]
    assert found() == want
    # A merge that wrote one of its three rows and then failed.
    part = rows(("A", 3, 2.0)).selectExpr("*", "2L AS version", "3L AS version_rows")
    part.write.mode("overwrite").parquet(f"{path}/slot=0")
    assert found() == want
    upsert_latest(spark, path, rows(("A", 3, 2.0)), ["coin"], ["t"])
    assert found() == [("A", 3, 2.0), *want[1:]]


def test_report_counts_every_micro_batch(spark):
    source, out = run_folder(spark, "many"), run_folder(spark, "many-out")
    spark.range(120).repartition(120, "id").write.option("maxRecordsPerFile", 1).parquet(source)
    stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(source)
    seen = []
    writer = stream.writeStream.option("checkpointLocation", f"{out}/_checkpoint").foreachBatch(lambda df, i: seen.append(df.count()))
    report = run_available(writer, "many_batches")
    assert report.input_rows == 120 and report.batches >= len(seen) > 100


def test_small_state_has_few_partitions(spark):
    source, checkpoint = run_folder(spark, "ids"), run_folder(spark, "checkpoint")
    spark.range(4).write.parquet(source)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 300)
    try:
        stream = spark.readStream.schema("id long").parquet(source).dropDuplicates()
        run_available(stream.writeStream.format("noop").option("checkpointLocation", checkpoint), "few_partitions")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "300"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    held = spark.read.format("state-metadata").load(checkpoint).first()["numPartitions"]
    assert held == max(LEAST_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)


def test_market_cap_files_are_in_order_of_time(spark, data_dir):
    table = run_folder(spark, "market_cap")
    market_cap.market_cap_refresh(spark, f"{data_dir}/sf0.01", table)
    files = spark.read.parquet(table).inputFiles()
    assert files
    for file in files:
        times = [r[0] for r in spark.read.parquet(file).select("cmp_last_updated").collect()]
        assert times == sorted(times)
