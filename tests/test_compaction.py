"""A tick table of many runs keeps its rows when merged, and is then read from few files."""

from pyspark.sql import functions as F

from candlewick.plans import compaction, inputs, tables
from candlewick.session import run_folder


def test_merged_table_keeps_all_rows_and_reads_few_files(spark, data_dir):
    table = run_folder(spark, "runs")
    ticks = inputs.priced_ticks(spark, f"{data_dir}/sf0.01").persist()
    same = lambda a, b: a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    files = lambda df: set(df.inputFiles())
    for part in range(3):
        compaction.append_run(ticks.where(F.pmod(F.hash("cmp_last_updated"), F.lit(3)) == part), table)
    before = compaction.read_ticks(spark, table)
    n_before = len(files(before))
    assert same(before, ticks)
    for _ in range(2):
        compaction.compact(spark, table)
        merged = compaction.read_ticks(spark, table)
        assert same(merged, ticks) and len(files(merged)) < n_before
    day = ticks.select(F.max("partition_key")).first()[0].isoformat()
    for read, want in (({"coins": ["ETH"]}, ticks.where("cmp_base = 'ETH'")),
                       ({"first_day": day, "last_day": day}, ticks.where(F.col("partition_key") == F.lit(day).cast("date")))):
        found = compaction.read_ticks(spark, table, **read)
        opened = found.select(F.input_file_name()).distinct().count()
        assert same(found, want) and opened <= len(files(merged)) / 4
    # A later run, with rows that are there already: all stay.
    compaction.append_run(ticks.limit(5), table)
    compaction.append_run(ticks.limit(0), table)
    assert compaction.read_ticks(spark, table).count() == ticks.count() + 5
    compaction.compact(spark, table)
    assert compaction.read_ticks(spark, table).count() == ticks.count() + 5
    ticks.unpersist()


def test_a_merge_stages_no_file_for_each_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "run_folder", lambda _, name: str(tmp_path / name))
    rows = spark.range(80).selectExpr("date_add(DATE'2026-03-01', int(id % 40)) AS day", "id", "id * 2 AS price")
    tables.overwrite_table(rows, str(tmp_path / "table"), ["day"])
    tables.merge_into(spark, str(tmp_path / "table"), rows.selectExpr("day", "id", "price + 1 AS price"), ["id"], ["day"])
    assert spark.read.parquet(str(tmp_path / "table")).agg({"price": "sum"}).first()[0] == 80 * 79 + 80
    assert len(list((tmp_path / "merge-staged").rglob("*.parquet"))) < 40
