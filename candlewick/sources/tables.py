"""Table readers. A table is ``<root>/<name>.parquet`` (a file or a folder of parts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.session import prepare


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of one table; column pruning and filters reach the Parquet reader."""
    prepare(spark)
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None,
                 path: str | None = None) -> DataFrame:
    """Read a landed table as a stream of new files, with a fixed schema.

    The schema is taken once from the existing files (a streaming file source
    never infers per batch). ``path`` may name a landing folder that later
    receives more files; otherwise the table itself is watched.
    """
    prepare(spark)
    src = table_path(root, name)
    schema = spark.read.parquet(path or src).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern, the path may lead to a single file as well as to a folder of parts.
    return reader.parquet(path or f"{root.rstrip('/')}/{name}.{{parquet}}")
