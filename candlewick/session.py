"""Session set-up, shared work folders and object-store options."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings every job relies on: UTC day boundaries, adaptive execution
# (runtime broadcast of small sides, skew splitting, partition coalescing),
# dynamic partition overwrite so a refresh only replaces the partitions it
# writes, and the RocksDB state store, which keeps large streaming join and
# de-duplication state off the JVM heap.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "candlewick", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the engine's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings jobs depend on to a session made elsewhere.

    Day keys and epoch-aligned windows are defined in UTC, so the session time
    zone is pinned here rather than trusted from the host.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a private temporary folder, which is then registered as its
    checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="candlewick-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def s3a_options(endpoint: str, access_key: str | None = None, secret_key: str | None = None,
                ssl: bool = True, path_style: bool = True, attempts: int = 1,
                establish_timeout_ms: int = 5000, timeout_ms: int = 10000) -> dict[str, str]:
    """Session options for S3-compatible storage.

    ``AWS_ACCESS_KEY_ID`` and ``AWS_SECRET_ACCESS_KEY`` win over the given keys,
    so credentials can be injected by the environment. Pass the result as
    ``conf`` to :func:`get_session`; paths then use the ``s3a://`` scheme.
    """
    access = os.environ.get("AWS_ACCESS_KEY_ID", access_key)
    secret = os.environ.get("AWS_SECRET_ACCESS_KEY", secret_key)
    opts = {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.attempts.maximum": str(attempts),
        "spark.hadoop.fs.s3a.connection.establish.timeout": str(establish_timeout_ms),
        "spark.hadoop.fs.s3a.connection.timeout": str(timeout_ms),
    }
    if access:
        opts["spark.hadoop.fs.s3a.access.key"] = access
    if secret:
        opts["spark.hadoop.fs.s3a.secret.key"] = secret
    return opts
