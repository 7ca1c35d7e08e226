"""Spark session settings and the shared storage folder.

Jobs that cut lineage or write tables use the folder named by
``spark.checkpoint.dir``.  On a cluster it must be set to shared storage;
only a local session without it gets a fresh private folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
TABLES_SUBDIR = "dialtone-tables"
ROWS_IN_A_BUCKET = 100_000

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "dialtone",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` when the session names one.  A local
    session without it gets a new private folder; a cluster session
    without it is an error, since a machine-local folder is not shared.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get(CHECKPOINT_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at shared storage before running jobs")
        root = tempfile.mkdtemp(prefix="dialtone-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def table_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Folder under the shared storage for table ``name`` of a job on the tables in ``base_dir``.

    Each input folder has outputs of its own; a rerun on the same input replaces them.
    """
    root = ensure_checkpoint_dir(spark)
    source = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/{TABLES_SUBDIR}/{source}/{name}"


def materialize(df):
    """Write ``df`` once to the shared folder and return a DataFrame that reads it, with its lineage cut.

    Feature recipes use this for intermediate aggregates that several
    blocks read (per-user counts, user-counterparty pairs, popularity
    dictionaries): every block then reads the columns it needs of the small
    stored aggregate instead of re-deriving it from the raw log, and a lost
    executor never recomputes anything upstream of it.  The files stay until
    the shared folder is cleared.
    """
    path = _aggregate_path(df.sparkSession, uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Buckets(NamedTuple):
    """Rows dealt out by ``key`` to ``count`` buckets; tables with equal ones join without a shuffle."""

    key: str
    count: int


def buckets_for(df, key: str) -> Buckets:
    """As many buckets as the rows of ``df`` fill, but one per core at least and no more than a shuffle has partitions."""
    spark = df.sparkSession
    filled = max(spark.sparkContext.defaultParallelism, df.count() // ROWS_IN_A_BUCKET)
    return Buckets(key, min(filled, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def materialize_by(df, by: str | Buckets):
    """As ``materialize``, in buckets of a key: grouping and joining the rows by it needs no further shuffle."""
    spark, name = df.sparkSession, uuid4().hex
    key, buckets = by if isinstance(by, Buckets) else (by, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Rows that already lie in such buckets are not shuffled again.
    df.repartition(buckets, key).write.bucketBy(buckets, key).saveAsTable(
        f"aggregate_{name}", format="parquet", path=_aggregate_path(spark, name))
    return spark.table(f"aggregate_{name}")


def _aggregate_path(spark: SparkSession, name: str) -> str:
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{TABLES_SUBDIR}/aggregates/{name}"
