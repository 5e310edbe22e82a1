"""Session settings and the shared work folder.

Every job sets the session time zone to UTC, because all change stamps and
window bounds are UTC instants, and keeps adaptive query execution on so that
Spark can broadcast small lookups, coalesce small partitions and split skewed
join partitions (one walk-in customer may own a large share of all sales).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that persist state or cut lineage write under this folder, which on a
    cluster must be shared storage visible to every executor.  When the
    session names none, a folder under the session's warehouse directory
    (shared storage wherever tables are kept) is set as the checkpoint
    directory and used.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_ledgerflow_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one job."""
    return f"{checkpoint_root(spark)}/ledgerflow/{label}-{uuid.uuid4().hex[:12]}"


def stored_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a folder of its own and read back: computed once, and of known size when joins are planned."""
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
