"""Streaming upserts of change rows into a source, surviving restarts.

Change rows may arrive in any order and in any micro-batches.  The winner per
key is a streaming aggregation (``max`` over a struct led by the change stamp,
NULL lowest), so Spark's state store keeps, per key, the best version seen so
far and a late, older version can never displace a newer one.  In update mode
each micro-batch emits only the keys whose winner changed; ``foreachBatch``
merges them into a versioned *delta* table, written whole per epoch to
``<state>/delta/epoch=<n>``.  The current source is the starting snapshot with
the latest delta upserted.

Restarts: offsets and aggregation state live in the checkpoint folder; a
micro-batch that is re-run after a failure reads the version before its own
epoch and overwrites its own epoch's folder, so re-running it has the same
effect as running it once.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ledgerflow.functions import micros
from ledgerflow.operators.changes import latest_versions, upsert
from ledgerflow.operators.conform import conform_customers, conform_sales
from ledgerflow.operators.parking import park_missing_customer
from ledgerflow.sources.tables import read_table, write_table

EPOCH_DIGITS = 12


def _epoch_path(folder: str, epoch: int) -> str:
    return f"{folder}/epoch={epoch:0{EPOCH_DIGITS}d}"


def _latest_epoch(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    try:
        listed = spark.read.parquet(folder)
    except AnalysisException:
        return None
    if before is not None:
        listed = listed.where(F.col("epoch") < F.lit(before))
    row = listed.agg(F.max("epoch").alias("e")).collect()[0]
    return None if row["e"] is None else int(row["e"])


def read_version(spark: SparkSession, folder: str, schema, before: int | None = None) -> DataFrame | None:
    """The newest epoch version in ``folder`` (older than ``before`` when given), or None."""
    epoch = _latest_epoch(spark, folder, before)
    if epoch is None:
        return None
    return read_table(spark, _epoch_path(folder, epoch), schema)


def _stored_batch(spark: SparkSession, changed: DataFrame, folder: str, epoch: int) -> DataFrame:
    """The micro-batch's winners, written once so that the stream's state is computed once."""
    path = _epoch_path(folder, epoch)
    write_table(changed, path, mode="overwrite")
    return read_table(spark, path, changed.schema)


def _merge_delta(spark: SparkSession, changed: DataFrame, delta_dir: str, key: str, epoch: int) -> DataFrame:
    prev = read_version(spark, delta_dir, changed.schema, before=epoch)
    merged = changed if prev is None else upsert(prev, changed, key, check=False)
    path = _epoch_path(delta_dir, epoch)
    write_table(merged, path, mode="overwrite")
    return read_table(spark, path, changed.schema)


def start_upsert_stream(updates: DataFrame, key: str, state_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream of one source's change rows.

    ``updates`` is a streaming DataFrame of change rows.  With
    ``available_now`` the query drains what has arrived and stops; otherwise
    it runs continuously with the default trigger.
    """
    winners = latest_versions(updates, key)
    delta_dir = f"{state_dir}/delta"

    def merge_batch(changed: DataFrame, epoch_id: int) -> None:
        _merge_delta(changed.sparkSession, changed, delta_dir, key, epoch_id)

    writer = (
        winners.writeStream.outputMode("update")
        .foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_table(spark: SparkSession, source: DataFrame, state_dir: str, key: str) -> DataFrame:
    """The source as of the newest merged micro-batch: the snapshot with the delta upserted."""
    delta = read_version(spark, f"{state_dir}/delta", source.schema)
    if delta is None:
        return source
    return upsert(source, delta.select(*source.columns), key, check=False)


def _batch_time(spark: SparkSession, folder: str, epoch: int) -> int:
    """The micro-batch's time, fixed the first time the epoch runs and reused on a re-run."""
    path = _epoch_path(folder, epoch)
    try:
        return int(spark.read.parquet(path).collect()[0]["us"])
    except AnalysisException:
        us = micros(datetime.now(timezone.utc))
        write_table(spark.range(1).select(F.lit(us).alias("us")), path, mode="overwrite")  # a stop may have left a part
        return us


def start_parking_stream(updates: DataFrame, sales: DataFrame, customers: DataFrame, initial_parking: DataFrame,
                         state_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep customer parking current while sales change rows stream in.

    Each micro-batch merges its winners into the sales delta, then refreshes
    the parking table at the micro-batch's time, starting from
    ``initial_parking``.  The first micro-batch checks every current sale
    against the given customers; later ones only the sales they changed, since
    the customers do not change while the stream runs, so a micro-batch costs
    O(batch + parking), not O(sales).  Parking versions are written per epoch
    to ``<state>/parking/epoch=<n>``.
    """
    winners = latest_versions(updates, "sales_id")
    delta_dir, park_dir, time_dir = f"{state_dir}/delta", f"{state_dir}/parking", f"{state_dir}/times"
    conformed_customers = conform_customers(customers)

    def refresh(changed: DataFrame, epoch_id: int) -> None:
        spark = changed.sparkSession
        changed = _stored_batch(spark, changed, f"{state_dir}/changed", epoch_id)
        delta = _merge_delta(spark, changed, delta_dir, "sales_id", epoch_id)
        prev = read_version(spark, park_dir, initial_parking.schema, before=epoch_id)
        if prev is None:
            # First micro-batch: every sale is checked against the given customers.
            prev = initial_parking
            current = upsert(sales, delta.select(*sales.columns), "sales_id", check=False)
        else:
            # Customers are fixed while the stream runs, so only the sales changed in
            # this micro-batch can change status; other parked rows pass through as they are.
            current = changed.select(*sales.columns)
        now = _batch_time(spark, time_dir, epoch_id)
        parked = park_missing_customer(conform_sales(current), conformed_customers, prev, now)
        write_table(parked, _epoch_path(park_dir, epoch_id), mode="overwrite")

    writer = (
        winners.writeStream.outputMode("update")
        .foreachBatch(refresh)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_parking(spark: SparkSession, state_dir: str, initial_parking: DataFrame) -> DataFrame:
    """The newest parking version written by the parking stream (the start table before any batch)."""
    latest = read_version(spark, f"{state_dir}/parking", initial_parking.schema)
    return initial_parking if latest is None else latest
