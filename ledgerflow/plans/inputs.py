"""Run inputs read from a folder of raw tables.

Snapshot 1 is the five ``*_source`` tables as delivered.  Snapshot 2 is each
snapshot with its change batch applied (latest version per key, upserted).
The run times and pipeline name of the standard two-run scenario live here.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.changes import apply_updates
from ledgerflow.operators.watermarks import Windows, capture_windows
from ledgerflow.plans.runs import SOURCE_NAMES, Conformed, concurrently, conform
from ledgerflow import schemas
from ledgerflow.session import configure, new_work_dir
from ledgerflow.sources.tables import SourceSet, read_raw, read_source, read_sources, read_table, write_table

PIPELINE = "retail_sales"
# Run time of the full refresh (run 1) and of the first incremental run (run 2), UTC.
RUN_1 = "2026-07-01T00:00:00+00:00"
RUN_2 = "2026-07-16T00:00:00+00:00"

KEYS = {"sales": "sales_id", "customers": "customer_id", "products": "product_id"}


def snapshot1(spark: SparkSession, folder: str) -> SourceSet:
    configure(spark)
    return read_sources(spark, folder)


def current_state(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source after its change batch (snapshot 2)."""
    return apply_updates(read_source(spark, folder, name), read_source(spark, folder, name, batch=True), KEYS[name])


def store_sources(spark: SparkSession, base: SourceSet, frames: dict, dest: str) -> SourceSet:
    """Write the given source frames under ``dest`` (concurrently) and return ``base`` with them read back.

    Every later use scans the stored tables instead of re-deriving them, so a
    job plans over plain scans however often it uses a source.
    """

    def store(name: str) -> DataFrame:
        path = f"{dest}/{name}"
        write_table(frames[name], path)
        return read_table(spark, path, schemas.SOURCES[name][0])

    return base.replace(**concurrently({name: (lambda name=name: store(name)) for name in frames}))


def stored_snapshot2(spark: SparkSession, folder: str, dest: str) -> SourceSet:
    """Snapshot 2 with all its changed sources written under ``dest`` at the same time, for whole runs."""
    frames = {name: current_state(spark, folder, name) for name in KEYS}
    return store_sources(spark, snapshot1(spark, folder), frames, dest)


def snapshot2(spark: SparkSession, folder: str) -> SourceSet:
    """Snapshot 2; a changed source is written once, on first use, and read back."""
    base = snapshot1(spark, folder)
    dest = new_work_dir(spark, "snapshot2")

    def store(name: str) -> DataFrame:
        return getattr(store_sources(spark, base, {name: current_state(spark, folder, name)}, dest), name)

    return base.replace(**{name: partial(store, name) for name in KEYS})


def snapshot2_stamps(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Key and change stamp of each snapshot-2 row of a source; no other column is read and nothing is written."""
    configure(spark)
    columns = (KEYS[name], "source_updated_at")
    rows, updates = (read_source(spark, folder, name, batch=batch).select(*columns) for batch in (False, True))
    return apply_updates(rows, updates, KEYS[name])


def conformed1(spark: SparkSession, folder: str) -> Conformed:
    return conform(snapshot1(spark, folder))


def conformed2(spark: SparkSession, folder: str) -> Conformed:
    return conform(snapshot2(spark, folder))


def control_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "watermark_control")


def windows2(spark: SparkSession, folder: str, sources: tuple[str, ...] = tuple(SOURCE_NAMES)) -> Windows:
    """The windows run 2 captures: starts from the control table, ends at snapshot 2 maxima."""
    stamps = {source: snapshot2_stamps(spark, folder, SOURCE_NAMES[source]) for source in sources}
    return capture_windows(control_table(spark, folder), PIPELINE, stamps)
