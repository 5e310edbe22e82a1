"""Intermediate tables in the shared work folder, and tables of flags that spare a shuffle."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import new_work_dir

#: Most slots of a table of flags, one byte each. Fuller tables let more rows through.
SLOTS = 1 << 27


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written once and read back, so that lost executors cost only their own tasks."""
    return _written(rows, new_work_dir(rows.sparkSession, label))


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Scratch:
    """Stored tables that are removed together when nothing needs them any more."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, []

    def stored(self, rows: DataFrame, label: str) -> DataFrame:
        self.paths.append(new_work_dir(self.spark, label))
        return _written(rows, self.paths[-1])

    def remove(self) -> None:
        for path in self.paths:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self.paths = []


def flag_table(rows: DataFrame, hashed: Column, flags: Column) -> np.ndarray:
    """The flags of all rows, joined by the lowest bits of their hash. Its size is bounded by SLOTS."""
    n_slots = min(SLOTS, 1 << math.ceil(math.log2(16 * rows.count() + 1024)))
    slots = rows.groupBy(F.pmod(hashed, F.lit(n_slots)).cast("int").alias("slot")).agg(F.bit_or(flags).cast("byte").alias("flags")).toArrow()
    table = np.zeros(n_slots, np.uint8)
    table[slots.column("slot").to_numpy()] = slots.column("flags").to_numpy()
    return table
