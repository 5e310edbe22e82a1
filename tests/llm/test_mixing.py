"""Systematic sampling: targets against a step-by-step version, and copies that add up to them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import mixing


def shared_out(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Hand out by weight, cap, and hand out the excess again until nothing is above its cap."""
    full: set = set()
    while True:
        open_ones = [name for name in sizes if name not in full]
        left = share * sum(sizes.values()) - sum(most * sizes[name] for name in full)
        level = left / sum(weights[name] for name in open_ones) if open_ones else 0
        above = {name for name in open_ones if level * weights[name] > most * sizes[name]}
        if not above:
            return {name: most * sizes[name] if name in full else level * weights[name] for name in sizes}
        full |= above


@pytest.mark.parametrize("share", [0.2, 1.0, 1.5, 2.0])
def test_targets_equal_handing_out_in_steps(spark, share):
    sizes = {"a": 900, "b": 10, "c": 400, "d": 400, "e": 0, None: 75}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5, "e": 2, None: 1}
    rows = spark.createDataFrame([(name, size, weights[name]) for name, size in sizes.items()], "source string, size long, weight int")
    found = {row.source: row.target for row in mixing.targets(rows, share, 2).collect()}
    assert found == pytest.approx(shared_out(sizes, weights, share, 2))


def test_copies_are_whole_steps_near_the_expected_number(spark):
    # a source with most rows, one without a name, and columns named like helpers and results
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 7, "big").when(F.col("id") % 10 < 9, "small").alias("source"),
        (F.pmod(F.xxhash64("id"), F.lit(500)) + F.when(F.col("id") % 1000 == 0, 9000).otherwise(0)).alias("size"), F.lit("mine").alias("_step"), F.lit(9).alias("copies"),
    )
    rates = F.when(F.col("source") == "big", 0.3).when(F.col("source") == "small", 2.0).otherwise(1.25)
    mixed = mixing.copies(docs, rates, into="times").cache()
    assert mixed.columns == [*docs.columns, "times"] and mixed.where("_step = 'mine' AND copies = 9").count() == 6000
    for row in mixed.groupBy("source").agg(F.sum(F.col("times") * F.col("size")).alias("taken"), F.sum("size").alias("size"), F.min("times").alias("least"), F.max("times").alias("most")).collect():
        rate = {"big": 0.3, "small": 2.0, None: 1.25}[row.source]
        assert abs(row.taken - rate * row["size"]) <= 9500
        assert (row.least, row.most) == {"big": (0, 1), "small": (2, 2), None: (1, 2)}[row.source]
    again = mixing.copies(docs.repartition(7, "size"), rates, into="times")
    assert again.exceptAll(mixed).isEmpty()


def test_nothing_and_documents_without_words(spark):
    schema = "doc_id long, source string, size long"
    assert mixing.copies(spark.createDataFrame([], schema), F.lit(1.5)).count() == 0
    assert mixing.targets(spark.createDataFrame([], "size long, weight int"), 1.5, 2).count() == 0
    rows = spark.createDataFrame([(None, None, None), (1, None, 0), (1, None, 0)], schema)  # repeated rows are documents of their own
    assert [row.copies for row in mixing.copies(rows, F.lit(2)).collect()] == [2, 2, 2]
    assert [row.copies for row in mixing.copies(rows, F.lit(None)).collect()] == [0, 0, 0]
