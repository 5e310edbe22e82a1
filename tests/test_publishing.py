"""Published tables: read by name, replaced by a later publication, with descriptions in the catalog."""

from __future__ import annotations

import uuid

import pytest

from ledgerflow.sources.catalog import publish_table


@pytest.fixture()
def target():
    return f"t{uuid.uuid4().hex[:8]}"


def _comments(spark, table):
    return {column.name: column.description for column in spark.catalog.listColumns(table)}


def test_a_publication_replaces_the_one_before(spark, target):
    first = spark.createDataFrame([(1, "it's"), (2, "b")], "id long, name string")
    seen = publish_table(first, target, "things", "marts", "Things of 'today'", {"id": "The thing's key"})
    table = f"{target}_marts.things"
    assert sorted(map(tuple, spark.table(table).collect())) == [(1, "it's"), (2, "b")]
    assert _comments(spark, table) == {"id": "The thing's key", "name": None}

    publish_table(spark.createDataFrame([(3, "c")], "id long, name string"), target, "things", "marts", "Newer", {"name": "Its name"})
    assert [tuple(row) for row in spark.table(table).collect()] == [(3, "c")]
    assert spark.catalog.getTable(table).description == "Newer"
    assert {name: text or "" for name, text in _comments(spark, table).items()} == {"id": "", "name": "Its name"}
    assert seen.columns == ["id", "name"]

    other = publish_table(spark.createDataFrame([(4, 0.5)], "id long, price double"), target, "things", "marts")
    assert [tuple(row) for row in other.collect()] == [(4, 0.5)] == [tuple(row) for row in spark.table(table).collect()]


def test_a_failed_publication_leaves_the_table_readable(spark, target):
    publish_table(spark.range(3), target, "numbers")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        publish_table(spark.range(3).selectExpr("1 div id AS id"), target, "numbers")
    assert spark.table(f"{target}.numbers").count() == 3


def test_tables_of_others_are_left_alone(spark, target):
    spark.sql(f"CREATE DATABASE {target}")
    spark.range(2).write.saveAsTable(f"{target}.theirs")
    with pytest.raises(ValueError, match="was not published"):
        publish_table(spark.range(5), target, "theirs")
    assert spark.table(f"{target}.theirs").count() == 2
