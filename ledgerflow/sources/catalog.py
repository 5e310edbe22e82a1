"""Publishing tables in the catalog, where reporting tools read them by name.

A publication writes a new version folder under its database's location and then
points the catalog table at it. Readers see the old rows or the new ones, never a
half-written table, and earlier versions stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import write_version


def namespace(target: str, layer: str | None = None) -> str:
    """The database of a layer: ``<target>_<layer>``, or ``<target>`` without a layer."""
    return f"{target}_{layer}" if layer else target


def publish_table(df: DataFrame, target: str, name: str, layer: str | None = None,
                  description: str | None = None, column_descriptions: dict[str, str] | None = None) -> DataFrame:
    """Publish ``df`` as ``<target>_<layer>.<name>`` with its descriptions, in place of an earlier publication.

    Returns the table read by name.  A view or a managed table of that name was
    not published here, so it is left alone and the call fails.
    """
    spark = df.sparkSession
    database = namespace(target, layer)
    table = f"{_quoted(database)}.{_quoted(name)}"
    comments = column_descriptions or {}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")
    if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{table} exists and was not published by this library")
    described = df.select(*[F.col(c).alias(c, metadata={"comment": comments[c]} if c in comments else {}) for c in df.columns])
    path = write_version(described, f"{spark.catalog.getDatabase(_quoted(database)).locationUri}/{name}")
    if spark.catalog.tableExists(table):
        if _layout(spark.table(table)) == _layout(described):
            _repoint(spark, table, path, description, comments)
            return spark.table(table)
        spark.sql(f"DROP TABLE {table}")  # only the catalog entry: the versions of an external table stay
    spark.catalog.createTable(table, path=path, source="parquet", schema=described.schema, description=description or "")
    return spark.table(table)


def _layout(df: DataFrame) -> list[tuple[str, str]]:
    return df.dtypes


def _repoint(spark: SparkSession, table: str, path: str, description: str | None, comments: dict[str, str]) -> None:
    """Switch a table to another version with the same columns, and renew its descriptions."""
    for column in spark.catalog.listColumns(table):
        if (column.description or "") != comments.get(column.name, ""):
            spark.sql(f"ALTER TABLE {table} ALTER COLUMN {_quoted(column.name)} COMMENT {_text(comments.get(column.name, ''))}")
    spark.sql(f"COMMENT ON TABLE {table} IS {_text(description or '')}")
    spark.sql(f"ALTER TABLE {table} SET LOCATION {_text(path)}")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
