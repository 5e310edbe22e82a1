"""Source scans, typed loads and table writes.

Tables are Parquet folders.  Sources are always read with their fixed schema,
never inferred, so a drifted export fails at the scan instead of deep inside a
join.  Raw file names follow ``<entity>_source`` for snapshots and
``<entity>_updates`` for change batches.
"""

from __future__ import annotations

import time
import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas

# Short source name -> (snapshot file stem, change-batch file stem).
RAW_NAMES = {
    "sales": ("sales_source", "sales_updates"),
    "customers": ("customer_source", "customer_updates"),
    "products": ("product_source", "product_updates"),
    "regions": ("region_source", None),
    "stores": ("store_source", None),
}

RAW_SCHEMAS = {
    "sales_source": schemas.SALES,
    "sales_updates": schemas.SALES,
    "customer_source": schemas.CUSTOMERS,
    "customer_updates": schemas.CUSTOMERS,
    "product_source": schemas.PRODUCTS,
    "product_updates": schemas.PRODUCTS,
    "region_source": schemas.REGIONS,
    "store_source": schemas.STORES,
    "watermark_control": schemas.CONTROL,
}


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a Parquet table, with a fixed schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_raw(spark: SparkSession, folder: str, stem: str) -> DataFrame:
    """Scan one raw table ``<folder>/<stem>.parquet`` with its fixed schema; a missing column is an error."""
    schema = RAW_SCHEMAS.get(stem)
    if schema is not None:
        missing = set(schema.names) - set(spark.read.parquet(f"{folder}/{stem}.parquet").columns)
        if missing:
            raise ValueError(f"{stem} lacks the columns {sorted(missing)}")
    return read_table(spark, f"{folder}/{stem}.parquet", RAW_SCHEMAS.get(stem))


def read_source(spark: SparkSession, folder: str, name: str, batch: bool = False) -> DataFrame:
    """Scan one of the five declared sources by short name (sales, customers, ...).

    ``batch=True`` reads the change batch of that source instead of its snapshot.
    """
    snapshot, updates = RAW_NAMES[name]
    stem = updates if batch else snapshot
    if stem is None:
        raise ValueError(f"source {name!r} has no change batch")
    return read_raw(spark, folder, stem)


class SourceSet:
    """The five source relations one run reads.  Regions and stores feed checks only.

    Each is a DataFrame or a function returning one, called on first use, so a
    job needs only the tables it works on.
    """

    def __init__(self, sales, customers, products, regions=None, stores=None):
        self._relations = dict(zip(RAW_NAMES, (sales, customers, products, regions, stores), strict=True))

    def _open(self, name: str) -> DataFrame:
        if callable(self._relations[name]):
            self._relations[name] = self._relations[name]()
        return self._relations[name]

    sales = property(lambda self: self._open("sales"))
    customers = property(lambda self: self._open("customers"))
    products = property(lambda self: self._open("products"))
    regions = property(lambda self: self._open("regions"))
    stores = property(lambda self: self._open("stores"))

    def replace(self, **changes) -> "SourceSet":
        return SourceSet(**{**self._relations, **changes})


def read_sources(spark: SparkSession, folder: str) -> SourceSet:
    """All five snapshots from one folder, each opened on first use."""
    return SourceSet(*(partial(read_source, spark, folder, name) for name in RAW_NAMES))


def replace_source(spark: SparkSession, rows, schema: T.StructType, dest: str) -> DataFrame:
    """Create or reset a typed source table from rows; every column is required.

    The rows become a new current version of ``dest``.  They are checked for
    NULLs first, so a rejected load leaves the current version as it was.
    Returns the new version read back.
    """
    df = rows if isinstance(rows, DataFrame) else spark.createDataFrame(rows, schema)
    df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    if df.where(_null_flag(df)).limit(1).count():
        raise ValueError(f"NULL in a required column; {dest} is left unchanged")
    return read_table(spark, write_version(df, dest), schema)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a stateless relation under a name for the session (no data is written)."""
    df.createOrReplaceTempView(name)
    return df


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as Parquet into a new folder.

    Callers pass ``mode="overwrite"`` only for folders the library created for
    the same run (a resumed run or a replayed micro-batch rewriting its own
    output); a folder named by a caller is written with versions instead.
    """
    df.write.mode(mode).option("compression", "zstd").parquet(path)


def write_version(df: DataFrame, table_path: str) -> str:
    """Write a new version of a table under ``table_path`` and return its folder.

    Versions are append-only folders ``version=<epoch micros>-<id>``: nothing
    that already exists is removed or overwritten, the newest version is the
    current table, and a failed write leaves the current version in place.
    """
    stamp = f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"
    path = f"{table_path}/version={stamp}"
    df.write.mode("errorifexists").parquet(path)
    return path


def current_version(spark: SparkSession, table_path: str) -> str | None:
    """The folder of the newest complete version under ``table_path``, with or without rows, or None."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table_path}/version=*/_SUCCESS")
    written = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    names = sorted(marker.getPath().getParent().getName() for marker in written)
    return f"{table_path}/{names[-1]}" if names else None


def read_current(spark: SparkSession, table_path: str, schema: T.StructType | None = None) -> DataFrame:
    """The current (newest) version of a versioned table."""
    path = current_version(spark, table_path)
    if path is None:
        raise FileNotFoundError(f"no version of {table_path}")
    return read_table(spark, path, schema)


def _null_flag(df: DataFrame) -> F.Column:
    return F.greatest(*[F.col(c).isNull() for c in df.columns]) if len(df.columns) > 1 else F.col(df.columns[0]).isNull()


def load_profile(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """rows_read, rows_with_null and duplicate_keys of one source, in one keyed aggregation.

    Grouping by the key first (with map-side partial counts) gives the
    duplicate-key count in the same pass that counts rows and null rows.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(_null_flag(df).cast("long")).alias("nulls"),
    )
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("long").alias("rows_with_null"),
        F.count_if((F.col("n") > 1) & F.col(key).isNotNull()).cast("long").alias("duplicate_keys"),
    )


def load_sources(spark: SparkSession, folder: str, dest: str,
                 names: tuple[str, ...] = ("sales", "customers", "products", "regions", "stores")) -> DataFrame:
    """Load the snapshots into typed tables under ``dest``, guarding required columns.

    Every source column is required.  A source with no NULL is written whole,
    text untouched, as a new version of ``dest/<name>`` (see
    ``write_version``; read it with ``read_current``).  A source with any NULL
    is not written, so the previous version stays current.  Returns the
    per-source report, written as a version of ``dest/_load_report``.
    """
    reports = []
    frames = {}
    for name in names:
        schema, key = schemas.SOURCES[name]
        df = read_source(spark, folder, name)
        frames[name] = df
        reports.append(load_profile(df, key, name))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    report = read_table(spark, write_version(report.coalesce(1), f"{dest}/_load_report"))
    clean = [r["table_name"] for r in report.where("rows_with_null = 0").select("table_name").collect()]
    for name in clean:
        write_version(frames[name], f"{dest}/{name}")
    return report


def load_extract(spark: SparkSession, path: str, fmt: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """Read a CSV or Parquet export with a fixed schema; malformed values fail the load.

    CSV: header row, comma separator, double-quoted text, an unquoted empty
    field is NULL while a quoted empty field stays an empty string, ISO dates,
    ISO UTC timestamps with milliseconds, plain decimals.  Leading and trailing
    spaces inside fields are kept.  The header must name the columns in their
    order, and decimals may not have more digits than their type.  Text may hold
    line breaks, so one file is read by one task; with ``line_breaks=False``
    large files are split among tasks, and a line break inside text fails the load.
    """
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt != "csv":
        raise ValueError(f"unsupported extract format {fmt!r}")
    decimals = {f.name: f.dataType for f in schema if isinstance(f.dataType, T.DecimalType)}
    rows = (
        spark.read.schema(T.StructType([T.StructField(f.name, T.StringType() if f.name in decimals else f.dataType) for f in schema]))
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", line_breaks)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return rows.select(*(_exact(f.name, decimals[f.name]) if f.name in decimals else F.col(f.name) for f in schema))


def _exact(name: str, kind: T.DecimalType) -> Column:
    """A decimal read from text, failing where the text isn't one of that type."""
    whole, scale = kind.precision - kind.scale, kind.scale
    fits = F.col(name).rlike(rf"^[+-]?0*\d{{0,{whole}}}(\.\d{{1,{scale}}}0*)?$") & F.col(name).rlike(r"\d")
    failed = F.raise_error(F.concat(F.lit(f"{name} is no {kind.simpleString()}: "), F.col(name)))
    return F.when(F.col(name).isNull() | fits, F.col(name).cast(kind)).otherwise(failed.cast(kind)).alias(name)
