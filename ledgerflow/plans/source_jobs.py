"""Jobs over the raw sources: loading, applying change batches, conforming, status and load reports.

Each job takes ``(spark, folder)`` where ``folder`` holds the raw tables as
``<name>.parquet``, and returns a DataFrame.  Jobs whose point is a write
(loading, applying a change batch) write under a fresh folder inside the
session's checkpoint directory and return the table read back.  The
``*_SQL`` constants state each result as DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schemas
from ledgerflow.operators.changes import changed_keys
from ledgerflow.operators.conform import conform_customers, conform_products, conform_sales
from ledgerflow.operators.profiles import (
    amount_report,
    approx_key_cardinality,
    inspect_keys,
    loadable_sales,
    quarantine_reasons,
    repeated_keys,
    table_row_counts,
    update_batch_profile,
)
from ledgerflow.operators.watermarks import (
    advance_watermarks,
    bootstrap_watermarks,
    read_watermarks,
    source_high_water,
    upsert_control,
    window_report,
)
from ledgerflow.plans import sql_fragments as q
from ledgerflow.plans.inputs import (
    KEYS,
    PIPELINE,
    conformed1,
    control_table,
    current_state,
    snapshot1,
    snapshot2_stamps,
    windows2,
)
from ledgerflow.plans.runs import SOURCE_NAMES
from ledgerflow.session import configure, new_work_dir
from ledgerflow.sources.tables import load_sources as load_source_tables
from ledgerflow.sources.tables import read_raw, read_source, read_table, write_table


def load_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Load the five snapshots as typed tables, guarding every required column; report what was read."""
    configure(spark)
    return load_source_tables(spark, folder, new_work_dir(spark, "load_sources"))


def _apply(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    dest = new_work_dir(spark, f"apply_{name}_updates")
    schema = schemas.SOURCES[name][0]
    write_table(current_state(spark, folder, name), dest)
    return read_table(spark, dest, schema)


def apply_sales_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the sales change batch into the sales snapshot: the current sales (snapshot 2)."""
    return _apply(spark, folder, "sales")


def apply_customer_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the customer change batch into the customer snapshot (snapshot 2 customers)."""
    return _apply(spark, folder, "customers")


def apply_product_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the product change batch into the product snapshot (snapshot 2 products)."""
    return _apply(spark, folder, "products")


APPLY_SALES_UPDATES_SQL = "WITH " + q.SNAPSHOT2 + "\nSELECT * FROM s2_sales"
APPLY_CUSTOMER_UPDATES_SQL = "WITH " + q.SNAPSHOT2 + "\nSELECT * FROM s2_customers_raw"
APPLY_PRODUCT_UPDATES_SQL = "WITH " + q.SNAPSHOT2 + "\nSELECT * FROM s2_products_raw"


def conform_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sales cast to the fixed types, one row per row, no trimming."""
    return conform_sales(snapshot1(spark, folder).sales)


def conform_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with names trimmed of spaces and email trimmed and lower-cased."""
    return conform_customers(snapshot1(spark, folder).customers)


def conform_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """Products with name and category trimmed of spaces, code untouched."""
    return conform_products(snapshot1(spark, folder).products)


CONFORM_SALES_SQL = f"SELECT {q.SALES_COLS} FROM sales_source"
CONFORM_CUSTOMERS_SQL = "WITH " + q.conformed_customers("c", "customer_source") + "\nSELECT * FROM c"
CONFORM_PRODUCTS_SQL = "WITH " + q.conformed_products("p", "product_source") + "\nSELECT * FROM p"


def sales_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot-1 sale with customer attributes and the missing-customer and missing-product flags."""
    return conformed1(spark, folder).status


SALES_STATUS_SQL = q.RUN_ONE + "SELECT * FROM s1_status"


def sales_amount_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with its expected line amount, ordered by key."""
    return amount_report(conform_sales(snapshot1(spark, folder).sales))


SALES_AMOUNT_REPORT_SQL = (
    f"SELECT sales_id, quantity, unit_price, discount_amount, {q.amount()} AS sales_amount "
    "FROM sales_source ORDER BY sales_id"
)


def inspect_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sales change rows of every key delivered more than once in the batch."""
    configure(spark)
    updates = read_source(spark, folder, "sales", batch=True)
    return inspect_keys(updates, "sales_id", repeated_keys(updates, "sales_id"))


INSPECT_KEYS_SQL = (
    "SELECT * FROM sales_updates WHERE sales_id IN "
    "(SELECT sales_id FROM sales_updates GROUP BY sales_id HAVING count(*) > 1)"
)


def source_high_water_job(spark: SparkSession, folder: str) -> DataFrame:
    """Greatest change stamp of each snapshot-2 source."""
    return source_high_water({source: snapshot2_stamps(spark, folder, name) for source, name in SOURCE_NAMES.items()})


SOURCE_HIGH_WATER_SQL = "WITH " + q.SNAPSHOT2 + """
SELECT 'sales' AS source_name, max(source_updated_at) AS max_updated_at FROM s2_sales
UNION ALL SELECT 'customer', max(source_updated_at) FROM s2_customers_raw
UNION ALL SELECT 'product', max(source_updated_at) FROM s2_products_raw"""

RAW_TABLES = ("sales_source", "sales_updates", "customer_source", "customer_updates", "product_source",
              "product_updates", "region_source", "store_source", "watermark_control")


def table_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every raw table, ordered by table name."""
    configure(spark)
    return table_row_counts({t: read_raw(spark, folder, t) for t in RAW_TABLES})


TABLE_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES
) + "\nORDER BY table_name"


def _changed(spark: SparkSession, folder: str, source: str) -> DataFrame:
    name = SOURCE_NAMES[source]
    w = windows2(spark, folder, (source,))
    return changed_keys(snapshot2_stamps(spark, folder, name), KEYS[name], w.start(source), w.end(source))


def changed_sales_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot-2 sales stamped inside the sales window of the next run."""
    return _changed(spark, folder, "sales")


def changed_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot-2 customers stamped inside the customer window."""
    return _changed(spark, folder, "customer")


def changed_product_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot-2 products stamped inside the product window."""
    return _changed(spark, folder, "product")


CHANGED_SALES_KEYS_SQL = q.BOTH_RUNS + "SELECT sales_id FROM ch_sales"
CHANGED_CUSTOMER_KEYS_SQL = q.BOTH_RUNS + "SELECT customer_id FROM ch_customers"
CHANGED_PRODUCT_KEYS_SQL = q.BOTH_RUNS + "SELECT product_id FROM ch_products"


def read_watermarks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validated window starts of the padded pipeline name ' retail_sales '."""
    configure(spark)
    starts, _ = read_watermarks(control_table(spark, folder), f" {PIPELINE} ")
    return starts


READ_WATERMARKS_SQL = (
    "SELECT source_name, last_successful_watermark AS watermark_start FROM watermark_control "
    "WHERE pipeline_name = 'retail_sales' AND source_name IN ('sales', 'customer', 'product')"
)


def _written(rows: DataFrame, label: str) -> DataFrame:
    """A few control rows written to a fresh folder and read back."""
    path = new_work_dir(rows.sparkSession, label)
    write_table(rows.coalesce(1), path)
    return read_table(rows.sparkSession, path, rows.schema)


def capture_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    """The frozen windows of run 2: control-table starts, snapshot-2 maxima as ends."""
    return _written(windows2(spark, folder).frame(spark), "windows")


_WINDOWS_SQL = q.BOTH_RUNS + """SELECT 'retail_sales' AS pipeline_name, 'customer' AS source_name,
       ws AS watermark_start, we AS watermark_end FROM w_customer
UNION ALL SELECT 'retail_sales', 'product', ws, we FROM w_product
UNION ALL SELECT 'retail_sales', 'sales', ws, we FROM w_sales"""
CAPTURE_WINDOWS_SQL = _WINDOWS_SQL


def window_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run 2's windows as ISO-8601 UTC text, ordered by source."""
    return window_report(windows2(spark, folder).frame(spark))


_ISO = "'%Y-%m-%dT%H:%M:%S.%f+00:00'"
WINDOW_REPORT_SQL = (
    f"SELECT pipeline_name, source_name, strftime(watermark_start AT TIME ZONE 'UTC', {_ISO}) AS watermark_start, "
    f"strftime(watermark_end AT TIME ZONE 'UTC', {_ISO}) AS watermark_end FROM ({_WINDOWS_SQL}) ORDER BY source_name"
)


def bootstrap_watermarks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Seed one control row per source at the snapshot's greatest stamp."""
    c1 = conformed1(spark, folder)
    seeds = bootstrap_watermarks({"sales": c1.sales, "customer": c1.customers, "product": c1.products}, PIPELINE)
    return _written(upsert_control(spark.createDataFrame([], schemas.CONTROL), seeds), "control")


BOOTSTRAP_WATERMARKS_SQL = """
SELECT 'retail_sales' AS pipeline_name, 'sales' AS source_name, max(source_updated_at) AS last_successful_watermark
FROM sales_source
UNION ALL SELECT 'retail_sales', 'customer', max(source_updated_at) FROM customer_source
UNION ALL SELECT 'retail_sales', 'product', max(source_updated_at) FROM product_source"""


def advance_watermarks_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole control table after run 2 succeeded: the pipeline's rows moved to the captured ends."""
    control = control_table(spark, folder)
    return _written(advance_watermarks(control, windows2(spark, folder).frame(spark), True), "control")


ADVANCE_WATERMARKS_SQL = q.BOTH_RUNS + """, ends AS (
  SELECT 'sales' AS source_name, we FROM w_sales UNION ALL SELECT 'customer', we FROM w_customer
  UNION ALL SELECT 'product', we FROM w_product
)
SELECT c.pipeline_name, c.source_name,
       CASE WHEN c.pipeline_name = 'retail_sales' AND e.source_name IS NOT NULL THEN e.we
            ELSE c.last_successful_watermark END AS last_successful_watermark
FROM watermark_control c LEFT JOIN ends e ON c.source_name = e.source_name AND c.pipeline_name = 'retail_sales'"""

BATCHES = {"sales_updates": "sales_id", "customer_updates": "customer_id", "product_updates": "product_id"}


def update_batch_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of each change batch: repeats, multi-version keys, NULL stamps, ties on the latest stamp."""
    configure(spark)
    parts = [update_batch_profile(read_raw(spark, folder, t), t, k) for t, k in BATCHES.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _batch_profile_sql(t: str, k: str) -> str:
    return f"""SELECT '{t}' AS table_name,
  (SELECT count(*) FROM {t}) AS rows,
  (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS exact_repeats,
  (SELECT count(DISTINCT {k}) FROM {t}) AS distinct_keys,
  (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k} HAVING count(*) > 1))
    AS multi_version_keys,
  (SELECT count(*) FROM {t} WHERE source_updated_at IS NULL) AS null_stamps,
  (SELECT count(*) FROM (
     SELECT d.{k} FROM (SELECT DISTINCT * FROM {t}) d
     JOIN (SELECT {k}, max(source_updated_at) AS m, bool_and(source_updated_at IS NULL) AS all_null
           FROM {t} GROUP BY {k}) x ON d.{k} = x.{k}
     WHERE d.source_updated_at = x.m OR (x.all_null AND d.source_updated_at IS NULL)
     GROUP BY d.{k} HAVING count(*) > 1)) AS tied_latest_keys"""


UPDATE_BATCH_PROFILE_SQL = "\nUNION ALL\n".join(_batch_profile_sql(t, k) for t, k in BATCHES.items())

CARDINALITY_TABLES = ("sales_source", "sales_updates", "customer_source", "customer_updates", "product_source",
                      "product_updates")


def approx_key_cardinality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows and estimated distinct keys per raw table, flagging likely repeated keys."""
    configure(spark)
    return approx_key_cardinality({t: read_raw(spark, folder, t) for t in CARDINALITY_TABLES})


def quarantine_invalid_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Split the sales feed: every failed rule per sale goes to a quarantine table, clean rows to the loaded table.

    Returns the quarantine rows ``(sales_id, reason)`` read back from the
    written quarantine table.
    """
    configure(spark)
    sales = conform_sales(read_source(spark, folder, "sales"))
    dest = new_work_dir(spark, "quarantine_invalid_sales")
    write_table(quarantine_reasons(sales), f"{dest}/quarantine")
    write_table(loadable_sales(sales), f"{dest}/loaded")
    return read_table(spark, f"{dest}/quarantine")


QUARANTINE_INVALID_SALES_SQL = f"""
SELECT sales_id, 'null_value' AS reason FROM sales_source
  WHERE sales_id IS NULL OR order_number IS NULL OR customer_id IS NULL OR product_id IS NULL OR store_id IS NULL
     OR sales_date IS NULL OR quantity IS NULL OR unit_price IS NULL OR discount_amount IS NULL
     OR source_updated_at IS NULL
UNION ALL SELECT sales_id, 'quantity_not_positive' FROM sales_source WHERE quantity <= 0
UNION ALL SELECT sales_id, 'negative_price' FROM sales_source WHERE unit_price < 0
UNION ALL SELECT sales_id, 'negative_discount' FROM sales_source WHERE discount_amount < 0
UNION ALL SELECT sales_id, 'discount_exceeds_gross' FROM sales_source
  WHERE discount_amount > CAST(quantity AS DECIMAL(18,0)) * unit_price"""
