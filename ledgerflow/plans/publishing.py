"""Publishing the built relations under their layers' namespaces, and the reports made for reporting tools."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators.history import sales_by_past_region, version_history
from ledgerflow.operators.quarantine import examined, held_back, usable
from ledgerflow.operators.summaries import regional_sales
from ledgerflow.plans import sql_fragments as q
from ledgerflow.plans.build_jobs import run_two
from ledgerflow.plans.inputs import PIPELINE, RUN_1, current_state, snapshot1
from ledgerflow.plans.runs import STORED, SalesPipeline, conform
from ledgerflow.session import configure, new_work_dir
from ledgerflow.sources.catalog import namespace, publish_table
from ledgerflow.sources.tables import read_source, read_table, write_table

# Descriptions published with each relation: (layer, table description, column descriptions).
RELATION_DOCS = {
    "sales": ("staging", "Sales conformed to fixed types, one row per source row.", {
        "sales_id": "Sale-line key.", "source_updated_at": "Last change in the source, UTC."}),
    "customers": ("staging", "Customers with trimmed names and a trimmed, lower-cased email.", {
        "customer_id": "Customer key.", "email": "Trimmed, lower-cased address."}),
    "products": ("staging", "Products with trimmed name and category.", {"product_id": "Product key."}),
    "status": ("intermediate", "Every sale with its customer attributes and missing-lookup flags.", {
        "is_missing_customer": "No customer row matches the sale.",
        "is_missing_product": "No product row matches the sale."}),
    "parked_customer": ("parking", "Sales parked because their customer is missing, with resolution tracking.", {
        "parked_at": "When the sale was first parked; never moves.",
        "resolved_at": "When the customer appeared; NULL while open."}),
    "parked_product": ("parking", "Sales parked because their product is missing, with resolution tracking.", {
        "parked_at": "When the sale was first parked; never moves.",
        "resolved_at": "When the product appeared; NULL while open."}),
    "customer_sales": ("intermediate", "Sales enriched with their customer; merged incrementally by sale key.", {
        "sales_amount": "quantity x unit_price - discount_amount.", "loaded_at": "Run that last merged the row."}),
    "product_sales": ("intermediate", "Sales enriched with their product; merged incrementally by sale key.", {
        "sales_amount": "quantity x unit_price - discount_amount, at the sale's own price.",
        "loaded_at": "Run that last merged the row."}),
    "customer_summary": ("marts", "Lifetime sales per customer, rebuilt whole on every run.", {
        "total_orders": "Distinct sale lines.", "updated_at": "Run that rebuilt the table."}),
    "product_summary": ("marts", "Lifetime sales per product, rebuilt whole on every run.", {
        "total_orders": "Distinct sale lines.", "updated_at": "Run that rebuilt the table."}),
    "regional_sales": ("marts", "Monthly sales by country, region of the store and product category.", {
        "sales_month": "First day of the month.", "category": "Lower case, without outer white space.",
        "sale_lines": "Number of sales."}),
    "customer_history": ("intermediate", "Every version of each customer with the period in which it was valid.", {
        "valid_from": "When the version began; NULL for the first one.",
        "valid_to": "When the next version began; NULL for the newest one."}),
}


def publish_relation(name: str, df: DataFrame, target: str) -> DataFrame:
    """Publish a relation in its layer's namespace with its descriptions, and read it back by name."""
    layer, text, columns = RELATION_DOCS[name]
    return publish_table(df, target, name, layer, text, columns)


def publish_tables(spark: SparkSession, folder: str, target: str = "analytics") -> DataFrame:
    """Run 1, then publish every relation under ``<target>_<layer>`` with table and column descriptions.

    Returns one row per published table: name, namespace, rows read by name and
    the description that the catalog holds.
    """
    configure(spark)
    pipe = SalesPipeline(spark, new_work_dir(spark, "publish_tables"), PIPELINE)
    result = pipe.full_refresh(snapshot1(spark, folder), RUN_1, run_suite=False)
    c = conform(snapshot1(spark, folder))
    frames = {"sales": c.sales, "customers": c.customers, "products": c.products, "status": c.status}
    frames |= {relation: pipe.read_output(relation, result.run_id) for relation in STORED}
    parts = []
    for name, df in frames.items():
        database = namespace(target, RELATION_DOCS[name][0])
        rows = publish_relation(name, df, target).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        description = spark.catalog.getTable(f"{database}.{name}").description
        parts.append(rows.select(F.lit(name).alias("table_name"), F.lit(database).alias("namespace"), "row_count",
                                 F.lit(description).alias("description")))
    return reduce(DataFrame.unionByName, parts)


def regional_sales_report(spark: SparkSession, folder: str, target: str = "analytics") -> DataFrame:
    """Monthly sales by country, region and category after run 2, published with the sales it adds up."""
    sales = publish_relation("product_sales", run_two(spark, folder).product_sales, target)
    sources = snapshot1(spark, folder)
    return publish_relation("regional_sales", regional_sales(sales, sources.stores, sources.regions), target)


REGIONAL_SALES_REPORT_SQL = q.BOTH_RUNS + r"""SELECT CAST(date_trunc('month', s.sales_date) AS DATE) AS sales_month,
  r.region_id, r.region_name, r.country_name,
  lower(regexp_replace(s.category, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS category,
  count(*) AS sale_lines, CAST(sum(s.quantity) AS BIGINT) AS total_quantity,
  CAST(sum(s.sales_amount) AS DECIMAL(38,2)) AS total_sales_amount
FROM s2_product_sales s
LEFT JOIN store_source t ON t.store_id = s.store_id LEFT JOIN region_source r ON r.region_id = t.region_id
GROUP BY ALL"""


def region_sales_as_sold(spark: SparkSession, folder: str, target: str = "analytics") -> DataFrame:
    """Monthly sales by the region that each customer belonged to when they bought, over the published customer history."""
    sources = snapshot1(spark, folder)
    history = version_history(sources.customers, read_source(spark, folder, "customers", batch=True), key="customer_id")
    return sales_by_past_region(current_state(spark, folder, "sales"), publish_relation("customer_history", history, target), sources.regions)


REGION_SALES_AS_SOLD_SQL = f"""WITH {q.SNAPSHOT2},
versions AS (SELECT * FROM customer_source UNION ALL SELECT {q.CUSTOMER_COLS} FROM customer_updates),
counted AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY customer_id, source_updated_at ORDER BY
  {", ".join(f"{c} DESC NULLS LAST" for c in schemas.CUSTOMERS.names if c not in ("customer_id", "source_updated_at"))}) = 1),
numbered AS (SELECT row_number() OVER () AS line, * FROM s2_sales),
placed AS (SELECT s.*, c.region_id, s.sales_date IS NULL OR coalesce(c.source_updated_at < CAST(s.sales_date + 1 AS TIMESTAMPTZ), false) AS known_then,
    c.source_updated_at AS stamp FROM numbered s JOIN counted c ON c.customer_id = s.customer_id
  QUALIFY row_number() OVER (PARTITION BY s.line ORDER BY known_then DESC, CASE WHEN known_then THEN stamp END DESC NULLS LAST, stamp NULLS FIRST) = 1)
SELECT CAST(date_trunc('month', p.sales_date) AS DATE) AS sales_month, p.region_id, r.region_name, count(*) AS sale_lines,
  CAST(sum(CAST(quantity AS DECIMAL(18,0)) * unit_price - discount_amount) AS DECIMAL(38,2)) AS total_sales_amount
FROM placed p LEFT JOIN region_source r ON r.region_id = p.region_id GROUP BY ALL"""


def clean_baseline_build(spark: SparkSession, folder: str, target: str = "baseline") -> DataFrame:
    """A first baseline that passes every check: unusable source rows are held back, the rest is built and published.

    Held-back rows are written with all their reasons.  The control rows are
    seeded only if the whole suite passed.  Returns each relation's rows, held-back
    source rows and total amount.
    """
    configure(spark)
    root = new_work_dir(spark, "clean_baseline_build")
    sources = snapshot1(spark, folder)
    rows = {}
    for name, df in examined(sources).items():
        write_table(df, f"{root}/examined/{name}")
        rows[name] = read_table(spark, f"{root}/examined/{name}")
        write_table(held_back(rows[name]), f"{root}/held_back/{name}")
    cleaned = sources.replace(**{name: usable(df) for name, df in rows.items()})
    pipe = SalesPipeline(spark, f"{root}/runs", PIPELINE)
    run = pipe.full_refresh(cleaned, RUN_1, require_checks=True)
    if not run.success:
        raise RuntimeError(f"the cleaned sources still fail {run.failed_checks}")
    c = conform(cleaned)
    frames = {"sales": c.sales, "customers": c.customers, "products": c.products, "status": c.status}
    frames |= {relation: pipe.read_output(relation) for relation in STORED}
    parts = []
    for name, df in frames.items():
        published = publish_relation(name, df, target)
        amount = next((c for c in ("sales_amount", "total_sales_amount") if c in published.columns), None)
        counted = published.agg(F.count(F.lit(1)).alias("row_count"), (F.sum(amount) if amount else F.lit(None)).cast("decimal(38,2)").alias("total_amount"))
        n_held_back = read_table(spark, f"{root}/held_back/{name}").count() if name in rows else 0
        parts.append(counted.select(F.lit(name).alias("relation"), "row_count", F.lit(n_held_back).cast("long").alias("quarantined_rows"), "total_amount"))
    return reduce(DataFrame.unionByName, parts)


CLEAN_BASELINE_BUILD_SQL = f"""WITH sales_source AS (SELECT * FROM main.sales_source s
    WHERE {" AND ".join(f"{c} IS NOT NULL" for c in schemas.SALES.names)}
      AND quantity > 0 AND unit_price >= 0 AND discount_amount BETWEEN 0 AND CAST(quantity AS DECIMAL(18,0)) * unit_price
      AND store_id IN (SELECT store_id FROM store_source)),
  customer_source AS (SELECT * FROM main.customer_source
    WHERE {" AND ".join(f"{c} IS NOT NULL" for c in schemas.CUSTOMERS.names)} AND region_id IN (SELECT region_id FROM region_source)
      AND customer_code NOT IN (SELECT customer_code FROM main.customer_source WHERE customer_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
  product_source AS (SELECT * FROM main.product_source
    WHERE {" AND ".join(f"{c} IS NOT NULL" for c in schemas.PRODUCTS.names)}
      AND product_code NOT IN (SELECT product_code FROM main.product_source WHERE product_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
{q.SNAPSHOT1_RELATIONS}
""" + "\nUNION ALL ".join(
    f"""SELECT '{relation}' AS relation, count(*) AS row_count, {f"(SELECT count(*) FROM main.{source}) - count(*)" if source else "0"} AS quarantined_rows,
  CAST({f"sum({amount})" if amount else "NULL"} AS DECIMAL(38,2)) AS total_amount FROM s1_{relation}"""
    for relation, source, amount in (
        ("sales", "sales_source", None), ("customers", "customer_source", None), ("products", "product_source", None),
        ("status", None, None), ("parked_customer", None, None), ("parked_product", None, None),
        ("customer_sales", None, "sales_amount"), ("product_sales", None, "sales_amount"),
        ("customer_summary", None, "total_sales_amount"), ("product_summary", None, "total_sales_amount"))
)
