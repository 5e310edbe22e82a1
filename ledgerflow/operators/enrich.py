"""Enriched customer sales and product sales, full and incremental.

A full build derives every row from the current status.  An incremental run
recomputes rows only for the affected sale keys and merges them by
``sales_id``: merged rows carry the run time in ``loaded_at``, every other row
keeps its earlier values.  Nothing is ever deleted, so a sale that lost its
customer keeps its old enriched row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import full_name, sales_amount, ts_literal
from ledgerflow.operators.changes import restrict_to_keys, upsert
from ledgerflow.operators.lookups import attach_product, lookup_status, valid_sales, with_known_key
from ledgerflow.schemas import CUSTOMER_SALES, PRODUCT_SALES


def customer_sales_rows(status: DataFrame, run_ts: datetime | str | int) -> DataFrame:
    """Customer-sales rows from status rows whose customer exists (the product plays no part)."""
    return valid_sales(status).select(
        "sales_id",
        "order_number",
        "customer_id",
        full_name("first_name", "last_name").alias("customer_name"),
        "customer_email",
        "region_id",
        "sales_date",
        "quantity",
        sales_amount().alias("sales_amount"),
        "source_updated_at",
        ts_literal(run_ts).alias("loaded_at"),
    )


def product_sales_rows(sales: DataFrame, customers: DataFrame, products: DataFrame,
                       run_ts: datetime | str | int, among: DataFrame | None = None) -> DataFrame:
    """Product-sales rows: sales whose customer and product both exist, with product name and category.

    The amount uses the sale's own price, never the product's list price.
    Customer existence is an inner join on the key alone, so, like the status
    relation, a repeated customer key repeats the sale; the product join both
    checks existence and brings the attributes.  ``among`` may be a larger table
    that ``sales`` was taken from, see ``with_known_key``.
    """
    return attach_product(with_known_key(sales, customers, "customer_id", among), products).select(
        "sales_id",
        "order_number",
        "product_id",
        "product_name",
        "category",
        "store_id",
        "sales_date",
        "quantity",
        sales_amount().alias("sales_amount"),
        "source_updated_at",
        ts_literal(run_ts).alias("loaded_at"),
    )


def customer_sales_full(sales: DataFrame, customers: DataFrame, run_ts: datetime | str | int) -> DataFrame:
    """Full refresh of customer sales from conformed sales and customers."""
    return customer_sales_rows(lookup_status(sales, customers, None), run_ts)


def product_sales_full(sales: DataFrame, customers: DataFrame, products: DataFrame,
                       run_ts: datetime | str | int) -> DataFrame:
    """Full refresh of product sales from conformed sales, customers and products."""
    return product_sales_rows(sales, customers, products, run_ts)


def customer_sales_incremental(previous: DataFrame, sales: DataFrame, customers: DataFrame,
                               affected_keys: DataFrame, run_ts: datetime | str | int) -> DataFrame:
    """Merge recomputed rows for the affected sales into the previous customer sales.

    ``affected_keys`` is one column ``sales_id``.  The batch is restricted to
    the affected keys before the customer join, so only those sales are
    looked up.
    """
    batch = customer_sales_batch(sales, customers, affected_keys, run_ts)
    return upsert(previous.select(*CUSTOMER_SALES.fieldNames()), batch, "sales_id")


def customer_sales_batch(sales: DataFrame, customers: DataFrame, affected_keys: DataFrame,
                         run_ts: datetime | str | int) -> DataFrame:
    """The customer-sales merge batch: affected sales whose customer exists now."""
    return customer_sales_rows(lookup_status(restrict_to_keys(sales, affected_keys, "sales_id"), customers, None), run_ts)


def product_sales_batch(sales: DataFrame, customers: DataFrame, products: DataFrame,
                        affected_keys: DataFrame, run_ts: datetime | str | int) -> DataFrame:
    """The product-sales merge batch: affected sales whose customer and product both exist now."""
    return product_sales_rows(restrict_to_keys(sales, affected_keys, "sales_id"), customers, products, run_ts, among=sales)


def product_sales_incremental(previous: DataFrame, sales: DataFrame, customers: DataFrame,
                              products: DataFrame, affected_keys: DataFrame,
                              run_ts: datetime | str | int) -> DataFrame:
    """Merge recomputed rows for the affected sales into the previous product sales."""
    batch = product_sales_batch(sales, customers, products, affected_keys, run_ts)
    return upsert(previous.select(*PRODUCT_SALES.fieldNames()), batch, "sales_id")
