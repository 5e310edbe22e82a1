"""Attaching customer and product lookups to sales.

All joins are single-column equi-joins without hints.  Dimension tables grow
with the data, so no side is forced to broadcast; adaptive execution turns a
join into a broadcast when the runtime size of a side is under the broadcast
threshold, and splits the partition of a hot customer or product otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.keysets import KeySet
from ledgerflow.schemas import SALES_COLUMNS
from ledgerflow.session import stored_once

CUSTOMER_ATTRIBUTES = ["customer_code", "first_name", "last_name", "customer_email", "region_id", "customer_is_active"]


def lookup_status(sales: DataFrame, customers: DataFrame, products: DataFrame | None) -> DataFrame:
    """Every sale with six customer attributes and the two missing-lookup flags.

    Both joins are left outer, so every sale is kept.  A flag is true when the
    dimension's key is NULL after the join, which includes a NULL foreign key.
    Inactive customers and products count as present.  Pass ``products=None``
    when only the customer side is needed; the product flag is then omitted.
    """
    cust = customers.select(
        F.col("customer_id").alias("_c_key"),
        "customer_code",
        "first_name",
        "last_name",
        F.col("email").alias("customer_email"),
        F.col("region_id").alias("region_id"),
        F.col("is_active").alias("customer_is_active"),
    )
    out = sales.select(*SALES_COLUMNS).join(cust, F.col("customer_id") == F.col("_c_key"), "left")
    out = out.withColumn("is_missing_customer", F.col("_c_key").isNull()).drop("_c_key")
    if products is not None:
        prod = products.select(F.col("product_id").alias("_p_key"))
        out = out.join(prod, F.col("product_id") == F.col("_p_key"), "left")
        out = out.withColumn("is_missing_product", F.col("_p_key").isNull()).drop("_p_key")
    return out


def lookup_flags(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """``sales_id`` and the two missing-lookup flags of every row of ``lookup_status``, without moving the sales."""
    rows = sales.select("sales_id", "customer_id", "product_id")
    for dim, fk, flag in ((customers, "customer_id", "is_missing_customer"), (products, "product_id", "is_missing_product")):
        repeated = stored_once(repeated_rows(dim, fk).select(F.col(fk).alias("_key")), f"repeated_{fk}")
        rows = KeySet(dim, fk).mark(rows, fk, "_found").withColumn(flag, ~F.col("_found")).drop("_found")
        rows = rows.join(repeated, F.col(fk) == F.col("_key"), "left").drop("_key")
    return rows.drop("customer_id", "product_id")


def repeated_rows(dim: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that ``dim`` has more than once, each as often as it has them."""
    counted = dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).cast("int").alias("_n")).where("_n > 1")
    return counted.select(key, F.explode(F.array_repeat(F.lit(True), F.col("_n"))).alias("_found"))


def valid_sales(status: DataFrame, require_product: bool = False) -> DataFrame:
    """Sales whose required lookups exist: the customer alone, or customer and product."""
    cond = ~F.col("is_missing_customer")
    if require_product:
        cond = cond & ~F.col("is_missing_product")
    return status.where(cond)


def missing_keys(sales: DataFrame, dim: DataFrame, fk: str, dim_key: str | None = None) -> DataFrame:
    """The distinct ``fk`` values of ``sales`` that no ``dim`` row has, NULL left out."""
    return KeySet(dim, dim_key or fk).lacking(sales.where(F.col(fk).isNotNull()).select(fk), fk).distinct()


def with_known_key(sales: DataFrame, dim: DataFrame, fk: str, among: DataFrame | None = None) -> DataFrame:
    """An inner join of ``sales`` with the ``fk`` values of ``dim`` that leaves most sales where they are.

    Only the exceptions are joined: keys that ``dim`` lacks, which drop their
    sales, and keys that it has more than once, which repeat them.  They are
    worked out from the keys alone and written down, so Spark sends them to the
    sales if they are few.  ``among`` is a table holding all keys of ``sales``,
    for sales that are costly to compute twice.
    """
    lost = missing_keys(sales if among is None else among, dim, fk).select(F.col(fk).alias("_key"), F.lit(False).alias("_found"))
    repeated = repeated_rows(dim, fk).withColumnRenamed(fk, "_key")
    exceptions = stored_once(lost.unionByName(repeated), f"exceptions_{fk}")
    rows = sales.where(F.col(fk).isNotNull()).join(exceptions, F.col(fk) == F.col("_key"), "left")
    return rows.where(F.coalesce("_found", F.lit(True))).drop("_key", "_found")


def attach_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join adding the conformed product name and category."""
    prod = products.select(F.col("product_id").alias("_p_key"), "product_name", "category")
    return sales.join(prod, F.col("product_id") == F.col("_p_key"), "inner").drop("_p_key")
