"""Holding back unusable source rows, each with every reason it was held back for.

A row that breaks a rule, has a NULL, points at a row that doesn't exist or shares
its business code with others stays out of the build.  Of rows that share a code,
all are held back, since nothing says which one is right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.tables import SourceSet

REASONS = "held_back_for"


def _with_reasons(rows: DataFrame, rules: dict[str, Column], columns: list[str]) -> DataFrame:
    """``rows`` with the names of all broken rules; a rule that can't be decided isn't broken."""
    null_value = F.exists(F.array(*[F.col(c).isNull() for c in columns]), lambda missing: missing)
    named = [F.when(F.coalesce(broken, F.lit(False)), F.lit(name)) for name, broken in ({"null_value": null_value} | rules).items()]
    return rows.select(*columns, F.array_compact(F.array(*named)).alias(REASONS))


def _flag(rows: DataFrame, values: DataFrame, column: str, flag: str) -> DataFrame:
    """``rows`` with a column that is true where ``values`` (each once) holds the row's ``column``."""
    return rows.join(values.withColumn(flag, F.lit(True)), column, "left")


def _with_code_repeats(rows: DataFrame, code: str) -> DataFrame:
    repeated = rows.groupBy(code).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(code)
    return _flag(rows, repeated, code, "repeated")


def examined(sources: SourceSet) -> dict[str, DataFrame]:
    """Sales, customers and products with the reasons for which each row is held back; usable rows have none."""
    q, p, d = F.col("quantity"), F.col("unit_price"), F.col("discount_amount")
    sales = _flag(sources.sales, sources.stores.select("store_id"), "store_id", "known")
    customers = _flag(_with_code_repeats(sources.customers, "customer_code"), sources.regions.select("region_id"), "region_id", "known")
    products = _with_code_repeats(sources.products, "product_code")
    return {
        "sales": _with_reasons(sales, {
            "quantity_not_positive": q <= 0, "negative_price": p < 0, "negative_discount": d < 0, "discount_exceeds_gross": d > q * p,
            "unknown_store": F.col("store_id").isNotNull() & F.col("known").isNull(),
        }, sources.sales.columns),
        "customers": _with_reasons(customers, {
            "repeated_code": F.col("repeated"), "unknown_region": F.col("region_id").isNotNull() & F.col("known").isNull(),
        }, sources.customers.columns),
        "products": _with_reasons(products, {"repeated_code": F.col("repeated")}, sources.products.columns),
    }


def usable(rows: DataFrame) -> DataFrame:
    return rows.where(F.size(REASONS) == 0).drop(REASONS)


def held_back(rows: DataFrame) -> DataFrame:
    return rows.where(F.size(REASONS) > 0)
