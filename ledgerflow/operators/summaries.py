"""Lifetime summaries per customer and per product, rebuilt whole on every run.

Descriptive columns take their own greatest non-NULL value (not the latest);
``total_orders`` counts distinct sale lines, not order numbers.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import ts_literal
from ledgerflow.operators.keysets import KeySet, may_repeat
from ledgerflow.schemas import LINE_AMOUNT, TOTAL_AMOUNT


def _summarise(df: DataFrame, key: str, descriptive: list[str], run_ts) -> DataFrame:
    """Exact lifetime measures per ``key``; no row is shuffled with all its columns.

    Every task adds up its rows by ``key`` before they move, so a hot key
    arrives as one row from each task.  That counts a repeated sale line more
    than once; the surplus is found from the lines that may repeat (see
    ``may_repeat``) and taken off, which makes ``total_orders`` an exact distinct count.
    """
    candidates = df.where(F.col("sales_id").isNotNull() & may_repeat(df, "sales_id"))
    lines = candidates.groupBy(key, "sales_id").agg(F.count(F.lit(1)).alias("_n"))
    surplus = lines.where("_n > 1").groupBy(key).agg(F.sum(1 - F.col("_n")).alias("_lines"))
    added = df.groupBy(key).agg(
        *[F.max(c).alias(c) for c in descriptive],
        F.count("sales_id").alias("_lines"),
        F.sum("quantity").alias("_q"),
        F.sum("sales_amount").alias("_a"),
        F.min("sales_date").alias("_f"),
        F.max("sales_date").alias("_l"),
    )
    out = [
        *[F.max(c).alias(c) for c in descriptive],
        F.sum("_lines").cast("long").alias("total_orders"),
        F.sum("_q").cast("long").alias("total_quantity"),
        F.sum("_a").cast(TOTAL_AMOUNT).alias("total_sales_amount"),
        F.min("_f").alias("first_sale_date"),
        F.max("_l").alias("last_sale_date"),
    ]
    if run_ts is not None:
        out.append(ts_literal(run_ts).alias("updated_at"))
    return surplus.unionByName(added, allowMissingColumns=True).groupBy(key).agg(*out)


def summary_measures(df: DataFrame, key: str) -> DataFrame:
    """The five lifetime measures per key, without descriptive columns or stamp."""
    return _summarise(df, key, [], None)


def customer_summary(customer_sales: DataFrame, run_ts: datetime | str | int) -> DataFrame:
    """Per customer: greatest name, email and region; five measures; ``updated_at`` = run time."""
    return _summarise(customer_sales, "customer_id", ["customer_name", "customer_email", "region_id"], run_ts)


def product_summary(product_sales: DataFrame, run_ts: datetime | str | int) -> DataFrame:
    """Per product: greatest name and category; five measures; ``updated_at`` = run time."""
    return _summarise(product_sales, "product_id", ["product_name", "category"], run_ts)


#: White space of any kind, tabs and no-break spaces included.
OUTER_SPACE = r"^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$"


def regional_sales(product_sales: DataFrame, stores: DataFrame, regions: DataFrame) -> DataFrame:
    """Monthly sales by the region of the store and by category, whatever its case and outer white space.

    Sales without a known store, region, month or category form groups of their
    own.  Amounts are added up in every task before anything moves.
    """
    places = stores.select("store_id", "region_id").join(regions.select("region_id", "region_name", "country_name"), "region_id")
    rows = product_sales.select(
        F.trunc("sales_date", "month").alias("sales_month"), "store_id", "quantity", "sales_amount",
        F.lower(F.regexp_replace("category", OUTER_SPACE, "")).alias("category"),
    )
    return rows.join(places, "store_id", "left").groupBy("sales_month", "region_id", "region_name", "country_name", "category").agg(
        F.count(F.lit(1)).alias("sale_lines"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("sales_amount").cast("decimal(38,2)").alias("total_sales_amount"),
    )


def restated_months(before: DataFrame, merged: DataFrame, parked_before: DataFrame) -> DataFrame:
    """How far a run's merged rows changed each month's revenue, and why.

    ``before`` is the enriched table before the run and ``merged`` what the run
    put into it, so the work grows with the changes.  The cause is 'changed' for
    sales that the table held before, 'recovered' for those that were parked and
    'new' for others.  A sale that moved to another month counts in both.
    """
    keys = KeySet(merged, "sales_id")
    month = F.trunc("sales_date", "month")
    old = keys.having(before, "sales_id").select(
        "sales_id", F.struct(month.alias("month"), F.col("sales_amount").alias("amount")).alias("_old"))
    parked = keys.having(parked_before, "sales_id").select("sales_id", F.lit("recovered").alias("_parked")).distinct()
    new = merged.select("sales_id", F.struct(month.alias("month"), F.col("sales_amount").alias("amount")).alias("_new"))
    rows = new.join(old, "sales_id", "left").join(parked, "sales_id", "left").where(~F.col("_old").eqNullSafe(F.col("_new")))
    known = F.col("_old").isNotNull()

    def entry(in_month, amount):
        return F.struct(in_month.alias("sales_month"), amount.cast("decimal(38,2)").alias("amount"))

    def or_zero(amount):
        return F.coalesce(F.col(amount), F.lit(0).cast(LINE_AMOUNT))

    gained, lost = or_zero("_new.amount"), or_zero("_old.amount")
    moved = known & ~F.col("_old.month").eqNullSafe(F.col("_new.month"))
    entries = F.when(moved, F.array(entry(F.col("_new.month"), gained), entry(F.col("_old.month"), -lost))).otherwise(
        F.array(entry(F.col("_new.month"), gained - lost)))
    cause = F.when(known, "changed").otherwise(F.coalesce("_parked", F.lit("new")))
    return rows.select(cause.alias("cause"), F.inline(entries)).groupBy("sales_month", "cause").agg(
        F.count(F.lit(1)).alias("sale_lines"), F.sum("amount").cast("decimal(38,2)").alias("amount_change"))
