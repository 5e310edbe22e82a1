"""The history of a lookup: which of a key's versions was valid when, and reports as of that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.changes import stack_batches


def version_history(*batches: DataFrame, key: str, stamp: str = "source_updated_at") -> DataFrame:
    """Every version of each key with the period in which it was valid, ``valid_from`` to just before ``valid_to``.

    Of versions with the same stamp, the one greatest on the other columns in
    table order counts (NULLs lowest).  A version without a stamp comes before
    all others.  A key's first version is valid from the beginning and its last
    one until further notice; there the bound is NULL.
    """
    versions = stack_batches(*batches)
    rest = [c for c in versions.columns if c not in (key, stamp)]
    one_each = versions.groupBy(key, stamp).agg(F.max(F.struct(*rest)).alias("_v")).select(key, stamp, "_v.*")
    in_order = Window.partitionBy(key).orderBy(F.col(stamp).asc_nulls_first())
    first = F.row_number().over(in_order) == 1
    return one_each.select(
        *versions.columns,
        F.when(~first, F.col(stamp)).alias("valid_from"),
        F.lead(stamp).over(in_order).alias("valid_to"),
    )


def sales_by_past_region(sales: DataFrame, history: DataFrame, regions: DataFrame) -> DataFrame:
    """Monthly sales by the region that each customer belonged to at the end of the day of sale (UTC).

    A later move of the customer leaves past months as they are.  Sales without a
    date take the customer's newest region; sales of unknown customers are left out.
    Sales are added up by customer and day before they meet the history, so even
    a customer with a large share of all sales brings one row a day.
    """
    amount = F.col("quantity") * F.col("unit_price") - F.col("discount_amount")
    days = sales.groupBy("customer_id", "sales_date").agg(F.count(F.lit(1)).alias("_lines"), F.sum(amount).cast("decimal(38,2)").alias("_amount"))
    day_end = F.date_add("sales_date", 1).cast("timestamp")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") < day_end)
    ended = F.col("valid_to").isNotNull() & (F.col("valid_to") < day_end)
    valid = F.when(F.col("sales_date").isNull(), F.col("valid_to").isNull()).otherwise(begun & ~ended)
    placed = days.join(history.select("customer_id", "region_id", "valid_from", "valid_to"), "customer_id").where(valid)
    months = placed.groupBy(F.trunc("sales_date", "month").alias("sales_month"), "region_id").agg(
        F.sum("_lines").alias("sale_lines"), F.sum("_amount").cast("decimal(38,2)").alias("total_sales_amount"))
    return months.join(regions.select("region_id", "region_name"), "region_id", "left").select(
        "sales_month", "region_id", "region_name", "sale_lines", "total_sales_amount")
