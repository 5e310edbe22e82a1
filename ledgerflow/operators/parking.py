"""Parking sales whose customer or product is missing, and tracking their resolution.

Parking ignores the change windows: each run looks at every current sale and
refreshes every row ever parked.

==========  =============  ==============  ===========  ============  ============
prior row   lookup now     in the merge    parked_at    is_resolved   resolved_at
==========  =============  ==============  ===========  ============  ============
none        present        no              -            -             -
none        missing        insert          run time     false         NULL
open        missing        update          kept         false         NULL
open        present        update          kept         true          run time
resolved    present        update          kept         true          kept
resolved    missing        update, reopen  kept         false         NULL
any         sale gone      no, frozen      kept         kept          kept
==========  =============  ==============  ===========  ============  ============

Every refresh moves only the few sales that matter.  The keys of the lookup and
of the previous parking table are sent to the sales (see ``KeySet``), which keeps
those that miss their lookup or were parked before.  In an incremental refresh,
one full outer join of
the kept sales with the previous table covers new misses, resolutions,
reopenings and frozen rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import ts_literal
from ledgerflow.operators.keysets import KeySet
from ledgerflow.schemas import MISSING_CUSTOMER_REASON, MISSING_PRODUCT_REASON, PARKED, SALES_COLUMNS

PARKED_COLUMNS = PARKED.fieldNames()


def flag_missing(sales: DataFrame, dim: DataFrame, fk: str, flag: str, dim_key: str | None = None) -> DataFrame:
    """Sales with a boolean ``flag``: true when no ``dim`` row has key ``fk`` (a NULL key is missing)."""
    keys = dim.select(F.col(dim_key or fk).alias("_dim_key"))
    out = sales.select(*SALES_COLUMNS).join(keys, F.col(fk) == F.col("_dim_key"), "left")
    return out.withColumn(flag, F.col("_dim_key").isNull()).drop("_dim_key")


def flag_candidates(sales: DataFrame, dim: DataFrame, previous: DataFrame | None, fk: str, flag: str) -> DataFrame:
    """The sales that are missing their lookup now (``flag``) or were parked before."""
    rows = KeySet(dim, fk).mark(sales.select(*SALES_COLUMNS), fk, "_found").withColumn(flag, ~F.col("_found")).drop("_found")
    if previous is None:
        return rows.where(flag)
    rows = KeySet(previous, "sales_id").mark(rows, "sales_id", "_parked")
    return rows.where(F.col(flag) | F.col("_parked")).drop("_parked")


def _join_previous(status: DataFrame, previous: DataFrame, flag: str) -> DataFrame:
    cur = status.select(*SALES_COLUMNS, F.col(flag).alias("_missing"), F.lit(True).alias("_cur"))
    prev = previous.select(*[F.col(c).alias(f"_p_{c}") for c in PARKED_COLUMNS], F.lit(True).alias("_prev"))
    return cur.join(prev, F.col("sales_id") == F.col("_p_sales_id"), "full_outer")


def parking_candidates(status: DataFrame, previous: DataFrame, flag: str) -> DataFrame:
    """Current sales that are missing now or were ever parked, with their previous parking times.

    Returns the ten sale columns, ``flag``, ``previous_parked_at`` and
    ``previous_resolved_at`` (NULL for a sale never parked before).
    """
    j = _join_previous(status, previous, flag)
    j = j.where(F.col("_cur").isNotNull() & (F.col("_missing") | F.col("_prev").isNotNull()))
    return j.select(*SALES_COLUMNS, F.col("_missing").alias(flag),
                    F.col("_p_parked_at").alias("previous_parked_at"),
                    F.col("_p_resolved_at").alias("previous_resolved_at"))


def park(status: DataFrame, previous: DataFrame | None, flag: str, reason: str,
         run_ts: datetime | str | int, candidate_column: str | None = None) -> DataFrame:
    """The parking table after this run, from sales flagged by ``flag`` and the previous table.

    ``previous=None`` is a full refresh: only currently missing sales, parked
    now, open.  Otherwise returns the whole merged table: candidates (sales
    missing now or parked before) get fresh sale columns, a kept ``parked_at``
    and an updated resolution; previous rows of sales gone from the source stay
    as they were.  ``candidate_column`` names an extra boolean column that is
    true for the rows merged in this run (every row of a full refresh).
    """
    now = ts_literal(run_ts)
    missing = F.col(flag)
    if previous is None:
        out = status.where(missing).select(
            *SALES_COLUMNS,
            F.lit(reason).alias("rejection_reason"),
            now.alias("parked_at"),
            F.lit(False).alias("is_resolved"),
            F.lit(None).cast("timestamp").alias("resolved_at"),
        )
        return out.withColumn(candidate_column, F.lit(True)) if candidate_column else out
    joined = _join_previous(status, previous, flag)
    has_cur = F.col("_cur").isNotNull()
    has_prev = F.col("_prev").isNotNull()
    joined = joined.where((has_cur & (F.col("_missing") | has_prev)) | (~has_cur & has_prev))
    frozen = ~has_cur
    out = []
    for c in SALES_COLUMNS:
        out.append(F.when(frozen, F.col(f"_p_{c}")).otherwise(F.col(c)).alias(c))
    resolved_now = ~F.col("_missing")
    out += [
        F.when(frozen, F.col("_p_rejection_reason")).otherwise(F.lit(reason)).alias("rejection_reason"),
        F.when(frozen, F.col("_p_parked_at")).otherwise(F.coalesce(F.col("_p_parked_at"), now)).alias("parked_at"),
        F.when(frozen, F.col("_p_is_resolved")).otherwise(resolved_now).alias("is_resolved"),
        F.when(frozen, F.col("_p_resolved_at"))
        .when(resolved_now, F.coalesce(F.col("_p_resolved_at"), now))
        .otherwise(F.lit(None).cast("timestamp"))
        .alias("resolved_at"),
    ]
    if candidate_column:
        out.append((~frozen).alias(candidate_column))
    return joined.select(*out)


def park_missing_customer(sales: DataFrame, customers: DataFrame, previous: DataFrame | None,
                          run_ts: datetime | str | int, candidate_column: str | None = None) -> DataFrame:
    """Customer parking: sales whose customer is missing; the product plays no part."""
    status = flag_candidates(sales, customers, previous, "customer_id", "is_missing_customer")
    return park(status, previous, "is_missing_customer", MISSING_CUSTOMER_REASON, run_ts, candidate_column)


def park_missing_product(sales: DataFrame, products: DataFrame, previous: DataFrame | None,
                         run_ts: datetime | str | int, candidate_column: str | None = None) -> DataFrame:
    """Product parking: sales whose product is missing; the customer plays no part."""
    status = flag_candidates(sales, products, previous, "product_id", "is_missing_product")
    return park(status, previous, "is_missing_product", MISSING_PRODUCT_REASON, run_ts, candidate_column)
