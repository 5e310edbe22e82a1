"""Jobs running the data-quality checks, reconciliations and run comparisons.

Checks on the sources look at snapshot 1; checks on built relations look at
run 1 (full refresh) or run 2 (incremental), as each docstring says.  Row
counts and verdicts are computed by Spark; only the final report rows are
returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions import ts_literal
from ledgerflow.operators.changes import restrict_to_keys, stack_batches
from ledgerflow.operators.enrich import customer_sales_full as build_customer_sales
from ledgerflow.operators.profiles import (
    approx_amount_quantiles as amount_quantiles,
    compare_profiles as profile_comparison,
    diff_rows as row_diff,
    grand_total_agreement as total_agreement,
    open_parking_summary as open_parking,
    parking_ages,
    parking_resolution_summary as resolution_summary,
)
from ledgerflow.operators.quality import (
    Check,
    check_one_open_row as open_rows_check,
    check_parking_state as parking_state_check,
    check_relationships as relationship_check,
    check_sales_rules as sales_rules_check,
    check_unique as unique_check,
    reconcile_summary,
    row_violation,
    run_checks as run_suite,
    source_suite,
    store_failures as store_suite_failures,
)
from ledgerflow.plans import sql_fragments as q
from ledgerflow.plans.build_jobs import run_one, run_two
from ledgerflow.plans.inputs import RUN_2, snapshot1
from ledgerflow.session import new_work_dir
from ledgerflow.sources.tables import read_raw

SOURCE_TABLES = {"sales": "sales_source", "customers": "customer_source", "products": "product_source",
                 "regions": "region_source", "stores": "store_source"}


def _snapshot1_tables(spark: SparkSession, folder: str) -> dict:
    s = snapshot1(spark, folder)
    return {"sales": s.sales, "customers": s.customers, "products": s.products, "regions": s.regions,
            "stores": s.stores}


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of every column of the five snapshot-1 sources, one fused aggregation per source."""
    parts = []
    for short, df in _snapshot1_tables(spark, folder).items():
        cols = schemas.SOURCES[short][0].fieldNames()
        wide = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
        rows = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
                         for i, c in enumerate(cols)])
        parts.append(wide.select(F.inline(rows)).select(F.lit(short).alias("table_name"), "column_name", "null_rows"))
    return stack_batches(*parts)


CHECK_NOT_NULL_SQL = "\nUNION ALL ".join(
    f"SELECT '{short}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows "
    f"FROM {SOURCE_TABLES[short]}"
    for short, (schema, _) in schemas.SOURCES.items()
    for c in schema.fieldNames()
)

UNIQUE_COLUMNS = (
    ("sales_source", "sales_id"),
    ("customer_source", "customer_id"),
    ("customer_source", "customer_code"),
    ("product_source", "product_id"),
    ("product_source", "product_code"),
    ("region_source", "region_id"),
    ("store_source", "store_id"),
    ("sales_updates", "sales_id"),
    ("customer_updates", "customer_id"),
    ("product_updates", "product_id"),
)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated non-NULL values of the declared unique columns, with their occurrences."""
    parts = [
        unique_check(read_raw(spark, folder, t), c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
            F.col("occurrences").cast("long"),
        )
        for t, c in UNIQUE_COLUMNS
    ]
    return stack_batches(*parts)


CHECK_UNIQUE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in UNIQUE_COLUMNS
)

ACCEPTED = (
    ("customers", "is_active", (True, False)),
    ("products", "is_active", (True, False)),
    ("status", "is_missing_customer", (True, False)),
    ("status", "is_missing_product", (True, False)),
    ("parked_customer", "is_resolved", (True, False)),
    ("parked_product", "is_resolved", (True, False)),
    ("parked_customer", "rejection_reason", (schemas.MISSING_CUSTOMER_REASON,)),
    ("parked_product", "rejection_reason", (schemas.MISSING_PRODUCT_REASON,)),
)


def _run_one_tables(spark: SparkSession, folder: str, names: set[str]) -> dict:
    """The named relations of run 1 and sources; no others are opened or built."""
    r1, sources = run_one(spark, folder), snapshot1(spark, folder)
    owners = {"sales": r1.c, "customers": r1.c, "products": r1.c, "status": r1.c, "regions": sources, "stores": sources}
    return {name: getattr(owners.get(name, r1), name) for name in sorted(names)}


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside each declared list in the run-1 relations (activity flags, status flags, reasons)."""
    t = _run_one_tables(spark, folder, {rel for rel, _, _ in ACCEPTED})
    parts = []
    for rel, col, values in ACCEPTED:
        chk = Check("accepted_values", rel, col, values)
        parts.append(
            t[rel].where(row_violation(chk)).groupBy(col).agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
            .select(F.lit(rel).alias("relation"), F.lit(col).alias("column_name"),
                    F.col(col).cast("string").alias("value"), "occurrences")
        )
    return stack_batches(*parts)


RELATIONSHIPS = (
    ("status", "sales_id", "sales", "sales_id"),
    ("customers", "region_id", "regions", "region_id"),
    ("parked_customer", "sales_id", "sales", "sales_id"),
    ("parked_product", "sales_id", "sales", "sales_id"),
    ("customer_sales", "sales_id", "sales", "sales_id"),
    ("customer_sales", "customer_id", "customers", "customer_id"),
    ("product_sales", "sales_id", "customer_sales", "sales_id"),
    ("product_sales", "product_id", "products", "product_id"),
    ("product_sales", "store_id", "stores", "store_id"),
    ("customer_summary", "customer_id", "customers", "customer_id"),
    ("product_summary", "product_id", "products", "product_id"),
)


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows of the run-1 relations whose non-NULL reference has no parent, for eleven relationships."""
    t = _run_one_tables(spark, folder, {name for child, _, parent, _ in RELATIONSHIPS for name in (child, parent)})
    parts = [
        relationship_check(t[c], fk, t[p], pk).agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
            F.lit(f"{c}.{fk}").alias("child"), F.lit(f"{p}.{pk}").alias("parent"), "failures")
        for c, fk, p, pk in RELATIONSHIPS
    ]
    return stack_batches(*parts)


_RUN1_NAMES = {"sales": "s1_sales", "customers": "s1_customers", "products": "s1_products", "status": "s1_status",
               "regions": "region_source", "stores": "store_source", "parked_customer": "s1_parked_customer",
               "parked_product": "s1_parked_product", "customer_sales": "s1_customer_sales",
               "product_sales": "s1_product_sales", "customer_summary": "s1_customer_summary",
               "product_summary": "s1_product_summary"}
CHECK_RELATIONSHIPS_SQL = q.RUN_ONE + "\nUNION ALL ".join(
    f"SELECT '{c}.{fk}' AS child, '{p}.{pk}' AS parent, count(*) AS failures FROM {_RUN1_NAMES[c]} x "
    f"WHERE x.{fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {_RUN1_NAMES[p]} y WHERE y.{pk} = x.{fk})"
    for c, fk, p, pk in RELATIONSHIPS
)
CHECK_ACCEPTED_VALUES_SQL = q.RUN_ONE + "\nUNION ALL ".join(
    [f"SELECT '{rel}' AS relation, '{col}' AS column_name, CAST({col} AS VARCHAR) AS value, count(*) AS occurrences "
     f"FROM {_RUN1_NAMES[rel]} WHERE {col} IS NOT NULL AND {col} NOT IN (true, false) GROUP BY {col}"
     for rel, col, values in ACCEPTED if values == (True, False)]
    + [f"SELECT '{rel}', '{col}', {col}, count(*) FROM {_RUN1_NAMES[rel]} "
       f"WHERE {col} IS NOT NULL AND {col} <> '{values[0]}' GROUP BY {col}"
       for rel, col, values in ACCEPTED if values != (True, False)]
)


def check_sales_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed snapshot-1 sales breaking the quantity, price or discount rules."""
    return sales_rules_check(run_one(spark, folder).c.sales)


CHECK_SALES_RULES_SQL = (
    f"SELECT {q.SALES_COLS} FROM sales_source WHERE quantity <= 0 OR unit_price < 0 OR discount_amount < 0 "
    "OR discount_amount > CAST(quantity AS DECIMAL(18,0)) * unit_price"
)


def _parking_after_run_two(spark: SparkSession, folder: str) -> dict:
    r2 = run_two(spark, folder)
    return {"parked_customer": r2.parked_customer, "parked_product": r2.parked_product}


def check_parking_state(spark: SparkSession, folder: str) -> DataFrame:
    """Run-2 parking rows whose resolution fields contradict each other."""
    parts = [
        parking_state_check(df).select(F.lit(rel).alias("relation"), "sales_id", "is_resolved", "parked_at",
                                       "resolved_at")
        for rel, df in _parking_after_run_two(spark, folder).items()
    ]
    return stack_batches(*parts)


CHECK_PARKING_STATE_SQL = q.BOTH_RUNS + "\nUNION ALL ".join(
    f"SELECT '{rel}' AS relation, sales_id, is_resolved, parked_at, resolved_at FROM s2_{rel} "
    "WHERE (is_resolved AND resolved_at IS NULL) OR (NOT is_resolved AND resolved_at IS NOT NULL) "
    "OR resolved_at < parked_at"
    for rel in ("parked_customer", "parked_product")
)


def check_one_open_row(spark: SparkSession, folder: str) -> DataFrame:
    """Sales with more than one unresolved run-2 parking row per table."""
    parts = [
        open_rows_check(df).select(F.lit(rel).alias("relation"), "sales_id", F.col("open_rows").cast("long"))
        for rel, df in _parking_after_run_two(spark, folder).items()
    ]
    return stack_batches(*parts)


CHECK_ONE_OPEN_ROW_SQL = q.BOTH_RUNS + "\nUNION ALL ".join(
    f"SELECT '{rel}' AS relation, sales_id, count(*) AS open_rows FROM s2_{rel} WHERE NOT is_resolved "
    "GROUP BY sales_id HAVING count(*) > 1"
    for rel in ("parked_customer", "parked_product")
)


def reconcile_customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run-2 customer summary keys missing on either side or differing from a fresh aggregation."""
    r2 = run_two(spark, folder)
    return reconcile_summary(r2.customer_summary, r2.customer_sales, "customer_id")


def reconcile_product_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run-2 product summary keys missing on either side or differing from a fresh aggregation."""
    r2 = run_two(spark, folder)
    return reconcile_summary(r2.product_summary, r2.product_sales, "product_id")


def _reconcile_sql(summary: str, enriched: str, key: str) -> str:
    measures = ("total_orders", "total_quantity", "total_sales_amount", "first_sale_date", "last_sale_date")
    differs = " OR ".join(f"coalesce(a.{m} <> e.{m}, false)" for m in measures)
    return q.BOTH_RUNS + f""", expected AS (
  SELECT {key}, count(DISTINCT sales_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(sum(sales_amount) AS DECIMAL(14,2)) AS total_sales_amount, min(sales_date) AS first_sale_date,
         max(sales_date) AS last_sale_date
  FROM {enriched} GROUP BY {key}
)
SELECT coalesce(a.{key}, e.{key}) AS {key} FROM {summary} a FULL OUTER JOIN expected e ON a.{key} = e.{key}
WHERE a.{key} IS NULL OR e.{key} IS NULL OR {differs}"""


RECONCILE_CUSTOMER_SUMMARY_SQL = _reconcile_sql("s2_customer_summary", "s2_customer_sales", "customer_id")
RECONCILE_PRODUCT_SUMMARY_SQL = _reconcile_sql("s2_product_summary", "s2_product_sales", "product_id")


def compare_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Customer summary of run 1 against run 2: row count, distinct keys, NULLs per column, measure totals."""
    r2 = run_two(spark, folder)
    return profile_comparison(r2.prior.customer_summary, r2.customer_summary, "customer_id")


def _profile_sql(rel: str) -> str:
    metrics = [("row_count", "count(*)"), ("distinct_keys", "count(DISTINCT customer_id)")]
    metrics += [(f"nulls_{c}", f"count(*) FILTER (WHERE {c} IS NULL)") for c in schemas.CUSTOMER_SUMMARY.fieldNames()]
    metrics += [(f"sum_{m}", f"sum({m})") for m in ("total_orders", "total_quantity", "total_sales_amount")]
    return "\nUNION ALL ".join(
        f"SELECT {i} AS pos, '{n}' AS metric, CAST({e} AS DECIMAL(38,2)) AS v FROM {rel}" for i, (n, e) in
        enumerate(metrics)
    )


COMPARE_PROFILES_SQL = q.BOTH_RUNS + f""", old_p AS ({_profile_sql('s1_customer_summary')}),
new_p AS ({_profile_sql('s2_customer_summary')})
SELECT o.metric, o.v AS old_value, n.v AS new_value, o.v IS NOT DISTINCT FROM n.v AS equal
FROM old_p o JOIN new_p n ON o.metric = n.metric ORDER BY o.pos"""


def diff_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Row differences between run-1 and run-2 customer sales, ignoring the load time."""
    r2 = run_two(spark, folder)
    return row_diff(r2.prior.customer_sales, r2.customer_sales, "sales_id")


def _diff_sql(old: str, new: str, labels: tuple, col: str) -> str:
    cols = [c for c in schemas.CUSTOMER_SALES.fieldNames() if c not in ("sales_id", "loaded_at")]
    same = " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in cols)
    return q.BOTH_RUNS + f"""SELECT coalesce(n.sales_id, o.sales_id) AS sales_id,
  CASE WHEN o.sales_id IS NULL THEN '{labels[0]}' WHEN n.sales_id IS NULL THEN '{labels[1]}' ELSE '{labels[2]}' END
    AS {col}
FROM {old} o FULL OUTER JOIN {new} n ON o.sales_id = n.sales_id
WHERE o.sales_id IS NULL OR n.sales_id IS NULL OR NOT ({same})"""


DIFF_ROWS_SQL = _diff_sql("s1_customer_sales", "s2_customer_sales", ("added", "removed", "changed"), "change_type")

DIFF_LABELS = ("only_incremental", "only_full", "values_differ")


def incremental_vs_full_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Where run 2's incremental customer sales differ from a full rebuild of snapshot 2."""
    r2 = run_two(spark, folder)
    full = build_customer_sales(r2.c.sales, r2.c.customers, RUN_2)
    return row_diff(full, r2.customer_sales, "sales_id", labels=DIFF_LABELS, label_column="difference")


INCREMENTAL_VS_FULL_DIFF_SQL = _diff_sql("s2_cs_all", "s2_customer_sales", DIFF_LABELS, "difference")


def grand_total_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Grand total by customer against grand total by product after run 2."""
    r2 = run_two(spark, folder)
    return total_agreement(r2.customer_summary, r2.product_summary)


GRAND_TOTAL_AGREEMENT_SQL = q.BOTH_RUNS + """, t AS (
  SELECT CAST((SELECT sum(total_sales_amount) FROM s2_customer_summary) AS DECIMAL(38,2)) AS customer_total,
         CAST((SELECT sum(total_sales_amount) FROM s2_product_summary) AS DECIMAL(38,2)) AS product_total
)
SELECT customer_total, product_total, CAST(customer_total - product_total AS DECIMAL(38,2)) AS difference FROM t"""


def open_parking_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Open parked sales per reason after run 2: count, oldest sales date, revenue waiting."""
    p = _parking_after_run_two(spark, folder)
    return open_parking(p["parked_customer"], p["parked_product"])


OPEN_PARKING_SUMMARY_SQL = q.BOTH_RUNS + """SELECT rejection_reason, count(*) AS open_rows,
  min(sales_date) AS oldest_sales_date,
  CAST(sum(CAST(quantity AS DECIMAL(18,0)) * unit_price - discount_amount) AS DECIMAL(38,2)) AS open_amount
FROM (SELECT * FROM s2_parked_customer UNION ALL SELECT * FROM s2_parked_product)
WHERE NOT is_resolved GROUP BY rejection_reason"""


def parking_age_report(spark: SparkSession, folder: str) -> DataFrame:
    """Open parked sales per reason and days waiting after run 2, to see which missing lookups block revenue longest."""
    p = _parking_after_run_two(spark, folder)
    return parking_ages({"customer_id": p["parked_customer"], "product_id": p["parked_product"]}, RUN_2[:10])


PARKING_AGE_REPORT_SQL = q.BOTH_RUNS + """, parked AS (
  SELECT *, customer_id AS missing_key FROM s2_parked_customer WHERE NOT is_resolved
  UNION ALL SELECT *, product_id AS missing_key FROM s2_parked_product WHERE NOT is_resolved)
SELECT rejection_reason, CASE WHEN sales_date IS NULL THEN 'unknown' WHEN DATE '2026-07-16' - sales_date <= 7 THEN '0-7'
    WHEN DATE '2026-07-16' - sales_date <= 30 THEN '8-30' WHEN DATE '2026-07-16' - sales_date <= 90 THEN '31-90'
    WHEN DATE '2026-07-16' - sales_date <= 365 THEN '91-365' ELSE 'over 365' END AS days_waiting,
  count(*) AS open_rows, count(DISTINCT missing_key) AS missing_keys,
  CAST(sum(CAST(quantity AS DECIMAL(18,0)) * unit_price - discount_amount) AS DECIMAL(38,2)) AS open_amount
FROM parked GROUP BY ALL"""


def parking_resolution_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per reason: sales newly parked, resolved, reopened or still open between run 1 and run 2."""
    r2 = run_two(spark, folder)
    return resolution_summary([(r2.prior.parked_customer, r2.parked_customer),
                               (r2.prior.parked_product, r2.parked_product)])


PARKING_RESOLUTION_SUMMARY_SQL = q.BOTH_RUNS + "\nUNION ALL ".join(
    f"""SELECT coalesce(a.rejection_reason, b.rejection_reason) AS rejection_reason,
  count(*) FILTER (WHERE b.sales_id IS NULL AND a.sales_id IS NOT NULL AND NOT a.is_resolved) AS newly_parked,
  count(*) FILTER (WHERE b.sales_id IS NOT NULL AND NOT b.is_resolved AND a.is_resolved) AS newly_resolved,
  count(*) FILTER (WHERE b.sales_id IS NOT NULL AND b.is_resolved AND NOT a.is_resolved) AS reopened,
  count(*) FILTER (WHERE b.sales_id IS NOT NULL AND NOT b.is_resolved AND NOT a.is_resolved) AS still_open,
  count(a.sales_id) AS total_rows
FROM s1_{rel} b FULL OUTER JOIN s2_{rel} a ON a.sales_id = b.sales_id
GROUP BY coalesce(a.rejection_reason, b.rejection_reason)"""
    for rel in ("parked_customer", "parked_product")
)


def missed_late_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Changed or new sales run 2 did not pick up because their stamp fell outside the sales window."""
    r2 = run_two(spark, folder)
    start = r2.window("sales")[0]
    delivered = read_raw(spark, folder, "sales_updates").select("sales_id")
    late = restrict_to_keys(r2.c.sales, delivered, "sales_id").where(
        F.col("source_updated_at").isNull() | (F.col("source_updated_at") <= ts_literal(start))
    )
    missed = late.join(r2.affected_customer_sales, "sales_id", "left_anti")
    known = snapshot1(spark, folder).sales.select(F.col("sales_id").alias("_known"), F.lit(True).alias("_seen"))
    return missed.join(known, F.col("sales_id") == F.col("_known"), "left").select(
        "sales_id", "source_updated_at", F.col("_seen").isNull().alias("is_new")
    )


MISSED_LATE_SALES_SQL = q.BOTH_RUNS + """SELECT s.sales_id, s.source_updated_at,
  NOT EXISTS (SELECT 1 FROM sales_source o WHERE o.sales_id = s.sales_id) AS is_new
FROM s2_sales s, w_sales
WHERE s.sales_id IN (SELECT sales_id FROM sales_updates)
  AND (s.source_updated_at IS NULL OR s.source_updated_at <= ws)
  AND s.sales_id NOT IN (SELECT sales_id FROM aff_customer)"""


def source_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The 44 declared checks on the five snapshot-1 sources, one verdict each."""
    return run_suite(_snapshot1_tables(spark, folder), source_suite())


def _source_checks_sql() -> str:
    parts = []
    for chk in source_suite():
        table = SOURCE_TABLES[chk.relation]
        if chk.kind == "not_null":
            n = f"(SELECT count(*) FROM {table} WHERE {chk.column} IS NULL)"
        elif chk.kind == "unique":
            n = (f"(SELECT count(*) FROM (SELECT {chk.column} FROM {table} WHERE {chk.column} IS NOT NULL "
                 f"GROUP BY {chk.column} HAVING count(*) > 1))")
        else:
            n = (f"(SELECT count(*) FROM {table} WHERE quantity <= 0 OR unit_price < 0 OR discount_amount < 0 "
                 "OR discount_amount > CAST(quantity AS DECIMAL(18,0)) * unit_price)")
        parts.append(f"SELECT '{chk.name}' AS check_name, CASE WHEN {n} = 0 THEN 'pass' ELSE 'fail' END AS status, "
                     f"{n} AS failures")
    return "\nUNION ALL ".join(parts)


SOURCE_CHECKS_SQL = _source_checks_sql()


def store_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Write each failing source check's violating rows to its own audit table; report rows stored."""
    tables = _snapshot1_tables(spark, folder)
    return store_suite_failures(tables, source_suite(), new_work_dir(spark, "store_failures"))


STORE_FAILURES_SQL = (
    f"SELECT check_name, failures AS stored_rows FROM ({SOURCE_CHECKS_SQL}) WHERE failures > 0"
)


def run_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The whole declared suite of 151 checks after run 2, over its stored relations and snapshot-2 sources."""
    from ledgerflow.plans.run_jobs import two_runs

    _, _, second = two_runs(spark, folder, "run_checks")
    return second.checks


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 of run-1 product-sales line amounts per store, with exact line counts."""
    return amount_quantiles(run_one(spark, folder).product_sales)
