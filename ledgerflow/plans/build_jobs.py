"""Jobs building the pipeline relations of the two standard runs.

Run 1 is a full refresh of snapshot 1 at ``RUN_1``; run 2 is an incremental
run over snapshot 2 at ``RUN_2`` with the windows captured from the control
table.  A job builds and stores just the relations that its result needs;
``SalesPipeline`` runs, checks and publishes all of them.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import ts_literal
from ledgerflow.operators.changes import affected_keys, dimension_impact, keys_in_window, recovered_keys
from ledgerflow.operators.enrich import (
    customer_sales_full as build_customer_sales,
    customer_sales_incremental,
    product_sales_full as build_product_sales,
    product_sales_incremental,
)
from ledgerflow.operators.parking import park_missing_customer as park_customer
from ledgerflow.operators.parking import park_missing_product as park_product
from ledgerflow.operators.summaries import customer_summary as summarise_customers
from ledgerflow.operators.summaries import product_summary as summarise_products
from ledgerflow.operators.summaries import restated_months
from ledgerflow.operators.watermarks import capture_windows
from ledgerflow.plans import sql_fragments as q
from ledgerflow.plans.inputs import KEYS, PIPELINE, RUN_1, RUN_2, conformed1, conformed2, control_table
from ledgerflow.plans.runs import SOURCE_NAMES, STORED_SCHEMAS, Conformed, concurrently, store_relation
from ledgerflow.session import new_work_dir


class _Relations:
    """The relations of one run; each is built, stored and read back on first use."""

    run_ts: str

    def __init__(self, spark: SparkSession, folder: str, label: str, c: Conformed):
        self.spark, self.folder, self.c = spark, folder, c
        self._dest = new_work_dir(spark, label)

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        return store_relation(df, name, f"{self._dest}/{name}")

    @cached_property
    def customer_summary(self) -> DataFrame:
        return self._stored("customer_summary", summarise_customers(self.customer_sales, self.run_ts))

    @cached_property
    def product_summary(self) -> DataFrame:
        return self._stored("product_summary", summarise_products(self.product_sales, self.run_ts))


class RunOne(_Relations):
    """The full-refresh relations of snapshot 1."""

    run_ts = RUN_1

    @cached_property
    def parked_customer(self) -> DataFrame:
        return self._stored("parked_customer", park_customer(self.c.sales, self.c.customers, None, RUN_1))

    @cached_property
    def parked_product(self) -> DataFrame:
        return self._stored("parked_product", park_product(self.c.sales, self.c.products, None, RUN_1))

    @cached_property
    def customer_sales(self) -> DataFrame:
        return self._stored("customer_sales", build_customer_sales(self.c.sales, self.c.customers, RUN_1))

    @cached_property
    def product_sales(self) -> DataFrame:
        return self._stored("product_sales", build_product_sales(self.c.sales, self.c.customers, self.c.products, RUN_1))


class RunTwo(_Relations):
    """The incremental relations of snapshot 2 over run 1's; windows are captured for the sources that need one.

    Of the enriched sales only the merged rows are written, and readers put them over run 1's table.
    """

    run_ts = RUN_2

    def __init__(self, *args):
        super().__init__(*args)
        self._bounds: dict[str, tuple[int, int]] = {}

    @cached_property
    def prior(self) -> RunOne:
        return run_one(self.spark, self.folder)

    def prepared(self, *sources: str, prior: tuple[str, ...] = (), parked: tuple[str, ...] = ()) -> RunTwo:
        """Store what a relation is built from, side by side where one thing doesn't need the other.

        First the ``sources``, then run 1's relations and the windows of the
        stored sources, then run 2's parking tables.
        """
        _together((self.c, SOURCE_NAMES[source]) for source in sources)
        with ThreadPoolExecutor(1) as windows:
            captured = windows.submit(self._captured, sources)
            _together((self.prior, name) for name in (*prior, *parked))
            self._bounds = captured.result()
        _together((self, name) for name in parked)
        return self

    def _captured(self, sources: tuple[str, ...]) -> dict[str, tuple[int, int]]:
        stored = {source: getattr(self.c, SOURCE_NAMES[source]) for source in sources}
        return capture_windows(control_table(self.spark, self.folder), PIPELINE, stored).bounds

    def window(self, source: str) -> tuple[int, int]:
        """Start and end of a source's window; the end comes from its stored snapshot."""
        if source not in self._bounds:
            self._bounds |= self._captured((source,))
        return self._bounds[source]

    def _changed(self, source: str) -> DataFrame:
        name = SOURCE_NAMES[source]
        return keys_in_window(getattr(self.c, name), KEYS[name], *self.window(source))

    @cached_property
    def changed_sales(self) -> DataFrame:
        return self._changed("sales")

    @cached_property
    def changed_customers(self) -> DataFrame:
        return self._changed("customer")

    @cached_property
    def changed_products(self) -> DataFrame:
        return self._changed("product")

    @cached_property
    def parked_customer(self) -> DataFrame:
        return self._stored("parked_customer",
                            park_customer(self.c.sales, self.c.customers, self.prior.parked_customer, RUN_2))

    @cached_property
    def parked_product(self) -> DataFrame:
        return self._stored("parked_product",
                            park_product(self.c.sales, self.c.products, self.prior.parked_product, RUN_2))

    @property
    def customer_impact(self) -> DataFrame:
        return dimension_impact(self.c.sales, self.changed_customers, "customer_id")

    @property
    def product_impact(self) -> DataFrame:
        return dimension_impact(self.c.sales, self.changed_products, "product_id")

    @property
    def recovered_customers(self) -> DataFrame:
        return recovered_keys(self.parked_customer, self.changed_customers, "customer_id")

    @property
    def recovered_products(self) -> DataFrame:
        return recovered_keys(self.parked_product, self.changed_products, "product_id")

    @property
    def affected_customer_sales(self) -> DataFrame:
        return affected_keys(self.changed_sales, self.customer_impact, self.recovered_customers)

    @property
    def affected_product_sales(self) -> DataFrame:
        return affected_keys(self.changed_sales, self.customer_impact, self.product_impact,
                             self.recovered_customers, self.recovered_products)

    @cached_property
    def customer_sales(self) -> DataFrame:
        merged = customer_sales_incremental(self.prior.customer_sales, self.c.sales, self.c.customers,
                                            self.affected_customer_sales, RUN_2)
        return merged.select(*STORED_SCHEMAS["customer_sales"].fieldNames())

    @cached_property
    def product_sales(self) -> DataFrame:
        merged = product_sales_incremental(self.prior.product_sales, self.c.sales, self.c.customers, self.c.products,
                                           self.affected_product_sales, RUN_2)
        return merged.select(*STORED_SCHEMAS["product_sales"].fieldNames())


def _together(properties: Iterable[tuple[object, str]]) -> None:
    """Evaluate cached properties, given as (object, name), at the same time."""
    tasks = {name: partial(getattr, owner, name) for owner, name in properties}
    if tasks:
        concurrently(tasks)


def run_one(spark: SparkSession, folder: str) -> RunOne:
    """The full-refresh relations of snapshot 1 at ``RUN_1``."""
    return RunOne(spark, folder, "run_one", conformed1(spark, folder))


def run_two(spark: SparkSession, folder: str) -> RunTwo:
    """Run 2's relations: snapshot 2 at ``RUN_2`` over run 1's state and the captured windows."""
    return RunTwo(spark, folder, "run_two", conformed2(spark, folder))


# -- run 1 -------------------------------------------------------------------


def park_missing_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh: every snapshot-1 sale whose customer is missing, parked at run 1."""
    return run_one(spark, folder).parked_customer


def park_missing_product(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh: every snapshot-1 sale whose product is missing, parked at run 1."""
    return run_one(spark, folder).parked_product


def customer_sales_full(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of customer sales: sales with a customer, name, email, region, amount, load time."""
    return run_one(spark, folder).customer_sales


def product_sales_full(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of product sales: sales with customer and product, name, category, store, amount."""
    return run_one(spark, folder).product_sales


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime sales per customer after run 1."""
    return run_one(spark, folder).customer_summary


def product_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime sales per product after run 1."""
    return run_one(spark, folder).product_summary


PARK_MISSING_CUSTOMER_SQL = q.RUN_ONE + "SELECT * FROM s1_parked_customer"
PARK_MISSING_PRODUCT_SQL = q.RUN_ONE + "SELECT * FROM s1_parked_product"
CUSTOMER_SALES_FULL_SQL = q.RUN_ONE + "SELECT * FROM s1_customer_sales"
PRODUCT_SALES_FULL_SQL = q.RUN_ONE + "SELECT * FROM s1_product_sales"
CUSTOMER_SUMMARY_SQL = q.RUN_ONE + "SELECT * FROM s1_customer_summary"
PRODUCT_SUMMARY_SQL = q.RUN_ONE + "SELECT * FROM s1_product_summary"

# -- run 2 -------------------------------------------------------------------


def _with_customer_sales(spark: SparkSession, folder: str) -> RunTwo:
    return run_two(spark, folder).prepared("sales", "customer", prior=("customer_sales",), parked=("parked_customer",))


def _with_product_sales(spark: SparkSession, folder: str) -> RunTwo:
    return run_two(spark, folder).prepared(*SOURCE_NAMES, prior=("product_sales",), parked=("parked_customer", "parked_product"))


def incremental_parked_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer parking after run 2: new misses parked, recovered sales resolved, lost ones reopened."""
    return run_two(spark, folder).parked_customer


def incremental_parked_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product parking after run 2."""
    return run_two(spark, folder).parked_product


def customer_dimension_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of any age pointing at a customer changed inside the customer window."""
    return run_two(spark, folder).customer_impact


def product_dimension_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of any age pointing at a product changed inside the product window."""
    return run_two(spark, folder).product_impact


def recovered_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Parked sales whose missing customer changed inside the customer window."""
    return run_two(spark, folder).recovered_customers


def recovered_product_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Parked sales whose missing product changed inside the product window."""
    return run_two(spark, folder).recovered_products


def affected_customer_sales_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Sales the customer-sales merge recomputes: changed sales, changed customers, recovered sales."""
    return run_two(spark, folder).prepared("sales", "customer", parked=("parked_customer",)).affected_customer_sales


def affected_product_sales_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Sales the product-sales merge recomputes, from five triggers."""
    return run_two(spark, folder).prepared(*SOURCE_NAMES, parked=("parked_customer", "parked_product")).affected_product_sales


def incremental_customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Customer sales after run 2: affected sales merged, untouched rows keep their load time."""
    return _with_customer_sales(spark, folder).customer_sales


def incremental_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Product sales after run 2."""
    return _with_product_sales(spark, folder).product_sales


def incremental_customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Customer summary rebuilt after run 2, stale merged rows included."""
    return _with_customer_sales(spark, folder).customer_summary


def incremental_product_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Product summary rebuilt after run 2."""
    return _with_product_sales(spark, folder).product_summary


def restated_months_report(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue that run 2 restated in customer sales, by month and cause."""
    run = _with_customer_sales(spark, folder)
    merged = run.customer_sales.where(F.col("loaded_at") == ts_literal(RUN_2))
    return restated_months(run.prior.customer_sales, merged, run.prior.parked_customer)


RESTATED_MONTHS_REPORT_SQL = q.BOTH_RUNS + """, compared AS (
  SELECT o.sales_id IS NOT NULL AS known, n.sales_id IN (SELECT sales_id FROM s1_parked_customer) AS parked,
    CAST(date_trunc('month', n.sales_date) AS DATE) AS new_month, CAST(date_trunc('month', o.sales_date) AS DATE) AS old_month,
    n.sales_amount AS new_amount, o.sales_amount AS old_amount
  FROM s2_customer_sales n LEFT JOIN s1_customer_sales o ON o.sales_id = n.sales_id),
restated AS (SELECT *, CASE WHEN known THEN 'changed' WHEN parked THEN 'recovered' ELSE 'new' END AS cause FROM compared
  WHERE NOT known OR new_month IS DISTINCT FROM old_month OR new_amount IS DISTINCT FROM old_amount),
entries AS (
  SELECT new_month AS sales_month, cause, coalesce(new_amount, 0) - CASE WHEN known AND new_month IS NOT DISTINCT FROM old_month THEN coalesce(old_amount, 0) ELSE 0 END AS change FROM restated
  UNION ALL
  SELECT old_month, cause, -coalesce(old_amount, 0) FROM restated WHERE known AND new_month IS DISTINCT FROM old_month)
SELECT sales_month, cause, count(*) AS sale_lines, CAST(sum(change) AS DECIMAL(38,2)) AS amount_change FROM entries GROUP BY ALL"""

INCREMENTAL_PARKED_CUSTOMER_SQL = q.BOTH_RUNS + "SELECT * FROM s2_parked_customer"
INCREMENTAL_PARKED_PRODUCT_SQL = q.BOTH_RUNS + "SELECT * FROM s2_parked_product"
CUSTOMER_DIMENSION_IMPACT_SQL = q.BOTH_RUNS + "SELECT sales_id FROM cust_impact"
PRODUCT_DIMENSION_IMPACT_SQL = q.BOTH_RUNS + "SELECT sales_id FROM prod_impact"
RECOVERED_CUSTOMER_KEYS_SQL = q.BOTH_RUNS + "SELECT sales_id FROM rec_customer"
RECOVERED_PRODUCT_KEYS_SQL = q.BOTH_RUNS + "SELECT sales_id FROM rec_product"
AFFECTED_CUSTOMER_SALES_KEYS_SQL = q.BOTH_RUNS + "SELECT sales_id FROM aff_customer"
AFFECTED_PRODUCT_SALES_KEYS_SQL = q.BOTH_RUNS + "SELECT sales_id FROM aff_product"
INCREMENTAL_CUSTOMER_SALES_SQL = q.BOTH_RUNS + "SELECT * FROM s2_customer_sales"
INCREMENTAL_PRODUCT_SALES_SQL = q.BOTH_RUNS + "SELECT * FROM s2_product_sales"
INCREMENTAL_CUSTOMER_SUMMARY_SQL = q.BOTH_RUNS + "SELECT * FROM s2_customer_summary"
INCREMENTAL_PRODUCT_SUMMARY_SQL = q.BOTH_RUNS + "SELECT * FROM s2_product_summary"
