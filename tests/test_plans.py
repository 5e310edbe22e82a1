"""Plan checks: window filters reach the scan, no Python UDF, no cartesian product, hot keys pre-aggregated."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow.operators.changes import changed_keys, keys_in_window, latest_versions
from ledgerflow.operators.conform import conform_sales
from ledgerflow.operators.summaries import customer_summary
from ledgerflow.plans import build_jobs, check_jobs, source_jobs
from ledgerflow.session import stored_once
from ledgerflow.sources.tables import read_raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_is_pushed_to_the_scan(spark, sf_small):
    sales = conform_sales(read_raw(spark, sf_small, "sales_source"))
    plan = _plan(changed_keys(sales, "sales_id", "2026-06-01T00:00:00Z", "2026-07-01T00:00:00Z"))
    assert "PushedFilters: [IsNotNull(source_updated_at), GreaterThan(source_updated_at" in plan
    assert "ReadSchema: struct<sales_id:bigint,source_updated_at:timestamp>" in plan


def test_latest_versions_aggregates_partially(spark, sf_small):
    plan = _plan(latest_versions(read_raw(spark, sf_small, "sales_updates"), "sales_id"))
    assert "partial_max" in plan


def test_no_python_udf_or_cartesian_in_jobs(spark, sf_small):
    for job in (build_jobs.incremental_customer_sales, build_jobs.incremental_product_summary,
                build_jobs.incremental_parked_customer, check_jobs.source_checks, source_jobs.sales_status):
        df = job(spark, sf_small)
        text = df._jdf.queryExecution().optimizedPlan().toString() + _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                    "PythonUDF"):
            assert bad not in text, (job.__name__, bad)


def test_summary_adds_up_before_it_shuffles(spark, sf_small):
    plan = _plan(customer_summary(build_jobs.customer_sales_full(spark, sf_small), "2026-07-01T00:00:00Z"))
    below_first_exchange = plan[plan.rindex("Exchange hashpartitioning"):]
    assert "partial_sum(quantity" in below_first_exchange and "Join" not in plan


def test_hot_customer_is_split_in_semi_join(spark):
    sales = spark.range(40_000).select(F.col("id").alias("sales_id"), F.when(F.col("id") % 4 > 0, 7).otherwise(F.col("id")).alias("customer_id"))
    changed = spark.createDataFrame([(7, "2026-06-02"), (8, "2026-06-02"), (9, "2026-01-01")], "customer_id long, day string")
    changed = changed.select("customer_id", F.to_timestamp("day").alias("source_updated_at"))
    keys = keys_in_window(changed, "customer_id", "2026-06-01T00:00:00Z", "2026-07-01T00:00:00Z")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10000",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = sales.repartition(16).join(keys, "customer_id", "left_semi")
        assert joined.count() == joined.select("sales_id").distinct().count() == 30_001
        joined.collect()
        assert "skew=true" in _plan(joined)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_parking_refresh_is_one_full_outer_join(spark, sf_small):
    from ledgerflow.operators.conform import conform_customers
    from ledgerflow.operators.parking import park_missing_customer

    sales = conform_sales(read_raw(spark, sf_small, "sales_source"))
    customers = conform_customers(read_raw(spark, sf_small, "customer_source"))
    previous = park_missing_customer(sales, customers, None, "2026-07-01T00:00:00Z")
    plan = park_missing_customer(sales, customers, previous, "2026-07-16T00:00:00Z")._jdf.queryExecution() \
        .optimizedPlan().toString()
    assert plan.count("FullOuter") == 1
    assert "Cross" not in plan


def test_parking_refresh_shuffles_no_sales_it_does_not_need(spark, sf_small):
    from ledgerflow.operators.parking import park_missing_customer

    sales, customers = read_raw(spark, sf_small, "sales_source"), read_raw(spark, sf_small, "customer_source")
    previous = stored_once(park_missing_customer(sales, customers, None, "2026-07-01T00:00:00Z"), "previous")
    plan = _plan(park_missing_customer(sales, customers, previous, "2026-07-16T00:00:00Z"))
    sales_side = plan[plan.index("FullOuter"):]
    sales_side = sales_side[sales_side.index("Exchange hashpartitioning"):sales_side.index("FileScan")]
    # Below the only shuffle, all sales meet the missing and the parked keys where they are, and few remain.
    assert sales_side.count("Exchange hashpartitioning") == 1 and sales_side.count("BroadcastHashJoin") == 2
    assert "Filter (is_missing_customer" in sales_side
