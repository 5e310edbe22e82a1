"""What moves between tasks: keys and sums, not whole sales."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow.operators import changes
from ledgerflow.operators.lookups import lookup_flags, lookup_status, with_known_key
from ledgerflow.operators.parking import park_missing_customer
from ledgerflow.operators.profiles import compare_profiles, diff_rows
from ledgerflow.operators.summaries import customer_summary
from ledgerflow.plans import build_jobs
from ledgerflow.plans.runs import SalesPipeline
from ledgerflow.schemas import CUSTOMERS, SALES
from ledgerflow.session import stored_once
from ledgerflow.sources.tables import read_raw
from tests import scenario as sc
from tests.test_plans import _plan


def test_summary_moves_only_keys_of_single_sales(spark):
    rows = spark.range(6).select(
        F.when(F.col("id") < 4, 7).cast("long").alias("customer_id"), F.expr("nullif(id div 2, 1)").alias("sales_id"),
        F.lit("A B").alias("customer_name"), F.lit("a@b.example").alias("customer_email"), F.lit(1).alias("region_id"),
        F.lit(2).alias("quantity"), F.lit("1.50").cast("decimal(12,2)").alias("sales_amount"), F.to_date(F.lit("2026-03-01")).alias("sales_date"))
    summary = customer_summary(rows, sc.T1)
    # Line 0 comes twice, a line without a key counts as none, and sums take in every row.
    found = {r["customer_id"]: (r["total_orders"], r["total_quantity"], str(r["total_sales_amount"]), r["customer_name"]) for r in summary.collect()}
    assert found == {7: (1, 8, "6.00", "A B"), None: (1, 4, "3.00", "A B")}
    by_line = [line for line in _plan(summary).splitlines() if "HashAggregate(keys=[customer_id" in line and ", sales_id" in line.split("]")[0]]
    assert by_line and not any("max(" in line or "sum(" in line for line in by_line)


def test_summary_groups_no_lines_where_none_repeats(spark, sf_small):
    summary = customer_summary(build_jobs.customer_sales_full(spark, sf_small), sc.T1)
    assert "count(1)" not in _plan(summary)


def test_lookup_flags_are_found_without_moving_sales(spark, sf_small):
    sales = spark.createDataFrame([(1, 7, 1), (2, 8, 1), (3, 9, 2), (4, None, None)], "sales_id long, customer_id long, product_id long")
    sales = sales.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in SALES if f.name not in sales.columns])
    customers = spark.createDataFrame([(7,), (9,), (9,), (None,)], "customer_id long")
    customers = customers.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in CUSTOMERS if f.name != "customer_id"])
    products = spark.createDataFrame([(1,), (1,), (3,)], "product_id long")
    flags = lookup_flags(sales, customers, products)
    assert sorted(flags.collect()) == sorted(lookup_status(sales, customers, products).select(*flags.columns).collect())
    assert flags.count() == 7
    raw = [read_raw(spark, sf_small, name) for name in ("sales_source", "customer_source", "product_source")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # less than the customers, more than the repeated keys
    try:
        assert "Exchange hashpartitioning" not in _plan(lookup_flags(*raw))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_known_keys_are_joined_without_moving_sales(spark, sf_small):
    sales = spark.createDataFrame([(1, 7), (2, 8), (3, 9), (4, None)], "sales_id long, customer_id long")
    customers = spark.createDataFrame([(7,), (9,), (9,), (None,)], "customer_id long")
    assert sorted(r["sales_id"] for r in with_known_key(sales, customers, "customer_id").collect()) == [1, 3, 3]
    plan = _plan(with_known_key(read_raw(spark, sf_small, "sales_source"), read_raw(spark, sf_small, "customer_source"), "customer_id"))
    assert "Exchange hashpartitioning" not in plan


def test_first_parking_moves_no_sales(spark, sf_small):
    sales, customers = read_raw(spark, sf_small, "sales_source"), stored_once(read_raw(spark, sf_small, "customer_source"), "customers")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # less than the customers, more than the missing keys
    try:
        assert "Exchange hashpartitioning" not in _plan(park_missing_customer(sales, customers, None, sc.T1))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_run_reads_each_merged_table_once_and_keeps_nothing(spark, tmp_path, monkeypatch):
    pipe = SalesPipeline(spark, str(tmp_path), suite=[])
    pipe.full_refresh(sc.snapshot_1(spark), sc.T1, sc.control(spark))
    kept = []
    monkeypatch.setattr(pipe, "_release", lambda release=pipe._release: (kept.extend(df.storageLevel.useDisk for df in pipe._kept), release()))
    run = pipe.incremental(sc.snapshot_2(spark), sc.T2, control=sc.control(spark))
    assert kept == [True, True] and not pipe._kept
    assert "Join" not in _plan(run.relations) and run.relations.count() == 6


def test_comparison_moves_fingerprints_and_sees_every_difference(spark, sf_small):
    old = spark.createDataFrame([(1, "x", None), (2, "x", "y"), (3, None, None), (4, "a", "b"), (None, "n", None)], "id long, a string, b string")
    new = spark.createDataFrame([(1, None, "x"), (2, "x", "y"), (3, None, None), (5, "a", "b")], "id long, a string, b string")
    assert sorted(((r["id"] or 0, r["change_type"]) for r in diff_rows(old, new, "id").collect())) == [(0, "removed"), (1, "changed"), (4, "removed"), (5, "added")]
    sales = read_raw(spark, sf_small, "sales_source")
    assert "order_number" not in _plan(diff_rows(sales, sales, "sales_id")).split("Exchange")[0]


def test_profile_counts_distinct_keys_without_grouping_them_all(spark):
    twice = spark.createDataFrame([(1,), (1,), (1,), (2,), (2,), (None,), (90_000,)], "id long")
    found = {r["metric"]: (r["old_value"], r["new_value"], r["equal"]) for r in compare_profiles(twice, twice.distinct(), "id", ["id"]).collect()}
    assert found == {"row_count": (7, 4, False), "distinct_keys": (3, 3, True), "nulls_id": (1, 1, True), "sum_id": (90_007, 90_003, False)}
    plan = _plan(compare_profiles(spark.range(9), spark.range(9), "id", []))
    assert "keys=[id" not in plan


def test_row_changes_move_fingerprints_and_build_only_what_differs(spark, monkeypatch):
    current = spark.createDataFrame([(1, "x", 0), (2, "x", 0), (3, None, 0), (4, "a", 0), (None, "n", 0)], "id long, text string, loaded int")
    source = spark.createDataFrame([(1, "x"), (2, None), (3, None), (5, "b"), (5, "c"), (None, "n")], "id long, text string")
    compared, built = [], []

    def build(rows):
        built.append(rows)
        return rows.withColumn("loaded", F.lit(9))

    monkeypatch.setattr(changes, "stored_once", lambda df, label: compared.append(_plan(df)) or stored_once(df, label))
    found = changes.row_changes(current, source, build, "id", ignore=("loaded",))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (2, None, 9, "changed"), (5, "b", 9, "added"), (5, "c", 9, "added"), (4, None, None, "removed"),
        (None, "n", 9, "added"), (None, None, None, "removed")], key=str)
    assert "text" not in "".join(line for line in compared[0].splitlines() if "Join" in line)
    assert sorted(row["id"] or 0 for row in built[1].collect()) == [0, 2, 5, 5]


def test_merged_sales_are_not_written_again(spark, sf_small):
    for relation in ("customer_sales", "product_sales"):
        run = build_jobs.run_two(spark, sf_small)
        files = getattr(run, relation).inputFiles()
        assert any("/run_one-" in file for file in files) and not any("/run_two-" in file for file in files)
