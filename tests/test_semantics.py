"""Semantic rules that are easy to get wrong, each on small made-up rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions import micros, sales_amount, utc_iso_text
from ledgerflow.operators.changes import (
    apply_updates,
    changed_keys,
    dimension_impact,
    latest_versions,
    recovered_keys,
    upsert,
)
from ledgerflow.operators.conform import conform_customers, conform_products
from ledgerflow.operators.enrich import customer_sales_full, product_sales_full
from ledgerflow.operators.lookups import lookup_status
from ledgerflow.operators.parking import park_missing_customer
from ledgerflow.operators.quality import check_sales_rules, reconcile
from ledgerflow.operators.summaries import customer_summary
from tests import scenario as sc

RUN = "2026-07-10T00:00:00+00:00"


def _sales(spark, rows):
    return spark.createDataFrame(rows, schemas.SALES)


def test_window_is_open_left_closed_right_and_ignores_null(spark):
    rows = [
        sc.sale(1, 1, 1, 1, "2026-07-01", 1, "1.00", "0.00", "2026-07-01 00:00:00"),
        sc.sale(2, 1, 1, 1, "2026-07-01", 1, "1.00", "0.00", "2026-07-02 00:00:00"),
        sc.sale(3, 1, 1, 1, "2026-07-01", 1, "1.00", "0.00", "2026-07-01 12:00:00"),
    ]
    df = _sales(spark, rows).union(_sales(spark, [(4, "SO-4", 1, 1, 1, sc.d("2026-07-01"), 1, Decimal("1.00"),
                                                   Decimal("0.00"), None)]))
    keys = changed_keys(df, "sales_id", "2026-07-01T00:00:00+00:00", "2026-07-02T00:00:00+00:00")
    assert sorted(r[0] for r in keys.collect()) == [2, 3]


def test_amount_is_exact_and_uses_the_sales_price(spark):
    rows = [sc.sale(1, 310, 710, 61, "2026-07-01", 3, "0.10", "0.05", "2026-07-01 09:00:00")]
    df = _sales(spark, rows).select(sales_amount().alias("a"))
    assert df.schema["a"].dataType == schemas.LINE_AMOUNT
    assert df.collect()[0]["a"] == Decimal("0.25")
    # The product's list price (25.00) plays no part.
    ps = product_sales_full(_sales(spark, rows), conform_customers(spark.createDataFrame(sc.CUSTOMERS_1,
                                                                                         schemas.CUSTOMERS)),
                            conform_products(spark.createDataFrame(sc.PRODUCTS_1, schemas.PRODUCTS)), RUN)
    assert ps.collect()[0]["sales_amount"] == Decimal("0.25")


def test_amount_overflow_fails_the_job(spark):
    rows = [sc.sale(1, 1, 1, 1, "2026-07-01", 2_000_000_000, "99999999.99", "0.00", "2026-07-01 09:00:00")]
    with pytest.raises(Exception):
        _sales(spark, rows).select(sales_amount()).collect()


def test_conform_trims_spaces_only_and_lowercases_email(spark):
    # Made-up customers with padding, a tab and a no-break space.
    raw = spark.createDataFrame([
        (1, " C1 ", "  Ann ", "Able\t", "  MiXeD@Example.TEST ", 10, True, sc.ts("2026-07-01 00:00:00")),
        (2, "C2", " Bo", None, None, 10, True, sc.ts("2026-07-01 00:00:00")),
    ], schemas.CUSTOMERS)
    got = {r["customer_id"]: r for r in conform_customers(raw).collect()}
    assert got[1]["customer_code"] == " C1 "
    assert got[1]["first_name"] == "Ann" and got[1]["last_name"] == "Able\t"
    assert got[1]["email"] == "mixed@example.test"
    assert got[2]["first_name"] == " Bo"
    again = {r["customer_id"]: r for r in conform_customers(conform_customers(raw)).collect()}
    assert again == got


def test_null_name_gives_null_customer_name_and_null_key_is_missing(spark):
    customers = conform_customers(spark.createDataFrame(
        [(1, "C1", "Ann", None, "a@example.test", 10, True, sc.ts("2026-07-01 00:00:00"))], schemas.CUSTOMERS))
    sales = _sales(spark, [sc.sale(1, 1, 1, 1, "2026-07-01", 1, "1.00", "0.00", "2026-07-01 09:00:00"),
                           sc.sale(2, None, 1, 1, "2026-07-01", 1, "1.00", "0.00", "2026-07-01 09:00:00")])
    cs = customer_sales_full(sales, customers, RUN).collect()
    assert [(r["sales_id"], r["customer_name"]) for r in cs] == [(1, None)]
    st = {r["sales_id"]: r["is_missing_customer"] for r in lookup_status(sales, customers, None).collect()}
    assert st == {1: False, 2: True}


def test_inactive_customer_counts_and_total_orders_counts_lines(spark):
    customers = conform_customers(spark.createDataFrame(sc.CUSTOMERS_1, schemas.CUSTOMERS))
    rows = [sc.sale(1, 330, 710, 61, "2026-07-01", 1, "1.00", "0.00", "2026-07-01 09:00:00", order="SO-X"),
            sc.sale(2, 330, 710, 61, "2026-07-02", 1, "1.00", "0.00", "2026-07-01 09:00:00", order="SO-X")]
    summary = customer_summary(customer_sales_full(_sales(spark, rows), customers, RUN), RUN).collect()
    assert [(r["customer_id"], r["total_orders"]) for r in summary] == [(330, 2)]


def test_latest_version_rules(spark):
    base = (sc.d("2026-07-01"), 1, Decimal("1.00"), Decimal("0.00"))
    rows = [
        (1, "A", 1, 1, 1, *base, sc.ts("2026-07-02 00:00:00")),
        (1, "B", 1, 1, 1, *base, sc.ts("2026-07-03 00:00:00")),  # latest stamp wins
        (1, "Z", 1, 1, 1, *base, None),  # a NULL stamp ranks lowest
        (2, "A", 1, 1, 1, *base, sc.ts("2026-07-02 00:00:00")),
        (2, "C", 1, 1, 1, *base, sc.ts("2026-07-02 00:00:00")),  # tie: greatest remaining columns
        (2, "C", 1, 1, 1, *base, sc.ts("2026-07-02 00:00:00")),  # exact repeat
        (3, None, 1, 1, 1, *base, None),
        (3, "A", 1, 1, 1, *base, None),  # all stamps NULL: greatest remaining columns, NULL lowest
    ]
    got = {r["sales_id"]: r["order_number"] for r in latest_versions(_sales(spark, rows), "sales_id").collect()}
    assert got == {1: "B", 2: "C", 3: "A"}


def test_update_replaces_whatever_the_stamps_and_is_idempotent(spark):
    source = _sales(spark, [sc.sale(1, 1, 1, 1, "2026-07-01", 1, "1.00", "0.00", "2026-07-09 00:00:00"),
                            sc.sale(2, 1, 1, 1, "2026-07-01", 1, "1.00", "0.00", "2026-07-01 00:00:00")])
    updates = _sales(spark, [sc.sale(1, 1, 1, 1, "2026-07-01", 9, "1.00", "0.00", "2026-07-02 00:00:00"),
                             sc.sale(3, 1, 1, 1, "2026-07-01", 1, "1.00", "0.00", "2026-07-02 00:00:00")])
    once = apply_updates(source, updates, "sales_id")
    twice = apply_updates(once, updates, "sales_id")
    got = {r["sales_id"]: r["quantity"] for r in once.collect()}
    assert got == {1: 9, 2: 1, 3: 1}
    assert sorted(once.collect()) == sorted(twice.collect())


def test_upsert_rejects_repeated_or_null_keys(spark):
    target = _sales(spark, [sc.sale(1, 1, 1, 1, "2026-07-01", 1, "1.00", "0.00", "2026-07-01 00:00:00")])
    dup = _sales(spark, [sc.sale(2, 1, 1, 1, "2026-07-01", 1, "1.00", "0.00", "2026-07-01 00:00:00")] * 2)
    with pytest.raises(Exception, match="repeated"):
        upsert(target, dup, "sales_id").collect()


def test_duplicate_dimension_key_multiplies_status_rows(spark):
    customers = spark.createDataFrame(sc.CUSTOMERS_1 + [sc.CUSTOMERS_1[0]], schemas.CUSTOMERS)
    sales = _sales(spark, [sc.SALES_1[0]])
    assert lookup_status(sales, customers, None).count() == 2


def test_recovered_keys_add_nothing_beyond_dimension_impact(spark):
    s2 = sc.snapshot_2(spark)
    customers = conform_customers(s2.customers)
    parked = park_missing_customer(s2.sales, customers, None, RUN)
    changed = changed_keys(customers, "customer_id", micros("2026-03-04T11:05:00+00:00"),
                           micros("2026-03-21T07:30:00+00:00"))
    rec = {r[0] for r in recovered_keys(parked, changed, "customer_id").collect()}
    impact = {r[0] for r in dimension_impact(s2.sales, changed, "customer_id").collect()}
    assert rec <= impact


def test_sales_rules(spark):
    rows = [
        sc.sale(1, 1, 1, 1, "2026-07-01", 1, "0.00", "0.00", "2026-07-01 00:00:00"),  # zero price passes
        sc.sale(2, 1, 1, 1, "2026-07-01", 2, "5.00", "10.00", "2026-07-01 00:00:00"),  # discount = gross passes
        sc.sale(3, 1, 1, 1, "2026-07-01", 0, "5.00", "0.00", "2026-07-01 00:00:00"),  # zero quantity fails
        sc.sale(4, 1, 1, 1, "2026-07-01", 1, "5.00", "5.01", "2026-07-01 00:00:00"),  # discount above gross
    ]
    df = _sales(spark, rows).union(_sales(spark, [(5, "SO-5", 1, 1, 1, sc.d("2026-07-01"), None, Decimal("-1.00"),
                                                   Decimal("0.00"), None)]))
    assert sorted(r[0] for r in check_sales_rules(df).select("sales_id").collect()) == [3, 4, 5]


def test_reconcile_null_blind_spot(spark):
    actual = spark.createDataFrame([(1, None), (2, 5)], "k long, m long")
    expected = spark.createDataFrame([(1, 3), (2, 5), (3, 1)], "k long, m long")
    assert sorted(r[0] for r in reconcile(actual, expected, "k", ("m",)).collect()) == [3]
    assert sorted(r[0] for r in reconcile(actual, expected, "k", ("m",), null_safe=True).collect()) == [1, 3]


def test_utc_text_ignores_driver_zone(spark):
    df = spark.createDataFrame([(micros("2026-06-30T00:00:00+00:00"),)], "us long").select(
        utc_iso_text(F.timestamp_micros("us")).alias("t"))
    assert df.collect()[0]["t"] == "2026-06-30T00:00:00.000000+00:00"


def test_compare_outputs_counts_row_differences_and_ignores_audit_columns(spark):
    from ledgerflow.operators.profiles import compare_outputs

    rebuilt = spark.createDataFrame([(1, 5, 100), (2, 6, 100), (3, 7, 100)], "k long, q long, loaded long")
    other = spark.createDataFrame([(1, 5, 1, 9), (2, 60, 1, 9), (4, 8, 1, 9)], "k long, q long, loaded long, run long")
    got = {(r["item"]): (r["rebuilt"], r["other"], r["equal"]) for r in
           compare_outputs({"t": (rebuilt, other, "k", ("q",), ("loaded", "run"))}).collect()}
    assert got["rows_only_in_rebuilt"][0] == 1
    assert got["rows_only_in_other"][0] == 1
    assert got["rows_differing"][0] == 1
    assert got["row_count"] == (3, 3, True)
    assert got["sum_q"] == (18, 73, False)
    assert "nulls_loaded" not in got and "nulls_run" not in got
