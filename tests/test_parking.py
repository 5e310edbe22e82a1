"""Every parking transition, on small made-up sales."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions import micros
from ledgerflow.operators.parking import park_missing_customer, park_missing_product
from tests import scenario as sc

T0, T1, T2 = "2026-07-01T00:00:00+00:00", "2026-07-02T00:00:00+00:00", "2026-07-03T00:00:00+00:00"


def _sales(spark, rows):
    return spark.createDataFrame(rows, schemas.SALES)


def _customers(spark, ids):
    return spark.createDataFrame(
        [(i, f"C{i}", "F", "L", "x@example.test", 10, True, sc.ts("2026-06-01 00:00:00")) for i in ids],
        schemas.CUSTOMERS)


def _state(df):
    return {
        r["sales_id"]: (r["p"], r["is_resolved"], r["r"])
        for r in df.select("sales_id", F.unix_micros("parked_at").alias("p"), "is_resolved",
                           F.unix_micros("resolved_at").alias("r")).collect()
    }


def _sale(sid, cust, qty=1):
    return sc.sale(sid, cust, 2001, 101, "2026-06-30", qty, "10.00", "0.00", "2026-06-30 10:00:00")


def test_transitions(spark):
    # 1: customer present, never parked -> no row.  2: missing -> parked.  3: NULL customer -> parked.
    run0 = park_missing_customer(_sales(spark, [_sale(1, 7), _sale(2, 8), _sale(3, None)]),
                                 _customers(spark, [7]), None, T0)
    assert _state(run0) == {2: (micros(T0), False, None), 3: (micros(T0), False, None)}
    assert {r[0] for r in run0.select("rejection_reason").distinct().collect()} == {schemas.MISSING_CUSTOMER_REASON}

    # open & still missing -> kept open; open & present -> resolved now; sale 4 new & missing -> parked now.
    run1 = park_missing_customer(_sales(spark, [_sale(1, 7), _sale(2, 8), _sale(3, None), _sale(4, 9)]),
                                 _customers(spark, [7, 8]), run0, T1)
    assert _state(run1) == {
        2: (micros(T0), True, micros(T1)),
        3: (micros(T0), False, None),
        4: (micros(T1), False, None),
    }

    # resolved & present -> kept; resolved & missing again -> reopened; sale 3 gone -> frozen as it was.
    run2 = park_missing_customer(_sales(spark, [_sale(1, 7), _sale(2, 8, qty=5), _sale(4, 9)]),
                                 _customers(spark, [7, 9]), run1, T2)
    assert _state(run2) == {
        2: (micros(T0), False, None),
        3: (micros(T0), False, None),
        4: (micros(T1), True, micros(T2)),
    }
    # Candidates take fresh sale columns; the frozen row keeps its own.
    qty = {r["sales_id"]: r["quantity"] for r in run2.collect()}
    assert qty[2] == 5

    # reopened, then the customer returns: a new resolution time, parked_at never moves.
    t3 = "2026-07-04T00:00:00+00:00"
    run3 = park_missing_customer(_sales(spark, [_sale(2, 8)]), _customers(spark, [8]), run2, t3)
    assert _state(run3)[2] == (micros(T0), True, micros(t3))


def test_product_parking_ignores_customer(spark):
    products = spark.createDataFrame([(2001, "P", "n", "c", sc.money("1.00"), True, sc.ts("2026-06-01 00:00:00"))],
                                     schemas.PRODUCTS)
    rows = [_sale(1, None), sc.sale(2, None, 2999, 101, "2026-06-30", 1, "1.00", "0.00", "2026-06-30 10:00:00")]
    out = park_missing_product(_sales(spark, rows), products, None, T0)
    assert [r["sales_id"] for r in out.collect()] == [2]
    assert out.collect()[0]["rejection_reason"] == schemas.MISSING_PRODUCT_REASON


def test_full_refresh_parks_missing_both_twice(spark):
    rows = [sc.sale(1, 99, 2999, 101, "2026-06-30", 1, "1.00", "0.00", "2026-06-30 10:00:00")]
    sales = _sales(spark, rows)
    products = spark.createDataFrame([], schemas.PRODUCTS)
    assert park_missing_customer(sales, _customers(spark, [7]), None, T0).count() == 1
    assert park_missing_product(sales, products, None, T0).count() == 1


def test_parking_candidates(spark):
    run0 = park_missing_customer(_sales(spark, [_sale(1, 7), _sale(2, 8)]), _customers(spark, [7]), None, T0)
    from ledgerflow.operators.parking import flag_missing, parking_candidates

    status = flag_missing(_sales(spark, [_sale(1, 7), _sale(2, 8), _sale(5, 9)]), _customers(spark, [7, 8]),
                          "customer_id", "is_missing_customer")
    got = {r["sales_id"]: (r["is_missing_customer"], r["previous_parked_at"] is not None)
           for r in parking_candidates(status, run0, "is_missing_customer").collect()}
    assert got == {2: (False, True), 5: (True, False)}
