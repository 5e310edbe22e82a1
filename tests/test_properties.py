"""Properties checked on generated rows against brute-force Python versions."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators.changes import latest_versions, upsert
from ledgerflow.operators.conform import conform_customers
from ledgerflow.operators.enrich import customer_sales_full, customer_sales_incremental
from ledgerflow.operators.changes import affected_keys, changed_keys, dimension_impact, recovered_keys
from ledgerflow.operators.parking import park_missing_customer
from ledgerflow.functions import micros

BASE = datetime(2026, 7, 1, tzinfo=timezone.utc)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

stamp = st.one_of(st.none(), st.integers(0, 5).map(lambda h: BASE + timedelta(hours=h)))
order = st.one_of(st.none(), st.sampled_from(["A", "B", "a", " A"]))
qty = st.one_of(st.none(), st.integers(-2, 5))


def sale_row(sid, o, q, ts, cust=1):
    return (sid, o, cust, 1, 1, BASE.date(), q, Decimal("2.50"), Decimal("1.00"), ts)


rows = st.lists(st.tuples(st.integers(1, 6), order, qty, stamp), min_size=1, max_size=25)


def brute_latest(items):
    """Latest stamp wins (NULL lowest); ties go to the greatest remaining columns (NULL lowest)."""
    def rank(r):
        key = []
        for v in (r[9],) + tuple(r[1:9]):
            key.append((v is not None, v if v is not None else 0))
        return key
    best = {}
    for r in items:
        if r[0] not in best or rank(r) > rank(best[r[0]]):
            best[r[0]] = r
    return best


@SETTINGS
@given(rows)
def test_latest_versions_matches_brute_force(spark, generated):
    items = [sale_row(sid, o, q, ts) for sid, o, q, ts in generated]
    got = {r["sales_id"]: tuple(r) for r in latest_versions(spark.createDataFrame(items, schemas.SALES),
                                                           "sales_id").collect()}
    want = brute_latest(items)
    assert set(got) == set(want)
    for k in want:
        assert got[k][1] == want[k][1] and got[k][6] == want[k][6]
        assert (got[k][9] is None) == (want[k][9] is None)


@SETTINGS
@given(rows, rows)
def test_upsert_is_idempotent_and_keeps_other_keys(spark, target_rows, batch_rows):
    target = latest_versions(spark.createDataFrame([sale_row(*r) for r in target_rows], schemas.SALES), "sales_id")
    batch = latest_versions(spark.createDataFrame([sale_row(*r) for r in batch_rows], schemas.SALES), "sales_id")
    once = upsert(target, batch, "sales_id")
    twice = upsert(once, batch, "sales_id")
    assert sorted(once.collect()) == sorted(twice.collect())
    t_keys = {r[0] for r in target.collect()}
    b = {r[0]: r for r in batch.collect()}
    got = {r[0]: r for r in once.collect()}
    assert set(got) == t_keys | set(b)
    assert all(got[k] == b[k] for k in b)


customer_ids = st.lists(st.integers(1, 6), min_size=0, max_size=6, unique=True)


def _customers(spark, ids, hour=0):
    return conform_customers(spark.createDataFrame(
        [(i, f"C{i}", "F", "L", "x@example.test", 1, True, BASE + timedelta(hours=hour)) for i in ids],
        schemas.CUSTOMERS))


@SETTINGS
@given(customer_ids, st.lists(st.tuples(st.integers(1, 40), st.one_of(st.none(), st.integers(1, 8))), min_size=1,
                              max_size=30, unique_by=lambda t: t[0]))
def test_every_sale_is_loaded_or_openly_parked(spark, cust_ids, sales):
    df = spark.createDataFrame([sale_row(sid, "A", 1, BASE, cust) for sid, cust in sales], schemas.SALES)
    customers = _customers(spark, cust_ids)
    loaded = {r[0] for r in customer_sales_full(df, customers, BASE).select("sales_id").collect()}
    parked = park_missing_customer(df, customers, None, BASE)
    open_ = {r[0] for r in parked.where(~F.col("is_resolved")).select("sales_id").collect()}
    assert loaded | open_ == {s for s, _ in sales}
    assert not loaded & open_


@SETTINGS
@given(customer_ids, customer_ids,
       st.lists(st.tuples(st.integers(1, 30), st.integers(1, 8), st.integers(1, 4)), min_size=1, max_size=20,
                unique_by=lambda t: t[0]))
def test_incremental_equals_full_refresh_without_deletes(spark, first_ids, late_ids, changes):
    """With nothing deleted or invalidated and every change stamped inside its window, run 2 equals a rebuild."""
    t1, t2 = BASE + timedelta(days=1), BASE + timedelta(days=2)
    start, end = micros(BASE + timedelta(hours=6)), micros(BASE + timedelta(hours=30))
    s1_rows = [sale_row(sid, "A", 1, BASE, cust) for sid, cust, _ in changes]
    # Snapshot 2: some sales change quantity (stamped inside the window), customers only arrive.
    s2_rows = [sale_row(sid, "A", 1 + bump, BASE + timedelta(hours=12), cust) if bump > 2 else
               sale_row(sid, "A", 1, BASE, cust) for sid, cust, bump in changes]
    c1 = _customers(spark, first_ids)
    c2 = c1.unionByName(_customers(spark, [i for i in late_ids if i not in first_ids], hour=12))
    s1 = spark.createDataFrame(s1_rows, schemas.SALES)
    s2 = spark.createDataFrame(s2_rows, schemas.SALES)
    prior_cs = customer_sales_full(s1, c1, t1)
    prior_park = park_missing_customer(s1, c1, None, t1)
    parked = park_missing_customer(s2, c2, prior_park, t2)
    ch_cust = changed_keys(c2, "customer_id", start, end)
    keys = affected_keys(changed_keys(s2, "sales_id", start, end), dimension_impact(s2, ch_cust, "customer_id"),
                         recovered_keys(parked, ch_cust, "customer_id"))
    incremental = customer_sales_incremental(prior_cs, s2, c2, keys, t2).drop("loaded_at")
    full = customer_sales_full(s2, c2, t2).drop("loaded_at")
    assert sorted(incremental.collect()) == sorted(full.collect())
