"""The two-snapshot scenario end to end through the stored pipeline."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import micros
from ledgerflow.plans.runs import SalesPipeline
from tests import scenario as sc


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("scenario"))
    pipe = SalesPipeline(spark, root)
    first = pipe.full_refresh(sc.snapshot_1(spark), sc.T1, sc.control(spark))
    first_tables = {r: pipe.read_output(r, first.run_id) for r in
                    ("parked_customer", "parked_product", "customer_sales", "product_sales", "customer_summary",
                     "product_summary")}
    second = pipe.incremental(sc.snapshot_2(spark), sc.T2, control=sc.control(spark))
    return pipe, first, first_tables, second


def _ids(df):
    return sorted(r[0] for r in df.select("sales_id").collect())


def _loaded(df, when):
    return sorted(r[0] for r in df.where(F.unix_micros("loaded_at") == micros(when)).select("sales_id").collect())


def test_run_one_relations(runs):
    _, first, t, _ = runs
    assert first.success, first.failed_checks
    assert _ids(t["parked_customer"]) == [9105]
    assert _ids(t["parked_product"]) == [9106]
    assert _ids(t["customer_sales"]) == [9101, 9102, 9103, 9104, 9106, 9107, 9108, 9109]
    assert _ids(t["product_sales"]) == [9101, 9102, 9103, 9104, 9107, 9108, 9109]


def _summary(df, key):
    return {
        r[key]: (r["total_orders"], r["total_quantity"], r["total_sales_amount"], str(r["first_sale_date"]),
                 str(r["last_sale_date"]))
        for r in df.collect()
    }


def test_run_one_summaries(runs):
    _, _, t, _ = runs
    cust = _summary(t["customer_summary"], "customer_id")
    assert cust == {
        310: (3, 8, Decimal("165.15"), "2026-03-06", "2026-03-15"),
        320: (2, 11, Decimal("70.00"), "2026-03-09", "2026-03-14"),
        330: (1, 2, Decimal("100.00"), "2026-03-10", "2026-03-10"),
        340: (2, 6, Decimal("88.20"), "2026-03-12", "2026-03-13"),
    }
    prod = _summary(t["product_summary"], "product_id")
    assert prod == {
        710: (2, 6, Decimal("90.00"), "2026-03-06", "2026-03-14"),
        720: (2, 3, Decimal("162.15"), "2026-03-08", "2026-03-10"),
        730: (3, 16, Decimal("111.20"), "2026-03-09", "2026-03-15"),
    }


def test_run_two_windows(runs):
    _, _, _, second = runs
    w = second.windows
    assert w.start("sales") == micros("2026-03-15T17:00:00+00:00")
    assert w.end("sales") == micros("2026-03-21T11:15:00+00:00")
    assert w.end("customer") == micros("2026-03-21T07:30:00+00:00")
    assert w.end("product") == micros("2026-03-21T09:45:00+00:00")


def test_run_two_parking_resolves(runs):
    pipe, _, _, second = runs
    for rel, sid in (("parked_customer", 9105), ("parked_product", 9106)):
        rows = pipe.read_output(rel, second.run_id).collect()
        assert [r["sales_id"] for r in rows] == [sid]
        assert rows[0]["is_resolved"] is True


def test_run_two_parking_times(runs, spark):
    pipe, _, _, second = runs
    df = pipe.read_output("parked_customer", second.run_id).select(
        F.unix_micros("parked_at").alias("p"), F.unix_micros("resolved_at").alias("r"))
    row = df.collect()[0]
    assert row["p"] == micros(sc.T1) and row["r"] == micros(sc.T2)


def test_run_two_enriched_loads(runs):
    pipe, _, _, second = runs
    cs = pipe.read_output("customer_sales", second.run_id)
    ps = pipe.read_output("product_sales", second.run_id)
    assert _loaded(cs, sc.T2) == [9104, 9105, 9110]
    assert _loaded(cs, sc.T1) == [9101, 9102, 9103, 9106, 9107, 9108, 9109]
    assert _loaded(ps, sc.T2) == [9104, 9105, 9106, 9110]
    assert _loaded(ps, sc.T1) == [9101, 9102, 9103, 9107, 9108, 9109]


def test_run_two_summaries_and_totals(runs):
    pipe, _, _, second = runs
    cust = _summary(pipe.read_output("customer_summary", second.run_id), "customer_id")
    assert cust[310] == (3, 8, Decimal("165.15"), "2026-03-06", "2026-03-15")
    assert cust[330] == (2, 5, Decimal("180.00"), "2026-03-10", "2026-03-20")
    assert cust[350] == (1, 3, Decimal("55.00"), "2026-03-11", "2026-03-11")
    prod = _summary(pipe.read_output("product_summary", second.run_id), "product_id")
    assert prod[710] == (4, 11, Decimal("175.00"), "2026-03-06", "2026-03-20")
    assert prod[720] == (2, 4, Decimal("212.15"), "2026-03-08", "2026-03-10")
    assert prod[740] == (1, 2, Decimal("60.00"), "2026-03-12", "2026-03-12")
    assert sum(v[2] for v in cust.values()) == Decimal("558.35")
    assert sum(v[2] for v in prod.values()) == Decimal("558.35")


def test_run_two_publishes_and_audits(runs):
    pipe, _, _, second = runs
    assert second.success, second.failed_checks
    assert pipe.latest_run() == second.run_id
    ctl = {r["source_name"]: r["us"] for r in
           pipe.control().select("source_name", F.unix_micros("last_successful_watermark").alias("us")).collect()}
    assert ctl["sales"] == micros("2026-03-21T11:15:00+00:00")
    audit = pipe.audit().collect()
    assert len(audit) == 1
    a = audit[0]
    assert a["run_status"] == "SUCCEEDED" and a["error_message"] is None
    # Customer sales merged 9104 (update), 9105 and 9110 (new); product sales 9104 (update), 9105, 9106, 9110.
    assert a["records_updated"] == 2 and a["records_inserted"] == 5 and a["records_rejected"] == 0


def test_relation_counts(runs):
    _, _, _, second = runs
    got = {r["relation"]: (r["row_count"], r["merged_rows"]) for r in second.relations.collect()}
    assert got["customer_sales"] == (10, 3)
    assert got["product_sales"] == (10, 4)
    assert got["parked_customer"] == (1, 1)
    assert got["customer_summary"] == (5, 5)


def test_run_three_reopens_and_parks(runs, spark):
    pipe = runs[0]
    third = pipe.incremental(sc.snapshot_3(spark), sc.T3)
    parked = {r["sales_id"]: (r["is_resolved"], r["p"]) for r in pipe.read_output("parked_customer", third.run_id).select(
        "sales_id", "is_resolved", F.unix_micros("parked_at").alias("p")).collect()}
    # Sale 9105 lost its customer again and keeps its first parking time; 9103 lost its own; 9107 is gone.
    assert parked == {9105: (False, micros(sc.T1)), 9103: (False, micros(sc.T3))}
