"""Bringing stored tables in line with sources that lost rows."""

from __future__ import annotations

import pytest

from ledgerflow.plans.runs import MERGED, PARKED, SalesPipeline, conform
from ledgerflow.operators.enrich import customer_sales_full, product_sales_full
from tests import scenario as sc


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_resync_corrects_only_what_differs(spark, tmp_path):
    pipe = SalesPipeline(spark, str(tmp_path / "p"))
    with pytest.raises(RuntimeError, match="full refresh"):
        pipe.resync(sc.snapshot_2(spark), sc.T1)
    pipe.full_refresh(sc.snapshot_1(spark), sc.T1, sc.control(spark))
    pipe.incremental(sc.snapshot_2(spark), sc.T2, control=sc.control(spark))
    loaded = dict(pipe.read_output("customer_sales").select("sales_id", "loaded_at").collect())
    parked = {rel: _rows(pipe.read_output(rel)) for rel in PARKED}
    control = _rows(pipe.control())

    # Sale 9107 is gone, 9103 and 9105 lost their customer, and the customer of 9106 moved.
    now = sc.snapshot_3(spark)
    run = pipe.resync(now, sc.T3, require_checks=False)
    assert {(row.relation, row.sales_id): row.change_type for row in pipe.changes(run.run_id).collect()} == {
        **{(rel, sale): "removed" for rel in MERGED for sale in (9103, 9105, 9107)}, ("customer_sales", 9106): "changed"}
    assert {rel: _rows(pipe.read_output(rel)) for rel in PARKED} == parked
    assert _rows(pipe.control()) == control
    c = conform(now)
    for rel, whole in (("customer_sales", customer_sales_full(c.sales, c.customers, sc.T3)),
                       ("product_sales", product_sales_full(c.sales, c.customers, c.products, sc.T3))):
        assert _rows(pipe.read_output(rel).drop("loaded_at")) == _rows(whole.drop("loaded_at"))
    after = dict(pipe.read_output("customer_sales").select("sales_id", "loaded_at").collect())
    assert {sale for sale in after if after[sale] != loaded[sale]} == {9106}
    assert pipe.read_output("customer_summary").agg({"total_orders": "sum"}).first()[0] == len(after)
    with pytest.raises(ValueError, match="not later"):
        pipe.resync(now, sc.T3)

    # A deleted sale leaves the parking history, and a second resync finds nothing.
    fewer = now.replace(sales=now.sales.where("sales_id <> 9105"))
    second = pipe.resync(fewer, "2026-04-01T00:00:00Z", require_checks=False)
    assert _rows(pipe.changes(second.run_id)) == [("parked_customer", 9105, "removed", None)]
    third = pipe.resync(fewer, "2026-04-02T00:00:00Z", require_checks=False)
    assert pipe.changes(third.run_id).count() == 0
    assert pipe.read_output("parked_customer").where("sales_id = 9105").count() == 0
