"""Failure safety of the stored pipeline: failed runs publish nothing, stopped runs resume to the same result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions import micros
from ledgerflow.plans.runs import SalesPipeline, conform
from tests import scenario as sc


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_failed_checks_leave_control_unchanged(spark, tmp_path):
    pipe = SalesPipeline(spark, str(tmp_path / "p"))
    first = pipe.full_refresh(sc.snapshot_1(spark), sc.T1, sc.control(spark))
    before = _rows(pipe.control())
    # Snapshot 2 with a sale whose quantity is NULL: the not-NULL checks fail.
    s2 = sc.snapshot_2(spark)
    bad = s2.sales.unionByName(spark.createDataFrame(
        [(9120, "SO-9120", 310, 710, 61, sc.d("2026-03-21"), None, sc.money("1.00"), sc.money("0.00"),
          sc.ts("2026-03-21 11:20:00"))], schemas.SALES))
    result = pipe.incremental(s2.replace(sales=bad), sc.T2, control=sc.control(spark))
    assert not result.success
    assert "not_null:sales.quantity" in result.failed_checks
    assert pipe.latest_run() == first.run_id
    assert _rows(pipe.control()) == before
    audit = pipe.audit().collect()[0]
    assert audit["run_status"] == "FAILED" and "not_null:sales.quantity" in audit["error_message"]


def test_stopped_run_resumes_with_saved_windows(spark, tmp_path):
    # Uninterrupted run to compare with.
    ref = SalesPipeline(spark, str(tmp_path / "ref"))
    ref.full_refresh(sc.snapshot_1(spark), sc.T1, sc.control(spark))
    done = ref.incremental(sc.snapshot_2(spark), sc.T2, control=sc.control(spark))
    expected = _rows(ref.read_output("customer_sales", done.run_id))

    pipe = SalesPipeline(spark, str(tmp_path / "p"))
    pipe.full_refresh(sc.snapshot_1(spark), sc.T1, sc.control(spark))
    prior = pipe.latest_run()
    s2 = sc.snapshot_2(spark)
    run_id, us, _ = pipe.capture(s2, sc.T2, sc.control(spark))
    pipe.refresh_parking(conform(s2), run_id, us, prior)
    # The stop happens here.  Meanwhile a new sale arrives, stamped after the captured window end.
    later = s2.replace(sales=s2.sales.unionByName(spark.createDataFrame(
        [(9121, "SO-9121", 310, 710, 61, sc.d("2026-03-21"), 1, sc.money("1.00"), sc.money("0.00"),
          sc.ts("2026-03-21 11:30:00"))], schemas.SALES)))
    retried = pipe.incremental(later, "2026-04-20T00:00:00+00:00", control=sc.control(spark))
    assert retried.run_id == run_id and retried.run_ts == micros(sc.T2)
    assert _rows(pipe.read_output("customer_sales", retried.run_id)) == expected
    parked = pipe.read_output("parked_customer", run_id).select(F.unix_micros("parked_at")).collect()
    assert [r[0] for r in parked] == [micros(sc.T1)]
    # The retry ignored the new sale (its windows were frozen); the finished run is not
    # resumed again, and the next run starts from the advanced watermarks and picks it up.
    assert 9121 not in {r[0] for r in pipe.read_output("customer_sales", run_id).select("sales_id").collect()}
    again = pipe.incremental(later, "2026-04-21T00:00:00+00:00")
    assert again.run_id != run_id
    loaded = {r[0]: r[1] for r in pipe.read_output("customer_sales", again.run_id)
              .select("sales_id", F.unix_micros("loaded_at")).collect()}
    assert loaded[9121] == micros("2026-04-21T00:00:00+00:00")
    assert loaded[9104] == micros(sc.T2)


def test_failed_run_is_retried_with_its_windows_and_each_attempt_audited(spark, tmp_path):
    pipe = SalesPipeline(spark, str(tmp_path / "p"))
    pipe.full_refresh(sc.snapshot_1(spark), sc.T1, sc.control(spark))
    s2 = sc.snapshot_2(spark)
    # A made-up sale without a quantity makes the checks fail.
    bad = s2.replace(sales=s2.sales.unionByName(spark.createDataFrame(
        [(9120, "SO-9120", 310, 710, 61, sc.d("2026-03-21"), None, sc.money("1.00"), sc.money("0.00"),
          sc.ts("2026-03-21 11:20:00"))], schemas.SALES)))
    failed = pipe.incremental(bad, sc.T2, control=sc.control(spark))
    retried = pipe.incremental(s2, "2026-04-20T00:00:00+00:00", control=sc.control(spark))
    assert not failed.success and retried.success
    assert (retried.run_id, retried.windows) == (failed.run_id, failed.windows)
    assert sorted(row["run_status"] for row in pipe.audit().collect()) == ["FAILED", "SUCCEEDED"]
    # Both attempts' tables can still be read; there is nothing left to repair.
    assert [pipe.read_output("customer_sales", failed.run_id, n).where("sales_id = 9120").count() for n in (1, 2)] == [1, 0]
    assert pipe.repair(s2) is None and pipe.audit().count() == 2


def test_run_stopped_after_publishing_is_finished_by_the_next_call(spark, tmp_path, monkeypatch):
    pipe = SalesPipeline(spark, str(tmp_path / "p"))
    pipe.full_refresh(sc.snapshot_1(spark), sc.T1, sc.control(spark))
    with monkeypatch.context() as stop:
        stop.setattr(pipe, "write_audit", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            pipe.incremental(sc.snapshot_2(spark), sc.T2, control=sc.control(spark))
    published, control = pipe.latest_run(), _rows(pipe.control())
    tables = _rows(pipe.read_output("customer_sales"))
    again = pipe.incremental(sc.snapshot_2(spark), "2026-04-20T00:00:00+00:00", control=sc.control(spark))
    assert again.run_id == published == pipe.latest_run()
    assert (_rows(pipe.control()), _rows(pipe.read_output("customer_sales"))) == (control, tables)
    assert pipe.audit().count() == 1 and pipe.pending_run() is None
    with pytest.raises(ValueError, match="earlier than the published run"):
        pipe.full_refresh(sc.snapshot_1(spark), sc.T1)
