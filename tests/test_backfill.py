"""Runs with windows given by hand, merges that write only their batch, and compaction."""

from __future__ import annotations

import os

import pytest

from ledgerflow.operators.watermarks import WatermarkError, WindowEndBeforeStart, given_windows
from ledgerflow.plans.runs import MERGED, SalesPipeline
from tests import scenario as sc

WIDE = ("2026-03-01T00:00:00Z", "2026-03-31T00:00:00Z")
NARROW = ("2026-03-01T00:00:00Z", "2026-03-01T00:00:00Z")


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_backfill_merges_its_windows_and_moves_no_watermark(spark, tmp_path):
    root = str(tmp_path / "p")
    pipe = SalesPipeline(spark, root)
    pipe.full_refresh(sc.snapshot_1(spark), sc.T1, sc.control(spark))
    second = pipe.incremental(sc.snapshot_2(spark), sc.T2, control=sc.control(spark))
    control = _rows(pipe.control())
    windows = given_windows("retail_sales", sales=WIDE, customer=NARROW, product=NARROW)
    for attempt, when in enumerate(("2026-05-01T00:00:00Z", "2026-05-02T00:00:00Z")):
        run = pipe.incremental(sc.snapshot_2(spark), when, windows=windows)
        merged = {relation: pipe.merged_rows(relation, run.run_id).select("sales_id", "change_type").collect() for relation in MERGED}
        # Every current sale is stamped in March, so all are merged; none is new after run 2.
        assert {row.sales_id for row in merged["customer_sales"]} == {row.sales_id for row in sc.snapshot_2(spark).sales.collect()}
        assert {row.change_type for rows in merged.values() for row in rows} == {"updated"}
        assert _rows(pipe.control()) == control
    # No run but the first wrote an enriched table whole.
    assert len(os.listdir(f"{root}/tables/customer_sales")) == 1
    before = {relation: _rows(pipe.read_output(relation)) for relation in MERGED}
    earlier = _rows(pipe.read_output("customer_sales", second.run_id))
    pipe.compact()
    pipe.compact()
    assert len(os.listdir(f"{root}/tables/customer_sales")) == 2
    assert {relation: _rows(pipe.read_output(relation)) for relation in MERGED} == before
    assert _rows(pipe.read_output("customer_sales", second.run_id)) == earlier


def test_inserted_rows_are_told_from_updated_ones(spark, tmp_path):
    pipe = SalesPipeline(spark, str(tmp_path / "p"))
    pipe.full_refresh(sc.snapshot_1(spark), sc.T1, sc.control(spark))
    run = pipe.incremental(sc.snapshot_2(spark), sc.T2, control=sc.control(spark))
    found = {row.sales_id: row.change_type for row in pipe.merged_rows("customer_sales", run.run_id).collect()}
    assert found == {9104: "updated", 9105: "inserted", 9110: "inserted"}


def test_all_six_bounds_are_needed():
    with pytest.raises(WatermarkError, match="product window"):
        given_windows("retail_sales", sales=WIDE, customer=WIDE, product=("2026-03-01T00:00:00Z", None))
    with pytest.raises(WindowEndBeforeStart):
        given_windows("retail_sales", sales=WIDE[::-1], customer=WIDE, product=WIDE)
    with pytest.raises(TypeError):
        given_windows("retail_sales", sales=WIDE, customer=WIDE)
