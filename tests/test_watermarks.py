"""Window control: validation errors in order, empty sources, advancing, and the real control table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions import micros
from ledgerflow.operators.watermarks import (
    DuplicateControlRow,
    InvalidPipelineName,
    MissingControlRow,
    NullWatermark,
    WindowEndBeforeStart,
    advance_watermarks,
    capture_windows,
    read_watermarks,
)
from ledgerflow.sources.tables import read_raw
from tests import scenario as sc


def _control(spark, rows):
    return spark.createDataFrame(rows, schemas.CONTROL)


def _sources(spark, empty=False):
    s = sc.snapshot_1(spark)
    sales = s.sales.limit(0) if empty else s.sales
    return {"sales": sales, "customer": s.customers, "product": s.products}


GOOD = [("p1", "sales", sc.ts("2026-03-01 00:00:00")), ("p1", "customer", sc.ts("2026-03-01 00:00:00")),
        ("p1", "product", sc.ts("2026-03-01 00:00:00"))]


def test_errors_in_order(spark):
    with pytest.raises(InvalidPipelineName):
        read_watermarks(_control(spark, GOOD), "p1;drop")
    dup_and_missing = GOOD[:1] + GOOD[:1] + GOOD[2:]
    with pytest.raises(DuplicateControlRow):
        read_watermarks(_control(spark, dup_and_missing), "p1")
    with pytest.raises(MissingControlRow):
        read_watermarks(_control(spark, GOOD[:2] + [("p1", "product", None)][:0]), "p1")
    with pytest.raises(NullWatermark):
        read_watermarks(_control(spark, GOOD[:2] + [("p1", "product", None)]), "p1")


def test_name_is_stripped_and_case_sensitive(spark):
    _, starts = read_watermarks(_control(spark, GOOD + [("P1", "sales", None)]), "  p1\t")
    assert set(starts) == {"sales", "customer", "product"}
    with pytest.raises(MissingControlRow):
        read_watermarks(_control(spark, GOOD), "P1")


def test_empty_source_ends_at_start_and_end_before_start_fails(spark):
    w = capture_windows(_control(spark, GOOD), "p1", _sources(spark, empty=True))
    assert w.end("sales") == w.start("sales") == micros("2026-03-01T00:00:00+00:00")
    future = [(p, s, sc.ts("2027-01-01 00:00:00")) for p, s, _ in GOOD]
    with pytest.raises(WindowEndBeforeStart):
        capture_windows(_control(spark, future), "p1", _sources(spark))


def test_advance_touches_only_the_pipeline(spark):
    rows = GOOD + [("p1", "store", sc.ts("2025-01-01 00:00:00")), ("P1", "sales", None), ("p2", "sales", None),
                   ("p2", "sales", None)]
    control = _control(spark, rows)
    w = capture_windows(_control(spark, GOOD), "p1", _sources(spark))
    out = advance_watermarks(control, w.frame(spark), True)
    got = sorted((r[0], r[1], r[2]) for r in out.select("pipeline_name", "source_name",
                                                        F.unix_micros("last_successful_watermark")).collect())
    assert len(got) == len(rows)
    assert ("p1", "sales", micros("2026-03-15T17:00:00+00:00")) in got
    assert ("p1", "store", micros("2025-01-01T00:00:00+00:00")) in got
    assert got.count(("p2", "sales", None)) == 2
    assert sorted(advance_watermarks(control, w.frame(spark), False).collect()) == sorted(control.collect())


@pytest.mark.parametrize("pipeline,error", [
    ("returns_daily", DuplicateControlRow),
    ("store_ops", NullWatermark),
    ("finance_close", DuplicateControlRow),
    ("retail sales;drop", InvalidPipelineName),
])
def test_faulty_pipelines_of_the_given_control_table(spark, sf_small, pipeline, error):
    with pytest.raises(error):
        read_watermarks(read_raw(spark, sf_small, "watermark_control"), pipeline)
