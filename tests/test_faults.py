"""Checks find the faults in made-up rows, and only those."""

from __future__ import annotations

import os

from ledgerflow.operators.quality import Check, audit_table_name, check_accepted_values, check_one_open_row, check_parking_state, store_failures
from ledgerflow.sources.tables import read_current

PARKED = "sales_id long, is_resolved boolean, parked_at string, resolved_at string"


def _parked(spark, rows):
    times = ("CAST(parked_at AS timestamp) parked_at", "CAST(resolved_at AS timestamp) resolved_at")
    return spark.createDataFrame(rows, PARKED).selectExpr("sales_id", "is_resolved", *times)


def test_values_outside_the_list_are_counted(spark):
    rows = spark.createDataFrame([("open",), ("lost",), ("lost",), ("Open",), (None,)], "state string")
    assert {tuple(r) for r in check_accepted_values(rows, "state", ["open", "closed"]).collect()} == {("lost", 2), ("Open", 1)}


def test_contradicting_resolutions_are_found(spark):
    parked = _parked(spark, [
        (1, False, "2026-01-02", None),
        (2, True, "2026-01-02", "2026-01-03"),
        (3, True, "2026-01-02", None),
        (4, False, "2026-01-02", "2026-01-03"),
        (5, True, "2026-01-02", "2026-01-01"),
    ])
    assert {r.sales_id for r in check_parking_state(parked).collect()} == {3, 4, 5}


def test_repeated_open_rows_are_found(spark):
    parked = _parked(spark, [
        (1, False, "2026-01-02", None),
        (1, True, "2026-01-01", "2026-01-02"),
        (2, False, "2026-01-02", None),
        (2, False, "2026-01-03", None),
    ])
    assert [tuple(r) for r in check_one_open_row(parked).collect()] == [(2, 2)]


def test_a_check_that_passes_again_has_no_current_rows(spark, workdir):
    suite = [Check("not_null", "things", "name"), Check("not_null", "things", "id")]
    bad, good = (spark.createDataFrame(rows, "id long, name string") for rows in ([(1, None), (2, "b")], [(1, "a")]))
    assert [tuple(row) for row in store_failures({"things": bad}, suite, workdir).collect()] == [(suite[0].name, 1)]
    assert store_failures({"things": good}, suite, workdir).count() == 0
    assert read_current(spark, f"{workdir}/{audit_table_name(suite[0].name)}", bad.schema).count() == 0
    assert len(os.listdir(workdir)) == 1  # no table for the check that never failed
