"""Key sets find the same rows as joins, and leave the rows where they are."""

from __future__ import annotations

import pytest

from ledgerflow.operators import keysets
from ledgerflow.operators.changes import apply_updates, restrict_to_keys
from ledgerflow.operators.keysets import KeySet, may_repeat
from ledgerflow.sources.tables import read_raw
from tests.test_plans import _plan

NUMBERS = [None, 0, 1, 63, 64, 4095, 4096, -1, -64, -4097, 9_000_000_000, 2**63 - 1, -(2**63)]


@pytest.mark.parametrize("sent_bytes", [keysets.SENT_BYTES, 0])
def test_set_holds_just_its_keys(spark, monkeypatch, sent_bytes):
    monkeypatch.setattr(keysets, "SENT_BYTES", sent_bytes)
    rows = spark.createDataFrame([(n,) for n in NUMBERS + NUMBERS[:3]], "id long")
    wanted = set(NUMBERS[::2])
    keys = KeySet(spark.createDataFrame([(n,) for n in NUMBERS[::2] * 2], "key long"), "key")
    assert (keys.words is None) == (sent_bytes == 0)
    ids = [n for n in NUMBERS + NUMBERS[:3]]
    found = {flag: sorted((str(r["id"]) for r in df.collect())) for flag, df in ((True, keys.having(rows, "id")), (False, keys.lacking(rows, "id")))}
    assert found[True] == sorted(str(n) for n in ids if n is not None and n in wanted)
    assert found[False] == sorted(str(n) for n in ids if n is None or n not in wanted)
    assert keys.mark(rows, "id", "known").where("known").count() == len(found[True])


def test_large_tables_are_updated_and_searched_without_moving(spark, sf_small):
    sales, updates = read_raw(spark, sf_small, "sales_source"), read_raw(spark, sf_small, "sales_updates")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        assert "Exchange hashpartitioning" not in _plan(restrict_to_keys(sales, updates, "sales_id"))
        # Only the updates are moved, to find the latest of each sale.
        assert _plan(apply_updates(sales, updates, "sales_id")).count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("most_ranges", [keysets.MOST_RANGES, 0])
def test_all_repeats_and_few_others_are_candidates(spark, monkeypatch, most_ranges):
    monkeypatch.setattr(keysets, "MOST_RANGES", most_ranges)
    alone = [5_000_000, -7_000_000, 40_000]
    rows = spark.createDataFrame([(1, n) for n in NUMBERS + NUMBERS[1:] + alone] + [(2, n) for n in (0, 40_000, 80_000)], "part int, id long")
    found = rows.where(may_repeat(rows, "id", within="part")).where("id IS NOT NULL").collect()
    assert sorted(r["id"] for r in found if r["part"] == 1 and r["id"] not in alone) == sorted(NUMBERS[1:] * 2)
    if most_ranges:
        assert not any(r["id"] in alone or r["part"] == 2 for r in found)
        assert rows.where(may_repeat(rows, "id")).where("part = 2").count() == 2  # both parts have 0 and 40,000
