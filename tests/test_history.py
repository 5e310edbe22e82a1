"""Customer history, sales as of their day, and restated months, on rows worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from ledgerflow import schemas
from ledgerflow.operators.history import sales_by_past_region, version_history
from ledgerflow.operators.summaries import restated_months
from ledgerflow.session import configure
from tests import scenario as sc


def _customer(region, stamp, name="Ida", key=310):
    return (key, "CU", name, "Moss", None, region, True, stamp and sc.ts(stamp))


def test_periods_of_versions(spark):
    configure(spark)
    first = spark.createDataFrame([_customer(3, "2026-03-02 06:00:00"), _customer(5, None)], schemas.CUSTOMERS)
    later = spark.createDataFrame([_customer(8, "2026-03-09 00:00:00", "Ann"), _customer(3, "2026-03-09 00:00:00", "Ida"),
                                   _customer(3, "2026-03-09 00:00:00", "Ida")], schemas.CUSTOMERS)
    rows = version_history(first, later, key="customer_id").orderBy("valid_to").selectExpr(
        "region_id", "string(valid_from)", "string(valid_to)").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        (5, None, "2026-03-02 06:00:00"), (3, "2026-03-02 06:00:00", "2026-03-09 00:00:00"), (3, "2026-03-09 00:00:00", None)], key=str)


def test_a_move_leaves_earlier_days_alone(spark):
    configure(spark)
    rows = [sc.sale(k, 310, 710, 61, day, 1, "10.00", "0.00", "2026-03-01 00:00:00") for k, day in
            enumerate(("2026-01-05", "2026-03-08", "2026-03-09"))]
    rows += [(9, "SO", 310, 710, 61, None, None, Decimal(1), Decimal(0), None), (10, "SO", 999, 710, 61, sc.d("2026-03-08"), 1, Decimal(1), Decimal(0), None)]
    history = version_history(spark.createDataFrame([_customer(3, "2026-03-02 06:00:00"), _customer(77, "2026-03-09 00:00:00")], schemas.CUSTOMERS), key="customer_id")
    report = sales_by_past_region(spark.createDataFrame(rows, schemas.SALES), history, spark.createDataFrame(sc.REGIONS, schemas.REGIONS))
    # A version stamped at midnight belongs to the day that begins then; region 77 isn't known.
    assert {(row.sales_month, row.region_id): tuple(row[2:]) for row in report.collect()} == {
        (date(2026, 1, 1), 3): ("East", 1, Decimal("10.00")), (date(2026, 3, 1), 3): ("East", 1, Decimal("10.00")),
        (date(2026, 3, 1), 77): (None, 1, Decimal("10.00")), (None, 77): (None, 1, None)}


def test_causes_of_restated_months(spark):
    columns = "sales_id long, sales_date date, sales_amount decimal(12,2)"
    day = sc.d
    before = spark.createDataFrame([(1, day("2026-03-05"), Decimal(10)), (2, day("2026-03-05"), Decimal(7)), (3, day("2026-03-05"), Decimal(4)),
                                    (4, day("2026-03-05"), None), (8, day("2026-03-05"), Decimal(99))], columns)
    merged = spark.createDataFrame([(1, day("2026-03-20"), Decimal(10)), (2, day("2026-04-01"), Decimal(8)), (3, day("2026-03-05"), Decimal(5)),
                                    (4, None, None), (5, day("2026-04-02"), Decimal(3)), (6, day("2026-04-02"), None)], columns)
    parked = spark.createDataFrame([(5,), (1,)], "sales_id long")
    found = {(row.sales_month, row.cause): (row.sale_lines, row.amount_change) for row in restated_months(before, merged, parked).collect()}
    assert found == {(date(2026, 3, 1), "changed"): (3, Decimal(-6)), (date(2026, 4, 1), "changed"): (1, Decimal(8)), (None, "changed"): (1, Decimal(0)),
                     (date(2026, 4, 1), "recovered"): (1, Decimal(3)), (date(2026, 4, 1), "new"): (1, Decimal(0))}
