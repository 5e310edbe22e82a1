"""Nine sales by four customers, one of them missing, of three products and a missing one.

Then the missing customer and product arrive, one sale changes and one is added; at
last a sale is removed, one is re-pointed to nobody and the late customer is lost.
All names, codes and e-mail addresses are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from ledgerflow import schemas
from ledgerflow.sources.tables import SourceSet


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def d(text: str) -> date:
    return date.fromisoformat(text)


def money(text: str) -> Decimal:
    return Decimal(text)


REGIONS = [
    (3, "EA", "East", "Testland", ts("2026-03-01 04:00:00")),
    (5, "WE", "West", "Testland", ts("2026-03-01 04:00:00")),
    (8, "IS", "Isles", "Farland", ts("2026-03-01 04:05:00")),
]
STORES = [
    (61, "ST61", "Harbour", 3, True, ts("2026-03-01 04:30:00")),
    (62, "ST62", "Market", 8, True, ts("2026-03-01 04:30:00")),
    (63, "ST63", "Mill", 5, True, ts("2026-03-01 04:40:00")),
]
CUSTOMERS_1 = [
    (310, "CU310", "Ida", "Moss", "ida@example.test", 3, True, ts("2026-03-02 06:15:00")),
    (320, "CU320", "Jon", "Reed", "jon@example.test", 5, True, ts("2026-03-02 06:45:00")),
    (330, "CU330", "Kay", "Frost", "kay@example.test", 8, True, ts("2026-03-04 11:05:00")),
    (340, "CU340", "Lou", "Marsh", "lou@example.test", 5, False, ts("2026-03-03 10:00:00")),
]
LATE_CUSTOMER = (350, "CU350", "Mia", "Stone", "mia@example.test", 8, True, ts("2026-03-21 07:30:00"))
PRODUCTS_1 = [
    (710, "P-710", "Kettle", "Kitchen", money("18.40"), True, ts("2026-03-01 05:00:00")),
    (720, "P-720", "Lamp", "Light", money("62.15"), True, ts("2026-03-05 05:10:00")),
    (730, "P-730", "Rope", "Garden", money("7.05"), False, ts("2026-03-02 05:20:00")),
]
LATE_PRODUCT = (740, "P-740", "Stool", "Furniture", money("33.30"), True, ts("2026-03-21 09:45:00"))


def sale(sid, cust, prod, store, day, qty, price, disc, stamp, order=None):
    return (sid, order or f"SO-{sid}", cust, prod, store, d(day), qty, money(price), money(disc), ts(stamp))


SALES_1 = [
    sale(9101, 310, 710, 61, "2026-03-06", 5, "18.40", "2.00", "2026-03-06 12:00:00"),
    sale(9102, 310, 720, 62, "2026-03-08", 1, "62.15", "0.00", "2026-03-08 12:30:00"),
    sale(9103, 320, 730, 63, "2026-03-09", 10, "7.05", "0.50", "2026-03-09 08:00:00"),
    sale(9104, 330, 720, 61, "2026-03-10", 2, "60.00", "20.00", "2026-03-10 08:00:00"),
    sale(9105, 350, 710, 62, "2026-03-11", 3, "18.40", "0.20", "2026-03-11 09:00:00"),
    sale(9106, 340, 740, 63, "2026-03-12", 2, "33.30", "6.60", "2026-03-12 09:00:00"),
    sale(9107, 340, 730, 61, "2026-03-13", 4, "7.05", "0.00", "2026-03-13 15:00:00"),
    sale(9108, 320, 710, 62, "2026-03-14", 1, "18.40", "18.40", "2026-03-14 16:20:00"),
    sale(9109, 310, 730, 63, "2026-03-15", 2, "7.05", "1.10", "2026-03-15 17:00:00"),
]
SALES_2 = [s for s in SALES_1 if s[0] != 9104] + [
    sale(9104, 330, 720, 61, "2026-03-10", 3, "60.00", "30.00", "2026-03-21 10:00:00"),
    sale(9110, 330, 710, 62, "2026-03-20", 2, "18.40", "6.80", "2026-03-21 11:15:00"),
]
# Sale 9107 is gone and sale 9103 belongs to nobody; the late customer is gone again.
SALES_3 = [s for s in SALES_2 if s[0] not in (9103, 9107)] + [
    sale(9103, None, 730, 63, "2026-03-09", 10, "7.05", "0.50", "2026-03-28 08:00:00"),
]

T1 = "2026-03-18T00:00:00+00:00"
T2 = "2026-03-24T00:00:00+00:00"
T3 = "2026-03-30T00:00:00+00:00"
CONTROL_AFTER_RUN_1 = [
    ("retail_sales", "sales", ts("2026-03-15 17:00:00")),
    ("retail_sales", "customer", ts("2026-03-04 11:05:00")),
    ("retail_sales", "product", ts("2026-03-05 05:10:00")),
]


def frames(spark, sales, customers, products) -> SourceSet:
    return SourceSet(
        spark.createDataFrame(sales, schemas.SALES),
        spark.createDataFrame(customers, schemas.CUSTOMERS),
        spark.createDataFrame(products, schemas.PRODUCTS),
        spark.createDataFrame(REGIONS, schemas.REGIONS),
        spark.createDataFrame(STORES, schemas.STORES),
    )


def snapshot_1(spark) -> SourceSet:
    return frames(spark, SALES_1, CUSTOMERS_1, PRODUCTS_1)


def snapshot_2(spark) -> SourceSet:
    return frames(spark, SALES_2, CUSTOMERS_1 + [LATE_CUSTOMER], PRODUCTS_1 + [LATE_PRODUCT])


def snapshot_3(spark) -> SourceSet:
    moved = (340, "CU340", "Lou", "Marsh", "lou@example.test", 3, False, ts("2026-03-27 10:00:00"))
    return frames(spark, SALES_3, CUSTOMERS_1[:3] + [moved], PRODUCTS_1 + [LATE_PRODUCT])


def control(spark, rows=None):
    return spark.createDataFrame(rows or CONTROL_AFTER_RUN_1, schemas.CONTROL)
