"""Rows held back from a build, with every reason; all rows are made up for the test."""

from __future__ import annotations

from ledgerflow.operators.quarantine import REASONS, examined, held_back, usable
from tests import scenario as sc


def _reasons(df, key):
    return {row[key]: sorted(row[REASONS]) for row in held_back(df).collect()}


def test_each_row_has_all_its_reasons(spark):
    base = sc.snapshot_1(spark)
    sales, customers, products = (list(df.collect()) for df in (base.sales, base.customers, base.products))
    change = lambda row, **new: tuple((row.asDict() | new).values())
    bad_sales = [
        change(sales[0], sales_id=1, quantity=0, unit_price=sc.money("-1.00"), store_id=999),
        change(sales[0], sales_id=2, order_number=None, discount_amount=sc.money("-0.01")),
        change(sales[0], sales_id=3, quantity=1, unit_price=sc.money("5.00"), discount_amount=sc.money("5.01")),
        change(sales[0], sales_id=4, quantity=1, unit_price=sc.money("5.00"), discount_amount=sc.money("5.00")),
        change(sales[0], sales_id=5, store_id=None),
    ]
    bad_customers = [
        change(customers[0], customer_id=1, customer_code="SAME"), change(customers[0], customer_id=2, customer_code="SAME", region_id=998),
        change(customers[0], customer_id=3, customer_code="same"), change(customers[0], customer_id=4, customer_code=None),
        change(customers[0], customer_id=5, customer_code=None),
    ]
    bad_products = [change(products[0], product_id=1, product_code="X"), change(products[0], product_id=2, product_code="X ")]
    found = examined(base.replace(
        sales=spark.createDataFrame(sales + bad_sales, base.sales.schema), customers=spark.createDataFrame(customers + bad_customers, base.customers.schema),
        products=spark.createDataFrame(products + bad_products, base.products.schema)))
    assert _reasons(found["sales"], "sales_id") == {
        1: ["discount_exceeds_gross", "negative_price", "quantity_not_positive", "unknown_store"], 2: ["negative_discount", "null_value"],
        3: ["discount_exceeds_gross"], 5: ["null_value"]}
    assert _reasons(found["customers"], "customer_id") == {1: ["repeated_code"], 2: ["repeated_code", "unknown_region"], 4: ["null_value"], 5: ["null_value"]}
    assert _reasons(found["products"], "product_id") == {}
    assert usable(found["sales"]).columns == base.sales.columns
    assert usable(found["sales"]).count() == len(sales) + 1
