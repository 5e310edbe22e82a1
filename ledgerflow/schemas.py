"""Fixed schemas of the five sources, the control table and the built relations."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
LINE_AMOUNT = T.DecimalType(12, 2)
TOTAL_AMOUNT = T.DecimalType(14, 2)


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "decimal(10,2)": MONEY,
    "decimal(12,2)": LINE_AMOUNT,
    "decimal(14,2)": TOTAL_AMOUNT,
}


def _schema(spec: str) -> T.StructType:
    """A nullable schema from ``"name type, name type, ..."`` with the types used in this library."""
    fields = []
    for item in spec.split(", "):
        name, kind = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


SALES = _schema(
    "sales_id bigint, order_number string, customer_id bigint, product_id bigint, store_id bigint, "
    "sales_date date, quantity int, unit_price decimal(10,2), discount_amount decimal(10,2), "
    "source_updated_at timestamp"
)
CUSTOMERS = _schema(
    "customer_id bigint, customer_code string, first_name string, last_name string, email string, "
    "region_id bigint, is_active boolean, source_updated_at timestamp"
)
PRODUCTS = _schema(
    "product_id bigint, product_code string, product_name string, category string, "
    "unit_price decimal(10,2), is_active boolean, source_updated_at timestamp"
)
REGIONS = _schema(
    "region_id bigint, region_code string, region_name string, country_name string, source_updated_at timestamp"
)
STORES = _schema(
    "store_id bigint, store_code string, store_name string, region_id bigint, is_active boolean, "
    "source_updated_at timestamp"
)
CONTROL = _schema("pipeline_name string, source_name string, last_successful_watermark timestamp")

PARKED = _schema(
    "sales_id bigint, order_number string, customer_id bigint, product_id bigint, store_id bigint, "
    "sales_date date, quantity int, unit_price decimal(10,2), discount_amount decimal(10,2), "
    "source_updated_at timestamp, rejection_reason string, parked_at timestamp, is_resolved boolean, "
    "resolved_at timestamp"
)
CUSTOMER_SALES = _schema(
    "sales_id bigint, order_number string, customer_id bigint, customer_name string, customer_email string, "
    "region_id bigint, sales_date date, quantity int, sales_amount decimal(12,2), "
    "source_updated_at timestamp, loaded_at timestamp"
)
PRODUCT_SALES = _schema(
    "sales_id bigint, order_number string, product_id bigint, product_name string, category string, "
    "store_id bigint, sales_date date, quantity int, sales_amount decimal(12,2), "
    "source_updated_at timestamp, loaded_at timestamp"
)
CUSTOMER_SUMMARY = _schema(
    "customer_id bigint, customer_name string, customer_email string, region_id bigint, total_orders bigint, "
    "total_quantity bigint, total_sales_amount decimal(14,2), first_sale_date date, last_sale_date date, "
    "updated_at timestamp"
)
PRODUCT_SUMMARY = _schema(
    "product_id bigint, product_name string, category string, total_orders bigint, total_quantity bigint, "
    "total_sales_amount decimal(14,2), first_sale_date date, last_sale_date date, updated_at timestamp"
)

SALES_COLUMNS = SALES.fieldNames()

# Source name -> (schema, key column).  Names are the short names used in
# reports and checks.
SOURCES = {
    "sales": (SALES, "sales_id"),
    "customers": (CUSTOMERS, "customer_id"),
    "products": (PRODUCTS, "product_id"),
    "regions": (REGIONS, "region_id"),
    "stores": (STORES, "store_id"),
}

# Parking reasons; downstream consumers match these texts exactly.
MISSING_CUSTOMER_REASON = "Missing customer_id in dim.dim_customer_source"
MISSING_PRODUCT_REASON = "Missing product_id in dim.dim_product_source"
