"""Conforming raw sources to fixed types.

One row out per row in.  Casts run under ANSI mode, so a value that cannot be
cast fails the job instead of silently becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions import trim_spaces


def _cast_all(raw: DataFrame, schema) -> dict:
    return {f.name: F.col(f.name).cast(f.dataType) for f in schema.fields}


def conform_sales(raw: DataFrame) -> DataFrame:
    """Cast the ten sales columns.  No trimming: order numbers keep case and spaces."""
    cols = _cast_all(raw, schemas.SALES)
    return raw.select(*[cols[c].alias(c) for c in schemas.SALES.fieldNames()])


def conform_customers(raw: DataFrame) -> DataFrame:
    """Cast the eight customer columns; trim names, trim and lower-case the email.

    Only U+0020 spaces are trimmed.  The customer code is left as delivered.
    """
    cols = _cast_all(raw, schemas.CUSTOMERS)
    cols["first_name"] = trim_spaces(cols["first_name"])
    cols["last_name"] = trim_spaces(cols["last_name"])
    cols["email"] = F.lower(trim_spaces(cols["email"]))
    return raw.select(*[cols[c].alias(c) for c in schemas.CUSTOMERS.fieldNames()])


def conform_products(raw: DataFrame) -> DataFrame:
    """Cast the seven product columns; trim name and category (case kept)."""
    cols = _cast_all(raw, schemas.PRODUCTS)
    cols["product_name"] = trim_spaces(cols["product_name"])
    cols["category"] = trim_spaces(cols["category"])
    return raw.select(*[cols[c].alias(c) for c in schemas.PRODUCTS.fieldNames()])
