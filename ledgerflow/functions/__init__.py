"""Column expressions shared by the operators; all are Spark built-ins."""

from ledgerflow.functions.columns import (
    fingerprint,
    full_name,
    micros,
    sales_amount,
    ts_literal,
    trim_spaces,
    utc_iso_text,
)

__all__ = ["fingerprint", "full_name", "micros", "sales_amount", "ts_literal", "trim_spaces", "utc_iso_text"]
