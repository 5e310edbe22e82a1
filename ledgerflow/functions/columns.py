"""Scalar column helpers.

They return Catalyst expressions, so they stay inside whole-stage code
generation and constant-fold when given literals.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schemas import LINE_AMOUNT

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sales_amount(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price",
                 discount: Column | str = "discount_amount") -> Column:
    """Line amount ``quantity * unit_price - discount`` as decimal(12,2).

    The discount is an amount for the whole line, not a rate.  The arithmetic
    is exact decimal arithmetic; under ANSI mode a result that does not fit
    decimal(12,2) fails the job instead of turning into NULL.  NULL if any
    operand is NULL.
    """
    return (_col(quantity) * _col(unit_price) - _col(discount)).cast(LINE_AMOUNT)


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first || ' ' || last``; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def micros(value: datetime | str) -> int:
    """Microseconds since the epoch of an instant.

    A naive datetime or text without an offset is read as UTC.
    """
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_literal(value: datetime | str | int) -> Column:
    """A timestamp literal for an instant given as datetime, ISO text or epoch microseconds.

    Going through epoch microseconds keeps the value independent of the
    driver's local time zone, and the expression folds to a constant so
    filters against it reach the Parquet scan.
    """
    us = value if isinstance(value, int) else micros(value)
    return F.timestamp_micros(F.lit(us))


def utc_iso_text(c: Column | str) -> Column:
    """ISO-8601 text with six fraction digits and the offset, e.g. ``2026-06-30T00:00:00.000000+00:00``.

    The session time zone is UTC in every job, so the offset is always +00:00.
    """
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def fingerprint(columns: list[str], prefix: str) -> list[Column]:
    """128 bits that stand for the values of ``columns``, as two numbers named ``<prefix>1`` and ``<prefix>2``."""
    # A NULL leaves a hash as it was, so where the NULLs are is hashed too.
    values = [*columns, *[F.col(c).isNull() for c in columns]]
    return [F.xxhash64(F.lit(seed), *values).alias(f"{prefix}{seed}") for seed in (1, 2)]
