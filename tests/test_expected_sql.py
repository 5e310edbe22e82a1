"""Each job against the DuckDB SQL of its expected result kept beside it, on the smallest tables and the odd rows."""

from __future__ import annotations

import pytest

from ledgerflow.plans import  source_jobs
from tests.compare import assert_same_rows


def test_amount_report_is_ordered(spark, sf_small):
    assert_same_rows(source_jobs.sales_amount_report(spark, sf_small), sf_small, source_jobs.SALES_AMOUNT_REPORT_SQL,
                     ordered=True)
