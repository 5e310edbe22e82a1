"""Approximate profiles stay within their stated error against exact computations."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.plans import build_jobs, check_jobs, source_jobs
from ledgerflow.sources.tables import read_raw


def test_distinct_keys_within_five_percent(spark, sf_small, odd_folder):
    for folder in (sf_small, odd_folder):
        got = {r["table_name"]: r for r in source_jobs.approx_key_cardinality_job(spark, folder).collect()}
        for table, row in got.items():
            df = read_raw(spark, folder, table)
            exact = df.select(df.columns[0]).distinct().where(F.col(df.columns[0]).isNotNull()).count()
            assert row["row_count"] == df.count()
            assert abs(row["approx_distinct_keys"] - exact) <= 0.05 * exact
            assert row["repeated_key_suspected"] == (row["approx_distinct_keys"] < 0.98 * row["row_count"])


def test_quantile_ranks_within_one_percent(spark, sf_small):
    got = check_jobs.approx_amount_quantiles(spark, sf_small)
    lines = build_jobs.product_sales_full(spark, sf_small).where(F.col("sales_amount").isNotNull())
    # Brute force: the range of ranks each reported value occupies among its store's amounts.
    ranked = lines.select("store_id", "sales_amount",
                          F.rank().over(Window.partitionBy("store_id").orderBy("sales_amount")).alias("lo"),
                          F.count(F.lit(1)).over(Window.partitionBy("store_id")).alias("n"))
    spans = ranked.groupBy("store_id", "sales_amount").agg(F.min("lo").alias("lo"), F.count(F.lit(1)).alias("c"),
                                                           F.first("n").alias("n"))
    counts = {r["store_id"]: r["n"] for r in lines.groupBy("store_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    span = {(r["store_id"], r["sales_amount"]): (r["lo"], r["lo"] + r["c"] - 1) for r in spans.collect()}
    rows = got.collect()
    assert {r["store_id"] for r in rows} == set(counts)
    for r in rows:
        n = counts[r["store_id"]]
        assert r["line_count"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo, hi = span[(r["store_id"], r[col])]
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r["store_id"], col)
