"""Typed loading: the NULL guard keeps the previous table, and a CSV export round-trips exactly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.sources.tables import load_extract, load_sources, read_current, read_raw, replace_source, write_table
from tests import scenario as sc


def test_guard_keeps_previous_table(spark, tmp_path):
    src = tmp_path / "raw"
    dest = str(tmp_path / "loaded")
    s = sc.snapshot_1(spark)
    for stem, df in (("sales_source", s.sales), ("customer_source", s.customers), ("product_source", s.products),
                     ("region_source", s.regions), ("store_source", s.stores)):
        write_table(df, f"{src}/{stem}.parquet")
    report = {r["table_name"]: r for r in load_sources(spark, str(src), dest).collect()}
    assert all(r["rows_with_null"] == 0 for r in report.values())
    assert read_current(spark, f"{dest}/sales").count() == 9
    # A second delivery with a NULL and a repeated key: sales are reported but not written.
    bad = list(sc.SALES_1) + [sc.SALES_1[0], (9, None, 1, 1, 1, sc.d("2026-07-01"), 1, sc.money("1.00"),
                                              sc.money("0.00"), sc.ts("2026-07-01 00:00:00"))]
    src2 = tmp_path / "raw2"
    write_table(spark.createDataFrame(bad, schemas.SALES), f"{src2}/sales_source.parquet")
    for stem, df in (("customer_source", s.customers), ("product_source", s.products),
                     ("region_source", s.regions), ("store_source", s.stores)):
        write_table(df, f"{src2}/{stem}.parquet")
    report = {r["table_name"]: r for r in load_sources(spark, str(src2), dest).collect()}
    assert (report["sales"]["rows_read"], report["sales"]["rows_with_null"], report["sales"]["duplicate_keys"]) == (
        11, 1, 1)
    assert read_current(spark, f"{dest}/sales").count() == 9
    assert read_current(spark, f"{dest}/customers").count() == 4


def test_csv_round_trip_and_failfast(spark, tmp_path):
    # Made-up sales text: padding, a tab, a non-ASCII letter, an empty string and a NULL.
    rows = [
        (1, " SO-1 ", 1, 1, 1, sc.d("2026-07-01"), 1, sc.money("1.50"), sc.money("0.00"), sc.ts("2026-07-01 10:00:00")),
        (2, "so-2\t", None, 1, 1, sc.d("2026-07-01"), 2, sc.money("2.00"), None, sc.ts("2026-07-01 10:00:00.123")),
        (3, "SÖ-3", 1, 1, 1, sc.d("2026-07-01"), 3, sc.money("3.00"), sc.money("0.10"), None),
        (4, "", 1, 1, 1, sc.d("2026-07-01"), 3, sc.money("3.00"), sc.money("0.10"), None),
        (5, None, 1, 1, 1, sc.d("2026-07-01"), 3, sc.money("3.00"), sc.money("0.10"), None),
    ]
    df = spark.createDataFrame(rows, schemas.SALES)
    path = str(tmp_path / "export")
    (df.write.option("header", True).option("escape", '"').option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").csv(path))
    back = load_extract(spark, path, "csv", schemas.SALES)
    assert sorted(back.collect()) == sorted(df.collect())
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "part.csv").write_text(
        "sales_id,order_number,customer_id,product_id,store_id,sales_date,quantity,unit_price,discount_amount,"
        "source_updated_at\nx1,SO,1,1,1,2026-07-01,1,1.00,0.00,2026-07-01T00:00:00.000Z\n")
    with pytest.raises(Exception):
        load_extract(spark, str(bad), "csv", schemas.SALES).collect()


def test_replace_source_rejects_nulls_and_keeps_table(spark, tmp_path):
    dest = str(tmp_path / "regions")
    assert replace_source(spark, sc.REGIONS, schemas.REGIONS, dest).count() == 3
    with pytest.raises(Exception):
        replace_source(spark, [(30, None, "x", "y", sc.ts("2026-07-01 00:00:00"))], schemas.REGIONS, dest)
    assert read_current(spark, dest).count() == 3


HEADER = "sales_id,order_number,customer_id,product_id,store_id,sales_date,quantity,unit_price,discount_amount,source_updated_at\n"


@pytest.mark.parametrize("text", [
    HEADER.replace("customer_id,product_id", "product_id,customer_id") + "1,SO,1,1,1,2026-03-01,1,1.00,0.00,2026-03-01T00:00:00.000Z\n",
    HEADER + "1,SO,1,1,1,2026-03-01,1,1.005,0.00,2026-03-01T00:00:00.000Z\n",
])
def test_csv_with_swapped_columns_or_excess_digits_fails(spark, workdir, text):
    # made up for the test: a reordered header and a price with three decimals
    with open(f"{workdir}/bad.csv", "w") as out:
        out.write(text)
    with pytest.raises(Exception):
        load_extract(spark, f"{workdir}/bad.csv", "csv", schemas.SALES).collect()


def test_csv_text_may_hold_line_breaks(spark, workdir):
    with open(f"{workdir}/lines.csv", "w") as out:
        out.write(HEADER + '1,"SO\n1",1,1,1,2026-03-01,1,1.00,0.00,2026-03-01T00:00:00.000Z\n')
    assert load_extract(spark, f"{workdir}/lines.csv", "csv", schemas.SALES).first()["order_number"] == "SO\n1"


def test_reset_to_no_rows_is_current(spark, workdir):
    dest = f"{workdir}/regions"
    replace_source(spark, sc.REGIONS, schemas.REGIONS, dest)
    replace_source(spark, [], schemas.REGIONS, dest)
    assert read_current(spark, dest, schemas.REGIONS).count() == 0


def test_missing_column_fails(spark, workdir):
    spark.createDataFrame(sc.REGIONS, schemas.REGIONS).drop("region_name").write.parquet(f"{workdir}/region_source.parquet")
    with pytest.raises(ValueError, match="region_name"):
        read_raw(spark, workdir, "region_source")


def test_csv_without_line_breaks_is_split_and_line_breaks_fail(spark, workdir):
    row = "{},SO,1,1,1,2026-03-01,1,1.00,0.00,2026-03-01T00:00:00.000Z\n"
    with open(f"{workdir}/long.csv", "w") as out:
        out.write(HEADER + "".join(map(row.format, range(20_000))))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        whole, split = (load_extract(spark, f"{workdir}/long.csv", "csv", schemas.SALES, line_breaks=breaks) for breaks in (True, False))
        assert whole.rdd.getNumPartitions() == 1 and split.rdd.getNumPartitions() > 4
        assert split.agg(F.count("*"), F.sum("sales_id")).first() == (20_000, 19_999 * 10_000)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    with open(f"{workdir}/lines.csv", "w") as out:
        out.write(HEADER + '1,"SO\n1",1,1,1,2026-03-01,1,1.00,0.00,2026-03-01T00:00:00.000Z\n')
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        load_extract(spark, f"{workdir}/lines.csv", "csv", schemas.SALES, line_breaks=False).collect()
