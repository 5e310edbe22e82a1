"""Row-level checks counted by the write of a table give the verdicts that reading it gives."""

from pyspark.sql import Observation

from ledgerflow.operators.quality import Check, observe_checks, observed_failures, run_checks
from ledgerflow.plans.runs import STORED_SCHEMAS, SalesPipeline, conform
from tests import scenario as sc

SUITE = [
    Check("not_null", "orders", "id"), Check("not_null", "orders", "state"),
    Check("accepted_values", "orders", "state", ("open", "closed")), Check("unique", "orders", "id"),
    Check("not_null", "others", "id"),
]


def written(df, path):
    counts = Observation()
    observe_checks(df, "orders", SUITE, counts).write.parquet(path)
    return df.sparkSession.read.parquet(path), observed_failures("orders", SUITE, counts)


def verdicts(tables, suite, known=None):
    return [tuple(row) for row in run_checks(tables, suite, known).collect()]


def test_a_write_counts_the_row_level_checks_of_its_relation(spark, tmp_path):
    rows = [(1, "open"), (1, None), (None, "lost"), (2, "closed"), (3, "gone")]
    stored, known = written(spark.createDataFrame(rows, "id long, state string").repartition(3), str(tmp_path / "orders"))
    assert known == {SUITE[0]: 1, SUITE[1]: 1, SUITE[2]: 2}
    tables = {"orders": stored, "others": stored}
    assert verdicts(tables, SUITE, known) == verdicts(tables, SUITE)
    assert [failures for *_, failures in verdicts(tables, SUITE, known)] == [1, 1, 2, 1, 1]


def test_known_failures_need_no_table(spark, tmp_path):
    stored, known = written(spark.createDataFrame([], "id long, state string"), str(tmp_path / "orders"))
    assert set(known.values()) <= {0}
    plan = run_checks({"orders": stored}, SUITE[:3], dict.fromkeys(SUITE[:3], 7))
    assert plan.inputFiles() == [] and {row.failures for row in plan.collect()} == {7}


def test_runs_report_what_reading_their_tables_reports(spark, tmp_path):
    pipe = SalesPipeline(spark, str(tmp_path / "p"))
    runs = [(sc.snapshot_1(spark), pipe.full_refresh, sc.T1), (sc.snapshot_2(spark), pipe.incremental, sc.T2)]
    for sources, run, run_ts in runs:
        result = run(sources, run_ts, control=sc.control(spark))
        c = conform(sources)
        tables = {
            "sales_source": sources.sales, "customer_source": sources.customers, "product_source": sources.products,
            "region_source": sources.regions, "store_source": sources.stores,
            "sales": c.sales, "customers": c.customers, "products": c.products, "status": c.status,
            **{relation: pipe.read_output(relation, result.run_id) for relation in STORED_SCHEMAS},
        }
        assert sorted(map(tuple, result.checks.collect())) == sorted(verdicts(tables, pipe.suite))
