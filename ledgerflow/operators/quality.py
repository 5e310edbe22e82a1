"""Data-quality and reconciliation checks.

A check is a query returning violations; zero rows means pass.  To report a
whole suite cheaply, row-level checks on one relation (not NULL, accepted
values, business rules, parking state) are fused into a single aggregation
with one ``count_if`` per check, so each relation is scanned once for all of
them.  Uniqueness checks are keyed aggregations with map-side partial counts,
relationship checks send the parents' keys to their children, and
reconciliations are full outer joins.
Nothing but the final counts reaches the driver.  The row-level checks of a
relation that is about to be written can be counted by that write itself, see
``observe_checks``, so that the stored table isn't read for them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas
from ledgerflow.operators.keysets import KeySet, may_repeat
from ledgerflow.operators.summaries import summary_measures
from ledgerflow.sources.tables import current_version, write_version

SUMMARY_MEASURES = ("total_orders", "total_quantity", "total_sales_amount", "first_sale_date", "last_sale_date")
ROW_KINDS = ("not_null", "accepted_values", "sales_rules", "parking_state")


@dataclass(frozen=True)
class Check:
    """One declared check on a named relation."""

    kind: str
    relation: str
    column: str | None = None
    values: tuple = field(default=())
    parent: str | None = None
    parent_column: str | None = None
    label: str | None = None

    @property
    def name(self) -> str:
        if self.label:
            return self.label
        if self.kind == "relationships":
            return f"relationships:{self.relation}.{self.column}->{self.parent}.{self.parent_column}"
        if self.column:
            return f"{self.kind}:{self.relation}.{self.column}"
        return f"{self.kind}:{self.relation}"


def sales_rule_violation() -> Column:
    """Quantity not positive, negative price, negative discount, or discount above the gross amount.

    A zero price passes, as does a discount equal to the gross amount.  A
    comparison with a NULL operand flags nothing.
    """
    q, p, d = F.col("quantity"), F.col("unit_price"), F.col("discount_amount")
    return (q <= 0) | (p < 0) | (d < 0) | (d > q * p)


def parking_state_violation() -> Column:
    """Resolved without a time, open with a time, or resolved before it was parked."""
    r, ra, pa = F.col("is_resolved"), F.col("resolved_at"), F.col("parked_at")
    return (r & ra.isNull()) | (~r & ra.isNotNull()) | (ra < pa)


def row_violation(check: Check) -> Column:
    """The per-row violation predicate of a row-level check."""
    if check.kind == "not_null":
        return F.col(check.column).isNull()
    if check.kind == "accepted_values":
        c = F.col(check.column)
        return c.isNotNull() & ~c.isin(list(check.values))
    if check.kind == "sales_rules":
        return sales_rule_violation()
    if check.kind == "parking_state":
        return parking_state_violation()
    raise ValueError(f"{check.kind} is not a row-level check")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, columns: str | list[str]) -> DataFrame:
    """One row per repeated non-NULL value, with its count in ``occurrences``."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    not_null = F.lit(True)
    for c in cols:
        not_null = not_null & F.col(c).isNotNull()
    return df.where(not_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """One row per value outside the list, with its count; NULL passes."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(values))).groupBy(column).agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def check_relationships(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` has no parent row."""
    return KeySet(parent, pk).lacking(child.where(F.col(fk).isNotNull()), fk)


def check_sales_rules(sales: DataFrame) -> DataFrame:
    """Sales breaking the quantity, price or discount rules."""
    return sales.where(sales_rule_violation())


def check_parking_state(parked: DataFrame) -> DataFrame:
    """Parking rows whose resolution fields contradict each other."""
    return parked.where(parking_state_violation())


def check_one_open_row(parked: DataFrame, key: str = "sales_id") -> DataFrame:
    """Keys with more than one unresolved parking row, with ``open_rows``."""
    return (
        parked.where(~F.col("is_resolved"))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("open_rows"))
        .where("open_rows > 1")
    )


def reconcile(actual: DataFrame, expected: DataFrame, key: str, measures=SUMMARY_MEASURES,
              null_safe: bool = False) -> DataFrame:
    """Keys present on one side only, or whose measures differ.

    By default measures compare with plain inequality, so NULL against a value
    is no difference; ``null_safe=True`` counts it.  The reported key is taken
    from whichever side has it.
    """
    a = actual.select(F.col(key).alias("_a_key"), *[F.col(m).alias(f"_a_{m}") for m in measures])
    e = expected.select(F.col(key).alias("_e_key"), *[F.col(m).alias(f"_e_{m}") for m in measures])
    j = a.join(e, F.col("_a_key") == F.col("_e_key"), "full_outer")
    differs = F.lit(False)
    for m in measures:
        x, y = F.col(f"_a_{m}"), F.col(f"_e_{m}")
        differs = differs | (~x.eqNullSafe(y) if null_safe else F.coalesce(x != y, F.lit(False)))
    one_sided = F.col("_a_key").isNull() | F.col("_e_key").isNull()
    return j.where(one_sided | differs).select(F.coalesce("_a_key", "_e_key").alias(key))


def reconcile_summary(summary: DataFrame, enriched: DataFrame, key: str, null_safe: bool = False) -> DataFrame:
    """Summary keys missing on either side or differing from a fresh aggregation of the enriched sales."""
    return reconcile(summary, summary_measures(enriched, key), key, SUMMARY_MEASURES, null_safe)


# ---------------------------------------------------------------------------
# Declared suites


def not_null_checks(relation: str, columns) -> list[Check]:
    return [Check("not_null", relation, c) for c in columns]


def source_suite(names: dict | None = None) -> list[Check]:
    """The snapshot checks: every column not NULL, declared unique columns, the sales rules.

    ``names`` maps the short source names (sales, customers, products,
    regions, stores) to the relation names used in the tables dict.
    """
    names = names or {n: n for n in schemas.SOURCES}
    suite: list[Check] = []
    for short, (schema, _key) in schemas.SOURCES.items():
        suite += not_null_checks(names[short], schema.fieldNames())
    uniques = [
        ("sales", "sales_id"),
        ("customers", "customer_id"),
        ("customers", "customer_code"),
        ("products", "product_id"),
        ("products", "product_code"),
        ("regions", "region_id"),
        ("stores", "store_id"),
    ]
    suite += [Check("unique", names[t], c) for t, c in uniques]
    suite.append(Check("sales_rules", names["sales"]))
    return suite


def declared_suite() -> list[Check]:
    """The full suite of 151 checks over the five raw sources and the ten built relations."""
    raw = {
        "sales": "sales_source",
        "customers": "customer_source",
        "products": "product_source",
        "regions": "region_source",
        "stores": "store_source",
    }
    suite: list[Check] = []
    for short, (schema, key) in schemas.SOURCES.items():
        suite += not_null_checks(raw[short], schema.fieldNames())
        suite.append(Check("unique", raw[short], key))
    bools = (True, False)
    suite += not_null_checks("sales", schemas.SALES.fieldNames())
    suite += [Check("unique", "sales", "sales_id"), Check("sales_rules", "sales")]
    suite += not_null_checks("customers", schemas.CUSTOMERS.fieldNames())
    suite += [
        Check("unique", "customers", "customer_id"),
        Check("unique", "customers", "customer_code"),
        Check("relationships", "customers", "region_id", parent="region_source", parent_column="region_id"),
        Check("accepted_values", "customers", "is_active", bools),
    ]
    suite += not_null_checks("products", schemas.PRODUCTS.fieldNames())
    suite += [
        Check("unique", "products", "product_id"),
        Check("unique", "products", "product_code"),
        Check("accepted_values", "products", "is_active", bools),
    ]
    suite += not_null_checks("status", ["sales_id", "is_missing_customer", "is_missing_product"])
    suite += [
        Check("unique", "status", "sales_id"),
        Check("relationships", "status", "sales_id", parent="sales", parent_column="sales_id"),
        Check("accepted_values", "status", "is_missing_customer", bools),
        Check("accepted_values", "status", "is_missing_product", bools),
    ]
    reasons = {"parked_customer": schemas.MISSING_CUSTOMER_REASON, "parked_product": schemas.MISSING_PRODUCT_REASON}
    for rel, reason in reasons.items():
        suite += not_null_checks(rel, ["sales_id", "rejection_reason", "parked_at", "is_resolved"])
        suite += [
            Check("unique", rel, "sales_id"),
            Check("relationships", rel, "sales_id", parent="sales", parent_column="sales_id"),
            Check("accepted_values", rel, "rejection_reason", (reason,)),
            Check("accepted_values", rel, "is_resolved", bools),
        ]
    suite.append(Check("parking_state", "parked_customer"))
    suite += not_null_checks("customer_sales", [c for c in schemas.CUSTOMER_SALES.fieldNames() if c != "order_number"])
    suite += [
        Check("unique", "customer_sales", "sales_id"),
        Check("relationships", "customer_sales", "sales_id", parent="sales", parent_column="sales_id"),
        Check("relationships", "customer_sales", "customer_id", parent="customers", parent_column="customer_id"),
    ]
    suite += not_null_checks("product_sales", [c for c in schemas.PRODUCT_SALES.fieldNames() if c != "order_number"])
    suite += [
        Check("unique", "product_sales", "sales_id"),
        Check("relationships", "product_sales", "sales_id", parent="customer_sales", parent_column="sales_id"),
        Check("relationships", "product_sales", "product_id", parent="products", parent_column="product_id"),
        Check("relationships", "product_sales", "store_id", parent="store_source", parent_column="store_id"),
    ]
    suite += not_null_checks("customer_summary", schemas.CUSTOMER_SUMMARY.fieldNames())
    suite += [
        Check("unique", "customer_summary", "customer_id"),
        Check("relationships", "customer_summary", "customer_id", parent="customers", parent_column="customer_id"),
        Check("reconcile", "customer_summary", "customer_id", parent="customer_sales", parent_column="customer_id"),
    ]
    suite += not_null_checks("product_summary", schemas.PRODUCT_SUMMARY.fieldNames())
    suite += [
        Check("unique", "product_summary", "product_id"),
        Check("relationships", "product_summary", "product_id", parent="products", parent_column="product_id"),
        Check("reconcile", "product_summary", "product_id", parent="product_sales", parent_column="product_id"),
    ]
    return suite


def violations(check: Check, tables: dict) -> DataFrame:
    """The rows a check returns: offending rows, or one row per repeated value with its count."""
    df = tables[check.relation]
    if check.kind in ROW_KINDS:
        return df.where(row_violation(check))
    if check.kind == "unique":
        return check_unique(df, check.column)
    if check.kind == "relationships":
        return check_relationships(df, check.column, tables[check.parent], check.parent_column)
    if check.kind == "reconcile":
        return reconcile_summary(df, tables[check.parent], check.column)
    raise ValueError(f"unknown check kind {check.kind!r}")


def _unique_counts(tables: dict, checks: list[tuple[int, Check]]) -> DataFrame:
    """Repeated-value counts of every uniqueness check in one keyed aggregation.

    The checked columns of all relations are stacked as ``(check, number,
    text)`` -- integer keys in ``number``, business codes in ``text``, so keys
    are never shuffled as strings -- and grouped once for the whole suite, with
    map-side partial counts.  Of the integer keys, only those that may repeat
    are grouped (see ``may_repeat``).
    """
    stacked = None
    by_rel: dict[str, list[tuple[int, Check]]] = {}
    for i, c in checks:
        by_rel.setdefault(c.relation, []).append((i, c))
    for rel, cs in by_rel.items():
        df = tables[rel]
        items = []
        for i, c in cs:
            numeric = isinstance(df.schema[c.column].dataType, (T.LongType, T.IntegerType))
            num = F.col(c.column).cast("long") if numeric else F.lit(None).cast("long")
            txt = F.lit(None).cast("string") if numeric else F.col(c.column).cast("string")
            items.append(F.struct(F.lit(i).alias("pos"), num.alias("num"), txt.alias("txt")))
        part = df.select(F.inline(F.array(*items))).where(F.col("num").isNotNull() | F.col("txt").isNotNull())
        stacked = part if stacked is None else stacked.unionByName(part)
    candidates = stacked.where(F.col("txt").isNotNull() | may_repeat(stacked, "num", within="pos"))
    repeated = candidates.groupBy("pos", "num", "txt").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return repeated.groupBy("pos").agg(F.count(F.lit(1)).cast("long").alias("failures"))


def _relationship_counts(tables: dict, checks: list[tuple[int, Check]]) -> DataFrame:
    """Orphan counts of every relationship check, in one aggregation for each child relation.

    Each parent's keys are gathered once for all its children, which then
    needn't be moved.
    """
    parents = sorted({(c.parent, c.parent_column) for _, c in checks})
    with ThreadPoolExecutor(len(parents)) as pool:
        known = dict(zip(parents, pool.map(lambda parent: KeySet(tables[parent[0]], parent[1]), parents)))
    parts = []
    for rel in dict.fromkeys(c.relation for _, c in checks):
        own = [(i, c) for i, c in checks if c.relation == rel]
        df = tables[rel].select(*dict.fromkeys(c.column for _, c in own))
        for i, c in own:
            df = known[c.parent, c.parent_column].mark(df, c.column, f"_known_{i}")
        parts.append(_one_row_each(df, {i: F.col(c.column).isNotNull() & ~F.col(f"_known_{i}") for i, c in own}))
    return reduce(DataFrame.unionByName, parts)


def _one_row_each(df: DataFrame, failing: dict[int, Column]) -> DataFrame:
    """How many rows fail each check, by its position in the suite, in one aggregation."""
    wide = df.agg(*[F.count_if(condition).cast("long").alias(f"c{i}") for i, condition in failing.items()])
    return wide.select(F.inline(F.array(*[F.struct(F.lit(i).alias("pos"), F.col(f"c{i}").alias("failures")) for i in failing])))


def observe_checks(df: DataFrame, relation: str, suite: list[Check], observation: Observation) -> DataFrame:
    """``df`` unchanged, but whose next action counts the violations of its row-level checks.

    Put it directly before the write.  Spark adds up observed counts once for
    each task of an action's last stage, but again when a lost executor makes
    it repeat a stage before a shuffle.
    """
    counts = [F.count_if(row_violation(c)).alias(f"c{i}") for i, c in enumerate(suite) if c.kind in ROW_KINDS and c.relation == relation]
    return df.observe(observation, *counts) if counts else df


def observed_failures(relation: str, suite: list[Check], observation: Observation) -> dict[Check, int]:
    """What ``observe_checks`` counted, once the write is done; checks without a count are left out."""
    observed = [(f"c{i}", c) for i, c in enumerate(suite) if c.kind in ROW_KINDS and c.relation == relation]
    counts = observation.get if observed else {}
    return {check: counts[name] for name, check in observed if counts.get(name) is not None}


def run_checks(tables: dict, suite: list[Check], known: dict[Check, int] | None = None) -> DataFrame:
    """One ``(check_name, status, failures)`` row per check, in suite order.

    Row-level checks of one relation share a single aggregation; all
    uniqueness checks share one keyed aggregation; the relationship checks of
    one relation share another; each reconciliation is one full outer join.  Every
    count is computed by Spark and the verdicts are stacked into one
    DataFrame.  Failures that are ``known`` from ``observed_failures`` are
    taken as they are.
    """
    known = known or {}
    spark = next(iter(tables.values())).sparkSession
    if not suite:
        return spark.createDataFrame([], "check_name string, status string, failures bigint")
    names = spark.createDataFrame([(i, c.name, known.get(c)) for i, c in enumerate(suite)], "pos int, check_name string, known bigint")
    parts = [spark.createDataFrame([], "pos int, failures bigint")] if all(c in known for c in suite) else []
    by_relation: dict[str, list[tuple[int, Check]]] = {}
    uniques, relationships = [], []
    for i, chk in enumerate(suite):
        if chk in known:
            continue
        if chk.kind in ROW_KINDS:
            by_relation.setdefault(chk.relation, []).append((i, chk))
        elif chk.kind == "unique":
            uniques.append((i, chk))
        elif chk.kind == "relationships":
            relationships.append((i, chk))
        else:
            counted = violations(chk, tables).agg(F.count(F.lit(1)).cast("long").alias("failures"))
            parts.append(counted.select(F.lit(i).alias("pos"), "failures"))
    if uniques:
        parts.append(_unique_counts(tables, uniques))
    if relationships:
        parts.append(_relationship_counts(tables, relationships))
    for rel, checks in by_relation.items():
        parts.append(_one_row_each(tables[rel], {i: row_violation(c) for i, c in checks}))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    # Uniqueness counts have no row for a passing check; the
    # suite list (one row per check, a size fixed by the suite) fills them in.
    out = F.broadcast(names).join(counts, "pos", "left")
    failures = F.coalesce("known", "failures", F.lit(0)).cast("long")
    return out.select(
        "pos",
        "check_name",
        F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
        failures.alias("failures"),
    ).coalesce(1).sortWithinPartitions("pos").drop("pos")


def store_failures(tables: dict, suite: list[Check], dest: str, results: DataFrame | None = None) -> DataFrame:
    """Write each failing check's violating rows to ``dest/<check name>`` and report what was stored.

    Every run writes a new current version of each failing check's audit
    table (older versions are kept, never overwritten).  A check that passes
    gets an empty version if an earlier run left rows.  Returns
    ``(check_name, stored_rows)`` of the failing checks, counted from the
    written versions.
    """
    results = results if results is not None else run_checks(tables, suite)
    failing = {r["check_name"] for r in results.where("failures > 0").select("check_name").collect()}
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for chk in suite:
        table = f"{dest}/{audit_table_name(chk.name)}"
        if chk.name not in failing:
            if current_version(spark, table):
                write_version(violations(chk, tables).limit(0), table)
            continue
        path = write_version(violations(chk, tables), table)
        stored = spark.read.parquet(path).agg(F.count(F.lit(1)).cast("long").alias("stored_rows"))
        parts.append(stored.select(F.lit(chk.name).alias("check_name"), "stored_rows"))
    if not parts:
        return spark.createDataFrame([], "check_name string, stored_rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_table_name(check_name: str) -> str:
    """A folder-safe table name for a check's audit table."""
    return "".join(ch if ch.isalnum() or ch in "_-" else "_" for ch in check_name)
