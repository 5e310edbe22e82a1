"""Load reports, run comparisons and cheap profiles.

These operators confirm a load or compare two versions of an output.  Each is
a handful of aggregations or one keyed join; reports that stack several
tables union per-table aggregates rather than joining them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import fingerprint, sales_amount
from ledgerflow.operators.keysets import WHOLE_NUMBERS, may_repeat

WIDE_AMOUNT = "decimal(38,2)"


def _stack(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def table_row_counts(tables: dict) -> DataFrame:
    """One ``(table_name, row_count)`` row per table, repeats and NULL rows included, ordered by name."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n, df in tables.items()
    ]
    # One row per table: a single sorted partition, without a range-partitioning sample job.
    return _stack(parts).coalesce(1).sortWithinPartitions("table_name")


def amount_report(sales: DataFrame) -> DataFrame:
    """Every sale with its expected line amount, ascending by key."""
    return sales.select(
        "sales_id", "quantity", "unit_price", "discount_amount", sales_amount().alias("sales_amount")
    ).orderBy("sales_id")


def inspect_keys(df: DataFrame, key: str, values) -> DataFrame:
    """Rows whose key is in ``values`` (a list, or a DataFrame whose column ``key`` holds them).

    Repeated rows come back as often as they occur; a NULL in the list matches
    nothing.
    """
    if isinstance(values, DataFrame):
        return df.join(values.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_semi")
    return df.where(F.col(key).isin([v for v in values if v is not None]))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring more than once."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key)


def compare_profiles(old: DataFrame, new: DataFrame, key: str, measures=("total_orders", "total_quantity",
                                                                         "total_sales_amount")) -> DataFrame:
    """Compare two versions of a table on row count, distinct keys, NULLs per column and measure totals.

    One aggregation per side, unpivoted to ``(metric, value)``; the two
    profiles are stacked and pivoted by a conditional aggregate, so the sides
    are never joined.  Whole-number keys are counted where they are, and what
    repeats (see ``may_repeat``) is taken off.  ``equal`` treats NULLs as equal to NULLs only.
    """

    def profile(df: DataFrame, side: str) -> DataFrame:
        whole = isinstance(df.schema[key].dataType, WHOLE_NUMBERS)
        metrics = [("row_count", F.count(F.lit(1))), ("distinct_keys", F.count(key) if whole else F.count_distinct(key))]
        metrics += [(f"nulls_{c}", F.count_if(F.col(c).isNull())) for c in df.columns]
        metrics += [(f"sum_{m}", F.sum(m)) for m in measures]
        wide = df.agg(*[expr.cast(WIDE_AMOUNT).alias(f"m{i}") for i, (_, expr) in enumerate(metrics)])
        rows = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(n).alias("metric"), F.col(f"m{i}").alias("value"))
                         for i, (n, _) in enumerate(metrics)])
        found = wide.select(F.inline(rows))
        if whole:
            repeated = df.where(F.col(key).isNotNull() & may_repeat(df, key)).groupBy(key).agg((1 - F.count(F.lit(1))).alias("_n"))
            surplus = F.coalesce(F.sum("_n"), F.lit(0)).cast(WIDE_AMOUNT)
            found = found.unionByName(repeated.agg(surplus.alias("value")).select(F.lit(1).alias("pos"), F.lit("distinct_keys").alias("metric"), "value"))
        return found.withColumn("side", F.lit(side))

    both = profile(old, "old").unionByName(profile(new, "new"))
    out = both.groupBy("metric").agg(
        F.min("pos").alias("_pos"),
        F.sum(F.when(F.col("side") == "old", F.col("value"))).cast(WIDE_AMOUNT).alias("old_value"),
        F.sum(F.when(F.col("side") == "new", F.col("value"))).cast(WIDE_AMOUNT).alias("new_value"),
    )
    return out.select(
        "_pos", "metric", "old_value", "new_value", F.col("old_value").eqNullSafe(F.col("new_value")).alias("equal")
    ).coalesce(1).sortWithinPartitions("_pos").drop("_pos")


def diff_rows(old: DataFrame, new: DataFrame, key: str, ignore=("loaded_at",),
              labels=("added", "removed", "changed"), label_column: str = "change_type") -> DataFrame:
    """Row-level differences by key on every column but ``ignore``; NULLs equal NULLs.

    ``labels`` names rows only in ``new``, only in ``old``, and in both with a
    difference.  One full outer join on the key, to which each row sends its key
    and a fingerprint of 128 bits in place of its values.
    """
    cols = [c for c in old.columns if c != key and c not in ignore]
    alike = [c for c in cols if old.schema[c].dataType == new.schema[c].dataType]
    others = [c for c in cols if c not in alike]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col(key).alias(f"_{name}_key"), *fingerprint(alike, f"_{name}_mark"), *[F.col(c).alias(f"_{name}_{c}") for c in others], F.lit(True).alias(f"_{name}"))

    j = side(old, "o").join(side(new, "n"), F.col("_o_key") == F.col("_n_key"), "full_outer")
    same = F.lit(True)
    for c in ("mark1", "mark2", *others):
        same = same & F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))
    label = (
        F.when(F.col("_o").isNull(), F.lit(labels[0]))
        .when(F.col("_n").isNull(), F.lit(labels[1]))
        .when(~same, F.lit(labels[2]))
    )
    return j.select(F.coalesce("_n_key", "_o_key").alias(key), label.alias(label_column)).where(
        F.col(label_column).isNotNull()
    )


def update_batch_profile(batch: DataFrame, table_name: str, key: str, stamp: str = "source_updated_at") -> DataFrame:
    """Profile one change batch: rows, exact repeats, keys, multi-version keys, NULL stamps, tied latest keys.

    Three chained aggregations, each with partial aggregation before its
    shuffle: distinct rows with their repeat count, then (key, stamp), then
    key.  The count of rows at a key's greatest stamp comes from a struct
    ``max`` whose first field is the stamp (NULL lowest), so no key's versions
    are ever gathered in one task.
    """
    distinct_rows = batch.groupBy(*batch.columns).agg(F.count(F.lit(1)).alias("rc"))
    per_stamp = distinct_rows.groupBy(key, stamp).agg(
        F.count(F.lit(1)).alias("dc"),
        F.sum("rc").alias("rc"),
        F.sum(F.when(F.col(stamp).isNull(), F.col("rc")).otherwise(0)).alias("null_rc"),
    )
    per_key = per_stamp.groupBy(key).agg(
        F.sum("dc").alias("dc"),
        F.sum("rc").alias("rc"),
        F.sum("null_rc").alias("null_rc"),
        F.max(F.struct(F.col(stamp).alias("s"), F.col("dc").alias("top_dc"))).alias("top"),
    )
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("rc"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("rc") - F.col("dc")), F.lit(0)).cast("long").alias("exact_repeats"),
        F.count(F.col(key)).cast("long").alias("distinct_keys"),
        F.count_if(F.col("dc") > 1).cast("long").alias("multi_version_keys"),
        F.coalesce(F.sum("null_rc"), F.lit(0)).cast("long").alias("null_stamps"),
        F.count_if(F.col("top.top_dc") > 1).cast("long").alias("tied_latest_keys"),
    )


def approx_key_cardinality(tables: dict, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct keys (first column) per table; flags likely repeated keys."""
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        parts.append(
            df.agg(
                F.count(F.lit(1)).cast("long").alias("row_count"),
                F.approx_count_distinct(key, rsd).cast("double").alias("approx_distinct_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                "row_count",
                "approx_distinct_keys",
                (F.col("approx_distinct_keys") < F.lit(0.98) * F.col("row_count")).alias("repeated_key_suspected"),
            )
        )
    return _stack(parts)


def approx_amount_quantiles(product_sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per store: exact line count and approximate p50, p90, p99 of the line amount.

    ``percentile_approx`` keeps a mergeable sketch per store, so a store with a
    large share of sales is summarised in every task before the shuffle.
    """
    q = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy)
    per_store = product_sales.where(F.col("sales_amount").isNotNull()).groupBy("store_id").agg(
        F.count(F.lit(1)).cast("long").alias("line_count"), q.alias("q")
    )
    return per_store.select(
        "store_id",
        "line_count",
        F.col("q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("q")[1].cast("decimal(12,2)").alias("p90"),
        F.col("q")[2].cast("decimal(12,2)").alias("p99"),
    )


def open_parking_summary(*parked: DataFrame) -> DataFrame:
    """Open parked sales per reason: count, oldest sales date and the revenue they hold."""
    rows = _stack([p.where(~F.col("is_resolved")) for p in parked])
    exact = F.col("quantity") * F.col("unit_price") - F.col("discount_amount")
    return rows.groupBy("rejection_reason").agg(
        F.count(F.lit(1)).cast("long").alias("open_rows"),
        F.min("sales_date").alias("oldest_sales_date"),
        F.sum(exact).cast(WIDE_AMOUNT).alias("open_amount"),
    )


def parking_ages(parked: dict[str, DataFrame], today: str) -> DataFrame:
    """Open parked sales per reason and days since the sale: rows, missing keys and the revenue they hold.

    ``parked`` holds the parking tables by the column whose lookup is missing.
    """
    rows = _stack([p.where(~F.col("is_resolved")).withColumn("missing_key", F.col(key)) for key, p in parked.items()])
    days = F.datediff(F.lit(today).cast("date"), "sales_date")
    waiting = F.when(days.isNull(), "unknown").when(days <= 7, "0-7").when(days <= 30, "8-30").when(days <= 90, "31-90").when(days <= 365, "91-365")
    exact = F.col("quantity") * F.col("unit_price") - F.col("discount_amount")
    return rows.groupBy("rejection_reason", waiting.otherwise("over 365").alias("days_waiting")).agg(
        F.count(F.lit(1)).cast("long").alias("open_rows"),
        F.count_distinct("missing_key").cast("long").alias("missing_keys"),
        F.sum(exact).cast(WIDE_AMOUNT).alias("open_amount"),
    )


def parking_resolution_summary(pairs: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per reason, compare parking before and after a run by sale key.

    ``pairs`` holds (before, after) per parking table.  Counts sales newly
    parked (no prior row, open now), newly resolved, reopened and still open,
    and the rows after the run.  One full outer join per table.
    """
    parts = []
    for before, after in pairs:
        b = before.select(F.col("sales_id").alias("_b_id"), F.col("is_resolved").alias("_b_res"),
                          F.col("rejection_reason").alias("_b_reason"))
        a = after.select(F.col("sales_id").alias("_a_id"), F.col("is_resolved").alias("_a_res"),
                         F.col("rejection_reason").alias("_a_reason"))
        j = b.join(a, F.col("_b_id") == F.col("_a_id"), "full_outer")
        prior, now = F.col("_b_id").isNotNull(), F.col("_a_id").isNotNull()
        open_now = now & ~F.col("_a_res")
        parts.append(
            j.groupBy(F.coalesce("_a_reason", "_b_reason").alias("rejection_reason")).agg(
                F.count_if(~prior & open_now).cast("long").alias("newly_parked"),
                F.count_if(prior & ~F.col("_b_res") & now & F.col("_a_res")).cast("long").alias("newly_resolved"),
                F.count_if(prior & F.col("_b_res") & open_now).cast("long").alias("reopened"),
                F.count_if(prior & ~F.col("_b_res") & open_now).cast("long").alias("still_open"),
                F.count_if(now).cast("long").alias("total_rows"),
            )
        )
    return _stack(parts)


def grand_total_agreement(customer_summary: DataFrame, product_summary: DataFrame) -> DataFrame:
    """Grand sales total by customer against the grand total by product, and their difference."""
    both = customer_summary.select(F.lit("c").alias("side"), "total_sales_amount").unionByName(
        product_summary.select(F.lit("p").alias("side"), "total_sales_amount")
    )
    totals = both.agg(
        F.sum(F.when(F.col("side") == "c", F.col("total_sales_amount"))).cast(WIDE_AMOUNT).alias("customer_total"),
        F.sum(F.when(F.col("side") == "p", F.col("total_sales_amount"))).cast(WIDE_AMOUNT).alias("product_total"),
    )
    return totals.select(
        "customer_total", "product_total",
        (F.col("customer_total") - F.col("product_total")).cast(WIDE_AMOUNT).alias("difference"),
    )


def compare_outputs(pairs: dict) -> DataFrame:
    """Compare rebuilt outputs with another system's outputs, relation by relation.

    ``pairs`` maps a relation name to ``(rebuilt, other, key, measures,
    ignore)``; columns named in ``ignore`` (audit columns such as run ids and
    load times) and columns only one side has are left out.  Per relation the
    result holds the profile metrics of ``compare_profiles`` over the shared
    columns, then three row counts from a keyed diff: rows only in the
    rebuilt output, rows only in the other output, rows in both whose values
    differ.  Columns: relation, item, rebuilt, other (decimal(38,2)), equal.
    """
    parts = []
    for relation, (rebuilt, other, key, measures, ignore) in pairs.items():
        shared = [c for c in rebuilt.columns if c in other.columns and c not in ignore]
        r, o = rebuilt.select(*shared), other.select(*shared)
        prof = compare_profiles(o, r, key, [m for m in measures if m in shared])
        parts.append(prof.select(F.lit(relation).alias("relation"), F.col("metric").alias("item"),
                                 F.col("new_value").alias("rebuilt"), F.col("old_value").alias("other"), "equal"))
        diff = diff_rows(o, r, key, ignore=(), labels=("rows_only_in_rebuilt", "rows_only_in_other",
                                                       "rows_differing"), label_column="item")
        counts = diff.groupBy("item").agg(F.count(F.lit(1)).cast(WIDE_AMOUNT).alias("rebuilt"))
        labels = F.array(*[F.lit(x) for x in ("rows_only_in_rebuilt", "rows_only_in_other", "rows_differing")])
        every = rebuilt.sparkSession.range(1).select(F.explode(labels).alias("item"))
        filled = F.broadcast(every).join(counts, "item", "left").select(
            F.lit(relation).alias("relation"), "item",
            F.coalesce(F.col("rebuilt"), F.lit(0).cast(WIDE_AMOUNT)).alias("rebuilt"),
            F.lit(0).cast(WIDE_AMOUNT).alias("other"),
        ).withColumn("equal", F.col("rebuilt") == F.col("other"))
        parts.append(filled)
    return _stack(parts)


QUARANTINE_REASONS = ("null_value", "quantity_not_positive", "negative_price", "negative_discount",
                      "discount_exceeds_gross")


def quarantine_reasons(sales: DataFrame) -> DataFrame:
    """One ``(sales_id, reason)`` row per sale and failed rule; a sale with none is loadable."""
    q, p, d = F.col("quantity"), F.col("unit_price"), F.col("discount_amount")
    any_null = F.greatest(*[F.col(c).isNull() for c in sales.columns])
    rules = [any_null, q <= 0, p < 0, d < 0, d > q * p]
    reasons = F.array(*[F.when(F.coalesce(r, F.lit(False)), F.lit(n)) for n, r in zip(QUARANTINE_REASONS, rules)])
    return sales.select("sales_id", F.explode(F.filter(reasons, lambda x: x.isNotNull())).alias("reason"))


def loadable_sales(sales: DataFrame) -> DataFrame:
    """Sales failing no quarantine rule: no NULL anywhere and every business rule kept."""
    q, p, d = F.col("quantity"), F.col("unit_price"), F.col("discount_amount")
    ok = F.lit(True)
    for c in sales.columns:
        ok = ok & F.col(c).isNotNull()
    return sales.where(ok & (q > 0) & (p >= 0) & (d >= 0) & (d <= q * p))
