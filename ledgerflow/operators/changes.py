"""Change windows, affected keys and the keyed upsert.

A change window is ``(start, end]`` on ``source_updated_at``, separately per
source.  Windows choose keys, not versions: values always come from the
current sources.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import fingerprint, ts_literal
from ledgerflow.operators.keysets import KeySet
from ledgerflow.session import stored_once


def latest_versions(batch: DataFrame, key: str, stamp: str = "source_updated_at") -> DataFrame:
    """Collapse a change batch to one version per key.

    The version with the latest stamp wins; a NULL stamp ranks below every
    stamp.  Exact repeats count once.  Between differing rows tied on the
    stamp, the row greatest on the remaining columns in table order wins
    (NULLs lowest).  This is one ``max`` over a struct whose first field is
    the stamp, which Spark orders with NULLs lowest; it aggregates partially
    before the shuffle, so a key with many versions never gathers in one task.
    """
    rest = [c for c in batch.columns if c not in (key, stamp)]
    winner = F.max(F.struct(F.col(stamp).alias(stamp), *[F.col(c) for c in rest])).alias("_v")
    picked = batch.groupBy(key).agg(winner)
    return picked.select(*[F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in batch.columns])


def guard_unique_key(batch: DataFrame, key: str) -> DataFrame:
    """Fail the job when a merge batch holds a NULL or repeated key.

    The check runs inside the plan: a count over a window partitioned by the
    key.  The window moves every column of ``batch``, so give it just the key of
    a batch that is written down.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    counted = batch.withColumn("_key_rows", n)
    bad = F.col(key).isNull() | (F.col("_key_rows") > 1)
    message = F.concat(F.lit(f"merge batch has a NULL or repeated {key}: "),
                       F.coalesce(F.col(key).cast("string"), F.lit("NULL")))
    # A filter, not a dropped column: Catalyst cannot prune the check away.
    return counted.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True))).drop("_key_rows")


def upsert(target: DataFrame, batch: DataFrame, key: str, check: bool = True, keys: KeySet | None = None) -> DataFrame:
    """Merge ``batch`` into ``target`` on ``key``: matched keys take every batch column, new keys are inserted.

    Target rows whose key is not in the batch stay as they are; nothing is
    deleted.  Applying the same batch twice gives the same table.  With
    ``check`` the batch must have unique, non-NULL keys; it is then written down,
    so that it is worked out once and only its keys are moved to check them.
    The target's rows stay where they are, see ``KeySet``; ``keys`` are the
    batch's, if the caller has them.
    """
    if check:
        batch = stored_once(batch, "merge_batch")
        keys = KeySet(guard_unique_key(batch.select(key), key), key)
    cols = target.columns
    kept = (keys or KeySet(batch, key)).lacking(target, key)
    return kept.unionByName(batch.select(*cols))


def apply_updates(source: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """The current state of a source after its change batch: latest version per key, upserted."""
    return upsert(source, latest_versions(updates, key), key, check=False)


def in_window(start: Column | int | str, end: Column | int | str, stamp: str = "source_updated_at") -> Column:
    """``start < stamp <= end``; a NULL stamp is never inside."""
    lo = start if isinstance(start, Column) else ts_literal(start)
    hi = end if isinstance(end, Column) else ts_literal(end)
    return (F.col(stamp) > lo) & (F.col(stamp) <= hi)


def keys_in_window(df: DataFrame, key: str, start, end, stamp: str = "source_updated_at") -> DataFrame:
    """Keys whose stamp lies in ``(start, end]``, once for each such row; what a semi join needs."""
    return df.where(in_window(start, end, stamp)).select(key)


def changed_keys(df: DataFrame, key: str, start, end, stamp: str = "source_updated_at") -> DataFrame:
    """Distinct keys whose stamp lies in ``(start, end]``."""
    return keys_in_window(df, key, start, end, stamp).distinct()


def dimension_impact(sales: DataFrame, changed: DataFrame | KeySet, fk: str, key: str = "sales_id") -> DataFrame:
    """Distinct sale keys, of any age, whose ``fk`` points at a changed dimension key.

    ``changed`` is a set, or has a column named like ``fk`` and may repeat keys.
    """
    return KeySet.of(changed, fk).having(sales, fk).select(key).distinct()


def recovered_keys(parked: DataFrame, changed: DataFrame | KeySet, fk: str, key: str = "sales_id") -> DataFrame:
    """Parked sales, open or resolved, whose missing lookup changed inside its window."""
    return KeySet.of(changed, fk).having(parked, fk).select(key).distinct()


def restrict_to_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys`` (a semi join)."""
    return KeySet(keys, key).having(df, key)


def stack_batches(*dfs: DataFrame) -> DataFrame:
    """Union all, by column name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def affected_keys(*key_sets: DataFrame, key: str = "sales_id") -> DataFrame:
    """Union without repeats of several one-column key sets."""
    return stack_batches(*[k.select(key) for k in key_sets]).distinct()


def row_changes(current: DataFrame, source: DataFrame, build: Callable[[DataFrame], DataFrame], key: str, ignore: tuple[str, ...] = ()) -> DataFrame:
    """What turns ``current`` into ``build(source)``: the rows to write with ``change_type`` 'added', 'changed' or 'removed'.

    Rows that are equal in every column outside ``ignore`` are left out; NULL
    equals NULL.  A removed row has only its key.  The tables are compared by the
    fingerprints of their rows, and only rows that differ are built again with
    their values; ``build`` must make each row from the ``source`` rows of its key.
    """
    wanted = build(source)
    values = [c for c in wanted.columns if c not in (key, *ignore)]
    old = current.select(F.col(key).alias("_key"), *fingerprint(values, "_old"))
    new = wanted.select(key, *fingerprint(values, "_new"))
    joined = new.join(old, F.col(key) == F.col("_key"), "full_outer")
    differs = (F.col("_old1") != F.col("_new1")) | (F.col("_old2") != F.col("_new2"))
    kind = F.when(F.col("_old1").isNull(), "added").when(F.col("_new1").isNull(), "removed").when(differs, "changed")
    found = stored_once(joined.select(F.coalesce(key, "_key").alias("_key"), "_new1", "_new2", kind.alias("change_type"))
                        .where(F.col("change_type").isNotNull()), "row_changes")
    kept = found.where("change_type <> 'removed'")
    again = KeySet(kept, "_key").mark(source, key, "_differs").where(F.col("_differs") | F.col(key).isNull()).drop("_differs")
    rows = build(again).select("*", *fingerprint(values, "_row")).distinct()
    written = rows.join(kept, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_row1") == F.col("_new1")) & (F.col("_row2") == F.col("_new2")))
    columns = [c for c in wanted.columns if c != key]
    removed = found.where("change_type = 'removed'").select(F.col("_key").alias(key), "change_type")
    return written.select(key, *columns, "change_type").unionByName(removed, allowMissingColumns=True)


def apply_changes(current: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``current`` with the rows of ``row_changes`` put in place."""
    kept = KeySet(changes, key).lacking(current, key)
    return kept.unionByName(changes.where("change_type <> 'removed'").select(*current.columns))
