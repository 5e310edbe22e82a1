"""Mixing sources to target weights by systematic sampling.

Each document has an expected number of copies. Within its source, these
numbers are added up document by document, one random offset is added to all
sums, and a document is copied once for each whole number that its step
crosses. The documents of a source are taken in order of size, so short and
long ones are drawn in their true proportion and the words taken stay near
the target.

No task gets a whole source: its order is cut into slices of similar size and
equal hash, the slices' sums are added up first, and each slice then goes on
from the sum before it. A source has at most ``SLICES`` slices for each class of
size, however many documents it has. All sums are exact decimals, so a rerun draws the same
copies however the rows are dealt to tasks.

NULL is a source like any other. Documents of size 0 may be copied but add
nothing; where all documents of a source have size 0, none is taken. Repeated
ids and rows each count as documents of their own. An empty table gives an empty
result. Columns of the caller keep their values whatever their names, as results
are columns that the caller names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.columns import free_names

#: Slices that the documents of nearly equal size in one source are dealt to.
SLICES = 1024
#: Sizes within a doubling that count as different when documents are ordered.
STEPS = 16
COPIES = "decimal(28,18)"


def targets(sources: DataFrame, share: float, most: float, size: str = "size", weight: str = "weight", into: str = "target") -> DataFrame:
    """``sources`` with how much to take of each, in proportion to ``weight``.

    All targets add up to ``share`` times the whole size. None exceeds ``most`` times
    its source's size: what is above goes to the other sources by weight, until none
    is above. In order of the size that a unit of weight meets, full sources come
    first, so running sums find them all at once. The table has one row for each source.
    """
    names = dict(zip(("bound", "level"), free_names(sources, "bound", "level"), strict=True))
    bound, level = F.col(names["bound"]), F.col(names["level"])
    order = Window.orderBy(F.try_divide(F.col(size), F.col(weight)).asc_nulls_last(), size)
    everything = Window.partitionBy()
    before = F.coalesce(F.sum(bound).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = sources.withColumn(names["bound"], F.col(size) * F.lit(float(most)))
    rows = rows.withColumn(names["level"], F.try_divide(F.sum(size).over(everything) * F.lit(float(share)) - before, weights))
    is_full = bound <= level * F.col(weight)
    shared = F.max(F.when(~is_full, level)).over(everything)
    return rows.withColumn(into, F.when(is_full, bound).otherwise(shared * F.col(weight))).drop(*names.values())


def copies(docs: DataFrame, expected: Column, source: str = "source", size: str = "size", doc_id: str = "doc_id", into: str = "copies", seed: int = 0) -> DataFrame:
    """``docs`` with the number of times each is taken: ``expected`` rounded up or down."""
    step, part, total, end = free_names(docs, "step", "part", "total", "end")
    same_size = F.floor(F.log2(F.greatest(F.coalesce(F.col(size), F.lit(0)), F.lit(0)) + 1) * STEPS)
    place = same_size * SLICES + F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(SLICES))
    rows = docs.withColumn(step, F.coalesce(expected, F.lit(0)).cast(COPIES)).withColumn(part, F.struct(F.col(source).alias("source"), place.alias("place")))

    earlier = Window.partitionBy(f"{part}.source").orderBy(f"{part}.place").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(part).agg(F.sum(step).cast(COPIES).alias(total))
    sums = sums.select(part, F.coalesce(F.sum(total).over(earlier), F.lit(0)).cast(COPIES).alias(total))

    offset = F.pmod(F.xxhash64(F.lit(seed), f"{part}.source"), F.lit(10**6)).cast("decimal(6,0)") * F.lit("0.000001").cast("decimal(6,6)")
    so_far = F.sum(step).over(Window.partitionBy(part).orderBy(size, doc_id).rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.join(sums, part).withColumn(end, (F.col(total) + so_far + offset).cast(COPIES))
    taken = F.floor(F.col(end)) - F.floor(F.col(end) - F.col(step))
    return rows.select(*(F.col(f"`{name}`") for name in docs.columns if name != into), taken.cast("long").alias(into))

