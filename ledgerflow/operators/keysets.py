"""Telling which rows have a key of a given set, without moving the rows.

A set of whole-number keys is written down as bits: 64 neighbouring numbers share
one word, and 64 words one row.  Surrogate keys lie close together, so the keys
of a hundred million sales take some ten megabytes, which every executor can
hold.  Keys that lie far apart need more; sets that would take over
``SENT_BYTES``, and keys of other types, are joined by shuffling as usual, with
the same rows.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.session import stored_once

#: The largest set, in bytes of memory, that is sent to the rows.
SENT_BYTES = 128 << 20
WHOLE_NUMBERS = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)
#: The bits of a number that tell its place when repeats are looked for, and those of them inside one range.
PLACE_BITS, RANGE_BITS = 30, 15
#: Ranges with repeats that are told apart; with more of them, every row is a candidate.
MOST_RANGES = 1000


class KeySet:
    """The non-NULL values of a column; repeats count once."""

    def __init__(self, keys: DataFrame, key: str):
        self.keys = keys.select(F.col(key).alias("_set_key"))
        self.words = _words(self.keys) if isinstance(self.keys.schema[0].dataType, WHOLE_NUMBERS) else None

    @classmethod
    def of(cls, keys: DataFrame | KeySet, key: str) -> KeySet:
        return keys if isinstance(keys, KeySet) else cls(keys, key)

    def mark(self, df: DataFrame, column: str, flag: str) -> DataFrame:
        """``df`` with a boolean ``flag``: whether the value of ``column`` is in the set (NULL never is)."""
        if self.words is None or not isinstance(df.schema[column].dataType, WHOLE_NUMBERS):
            known = self.keys.where(F.col("_set_key").isNotNull()).distinct()
            joined = df.join(known, F.col(column) == F.col("_set_key"), "left")
            return joined.withColumn(flag, F.col("_set_key").isNotNull()).drop("_set_key")
        number = F.col(column).cast("long")
        joined = df.join(F.broadcast(self.words), F.shiftright(number, 12) == F.col("_row"), "left")
        bit = F.getbit(F.try_element_at("_words", _low(F.shiftright(number, 6))), _low(number))
        return joined.withColumn(flag, F.coalesce(bit == 1, F.lit(False))).drop("_row", "_words")

    def having(self, df: DataFrame, column: str) -> DataFrame:
        """The rows of ``df`` whose ``column`` is in the set: a semi join."""
        if self.words is None:
            return df.join(self.keys.withColumnRenamed("_set_key", column), column, "left_semi")
        return self.mark(df, column, "_in_set").where("_in_set").drop("_in_set")

    def lacking(self, df: DataFrame, column: str) -> DataFrame:
        """The rows of ``df`` whose ``column`` is NULL or not in the set: an anti join."""
        if self.words is None:
            return df.join(self.keys.withColumnRenamed("_set_key", column), column, "left_anti")
        return self.mark(df, column, "_in_set").where("NOT _in_set").drop("_in_set")


def may_repeat(df: DataFrame, key: str, within: str | None = None) -> Column:
    """A condition on ``df`` that holds for every row whose whole-number ``key`` comes again, and for few others.

    Each task notes the keys it has as bits, 32,768 neighbouring numbers to a
    range, and just the bits are moved.  A range with more rows than bits has
    repeats, so only its rows need to be grouped by key.  Numbers that differ by
    a multiple of 2^30 share a bit, which keeps the bits few however far apart
    the keys lie.  With ``within``, keys are compared among rows equal in that column.
    """
    group = F.lit(0) if within is None else F.col(within)
    place = F.col(key).cast("long").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    span = F.shiftright(place, RANGE_BITS)
    noted = df.where(F.col(key).isNotNull()).groupBy(group.alias("_within"), span.alias("_range")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << RANGE_BITS) - 1))).alias("_bits"), F.count(F.lit(1)).alias("_rows"))
    crowded = noted.where(F.col("_rows") > F.bitmap_count("_bits")).select("_within", "_range").limit(MOST_RANGES + 1).collect()
    if len(crowded) > MOST_RANGES:
        return F.lit(True)
    ranges: dict = {}
    for row in crowded:
        ranges.setdefault(row["_within"], []).append(row["_range"])
    return reduce(lambda a, b: a | b, [(group == value) & span.isin(found) for value, found in ranges.items()], F.lit(False))


def _low(number: Column) -> Column:
    """The lowest six bits, a place among 64."""
    return number.bitwiseAND(F.lit(63)).cast("int")


def _words(keys: DataFrame) -> DataFrame | None:
    """The set as rows of up to 64 words of bits, written down, or None if it is too large to send."""
    number = F.col("_set_key").cast("long")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _low(number))
    words = keys.where(number.isNotNull()).groupBy(F.shiftright(number, 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    rows = words.groupBy(F.shiftright("_word", 6).alias("_row")).agg(
        F.map_from_entries(F.collect_list(F.struct(_low(F.col("_word")), "_bits"))).alias("_words"))
    size = Observation(f"key_set_{uuid4().hex}")
    stored = stored_once(rows.observe(size, F.sum(F.size("_words") * 12 + 80).alias("bytes")), "key_set")
    return stored if (size.get.get("bytes") or 0) <= SENT_BYTES else None
