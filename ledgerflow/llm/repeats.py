"""Removal of long passages that occur more than once, found by a family of suffix arrays.

Of all suffixes that start inside a passage of 200 bytes, the one whose first 40
bytes hash lowest is sampled, so equal passages sample the same suffix wherever
they stand, and about one suffix in 85 is kept. A batch's suffix array lists its
sampled suffixes in the order of that hash, with what is needed to merge arrays:
how often each occurs and whether all its surroundings agree. New batches become
small levels; levels of equal size are merged, so a suffix is written a
logarithmic number of times. Scanning all levels side by side gives the suffixes
that start long matches.

Where all surroundings agree, every passage around the suffix is repeated. The
others are compared passage by passage. Hashes have 64 bits or, for texts, 128.

Every byte of a passage that also starts elsewhere is removed, its first
occurrence included; texts are UTF-8 and matches never cross them. A cut can split
a character, so what is kept is bytes. A NULL text is empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.stored import Scratch, flag_table, stored
from ledgerflow.llm.texts import BYTES, groups, rolling, spans, utf8, windows

LENGTH = 200
GRAM = 40
#: Places in a passage where a suffix can be sampled.
REACH = LENGTH - GRAM + 1
#: Stretches compared passage by passage in one group.
GROUP = 20_000
REPEATED, VARIED = 1, 2


@dataclass
class Stretches:
    """Runs of neighbouring passages that sample the same suffix."""

    raw: bytes
    owners: np.ndarray  # number of the text
    places: np.ndarray  # first byte in raw
    starts: np.ndarray  # first byte in the text
    sizes: np.ndarray  # number of passages
    suffixes: np.ndarray
    contents: np.ndarray  # hash of all the run's bytes
    again: np.ndarray  # runs in which the sampled suffix's beginning occurs more than once


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values."""
    n = len(values) - size + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // size) * size, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[size - 1 : size - 1 + n])


def stretches(texts: list[bytes]) -> Stretches:
    raw = b"".join(texts)
    lengths = np.array([len(text) for text in texts])
    firsts = np.cumsum(lengths) - lengths
    sums = rolling(BYTES[np.frombuffer(raw, np.uint8)])
    grams = windows(sums, GRAM)
    least = sliding_min(grams, REACH)
    n_each = np.maximum(lengths - LENGTH + 1, 0)
    owners = np.repeat(np.arange(len(texts)), n_each)
    places = firsts[owners] + np.arange(len(owners)) - np.repeat(np.cumsum(n_each) - n_each, n_each)
    suffixes = least[places]
    new = np.ones(len(places), bool)
    new[1:] = (suffixes[1:] != suffixes[:-1]) | (owners[1:] != owners[:-1])
    at = np.flatnonzero(new)
    owners, places, sizes = owners[at], places[at], np.diff(np.append(at, len(new)))
    contents = spans(sums, places, places + sizes + LENGTH - 1)
    return Stretches(raw, owners, places, places - firsts[owners], sizes, suffixes[at], contents, _again(grams, least, places, sizes))


def _again(grams: np.ndarray, least: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which runs sample equal beginnings in two places, as text that repeats itself at once does."""
    again = np.zeros(len(places), bool)
    if len(places):
        edge = np.full(REACH - 1, np.iinfo(np.uint64).max, np.uint64)
        highest = ~sliding_min(np.concatenate((edge, ~least, edge)), REACH)  # of the windows that hold each gram
        sampled = np.flatnonzero(grams == highest)
        twice = np.flatnonzero((grams[sampled[1:]] == grams[sampled[:-1]]) & (np.diff(sampled) <= REACH))
        for first in (np.maximum(sampled[twice + 1] - REACH + 1, 0), sampled[twice]):  # from the first to the last window with both
            run = np.maximum(np.searchsorted(places, first, "right") - 1, 0)
            again[run[first < places[run] + sizes[run]]] = True
    return again


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


@dataclass
class SuffixLevels:
    """Suffix arrays of texts added batch by batch, kept as tables in the shared work folder."""

    spark: SparkSession
    levels: list[tuple[int, DataFrame, Scratch]] = field(default_factory=list)

    def add(self, texts: DataFrame, text: str = "text") -> None:
        """Index a batch, then merge levels as long as the last two are of equal size."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for group in groups(utf8(batch.column(0))):
                    found = stretches(group)
                    twice = np.flatnonzero(found.again)  # counted as a second occurrence in other surroundings
                    suffixes = np.concatenate((found.suffixes, found.suffixes[twice]))
                    contents = np.concatenate((found.contents, found.contents[twice] ^ np.uint64(1)))
                    yield pa.RecordBatch.from_arrays([_longs(suffixes), _longs(contents)], names=["suffix", "content"])

        sampled = texts.select(text).mapInArrow(run, "suffix long, content long")
        level = sampled.groupBy("suffix").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
        self._append(1, level)
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, newer, _), (_, older, _) = merged = self.levels.pop(), self.levels.pop()
            self._append(2 * size, _merged([older, newer]))
            for *_, files in merged:
                files.remove()

    def _append(self, size: int, level: DataFrame) -> None:
        files = Scratch(self.spark)
        self.levels.append((size, files.stored(level, "suffixes"), files))

    def remove(self) -> None:
        for *_, files in self.levels:
            files.remove()
        self.levels = []

    def matches(self) -> DataFrame:
        """(suffix, varied) of all suffixes that occur more than once; varied if their surroundings differ."""
        tables = [level for _, level, _ in self.levels]
        rows = tables[0] if len(tables) == 1 else _merged(tables)
        return rows.where("n > 1").select("suffix", (F.col("low") != F.col("high")).alias("varied"))


def _merged(levels: list[DataFrame]) -> DataFrame:
    rows = levels[0]
    for level in levels[1:]:
        rows = rows.union(level)
    return rows.groupBy("suffix").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))


_TEXT = (F.xxhash64, lambda text: F.xxhash64(F.lit(1), text))


def repeated_spans(docs: DataFrame, text: str = "text", n_batches: int = 2) -> DataFrame:
    """(h, g, spans): for each text with repeated passages, by its two hashes, the (start, end) of repeated bytes."""
    spark = docs.sparkSession
    bodies = docs.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    index = SuffixLevels(spark)
    for batch in range(n_batches):
        index.add(bodies.where(F.pmod(F.xxhash64("text"), F.lit(n_batches)) == batch))
    matches = stored(index.matches(), "matches")
    index.remove()
    sieve = spark.sparkContext.broadcast(flag_table(matches, F.col("suffix"), F.when(F.col("varied"), REPEATED | VARIED).otherwise(REPEATED)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for group in groups(utf8(batch.column(2))):
                found = stretches(group)
                flags = sieve.value[(found.suffixes & np.uint64(len(sieve.value) - 1)).astype(np.int64)]
                at = np.flatnonzero(flags)
                rows = pa.array(done + found.owners[at])
                ends = found.places + found.sizes + LENGTH - 1
                passages = [found.raw[found.places[k] : ends[k]] if flags[k] & VARIED else None for k in at.tolist()]
                columns = [batch.column(0).take(rows), batch.column(1).take(rows), _longs(found.suffixes[at]), _longs(found.contents[at])]
                columns += [pa.array(found.starts[at]), pa.array(found.sizes[at]), pa.array(passages, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["h", "g", "suffix", "content", "start", "size", "bytes"])
                done += len(group)

    schema = "h long, g long, suffix long, content long, start long, size long, bytes binary"
    found = bodies.select(_TEXT[0]("text").alias("h"), _TEXT[1]("text").alias("g"), "text").mapInArrow(run, schema)
    found = stored(found.join(matches, "suffix"), "stretches")
    whole = found.where("NOT varied").select("h", "g", "start", (F.col("start") + F.col("size") + LENGTH - 1).alias("end"))
    parts = _compared(found.where("varied"))
    some = found.where("varied").join(parts, ["suffix", "content"])
    some = some.select("h", "g", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + LENGTH).alias("end"))
    return whole.union(some).distinct().groupBy("h", "g").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


_RUNS = T.StructType().add("suffix", "long").add("content", "long").add("first", "long").add("last", "long")


def _compared(rows: DataFrame) -> DataFrame:
    """(suffix, content, first, last): the runs of repeated passages in each distinct stretch.

    The stretches of most suffixes are compared in groups of bounded size. Those of a
    suffix with very many are not brought together: their passages are counted by hash.
    """
    distinct = stored(rows.groupBy("suffix", "content").agg(F.count("*").alias("n"), F.first("bytes").alias("bytes")), "varied")
    n_groups = max(1, math.ceil(distinct.count() / GROUP))
    crowded = stored(distinct.groupBy("suffix").count().where(F.col("count") > GROUP).select("suffix"), "crowded")
    few = distinct.join(F.broadcast(crowded), "suffix", "left_anti").withColumn("part", F.pmod(F.xxhash64("suffix"), F.lit(n_groups)))
    found = few.groupBy("part").applyInArrow(_compare, _RUNS)
    return found if crowded.isEmpty() else found.union(_counted(distinct.join(F.broadcast(crowded), "suffix", "left_semi")))


def _passages(found: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The hash of every passage, the number of its stretch and its place there, some MB at a time."""
    done = 0
    for group in groups(iter(found)):
        sizes = np.array([len(value) for value in group])
        n_each = sizes - LENGTH + 1
        owners = np.repeat(np.arange(len(group)), n_each)
        places = np.arange(len(owners)) - np.repeat(np.cumsum(n_each) - n_each, n_each)
        hashes = windows(rolling(BYTES[np.frombuffer(b"".join(group), np.uint8)]), LENGTH)[(np.cumsum(sizes) - sizes)[owners] + places]
        yield hashes, done + owners, places
        done += len(group)


def _runs(rows: pa.Table | pa.RecordBatch, owners: np.ndarray, places: np.ndarray) -> list[pa.Array]:
    """Columns of _RUNS for the repeated passages at ``places`` of the rows ``owners``, both in order."""
    new = np.ones(len(places), bool)
    new[1:] = (places[1:] != places[:-1] + 1) | (owners[1:] != owners[:-1])
    at = np.flatnonzero(new)
    last = places[np.append(at[1:], len(places)) - 1] if len(at) else places
    taken = pa.array(owners[at], pa.int64())
    return [rows.column("suffix").take(taken), rows.column("content").take(taken), pa.array(places[at], pa.int64()), pa.array(last, pa.int64())]


def _compare(table: pa.Table) -> pa.Table:
    hashes, owners, places = map(np.concatenate, zip(*_passages(table.column("bytes").to_pylist()), strict=True))
    _, number = np.unique(hashes, return_inverse=True)
    total = np.bincount(number, weights=table.column("n").to_numpy()[owners])
    hit = total[number] > 1
    return pa.Table.from_arrays(_runs(table, owners[hit], places[hit]), names=_RUNS.names)


def _counted(distinct: DataFrame) -> DataFrame:
    """_RUNS of stretches that are too many for one group."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, owners, places in _passages(batch.column("bytes").to_pylist()):
                known = [batch.column(name).take(pa.array(owners)) for name in ("suffix", "content", "n")]
                yield pa.RecordBatch.from_arrays([*known, _longs(hashes), pa.array(places)], names=["suffix", "content", "n", "passage", "place"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("places")
            owners = np.repeat(np.arange(len(batch)), np.diff(places.offsets.to_numpy()))
            yield pa.RecordBatch.from_arrays(_runs(batch, owners, places.flatten().to_numpy()), names=_RUNS.names)

    passages = distinct.mapInArrow(hashed, "suffix long, content long, n long, passage long, place long")
    repeated = passages.groupBy("passage").agg(F.sum("n").alias("n")).where("n > 1").select("passage")
    hits = passages.select("suffix", "content", "passage", "place").join(repeated, "passage", "left_semi")
    return hits.groupBy("suffix", "content").agg(F.sort_array(F.collect_list("place")).alias("places")).mapInArrow(joined, _RUNS)


CUT = T.StructType().add("n_bytes", T.LongType()).add("n_removed", T.LongType()).add("n_spans", T.LongType()).add("kept", T.BinaryType())


@F.arrow_udf(CUT)
def _cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, found in batches:
        rows = []
        for k, text in enumerate(utf8(texts)):
            kept, end, n_spans = [], 0, 0
            for span in sorted((span["start"], span["end"]) for span in found[k].as_py() or ()):
                if span[0] > end or not n_spans:
                    kept.append(text[end : span[0]])
                    n_spans += 1
                end = max(end, span[1])
            kept.append(text[end:])
            rest = b"".join(kept)
            rows.append({"n_bytes": len(text), "n_removed": len(text) - len(rest), "n_spans": n_spans, "kept": rest})
        yield pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def without_repeats(docs: DataFrame, text: str = "text", into: str = "cut") -> DataFrame:
    """``docs`` with a struct column ``into`` (see CUT) of what stays of each text."""
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    spans_ = repeated_spans(docs, text).select(F.col("h").alias("_h"), F.col("g").alias("_g"), F.col("spans").alias("_spans"))
    joined = docs.join(spans_, (_TEXT[0](body) == F.col("_h")) & (_TEXT[1](body) == F.col("_g")), "left")
    return joined.withColumn(into, _cut(F.col(f"`{text}`"), F.col("_spans"))).drop("_h", "_g", "_spans")
