"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

A document is its shingles of five words, each weighted by how often it occurs,
1 + log10 of its count.
Every shingle's arrivals form a Poisson process with its weight as rate; each
arrival falls on a random register, which keeps the earliest. A text is done as
soon as no shingle's next arrival can precede the latest register, and two
registers agree with the texts' probability Jaccard similarity as chance.

Texts with an equal band of registers are compared by their sets of shingles.
Within a bucket texts are compared with one member only, then with another one for
each bucket, and so on. What that leaves in different groups is compared directly in
small buckets; in crowded ones, the texts outside the main group are searched for
among all others, block by block, so no list of pairs is made. Exact copies count once.

Words have no ASCII white space and A-Z in lower case. A text of one to four
words is one shingle. A NULL text, or one without words, resembles nothing.
A row without an id isn't compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.columns import free_names
from ledgerflow.llm.components import components
from ledgerflow.llm.stored import Scratch, flag_table, stored
from ledgerflow.llm.texts import FOLDED_BYTES, VISIBLE, Words, groups, mixed, rolling, spans, utf8

SHINGLE = 5
SIMILAR = 0.8
REGISTERS = 128
#: Registers in a band; 25 bands miss a pair of similarity 0.8 once in 20,000.
ROWS = 5
#: Members that a bucket's texts are compared with before the rest is compared directly.
PIVOTS = 2
#: Texts in a bucket from which on no pairs are listed, and bytes of shingles searched for at a time.
CROWD, SEARCH_BYTES = 40, 32 << 20
SIGNED = T.StructType().add("bands", T.ArrayType(T.LongType())).add("shingles", T.BinaryType())
_STEP = 0xA0761D6478BD642F


def signatures(texts: np.ndarray, shingles: np.ndarray, weights: np.ndarray, n_texts: int, size: int = REGISTERS) -> np.ndarray:
    """For each text and register, the shingle that arrived there first."""
    first = np.full(n_texts * size, np.inf)
    owner = np.zeros(n_texts * size, np.uint64)
    time = np.zeros(len(shingles))
    draw = 0
    while len(shingles):
        draw += 1
        chance = mixed(shingles + np.uint64(draw * _STEP % 2**64))
        time = time - np.log(((chance >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weights
        place = texts * size + (chance % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = first[place] == time
        owner[place[won]] = shingles[won]
        latest = first.reshape(n_texts, size).max(axis=1)
        active = time < latest[texts]
        texts, shingles, weights, time = texts[active], shingles[active], weights[active], time[active]
    return owner.reshape(n_texts, size)


def sign(texts: list[bytes]) -> Iterator[dict]:
    """The bands and the sorted distinct shingles (32-bit hashes) of each text; no bands without words."""
    words = Words(texts, VISIBLE, FOLDED_BYTES)
    sums = rolling(words.hashes)
    lengths = np.minimum(words.counts, SHINGLE)
    n_each = np.where(words.counts > 0, words.counts - lengths + 1, 0)
    owners = np.repeat(np.arange(len(texts)), n_each)
    starts = np.arange(len(owners)) - np.repeat(np.cumsum(n_each) - n_each, n_each) + words.bounds[:-1][owners]
    hashes = spans(sums, starts, starts + lengths[owners])
    order = np.lexsort((hashes, owners))
    owners, hashes = owners[order], hashes[order]
    new = np.flatnonzero(np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])))) if len(hashes) else np.zeros(0, np.int64)
    weights = 1 + np.log10(np.diff(np.append(new, len(hashes))))  # so that one stuttered shingle doesn't take most registers
    owners, hashes = owners[new], hashes[new]
    registers = signatures(owners, hashes, weights, len(texts))
    n_bands = REGISTERS // ROWS
    bands = np.zeros((len(texts), n_bands), np.uint64) + np.arange(n_bands, dtype=np.uint64)
    for row in range(ROWS):
        bands = mixed(bands * np.uint64(_STEP) + registers[:, row * n_bands : (row + 1) * n_bands])
    edges = np.searchsorted(owners, np.arange(len(texts) + 1))
    short = (hashes >> np.uint64(32)).astype("<u4")
    for k in range(len(texts)):
        own = np.unique(short[edges[k] : edges[k + 1]])
        yield {"bands": bands[k].view(np.int64) if len(own) else None, "shingles": own.tobytes()}


@F.arrow_udf(SIGNED)
def _signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.struct([("bands", pa.list_(pa.int64())), ("shingles", pa.binary())])
    for batch in batches:
        yield pa.array([row for group in groups(utf8(batch)) for row in sign(group)], kind)


def similarity(a: bytes, b: bytes) -> float:
    """Jaccard similarity of two sorted sets of shingles."""
    x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
    if not len(x) or not len(y) or min(len(x), len(y)) < SIMILAR * max(len(x), len(y)):
        return 0.0
    both = np.concatenate((x, y))
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(both) - shared)


@F.arrow_udf(T.DoubleType())
def _similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([similarity(x, y) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.float64())


def _links(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar."""
    left = shingles.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = shingles.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    sized = pairs.join(left, "a").join(right, "b").where(F.least(F.length("x"), F.length("y")) >= SIMILAR * F.greatest(F.length("x"), F.length("y")))
    return sized.select("a", "b", _similarity("x", "y").alias("similarity")).where(F.col("similarity") >= SIMILAR).select("a", "b")


def _search(grouped: DataFrame, crowded: DataFrame, shingles: DataFrame, scratch: Scratch) -> DataFrame:
    """Links of the texts outside the main group of a crowded bucket, to any text of such buckets."""
    spark = grouped.sparkSession
    near = scratch.stored(grouped.join(crowded, "band", "left_semi"), "near")
    main = near.groupBy("band").agg(F.mode("component").alias("main"))
    outside = near.join(main, "band").where("component != main").select("id").distinct()
    wanted = scratch.stored(shingles.join(outside, "id", "left_semi"), "wanted")
    rows = scratch.stored(shingles.join(near.select("id").distinct(), "id", "left_semi"), "rows")
    size = wanted.agg(F.sum(F.length("shingles"))).first()[0] or 0
    n_blocks = math.ceil(size / SEARCH_BYTES)
    kind = T.StructType([T.StructField("a", shingles.schema["id"].dataType), T.StructField("b", shingles.schema["id"].dataType)])
    found = spark.createDataFrame([], kind)
    for block in range(n_blocks):
        part = wanted.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block).toArrow()
        found = found.union(rows.select("id", "shingles").mapInArrow(_searcher(spark.sparkContext.broadcast(part), kind.names), kind))
    return found


def _searcher(wanted, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = wanted.value.column("id").combine_chunks()
        sets = [np.frombuffer(value, "<u4") for value in wanted.value.column("shingles").to_pylist()]
        sizes = np.array([len(own) for own in sets])
        every, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(every, kind="stable")
        every, owners = every[order], owners[order]
        for batch in batches:
            left, right = [], []
            for k, value in enumerate(batch.column(1).to_pylist()):
                own = np.frombuffer(value, "<u4")
                first, end = np.searchsorted(every, own, "left"), np.searchsorted(every, own, "right")
                each = end - first
                places = np.repeat(first - (np.cumsum(each) - each), each) + np.arange(each.sum())
                shared = np.bincount(owners[places], minlength=len(sets))
                hits = np.flatnonzero(shared >= SIMILAR * (len(own) + sizes - shared))
                left += hits.tolist()
                right += [k] * len(hits)
            a, b = ids.take(pa.array(left, pa.int64())), batch.column(0).take(pa.array(right, pa.int64()))
            yield pa.RecordBatch.from_arrays([a, b], names=names)

    return run


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each id: ``class_id``, the least id with that very text, and ``group_id``, the least of its group.

    A group is connected by links of similarity 0.8 or more between classes. Of an
    id with several texts, the one with the least class counts.
    """
    least = F.min(F.struct("class_id", "group_id"))
    return grouped_texts(docs, doc_id, text).groupBy("id").agg(least.alias("least")).select(F.col("id").alias(doc_id), "least.*")


def grouped_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each id and text, the text given by two hashes ``h`` and ``g``.

    ``class_id`` and ``group_id`` are as above, ``n`` counts equal rows, and ``is_first``
    marks the one text of each group that has its least id.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    source = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text")).where("id IS NOT NULL")
    body = (value.alias(name) for value, name in zip(_hashes(F.col("text")), "hg", strict=True))
    signed = scratch.stored(source.select("id", *body, _signed("text").alias("s")).select("id", "h", "g", "s.bands", "s.shingles"), "signed")
    alone = F.when(F.col("bands").isNull(), F.col("id"))
    texts = signed.groupBy("id", "h", "g", alone.alias("alone")).agg(F.count("*").alias("n"))
    classes = texts.groupBy("h", "g", "alone").agg(F.min("id").alias("class_id"))
    same = (F.col("t.h") == F.col("c.h")) & (F.col("t.g") == F.col("c.g")) & F.col("t.alone").eqNullSafe(F.col("c.alone"))
    members = stored(texts.alias("t").join(classes.alias("c"), same).select("id", "t.h", "t.g", "n", "t.alone", "class_id"), "classes")

    # From here on a text's id is its first hash, as an id may have several texts; one row stands for each text.
    first = members.where("id = class_id AND alone IS NULL").select("id", "h", "g")
    signed = signed.join(first, ["id", "h", "g"], "left_semi").select(F.col("h").alias("id"), "bands", "shingles")
    every = signed.select("id", F.explode("bands").alias("band"))
    crowded = every.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("band")
    buckets = scratch.stored(every.join(crowded, "band", "left_semi").distinct(), "buckets")
    wanted = buckets.select("id").distinct()
    chosen = spark.sparkContext.broadcast(flag_table(wanted, F.xxhash64("id"), F.lit(1)))
    shingles = signed.where(_flagged(chosen)(F.xxhash64("id"))).select("id", "shingles").join(wanted, "id", "left_semi").dropDuplicates(["id"])
    shingles = scratch.stored(shingles, "shingles")

    groups_ = wanted.select("id", F.col("id").alias("component"))
    compared = links = None
    for turn in range(PIVOTS + 1):
        grouped = buckets.join(groups_, "id", "left").withColumn("component", F.coalesce("component", "id"))
        pivot = F.min(F.struct("id", "component")) if turn == 0 else F.min_by(F.struct("id", "component"), F.xxhash64("id", "band", F.lit(turn)))
        split = grouped.groupBy("band").agg(pivot.alias("pivot"), F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
        split = split.where("low < high" if turn == 0 else "low < high AND n > 2")  # the first turn settles buckets of two
        if turn < PIVOTS:
            a = split.select("band", F.col("pivot.id").alias("a"), F.col("pivot.component").alias("of_a"))
        else:
            a = grouped.join(split.where(F.col("n") <= CROWD), "band", "left_semi").select("band", F.col("id").alias("a"), F.col("component").alias("of_a"))
        pairs = grouped.join(a, "band").where("of_a != component").select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = scratch.stored(pairs, "pairs")
        found = _links(pairs, shingles)
        if turn == PIVOTS:
            found = found.union(_search(grouped, split.where(F.col("n") > CROWD).select("band"), shingles, scratch))
        found = scratch.stored(found, "links")
        compared = pairs if compared is None else compared.union(pairs)
        if turn == 0 or not found.isEmpty():
            links = found if links is None else links.union(found)
            groups_ = components(links)
    known = first.join(groups_.withColumnRenamed("id", "h"), "h")
    leads = known.groupBy("component").agg(F.min(F.struct("id", "h", "g")).alias("lead"))
    leads = stored(known.join(leads, "component").select("h", "g", "lead"), "groups")
    scratch.remove()
    lead = F.coalesce("lead", F.struct(F.col("class_id").alias("id"), "h", "g"))
    rows = members.join(leads, ["h", "g"], "left").withColumn("lead", lead)
    return rows.select("id", "h", "g", "n", "class_id", F.col("lead.id").alias("group_id"), (F.struct("id", "h", "g") == F.col("lead")).alias("is_first"))


def _flagged(table):
    @F.arrow_udf(T.BooleanType())
    def flagged(hashes: pa.Array) -> pa.Array:
        return pa.array(table.value[hashes.to_numpy(zero_copy_only=False) & (len(table.value) - 1)] > 0)

    return flagged


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the one document of each group that has the least id; of equal rows with that id, one stays.

    Rows without an id all stay. A text without words resembles nothing, so only equal rows of it go.
    """
    rows = grouped_texts(docs, doc_id, text)
    own = (F.col(f"`{doc_id}`"), *_hashes(F.col(f"`{text}`")))

    def among(found: DataFrame, how: str) -> DataFrame:
        names = free_names(kept, "id", "h", "g")
        found = found.select(*(F.col(name).alias(new) for name, new in zip(("id", "h", "g"), names, strict=True)))
        return kept.join(found, reduce(Column.__and__, (value == F.col(name) for value, name in zip(own, names, strict=True))), how)

    kept = docs
    kept = among(rows.where("NOT is_first"), "left_anti")
    repeated = rows.where("is_first AND n > 1")
    if repeated.isEmpty():
        return kept
    return among(repeated, "left_anti").union(among(repeated, "left_semi").dropDuplicates([doc_id, text]))


def _hashes(text: Column) -> tuple[Column, Column]:
    return F.xxhash64(text), F.xxhash64(F.lit(1), text)
