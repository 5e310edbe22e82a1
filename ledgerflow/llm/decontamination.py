"""Removal of benchmark passages from training texts.

The windows of ten consecutive words of all benchmark items form a hash set that
is broadcast to every task. Texts are scanned window by window; a hit on the
hash is verified against the words themselves. Benchmarks of any size are
handled: they are split into blocks of bounded size, each broadcast and looked
up in turn while the same texts pass by.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
case. An item with fewer words than a window is one window; an item or text
that is NULL or has no words matches nothing. Items with equal texts are all
reported.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.columns import free_names
from ledgerflow.llm.texts import FOLDED_BYTES, Words, groups, rolling, utf8, windows, word_table

WINDOW = 10
#: Bytes of benchmark text in one broadcast.
BLOCK_BYTES = 16 << 20
#: runs: the runs of words inside occurring windows; bytes: where each lies in the UTF-8 text.
FOUND = "struct<n_words: long, runs: array<struct<start: int, end: int, from_byte: int, to_byte: int>>, items: array<string>>"
_RUN = pa.struct([(name, pa.int32()) for name in ("start", "end", "from_byte", "to_byte")])
_FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("items", pa.list_(pa.string()))])
_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_IS_WORD = word_table(_SEPARATORS)
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else 32 if c in _SEPARATORS else c for c in range(256))
#: Size of the table that most windows fail at once.
_SIEVE = 1 << 20


class WindowSet:
    """All windows of some benchmark items: hashes by number of words, and the words behind them."""

    def __init__(self, items: list[tuple[str | None, bytes]], size: int = WINDOW):
        self.items: dict[bytes, set[str]] = defaultdict(set)
        lengths = set()
        for item, text in items:
            words = text.translate(_PLAIN).split()
            length = min(size, len(words))
            lengths.add(length)
            for start in range(len(words) - length + 1 if length else 0):
                self.items[b" ".join(words[start : start + length])].update([] if item is None else [item])
        self.sieves = {length: np.zeros(_SIEVE, bool) for length in lengths if length}
        keys = list(self.items)
        for length, sieve in self.sieves.items():
            own = [key for key in keys if key.count(b" ") == length - 1]
            for group in groups(iter(own)):
                words = Words(group, _IS_WORD, FOLDED_BYTES)
                hashes = windows(rolling(words.hashes), length)
                sieve[hashes[words.bounds[:-1]] % _SIEVE] = True
        self.items = dict(self.items)

    def find(self, texts: list[bytes]) -> list[dict]:
        """For each text a row of FOUND."""
        words = Words(texts, _IS_WORD, FOLDED_BYTES)
        hits: dict[int, list[tuple[int, int, set[str]]]] = defaultdict(list)
        sums = rolling(words.hashes)
        for length, sieve in self.sieves.items():
            starts = np.flatnonzero(sieve[windows(sums, length) % _SIEVE])
            starts = starts[words.texts[starts] == words.texts[starts + length - 1]]
            for start in starts.tolist():
                key = b" ".join(words.raw[words.starts[start] : words.ends[start + length - 1]].translate(_PLAIN).split())
                if key in self.items:
                    hits[int(words.texts[start])].append((start, start + length, self.items[key]))
        out = []
        for k, n_words in enumerate(words.counts.tolist()):
            first, origin = words.bounds[k], words.firsts[k]
            runs = merged([(start, end) for start, end, _ in hits.get(k, ())])
            rows = [{"start": start - first, "end": end - first, "from_byte": words.starts[start] - origin, "to_byte": words.ends[end - 1] - origin} for start, end in runs]
            out.append({"n_words": n_words, "runs": rows, "items": sorted(set().union(*(items for *_, items in hits.get(k, ()))))})
        return out


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of words joined where they meet."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def joined(a: dict, b: dict) -> dict:
    """What two blocks of the benchmark have found in the same text."""
    both = [*a["runs"], *b["runs"]]
    first = {run["start"]: run["from_byte"] for run in both}
    last = {run["end"]: run["to_byte"] for run in both}
    runs = merged([(run["start"], run["end"]) for run in both])
    rows = [{"start": start, "end": end, "from_byte": first[start], "to_byte": last[end]} for start, end in runs]
    return {"n_words": a["n_words"], "runs": rows, "items": sorted({*a["items"], *b["items"]})}


def scan(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    into: str = "leaks", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with a struct column ``into`` (see FOUND): words, hit runs and the benchmark items that occur."""
    spark = docs.sparkSession
    rows = benchmark.select(F.col(f"`{item}`").cast("string").alias("item"), F.col(f"`{item_text}`").alias("text"))
    rows = rows.where("text IS NOT NULL")  # a text without an id is looked for, but not listed
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(size / block_bytes))
    found = F.lit(None).cast(FOUND)
    for block in range(n_blocks):
        part = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block)
        known = spark.sparkContext.broadcast(WindowSet([(row.item, row.text.encode()) for row in part.toLocalIterator()]))
        found = _finder(known)(F.col(f"`{text}`"), found)
    return docs.withColumn(into, found)


def _finder(known):
    @F.arrow_udf(FOUND)
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, earlier in batches:
            rows = [row for group in groups(utf8(texts)) for row in known.value.find(group)]
            if earlier.null_count < len(earlier):
                rows = [joined(a, b) for a, b in zip(earlier.to_pylist(), rows, strict=True)]
            yield pa.array(rows, _FOUND_ARROW)

    return find.asNondeterministic()  # so that a later filter doesn't scan again


def hit_words(found: Column) -> Column:
    """Number of words inside the hit runs."""
    return F.aggregate(found.runs, F.lit(0).cast("long"), lambda total, run: total + run.end - run.start)


def without_documents(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents in which no benchmark window occurs, with their own columns."""
    (into,) = free_names(docs, "leaks")
    return scan(docs, benchmark, text, into=into).where(F.size(f"{into}.runs") == 0).drop(into)


def without_spans(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """All documents, with every hit run of words, and what stands between them, cut out of the text."""
    (into,) = free_names(docs, "leaks")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array([without_runs(value, found) for value, found in zip(texts.to_pylist(), runs.to_pylist(), strict=True)], pa.string())

    return scan(docs, benchmark, text, into=into).withColumn(text, cut(F.col(f"`{text}`"), F.col(f"{into}.runs"))).drop(into)


def without_runs(text: str | None, runs: list[dict]) -> str | None:
    if not runs:
        return text
    raw, kept, end = text.encode(), [], 0
    for run in runs:
        kept.append(raw[end : run["from_byte"]])
        end = run["to_byte"]
    return b"".join([*kept, raw[end:]]).decode()
