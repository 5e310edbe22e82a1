"""Periodic runs: stretches of words that repeat themselves, found in overlapping tiles of every scale.

A run is a stretch of words in which each word equals the one a period before it,
as long as it can be, with at least two periods and twelve words; its period is the
smallest. ``collapse`` keeps a run's first period and drops the rest.

Each scale covers the periods up to twice its least. A text is cut into tiles for
each scale, but only tiles in which some words return a period later are kept;
ordinary prose has almost none. Tiles of all texts are dealt to tasks one by one,
so a long text is shared among them. In a tile, Z-functions at regularly placed
boundaries tell how far the words on both sides of a boundary agree with those a
period later. The pieces found are stitched together by text and period.

Texts that are NULL, empty or blank have no runs. Equal texts are searched once.
Ids and other columns play no part, so they may be NULL, repeated or named like
results. Words are compared by 64-bit hashes until a tile numbers them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.stored import Scratch
from ledgerflow.llm.texts import VISIBLE, Words, groups, rolling, utf8, windows

#: Fewest words of a run.
SHORTEST = 12
#: Fewest words that one tile answers for.
TILE = 1024
SPACE = r"[\x20\x09-\x0D]+"
RUN = "struct<start:long,length:long,period:long>"
#: Bytes of tiles that are passed on together.
PARCEL = 1 << 20


def text_id(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def needed(period: int) -> int:
    """How many words in a row must equal those a period later."""
    return max(period, SHORTEST - period)


def scale(number: int) -> tuple[int, int, int]:
    """A scale's least period, the next scale's, and the fewest equal words that a run of its periods has."""
    low, high = (1, 8) if number == 0 else (4 << number, 8 << number)
    return low, high, min(needed(low), needed(max(low, SHORTEST // 2)))


def tiles(texts: list[bytes]) -> Iterator[tuple[int, int, int, int, np.ndarray, np.ndarray]]:
    """(text, scale, tile, first word, boundaries, words) of all tiles that may hold part of a run.

    A run has so many equal words in a row that one of the evenly placed grams of half
    that size lies among them, and that gram returns a period later. The boundaries next
    to such grams are examined; every run has one of them.
    """
    words = Words(texts, VISIBLE)
    sums = rolling(words.hashes)
    numbers: dict[int, np.ndarray] = {}
    number = 0
    while words.counts.max(initial=0) >= max(SHORTEST, 2 * scale(number)[0]):
        low, high, fewest = scale(number)
        gram = (fewest + 1) // 2
        places = np.arange(0, len(words.hashes), gram)
        places = places[words.counts[words.texts[places]] >= 2 * low]
        grams = np.concatenate((windows(sums, gram), np.zeros(high + gram, np.uint64)))
        later = sliding_window_view(grams, high - low)
        found = [places[:0]]
        for part in np.array_split(places, len(places) * (high - low) // (1 << 24) + 1):
            row, period = np.nonzero(later[part + low] == grams[part][:, None])
            inside = part[row] + low + period + gram <= words.bounds[words.texts[part[row]] + 1]
            found.append(np.unique(part[row[inside]]))
        found = np.concatenate(found)
        owners = words.texts[found]
        before = (found - words.bounds[owners]) // fewest * fewest
        near = np.unique(np.column_stack((np.tile(owners, 2), np.concatenate((before, before + fewest)))), axis=0)
        near = near[near[:, 1] < words.counts[near[:, 0]]]
        core, reach = max(TILE, 4 * high), max(high, SHORTEST)
        _, starts = np.unique(np.column_stack((near[:, 0], near[:, 1] // core)), axis=0, return_index=True)
        for boundaries in np.split(near, starts[1:]) if len(near) else []:
            text, own = int(boundaries[0, 0]), boundaries[:, 1]
            if text not in numbers:
                part = words.hashes[words.bounds[text] : words.bounds[text + 1]]
                numbers[text] = np.unique(part, return_inverse=True)[1].astype(np.int32)
            first = max(0, int(own[0]) - reach)
            yield text, number, int(own[0]) // core, first, own.astype(np.int64), numbers[text][first : own[-1] + high + reach]
        number += 1


def z_function(values: list[int]) -> list[int]:
    """For each place, how many values from there on equal those from the start on."""
    z = [0] * len(values)
    left = right = 0
    for k in range(1, len(values)):
        n = min(right - k, z[k - left]) if k < right else 0
        while k + n < len(values) and values[n] == values[k + n]:
            n += 1
        z[k] = n
        if k + n > right:
            left, right = k, k + n
    return z


def pieces(number: int, first: int, boundaries: list[int], words: list[int]) -> Iterator[tuple[int, int, int]]:
    """(period, start, end) of the words in a tile that equal the word a period later, where a run may be."""
    low, high, _ = scale(number)
    reach = max(high, SHORTEST)
    enough = np.array([needed(period) for period in range(low, high)])
    held: dict[int, tuple[int, int]] = {}
    for boundary in boundaries:
        at = boundary - first
        after = z_function(words[at : at + high + reach])[low:high]
        if not after:
            continue
        back = max(0, at - reach)
        end = at + low + len(after) - 1  # of the longest text that must agree with the one before the boundary
        before = z_function(words[back:at][::-1] + [-1] + words[back + low - 1 : end][::-1])
        agree = before[at - back + 1 :][: len(after)][::-1]
        ahead, behind = np.minimum(after, reach), np.minimum(agree, reach)
        for k in np.flatnonzero(ahead + behind >= enough[: len(after)]).tolist():
            piece = boundary - int(behind[k]), boundary + int(ahead[k])
            if low + k in held and held[low + k][1] >= piece[0]:
                piece = min(held[low + k][0], piece[0]), max(held[low + k][1], piece[1])
            elif low + k in held:
                yield low + k, *held[low + k]
            held[low + k] = piece
    for period, piece in held.items():
        yield period, *piece


def collapse(text: str, runs: list[dict]) -> str:
    """The words of ``text`` joined by single spaces, with one period left of each run."""
    words = text.encode().split()  # at the same ASCII white space as everywhere here
    edges = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        edges[run["start"] + run["period"]] += 1
        edges[run["start"] + run["length"]] -= 1
    return b" ".join(words[k] for k in np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist()).decode()


def _with_texts(ids: list[bytes], texts: list[bytes]) -> Iterator[dict]:
    """The tiles of some texts as rows, and each text with a tile as a row of scale -1."""
    seen = set()
    for text, number, tile, first, boundaries, words in tiles(texts):
        if text not in seen:
            seen.add(text)
            yield dict(text_id=ids[text], scale=-1, tile=0, first=0, boundaries=[], words=texts[text])
        yield dict(text_id=ids[text], scale=number, tile=tile, first=first, boundaries=boundaries, words=words.tobytes())


def _parcels(rows: Iterator[dict]) -> Iterator[list[dict]]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row["words"])
        if size > PARCEL:
            yield held
            held, size = [], 0
    yield held


def periodic_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(text_id, runs, collapsed) for each different text with a run; runs lie in order of start and period.

    The result is read from tables in the shared work folder.
    """
    files, results = Scratch(docs.sparkSession), Scratch(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for group in groups(utf8(batch.column(1))):
                ids = batch.column(0).slice(done, len(group)).to_pylist()
                for part in _parcels(_with_texts(ids, group)):
                    yield pa.RecordBatch.from_pylist(part, tile_schema)
                done += len(group)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                owner, number, _, first, boundaries, words = (column[k].as_py() for column in batch.columns)
                found = np.array(list(pieces(number, first, boundaries, np.frombuffer(words, np.int32).tolist())), np.int64).reshape(-1, 3)
                columns = [pa.array([owner] * len(found), pa.binary()), *map(pa.array, found.T)]
                yield pa.RecordBatch.from_arrays(columns, names=["text_id", "period", "start", "end"])

    tile_schema = pa.schema([("text_id", pa.binary()), *((name, pa.int64()) for name in ("scale", "tile", "first")), ("boundaries", pa.list_(pa.int64())), ("words", pa.binary())])
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    parts = docs.select(text_id(body).alias("text_id"), body.alias("text")).mapInArrow(cut, "text_id binary, scale long, tile long, first long, boundaries array<long>, words binary")
    parts = files.stored(parts, "tiles").dropDuplicates(["text_id", "scale", "tile"])
    found = parts.where("scale >= 0").mapInArrow(solve, "text_id binary, period long, start long, end long")

    earlier = Window.partitionBy("text_id", "period").orderBy("start", "end")
    apart = F.coalesce(F.col("start") > F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    found = found.withColumn("apart", apart).withColumn("piece", F.sum(F.col("apart").cast("long")).over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    whole = found.groupBy("text_id", "period", "piece").agg(F.min("start").alias("start"), (F.max("end") + F.col("period")).alias("end"))
    runs = whole.groupBy("text_id", "start", "end").agg(F.min("period").alias("period"))  # multiples of a period repeat too
    run = F.struct("start", "period", (F.col("end") - F.col("start")).alias("length"))
    in_order = F.transform(F.sort_array(F.collect_list(run)), lambda run: F.struct(run.start.alias("start"), run.length.alias("length"), run.period.alias("period")))
    runs = runs.groupBy("text_id").agg(in_order.alias("runs"))

    @F.arrow_udf("string")
    def collapsed(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array([collapse(text.decode(), found) for text, found in zip(texts.to_pylist(), runs.to_pylist(), strict=True)], pa.string())

    texts = parts.where("scale = -1").select("text_id", "words")
    rows = texts.join(runs, "text_id").select("text_id", "runs", collapsed("words", "runs").alias("collapsed"))
    rows = results.stored(rows, "runs")
    files.remove()
    return rows


def digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document: its number of runs, its longest one, and digests of all runs and of the collapsed text."""
    found = periodic_texts(docs, text).select(
        "text_id", F.size("runs").cast("long").alias("n_runs"),
        F.reduce("runs", F.lit(None).cast(RUN), lambda best, run: F.when(best.isNull() | (run.length > best.length), run).otherwise(best)).alias("longest"),
        _sha256(F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start.cast("string"), run.length.cast("string"), run.period.cast("string")), F.lit("\n"))), "")).alias("runs_sha256"),
        _sha256(F.col("collapsed")).alias("collapsed_sha256"),
    )
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    plain = _sha256(F.trim(F.regexp_replace(body, SPACE, " ")))
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), text_id(body).alias("text_id"), plain.alias("plain")).join(found, "text_id", "left")
    return rows.select(
        "doc_id", F.coalesce("n_runs", F.lit(0)).cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.coalesce("runs_sha256", _sha256(F.lit(""))).alias("runs_sha256"), F.coalesce("collapsed_sha256", "plain").alias("collapsed_sha256"),
    )


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)
