"""An n-gram language model in sharded Elias-Fano tries, and the scores it gives to texts.

Texts are read in blocks. A block lists its distinct n-grams as a small trie and
sends each shard the subtries of that shard's first words, with counts from the
texts to learn from. A shard joins all blocks' subtries into its trie: levels of
successors, sorted within their context, behind Elias-Fano coded pointers, with
smoothed probabilities quantised to two bytes, in a memory-mapped file. It then
looks up every block's n-grams by searching each word among its context's
successors, and answers in the block's own order, so no n-gram travels back.

Smoothing is interpolated absolute discounting; unseen words share one token. A
text's tokens are its words, without ASCII white space and with A-Z in lower case,
and one end, which is all that a NULL or empty text has.
"""

from __future__ import annotations

import math
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.stored import stored
from ledgerflow.llm.texts import FOLDED_BYTES, VISIBLE, Words, groups, utf8

ORDER = 3
#: Bytes of text in a block, and tokens for each shard.
BLOCK_BYTES, SHARD_TOKENS = 4 << 20, 2_000_000
DISCOUNT = 0.75
END = np.uint64(0x656E64)
#: Quantised probabilities: 12 steps for each halving, down to any that a count can give; the last code is no probability.
CODE = np.uint16
FINE, NONE = 12, np.iinfo(CODE).max


def packed(values: np.ndarray) -> bytes:
    """An array compressed byte by byte of its numbers, since the higher ones hardly vary."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(value: bytes, kind) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(value), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def quantised(chances: np.ndarray) -> np.ndarray:
    codes = np.full(len(chances), NONE, CODE)
    some = chances > 0
    codes[some] = np.minimum(np.rint(-FINE * np.log2(np.minimum(chances[some], 1))), NONE - 1)
    return codes


CHANCES = np.append(2.0 ** (-np.arange(NONE) / FINE), 0.0)


class EliasFano:
    """A rising sequence in about 2 + log2(range / length) bits a value."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.shift = max(0, int(math.log2(max(1, int(values[-1]) // max(1, self.size)))))
        width = next(kind for kind in (np.uint8, np.uint16, np.uint32, np.uint64) if np.iinfo(kind).bits >= self.shift)
        self.low = (values & ((1 << self.shift) - 1)).astype(width)
        bits = np.zeros(int(values[-1] >> self.shift) + self.size, np.uint8)
        bits[(values >> self.shift) + np.arange(self.size)] = 1
        self.high = np.packbits(bits)

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high))
        return ((ones - np.arange(self.size)) << self.shift) | self.low.astype(np.int64)


class Trie:
    """Counts of n-grams as levels of successors; ``find`` searches words relative to their contexts."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        """``words`` are sorted hashes; each level has (context, word, count), sorted; nodes without a count go."""
        self.file = tempfile.TemporaryFile()
        kept = np.flatnonzero(counts)
        place = np.full(len(counts), -1)
        place[kept] = np.arange(len(kept))
        self.words, self.counts = self.mapped(words[kept]), self.mapped(counts[kept].astype(np.int64))
        self.levels = []
        totals = counts[kept].astype(np.float64)
        for contexts, successors, found in levels:
            own = np.flatnonzero(found)
            parents = place[contexts[own]]
            after = np.bincount(parents, found[own], len(totals))
            kinds = np.bincount(parents, minlength=len(totals))
            with np.errstate(all="ignore"):
                chances = np.maximum(found[own] - DISCOUNT, 0) / after[parents]
                rest = np.where(after > 0, DISCOUNT * kinds / after, 1.0)
            pointers = EliasFano(np.concatenate(([0], np.cumsum(kinds))))
            pointers.low, pointers.high = self.mapped(pointers.low), self.mapped(pointers.high)
            self.levels.append((pointers, self.mapped(successors[own]), self.mapped(quantised(chances)), self.mapped(quantised(rest))))
            place = np.full(len(found), -1)
            place[own] = np.arange(len(own))
            totals = found[own]

    def mapped(self, values: np.ndarray) -> np.ndarray:
        if not len(values):
            return values
        start = self.file.seek(0, 2)
        self.file.write(b"\0" * (-start % 8))
        start = self.file.tell()
        self.file.write(values.tobytes())
        self.file.flush()
        return np.memmap(self.file, values.dtype, "r", start, values.shape)

    def find_words(self, words: np.ndarray) -> np.ndarray:
        """The node of each word, or -1."""
        return _within(self.words, words, np.zeros(len(words), np.int64), np.full(len(words), len(self.words)))

    def find(self, level: int, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The node of each word among the successors of its context, or -1."""
        pointers, successors, *_ = self.levels[level]
        edges = pointers.values()
        known = contexts >= 0
        return _within(successors, words, np.where(known, edges[contexts], 0), np.where(known, edges[contexts + 1], 0))


def _within(values: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Binary search of each wanted value between its own bounds."""
    low, end = low.copy(), high
    high = high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        less = open_ & (values[np.minimum(middle, len(values) - 1)] < wanted)
        low = np.where(less, middle + 1, low)
        high = np.where(open_ & ~less, middle, high)
    hit = low < end
    hit[hit] = values[low[hit]] == wanted[hit]
    return np.where(hit, low, -1)


class Block:
    """The distinct n-grams of some texts, as levels sorted by shard, context and word."""

    def __init__(self, words: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, learn: np.ndarray, n_shards: int, order: int):
        """``words`` are distinct hashes, ``tokens`` their numbers text by text, ``sizes`` the texts' tokens."""
        shards = (words % np.uint64(n_shards)).astype(np.int64)
        by = np.lexsort((words, shards))
        rank = np.empty(len(words), np.int64)
        rank[by] = np.arange(len(words))
        self.words, self.shards = words[by], shards[by]
        self.texts = np.repeat(np.arange(len(sizes)), sizes)
        weights = np.repeat(learn, sizes).astype(np.float64)
        short = (self.words >> np.uint64(32)).astype(np.int64)
        #: nodes[k]: the node in level k of the n-gram that starts at each token.
        self.nodes = [rank[tokens]]
        self.counts = [np.bincount(self.nodes[0], weights, len(words)).astype(np.uint32)]
        self.levels = []
        for k in range(1, order):
            n = max(0, len(tokens) - k)
            starts = np.flatnonzero(self.texts[:n] == self.texts[k:])
            keys, nodes = np.unique((self.nodes[-1][starts] << 32) | short[self.nodes[0][starts + k]], return_inverse=True)
            self.levels.append((keys >> 32, (keys & 0xFFFFFFFF).astype(np.uint32)))
            self.counts.append(np.bincount(nodes, weights[starts], len(keys)).astype(np.uint32))
            at = np.full(len(tokens), -1)
            at[starts] = nodes
            self.nodes.append(at)

    def parts(self) -> Iterator[tuple[int, list[slice]]]:
        """Each shard that has words here, and where its nodes lie in every level."""
        edges = np.flatnonzero(np.diff(self.shards, prepend=-1))
        for first, end in zip(edges, np.append(edges[1:], len(self.shards)), strict=True):
            where = [slice(int(first), int(end))]
            for contexts, _ in self.levels:
                where.append(slice(*np.searchsorted(contexts, (where[-1].start, where[-1].stop)).tolist()))
            yield int(self.shards[first]), where


def _schema(docs: DataFrame, doc_id: str) -> T.StructType:
    blocks = T.StructType().add("block", T.LongType()).add("n_tokens", T.LongType()).add("ids", T.ArrayType(docs.schema[doc_id].dataType))
    for name in ("sizes", "learn", "words", "tokens"):
        blocks = blocks.add(name, T.BinaryType())
    return blocks


def _blocks(docs: DataFrame, doc_id: str, text: str, learn: Column) -> DataFrame:
    """Texts as numbered words, some MB in a row."""
    schema = _schema(docs, doc_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, flags, sizes, hashes, held = [], [], [], [], 0

        def row() -> pa.RecordBatch:
            nonlocal number, ids, flags, sizes, hashes, held
            words, tokens, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
            by = np.argsort(-counts)  # small numbers for frequent words take less room
            number_of = np.empty(len(by), np.int64)
            number_of[by] = np.arange(len(by))
            words, tokens = words[by], number_of[tokens]
            values = [np.concatenate(sizes).astype("<i4"), np.concatenate(flags), words, tokens.astype("<i4")]
            known = pa.array([[value for part in ids for value in part.to_pylist()]], pa.list_(ids[0].type))
            out = pa.RecordBatch.from_arrays([pa.array([number]), pa.array([len(tokens)]), known, *(pa.array([packed(value)]) for value in values)], names=schema.names)
            number, ids, flags, sizes, hashes, held = number + 1, [], [], [], [], 0
            return out

        for batch in batches:
            done = 0
            for group in groups(utf8(batch.column(1))):
                words = Words(group, VISIBLE, FOLDED_BYTES)
                hashes.append(np.insert(words.hashes, words.bounds[1:], END))
                sizes.append(words.counts + 1)
                ids.append(batch.column(0).slice(done, len(group)))
                flags.append(batch.column(2).slice(done, len(group)).to_numpy(zero_copy_only=False).astype(bool))
                done, held = done + len(group), held + len(words.raw)
                if held >= BLOCK_BYTES:
                    yield row()
        if ids:
            yield row()

    return docs.select(F.col(f"`{doc_id}`"), F.col(f"`{text}`"), F.coalesce(learn, F.lit(False)).alias("learn")).mapInArrow(run, schema)


def _read(row: dict, n_shards: int, order: int) -> Block:
    sizes, tokens = unpacked(row["sizes"], "<i4"), unpacked(row["tokens"], "<i4")
    return Block(unpacked(row["words"], np.uint64), tokens, sizes, unpacked(row["learn"], np.bool_), n_shards, order)


def _split(values: np.ndarray, sizes: list[int]) -> list[bytes]:
    return [packed(part) for part in np.split(values, np.cumsum(sizes)[:-1])]


def log_probabilities(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text", order: int = ORDER) -> DataFrame:
    """For each text its tokens, known tokens and log10 probabilities, learning from the rows where ``learn`` holds.

    ``score`` is the model's; ``base_score`` is that of single words with one added to
    each count. ``train_tokens`` is the number of tokens learnt from.
    """
    blocks = stored(_blocks(docs, doc_id, text, learn), "blocks")
    total = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    n_shards = max(1, math.ceil(total / SHARD_TOKENS))
    columns = ["words", *(f"{name}{k}" for k in range(order) for name in (("counts",) if k == 0 else ("sizes", "next", "counts")))]
    asked = T.StructType().add("shard", T.IntegerType()).add("block", T.LongType())
    for name in columns:
        asked = asked.add(name, T.BinaryType())

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = _read(row, n_shards, order)
                for shard, where in block.parts():
                    values = [block.words[where[0]], block.counts[0][where[0]]]
                    for k in range(1, order):
                        contexts, words = block.levels[k - 1]
                        children = np.bincount(contexts[where[k]] - where[k - 1].start, minlength=where[k - 1].stop - where[k - 1].start)
                        values += [children.astype(np.uint32), words[where[k]], block.counts[k][where[k]]]
                    yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([row["block"]]), *(pa.array([packed(value)]) for value in values)], names=asked.names)

    def answer(table: pa.Table) -> pa.Table:
        def read(name: str) -> tuple[np.ndarray, list[int]]:
            parts = [unpacked(value.as_py(), np.uint64 if name == "words" else np.uint32) for value in table.column(name)]
            return np.concatenate(parts), [len(part) for part in parts]

        words, sizes = read("words")
        words, nodes = np.unique(words, return_inverse=True)
        lengths = [sizes]
        tally = lambda k, nodes, n: np.bincount(nodes, read(f"counts{k}")[0], n)
        counts, levels, every = tally(0, nodes, len(words)), [], [nodes]
        for k in range(1, order):
            contexts = np.repeat(every[-1], read(f"sizes{k}")[0])
            successors, sizes = read(f"next{k}")
            lengths.append(sizes)
            keys, nodes = np.unique((contexts << 32) | successors, return_inverse=True)
            levels.append((keys >> 32, (keys & 0xFFFFFFFF).astype(np.uint32), tally(k, nodes, len(keys))))
            every.append(nodes)
        trie = Trie(words, counts, levels)
        places = trie.find_words(words)
        out = [_split(np.append(trie.counts, 0)[places][every[0]].astype(np.uint64), lengths[0])]
        for k, (contexts, successors, _) in enumerate(levels, 1):
            _, _, chances, rest = trie.levels[k - 1]
            out.append(_split(np.append(rest, CODE(0))[places][every[k - 1]], lengths[k - 1]))
            places = trie.find(k - 1, places[contexts], successors)
            out.append(_split(np.append(chances, CODE(NONE))[places][every[k]], lengths[k]))
        first = np.arange(table.num_rows) == 0
        sums = [pa.array(np.where(first, value, 0)) for value in (int(trie.counts.sum()) if len(trie.counts) else 0, len(trie.words))]
        return pa.Table.from_arrays([table.column("shard"), table.column("block"), *sums, *(pa.array(part, pa.binary()) for part in out)], names=told.names)

    told = T.StructType().add("shard", T.IntegerType()).add("block", T.LongType()).add("n", T.LongType()).add("v", T.LongType()).add("found", T.BinaryType())
    for k in range(1, order):
        told = told.add(f"rest{k}", T.BinaryType()).add(f"chances{k}", T.BinaryType())
    answers = stored(blocks.mapInArrow(ask, asked).groupBy("shard").applyInArrow(answer, told), "answers")
    sums = answers.agg(F.sum("n"), F.sum("v")).first()
    n, v = sums[0] or 0, sums[1] or 0

    scored = T.StructType().add("id", docs.schema[doc_id].dataType).add("n_tokens", T.LongType()).add("n_known", T.LongType()).add("base_score", T.DoubleType()).add("score", T.DoubleType())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = _read(row, n_shards, order)
                join = lambda name, kind: np.concatenate([unpacked(part[name], kind) for part in row["told"]])
                counts = join("found", np.uint64)[block.nodes[0]].astype(np.int64)
                chance = np.where(counts > 0, counts - DISCOUNT, DISCOUNT * v) / max(n, 1) if n else np.ones(len(counts))
                for k in range(1, order):  # from the shortest context to the longest
                    rest, chances = CHANCES[join(f"rest{k}", CODE)], CHANCES[join(f"chances{k}", CODE)]
                    starts = np.flatnonzero(block.nodes[k] >= 0)
                    chance[starts + k] = chances[block.nodes[k][starts]] + rest[block.nodes[k - 1][starts]] * chance[starts + k]
                base = np.log10((counts + 1.0) / (n + v + 1.0))
                sizes = np.bincount(block.texts)
                firsts = np.cumsum(sizes) - sizes
                sums = [np.add.reduceat(values, firsts) for values in ((counts > 0).astype(np.int64), base, np.log10(np.maximum(chance, 1e-300)))]
                kind = batch.schema.field("ids").type.value_type
                yield pa.RecordBatch.from_arrays([pa.array(row["ids"], kind), pa.array(sizes), *map(pa.array, sums)], names=scored.names)

    parts = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", *told.names[4:]))).alias("told"))
    rows = blocks.join(parts, "block").mapInArrow(score, scored)
    return rows.withColumnRenamed("id", doc_id).withColumn("train_tokens", F.lit(n).cast("long"))
