"""Packing tokenised documents into training windows of near-equal length.

A document's ids are cut into full windows, which need no company, and a rest.
The rests, cut into short pieces, are dealt to windows by Karmarkar-Karp
multiway differencing: partial partitions are merged so that the fullest window
of one meets the emptiest of the other, always the two most uneven first. If a
window would hold more than its capacity, the number of windows rises by one.

Each task packs its own partition in blocks of bounded size, so nothing is
shuffled, and a repeated task gives the same rows. A NULL or empty text is one
end id. Texts are tokenised whole; repeated rows are packed as often as they come.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

WINDOW = 1024
#: Longest piece of a rest; about ten to a window balance to within a few ids.
PIECE = 200
#: Windows filled at a time.
BLOCK = 128
#: Ids of each window left free so that a balanced block fits.
SLACK = 4
#: The tokenizer's split into words: contractions, letters, digits, other signs, white space.
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=1)
def encoder(file: str | None):
    """Encodes whole texts with the byte-level BPE ranks of ``file``."""
    with open(file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def balance(lengths: list[int], n_windows: int) -> tuple[np.ndarray, int]:
    """The window of each piece, and the fullest window's length, by multiway differencing."""
    merges: dict[int, tuple[int, int, np.ndarray]] = {}
    heap = []
    for k, length in enumerate(lengths):
        sums = np.zeros(n_windows, np.int64)
        sums[0] = length
        heap.append((-length, k, sums))
    heapq.heapify(heap)
    for node in range(len(lengths), 2 * len(lengths) - 1):
        _, left, a = heapq.heappop(heap)
        _, right, b = heapq.heappop(heap)
        sums = a + b[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        merges[node] = (left, right, order)
        heapq.heappush(heap, (int(sums[-1] - sums[0]), node, sums))
    _, root, sums = heap[0]
    windows = {root: np.arange(n_windows)}
    for node in range(root, len(lengths) - 1, -1):
        left, right, order = merges[node]
        place = np.empty(n_windows, np.int64)
        place[order] = windows.pop(node)
        windows[left], windows[right] = place, place[::-1]
    return np.array([windows[k][0] for k in range(len(lengths))], np.int64), int(sums[0])


def pack_block(lengths: list[int], capacity: int = WINDOW) -> np.ndarray:
    """The window of each piece, in as few near-equal windows as differencing finds room in."""
    n_windows = max(1, -(-sum(lengths) // capacity))
    while True:
        places, fullest = balance(lengths, n_windows)
        if fullest <= capacity:
            return places
        n_windows += 1


def pack(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer_file: str | None = None, end_id: int = 0, capacity: int = WINDOW) -> DataFrame:
    """One row for each piece: its document and place there, its window and place there, and its ids.

    ``ids`` holds little-endian unsigned 32-bit numbers. ``tokenizer_file``, with a
    line of base64 token and rank for each token, is read in the tasks; by default
    it is byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR.
    """
    schema = T.StructType([docs.schema[doc_id], *(T.StructField(name, T.LongType()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")), T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _Packer(encoder(tokenizer_file), np.array([end_id], "<u4").tobytes(), capacity).run(batches)

    return docs.select(doc_id, text).mapInArrow(run, T.StructType([T.StructField(f.name, f.dataType) for f in schema]))


class _Packer:
    def __init__(self, encode, end: bytes, capacity: int):
        self.encode, self.end, self.capacity = encode, end, capacity
        self.next_window = TaskContext.get().partitionId() << 33
        self.rests: list[tuple] = []
        self.waiting = 0

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        self.types = None
        for batch in batches:
            names = batch.schema.names
            self.name, self.kind = names[0], batch.schema.types[0]
            for start in range(0, batch.num_rows, 128):
                part = batch.slice(start, 128)
                rows = []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = self.encode.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes()
                    rows += self.cut(doc, ids + self.end)
                while self.waiting >= BLOCK * (self.capacity - SLACK):
                    rows += self.fill(BLOCK * (self.capacity - SLACK))
                if rows:
                    yield self.rows(rows)
        if self.rests:
            yield self.rows(self.fill(self.waiting))

    def cut(self, doc, ids: bytes) -> Iterator[tuple]:
        total = len(ids) // 4
        full = total - total % self.capacity
        for start in range(0, full, self.capacity):
            yield doc, start, self.capacity, total, self.next_window, 0, ids[4 * start : 4 * (start + self.capacity)]
            self.next_window += 1
        n_pieces = -(-(total - full) // PIECE)
        edges = [full + (total - full) * k // n_pieces for k in range(n_pieces + 1)] if n_pieces else []
        for start, end in zip(edges, edges[1:]):
            self.rests.append((doc, start, end - start, total, ids[4 * start : 4 * end]))
            self.waiting += end - start

    def fill(self, room: int) -> Iterator[tuple]:
        """Pack the first ``room`` waiting ids; the piece at the edge is cut."""
        taken, held = [], 0
        for k, piece in enumerate(self.rests):
            if held + piece[2] > room:
                break
            taken.append(piece)
            held += piece[2]
        else:
            k = len(self.rests)
        self.rests = self.rests[k:]
        if held < room:
            doc, start, length, total, ids = self.rests[0]
            cut = room - held
            taken.append((doc, start, cut, total, ids[: 4 * cut]))
            self.rests[0] = (doc, start + cut, length - cut, total, ids[4 * cut :])
        self.waiting -= room
        places = pack_block([piece[2] for piece in taken], self.capacity)
        used: dict[int, int] = {}
        for (doc, start, length, total, ids), place in zip(taken, places.tolist(), strict=True):
            offset = used.get(place, 0)
            used[place] = offset + length
            yield doc, start, length, total, self.next_window + place, offset, ids
        self.next_window += int(places.max()) + 1

    def rows(self, rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True))
        arrays = [pa.array(columns[0], self.kind), *(pa.array(column, pa.int64()) for column in columns[1:6]), pa.array(columns[6], pa.binary())]
        return pa.RecordBatch.from_arrays(arrays, names=[self.name, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
