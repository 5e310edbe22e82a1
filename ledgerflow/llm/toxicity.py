"""Toxicity scores by a bidirectional gated recurrent network with attention pooling.

A word enters as the embedding of its hash beside that of its characters: all
trigrams, and all beginnings that go on, so forms never seen still count. Both directions read windows
of 32 words that overlap by half; attention pools each window's states, and a
text's score is that of its most toxic window. Every window of every text is read.

Training is plain numpy on a bounded, documented sample of labelled texts. Only
texts carry labels, so windows are chosen anew in each pass: the most toxic of each
text. Embeddings start from how much more often their words occur in toxic texts.

A NULL or empty text is one empty window. A-Z is read as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.texts import ASCII_SPACE, FOLDED_BYTES, VISIBLE, Words, groups, rolling, spans, utf8, windows

#: Most labelled texts used for training, of which at most half are toxic.
SAMPLE = 2400
WINDOW, STEP = 32, 16
WORDS, LETTERS, WIDTH, HIDDEN = 1 << 15, 1 << 16, 8, 8
#: Bytes of a word's beginnings.
SHORTEST, LONGEST = 4, 12
#: Training steps of 128 windows.
STEPS = 240
_FLAT = FOLDED_BYTES.copy()
_FLAT[list(ASCII_SPACE)] = FOLDED_BYTES[32]


def _counted(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of some runs, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class Reading:
    """Texts as windows of numbered distinct words; number 0 is padding."""

    def __init__(self, texts: list[bytes]):
        words = Words(texts, VISIBLE, FOLDED_BYTES)
        distinct, first, numbers = np.unique(words.hashes, return_index=True, return_inverse=True)
        self.words = (distinct % np.uint64(WORDS)).astype(np.int64)
        # the trigrams of a word reach one character beyond it, so they tell its start and end
        trigrams = (windows(rolling(_FLAT[np.frombuffer(b" " + words.raw + b" ", np.uint8)]), 3) % np.uint64(LETTERS)).astype(np.int64)
        starts, lengths = words.starts[first], (words.ends - words.starts)[first]
        n_prefixes = np.clip(np.minimum(lengths - 1, LONGEST) - SHORTEST + 1, 0, None)
        cuts = starts.repeat(n_prefixes), starts.repeat(n_prefixes) + SHORTEST + _counted(n_prefixes)
        prefixes = spans(rolling(FOLDED_BYTES[np.frombuffer(words.raw, np.uint8)]), *cuts) >> np.uint64(7)
        self.sizes = lengths + n_prefixes
        self.edges = np.concatenate(([0], np.cumsum(self.sizes)))
        self.letters = np.empty(self.edges[-1], np.int64)
        self.letters[self.edges[:-1].repeat(lengths) + _counted(lengths)] = trigrams[starts.repeat(lengths) + _counted(lengths)]
        self.letters[(self.edges[:-1] + lengths).repeat(n_prefixes) + _counted(n_prefixes)] = prefixes % np.uint64(LETTERS)
        n_windows = np.maximum(1, -(-(words.counts - (WINDOW - STEP)) // STEP))
        self.texts = np.repeat(np.arange(len(texts)), n_windows)
        self.firsts = np.cumsum(n_windows) - n_windows
        starts = words.bounds[:-1][self.texts] + (np.arange(len(self.texts)) - self.firsts[self.texts]) * STEP
        places = starts[:, None] + np.arange(WINDOW)
        inside = places < words.bounds[1:][self.texts][:, None]
        padded = np.append(numbers + 1, 0)
        self.windows = np.where(inside, padded[np.minimum(places, len(numbers))], 0)

    def part(self, rows: np.ndarray) -> Reading:
        """Some windows, with only the words that occur in them."""
        part = object.__new__(Reading)
        used, windows_ = np.unique(np.append(self.windows[rows].ravel(), 0), return_inverse=True)
        part.windows = windows_[:-1].reshape(len(rows), WINDOW)
        part.words, part.sizes = self.words[used[1:] - 1], self.sizes[used[1:] - 1]
        part.edges = np.concatenate(([0], np.cumsum(part.sizes)))
        part.letters = self.letters[self.edges[used[1:] - 1].repeat(part.sizes) + _counted(part.sizes)]
        return part


def joined(parts: list[Reading]) -> Reading:
    """The windows of several readings as one."""
    out = object.__new__(Reading)
    shifts = np.cumsum([0, *(len(part.words) for part in parts)])
    out.windows = np.concatenate([np.where(part.windows > 0, part.windows + shift, 0) for part, shift in zip(parts, shifts)])
    out.words, out.sizes, out.letters = (np.concatenate([getattr(part, name) for part in parts]) for name in ("words", "sizes", "letters"))
    out.edges = np.concatenate(([0], np.cumsum(out.sizes)))
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        draw = lambda *shape, scale: (random.standard_normal(shape) * scale).astype(np.float32)
        self.weights = {
            "words": draw(WORDS, WIDTH, scale=0.05), "letters": draw(LETTERS, WIDTH, scale=0.05),
            "attend": draw(2 * HIDDEN, scale=0.3), "out": draw(2 * HIDDEN, scale=0.5), "bias": np.zeros(1, np.float32),
        }
        for way in ("forward", "backward"):
            self.weights |= {
                f"{way} in": draw(2 * WIDTH, 3 * HIDDEN, scale=0.4), f"{way} state": draw(HIDDEN, 3 * HIDDEN, scale=0.3), f"{way} bias": np.zeros(3 * HIDDEN, np.float32),
            }

    def inputs(self, reading: Reading) -> np.ndarray:
        """One row for each distinct word, after one for padding."""
        rows = np.zeros((len(reading.words) + 1, 2 * WIDTH), np.float32)
        if len(reading.words):
            rows[1:, :WIDTH] = self.weights["words"][reading.words]
            rows[1:, WIDTH:] = np.add.reduceat(self.weights["letters"][reading.letters], reading.edges[:-1], axis=0) / np.sqrt(reading.sizes, dtype=np.float32)[:, None]
        return rows

    def logits(self, inputs: np.ndarray, chosen: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """The logit of each window of word numbers; ``kept`` collects what the gradients need."""
        w, real = self.weights, (chosen > 0).T
        states = np.zeros((WINDOW, len(chosen), 2 * HIDDEN), np.float32)
        for side, way in enumerate(("forward", "backward")):
            given = inputs @ w[f"{way} in"] + w[f"{way} bias"]
            state = np.zeros((len(chosen), HIDDEN), np.float32)
            order = range(WINDOW) if side == 0 else range(WINDOW - 1, -1, -1)
            for t in order:
                x, own = given[chosen[:, t]], state @ w[f"{way} state"]
                gates = _sigmoid(x[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
                hold, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
                new = np.tanh(x[:, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
                after = np.where(real[t][:, None], new + hold * (state - new), state)
                if kept is not None:
                    kept[way, t] = state, hold, reset, new, own[:, 2 * HIDDEN :]
                state = states[t, :, side * HIDDEN : (side + 1) * HIDDEN] = after
        focus = np.where(real, states @ w["attend"], -30)
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", focus, states)
        if kept is not None:
            kept |= {"real": real, "states": states, "focus": focus, "pooled": pooled}
        return pooled @ w["out"] + w["bias"][0]

    def gradients(self, reading: Reading, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss over all windows."""
        w, kept, inputs, chosen = self.weights, {}, self.inputs(reading), reading.windows
        error = ((_sigmoid(self.logits(inputs, chosen, kept)) - labels) / len(labels)).astype(np.float32)
        states, focus, real = kept["states"], kept["focus"], kept["real"]
        pooled = error[:, None] * w["out"]
        out = {"out": kept["pooled"].T @ error, "bias": np.array([error.sum()])}
        toward = np.einsum("nh,tnh->tn", pooled, states)
        attended = focus * (toward - (focus * toward).sum(axis=0))
        out["attend"] = np.einsum("tn,tnh->h", attended, states)
        reached = focus[:, :, None] * pooled + attended[:, :, None] * w["attend"]
        entered = np.zeros_like(inputs)
        for side, way in enumerate(("forward", "backward")):
            given = np.zeros((len(inputs), 3 * HIDDEN), np.float32)
            recurrent, back = np.zeros_like(w[f"{way} state"]), np.zeros((len(chosen), HIDDEN), np.float32)
            for t in range(WINDOW - 1, -1, -1) if side == 0 else range(WINDOW):
                state, hold, reset, new, own = kept[way, t]
                back = back + reached[t, :, side * HIDDEN : (side + 1) * HIDDEN]
                live = back * real[t][:, None]
                candidate = live * (1 - hold) * (1 - new * new)
                gates = np.hstack((live * (state - new) * hold * (1 - hold), candidate * own * reset * (1 - reset)))
                np.add.at(given, chosen[:, t], np.hstack((gates, candidate)))
                pre = np.hstack((gates, candidate * reset))
                recurrent += state.T @ pre
                back = back - live + live * hold + pre @ w[f"{way} state"].T
            given[0] = 0
            out |= {f"{way} in": inputs.T @ given, f"{way} state": recurrent, f"{way} bias": given.sum(axis=0)}
            entered += given @ w[f"{way} in"].T
        out["words"], out["letters"] = np.zeros_like(w["words"]), np.zeros_like(w["letters"])
        np.add.at(out["words"], reading.words, entered[1:, :WIDTH])
        np.add.at(out["letters"], reading.letters, np.repeat(entered[1:, WIDTH:] / np.sqrt(reading.sizes)[:, None], reading.sizes, axis=0))
        return out

    def window_logits(self, reading: Reading, at_once: int = 4096) -> np.ndarray:
        inputs = self.inputs(reading)
        return np.concatenate([self.logits(inputs, reading.windows[k : k + at_once]) for k in range(0, len(reading.windows), at_once)])

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The chance, from 0 to 1, that each text is toxic."""
        reading = Reading(texts)
        return _sigmoid(np.maximum.reduceat(self.window_logits(reading), reading.firsts).astype(np.float64))


def _surprise(pairs: list[tuple[np.ndarray, np.ndarray]], size: int, toxic: list[np.ndarray]) -> np.ndarray:
    """How much more often each feature occurs in toxic texts: log odds, near 0 where little is known."""
    seen = np.zeros((2, size))
    for (owners, features), labels in zip(pairs, toxic, strict=True):
        once = np.unique(owners * size + features)
        seen += [np.bincount(once[labels[once // size] == label] % size, minlength=size) for label in (0, 1)]
    totals = [sum(int((labels == label).sum()) for labels in toxic) + 1 for label in (0, 1)]
    odds = np.log((seen[1] + 0.5) / totals[1]) - np.log((seen[0] + 0.5) / totals[0])
    return (np.clip(odds, -3, 3) * np.minimum(1, seen.sum(axis=0) / 8)).astype(np.float32)


def train(texts: list[bytes], labels: list[int], seed: int = 7) -> Network:
    """A network fitted to whole labelled texts in about STEPS steps."""
    network, random = Network(seed), np.random.default_rng(seed)
    w = network.weights
    if len(set(labels)) < 2:
        w["bias"][0] = 4.0 if 1 in labels else -4.0
        w["out"][:] = 0
        return network
    held = list(groups(iter(texts)))
    readings = [Reading(group) for group in held]
    toxic = np.split(np.array(labels, np.int64), np.cumsum([len(group) for group in held])[:-1])
    words, letters = [], []
    for reading in readings:
        rows, columns = np.nonzero(reading.windows)
        once = np.unique(reading.texts[rows] * len(reading.words) + reading.windows[rows, columns] - 1)
        owners, numbers = once // max(1, len(reading.words)), once % max(1, len(reading.words))
        sizes = reading.sizes[numbers]
        words.append((owners, reading.words[numbers]))
        letters.append((owners.repeat(sizes), reading.letters[reading.edges[numbers].repeat(sizes) + _counted(sizes)]))
    w["words"][:, 0], w["letters"][:, 0] = _surprise(words, WORDS, toxic), _surprise(letters, LETTERS, toxic)
    del words, letters
    ranks = []
    for reading in readings:
        inputs = network.inputs(reading)
        ranks.append(np.max((inputs[:, 0] + inputs[:, WIDTH])[reading.windows], axis=1))
    moments = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in w.items()}
    step = 0
    while step < STEPS:
        parts, wanted = [], []
        for reading, rank, known in zip(readings, ranks, toxic, strict=True):
            top = np.lexsort((-rank, reading.texts))[reading.firsts]
            harmless = np.flatnonzero(known == 0)  # a toxic text's other windows may be harmless, so only these give more
            others = reading.firsts[harmless] + (random.random(len(harmless)) * np.bincount(reading.texts)[harmless]).astype(np.int64)
            parts.append(reading.part(np.concatenate((top, others))))
            wanted.append(np.concatenate((known, np.zeros(len(others), np.int64))))
        chosen, wanted = joined(parts), np.concatenate(wanted)
        for part in np.array_split(random.permutation(len(wanted)), max(1, len(wanted) // 128)):
            step += 1
            batch = chosen.part(part)  # half of the words show only their letters, as new words will
            batch.words = np.where(random.random(len(batch.words)) < 0.5, 0, batch.words)
            for name, gradient in network.gradients(batch, wanted[part]).items():
                mean, spread = moments[name]
                mean += 0.1 * (gradient - mean)
                spread += 0.01 * (gradient * gradient - spread)
                w[name] -= (0.01 * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        ranks = [network.window_logits(reading) for reading in readings]
    return network


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", size: int = SAMPLE) -> tuple[list[bytes], list[int]]:
    """Whole texts and labels of at most ``size`` documents, in the order of their ids' hashes."""
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    halves = [known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(size // 2) for value in (0, 1)]
    chosen = F.broadcast(halves[0].union(halves[1]))  # at most ``size`` rows of two numbers
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text")).join(chosen, "id").collect()
    rows.sort(key=lambda row: (row.id, row.text or ""))
    return [(row.text or "").encode() for row in rows], [row.label for row in rows]


def scores(network: Network, text: Column) -> Column:
    """The score of each text by a network of fixed size, sent to every task."""
    from pyspark.sql import SparkSession

    shared = SparkSession.active().sparkContext.broadcast(network)

    @F.arrow_udf(T.DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [shared.value.scores(group) for group in groups(utf8(batch))]
            yield pa.array(np.concatenate(found) if found else np.zeros(0), pa.float64())

    return score.asNondeterministic()(text)
