"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once for a text. The ledger keeps its measurements and
one failure bit for each rule; a policy is a named, versioned set of rules, so
changing what is rejected never needs the texts again. An ablation counts, from
the distinct bit patterns alone, what each rule of a policy rejects and what
only that rule rejects.

A NULL or empty text has no words: all its measurements are 0 and it fails the
rule on length. Texts are measured whole, whatever their length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.columns import free_names
from ledgerflow.llm.texts import utf8

MEASUREMENTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_marks", "n_upper", "n_letters", "n_twice",
)
#: Words of a window that counts as repeated.
WINDOW = 8
_SPACE_OR_CONTINUATION = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_LETTERS = _UPPER + _UPPER.lower()


@dataclass(frozen=True)
class Rule:
    """``fails`` says from the struct of measurements whether a text fails. A rule's bit never changes."""

    bit: int
    name: str
    fails: Callable[[Column], Column]


@dataclass(frozen=True)
class Policy:
    """Texts that fail any of the named rules are rejected."""

    name: str
    version: int
    rules: tuple[str, ...]


RULES = (
    Rule(0, "too_short", lambda m: m.n_words < 20),
    Rule(1, "repeated_passages", lambda m: 100 * m.n_repeat_words > 30 * m.n_words),
    Rule(2, "symbols", lambda m: 10 * m.n_symbols > 3 * m.n_words),
    Rule(3, "repeated_lines", lambda m: (10 * m.n_dup_lines > 3 * m.n_lines) & (m.n_dup_lines > 2)),
    Rule(4, "shouting", lambda m: 10 * m.n_upper > 4 * m.n_letters),
    Rule(5, "exclamations", lambda m: 10 * m.n_marks > 3 * m.n_words),
    Rule(6, "stuttering", lambda m: 10 * m.n_twice > 3 * m.n_words),
    Rule(7, "long_words", lambda m: m.word_chars > 25 * m.n_words),
)
BASE = Policy("base", 1, ("too_short", "repeated_passages"))
STANDARD = Policy("standard", 1, tuple(rule.name for rule in RULES))


def repeated_window_words(words: list[bytes], size: int = WINDOW) -> int:
    """Number of words that lie in a window of ``size`` (a power of two) words found at least twice.

    Windows are ranked exactly by doubling: equal pairs of equal halves get equal ranks.
    """
    if len(words) <= size:
        return 0
    seen: dict[bytes, int] = {}
    ranks = np.array([seen.setdefault(word, len(seen)) for word in words], np.int64)
    if len(seen) == len(words):
        return 0
    width = 1
    while width < size:
        pairs = ranks[:-width] * np.int64(len(words) + 1) + ranks[width:]
        distinct, ranks, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(distinct) == len(pairs):
            return 0
        width *= 2
    starts = np.flatnonzero(counts[ranks] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + size] -= 1
    return int((np.cumsum(edges) > 0).sum())


def measure_text(text: bytes) -> tuple[int, ...]:
    """The MEASUREMENTS of one UTF-8 text; words are runs without ASCII white space."""
    words = text.split()
    if not words:
        return (0,) * len(MEASUREMENTS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    size = len(text)
    return (
        len(words),
        len(text.translate(None, _SPACE_OR_CONTINUATION)),
        size - len(text.translate(None, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(lines),
        text.count(b"!"),
        size - len(text.translate(None, _UPPER)),
        size - len(text.translate(None, _LETTERS)),
        sum(map(bytes.__eq__, words, words[1:])),
    )


def measurements(text: Column) -> Column:
    """One struct of MEASUREMENTS for each text."""

    @F.arrow_udf(f"struct<{', '.join(f'{name}: long' for name in MEASUREMENTS)}>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = np.array([measure_text(value) for value in utf8(batch)], np.int64)
            rows = rows.reshape(-1, len(MEASUREMENTS))
            yield pa.StructArray.from_arrays([pa.array(column) for column in rows.T], names=list(MEASUREMENTS))

    return measure.asNondeterministic()(text)  # so that a later filter doesn't measure again


def ledger(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into``: the measurements and ``failed``, one bit for each failed rule."""
    measured = docs.withColumn(into, measurements(F.col(f"`{text}`")))
    found = F.col(f"`{into}`")
    bits = (F.when(rule.fails(found), 1 << rule.bit).otherwise(0).cast("long") for rule in RULES)
    return measured.withColumn(into, found.withField("failed", reduce(Column.bitwiseOR, bits)))


def mask(policy: Policy) -> int:
    bits = {rule.name: 1 << rule.bit for rule in RULES}
    return sum(bits[name] for name in policy.rules)


def rejected(policy: Policy, failed: Column) -> Column:
    return failed.bitwiseAND(F.lit(mask(policy)).cast("long")) != 0


def ablation(ledger_rows: DataFrame, policy: Policy, failed: str = "quality.failed") -> DataFrame:
    """For each rule of ``policy``: texts that fail it, and texts that only it rejects.

    Rows are first counted for each bit pattern, of which there are at most 2 ** len(RULES).
    """
    patterns = ledger_rows.groupBy(F.col(failed).bitwiseAND(F.lit(mask(policy)).cast("long")).alias("bits")).count()
    chosen = [rule for rule in RULES if rule.name in policy.rules]
    rule = F.explode(F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in chosen)))
    return (
        patterns.select("bits", "count", rule.alias("r"))
        .groupBy(F.lit(policy.name).alias("policy"), F.lit(policy.version).alias("version"), F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only"),
        )
    )


def passing(docs: DataFrame, policy: Policy, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``policy`` doesn't reject, with their own columns."""
    (into,) = free_names(docs, "quality")
    return ledger(docs, text, into).where(~rejected(policy, F.col(f"{into}.failed"))).drop(into)
