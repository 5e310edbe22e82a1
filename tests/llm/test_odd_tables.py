"""Rows and columns that must survive the stages of a text pipeline; all texts are made up."""

from __future__ import annotations

import re
import time

from pyspark.sql import functions as F

from ledgerflow.llm import decontamination, near_duplicates, personal_data, quality

WORDS = [f"{a}{b}" for a in ("al", "be", "co", "du", "ex") for b in ("ra", "no", "mi", "tu", "ko", "le", "sa", "vi")]
TEXTS = {name: " ".join(WORDS[(k * step + shift) % len(WORDS)] for k in range(40)) for name, step, shift in (("A", 1, 0), ("B", 3, 5), ("C", 7, 2))}


def test_callers_columns_survive(spark):
    rows = [(1, TEXTS["A"], "q", "l", "s", "b", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string, leaks string, spans string, _blocks string, h string")
    benchmark = spark.createDataFrame([("i", TEXTS["B"])], "item_id string, text string")
    assert quality.passing(docs, quality.BASE).collect() == docs.collect()
    assert decontamination.without_documents(docs, benchmark).collect() == docs.collect()
    assert decontamination.without_spans(docs, benchmark).collect() == docs.collect()
    assert personal_data.redacted(docs).collect() == docs.collect()
    assert near_duplicates.without_near_duplicates(docs).collect() == docs.collect()


def test_one_copy_of_each_text_stays_when_ids_repeat(spark):
    def kept(*rows):
        docs = spark.createDataFrame([(doc_id, TEXTS.get(text, text)) for doc_id, text in rows], "doc_id long, text string")
        names = {text: name for name, text in TEXTS.items()}
        return sorted(((row.doc_id, names.get(row.text, row.text)) for row in near_duplicates.without_near_duplicates(docs).collect()), key=str)

    assert kept((5, "A"), (5, "B"), (3, "B"), (9, "A")) == [(3, "B"), (5, "A")]
    assert kept((2, "C"), (2, "C"), (2, "C"), (4, "C"), (1, "A")) == [(1, "A"), (2, "C")]
    assert kept((None, "A"), (7, "A"), (1, None), (1, None), (2, "")) == [(1, None), (2, ""), (7, "A"), (None, "A")]


def test_personal_data_grows_with_the_number_of_matches(spark):
    def taken(n: int) -> float:
        text = " ".join(f"10.{k // 250}.{k % 250}.7 é" for k in range(n))
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        start = time.monotonic()
        clean = personal_data.redacted(docs).first().text
        assert clean == re.sub(r"10[0-9.]+", "[IP]", text)
        return time.monotonic() - start

    taken(100)
    short, long = taken(10_000), taken(40_000)
    assert long < 6 * short + 5


def test_overlapping_spans_are_named_once(spark):
    rows = [(1, "é" * 3000 + " +49 (30) 4111 1111 1111 1111 or a@b.example.org" + "x" * 1500), (2, "a@b.example.org")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {row.doc_id: sorted((s.start, s.end, s.kind) for s in row.found) for row in personal_data.find(docs, into="found").select("doc_id", F.col("found")).collect()}
    for row in personal_data.redacted(docs).collect():
        text, out, at = dict(rows)[row.doc_id], "", 0
        for start, end, kind in spans[row.doc_id]:
            if start >= at:
                out += text[at:start] + f"[{kind.upper()}]"
            at = max(at, end)
        assert row.text == out + text[at:]
