"""Personal data found by labelers that vote, weighed by weak supervision.

Patterns propose spans. Labelers vote on each: its form (a regular expression or
checksum), a gazetteer (known endings, issuers, dialling codes) and the words
before it. Expectation-maximisation over the counts of vote patterns estimates
how reliable each labeler is, without any labelled text, and so how likely each
pattern is personal data. A naive Bayes classifier of spans, trained on these
probabilities, then judges every span by its kind, length, votes and neighbours.
Spans that meet their kind's exact rule are always kept.

All of it is DataFrame and SQL functions. Texts are read once, whole. What
reaches the driver is bounded by the numbers of kinds, votes and features.
A NULL or empty text has no spans. Positions are code points, ends exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.columns import free_names
from ledgerflow.llm.stored import stored

SPANS = "array<struct<kind: string, start: int, end: int, exact: boolean, votes: string, features: array<string>>>"
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Characters before a span that the context labeler reads.
CONTEXT = 32
#: Characters in a block of a text that is redacted.
BLOCK = 1024
ROUNDS = 25
#: Votes on each span: form, gazetteer, context.
LABELERS = 3


@dataclass(frozen=True)
class Kind:
    """``pattern`` proposes spans, and ``exact`` says of a match and its digits whether it surely is one.

    ``known`` and ``context`` are patterns for the gazetteer and the words before.
    """

    name: str
    pattern: str
    exact: Callable[[Column, Column], Column]
    known: str
    context: str


# (?<![class]) or \G: a match starts where a run of its characters starts, or where the last match
# ended. Possessive quantifiers keep long runs linear; they match what greedy ones would.
KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value, digits: F.lit(True), r"(?i)\.(com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$", r"(?i)\b(e-?mail|contact|write|correo|courriel)\b",
    ),
    Kind(
        "ip",
        r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value, digits: value.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$"), r"^(?!0|127\.|255\.)", r"(?i)\b(ip|host|server|address|login)\b",
    ),
    Kind(
        "card",
        r"[0-9](?:[ -]?+[0-9])++",
        lambda value, digits: F.length(digits).between(13, 19) & F.call_function("luhn_check", digits), r"^[3-6]", r"(?i)\b(card|visa|mastercard|karte|carte|tarjeta)\b",
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value, digits: F.length(digits).between(9, 15), r"^\+(1|33|34|44|49)\b", r"(?i)\b(phone|tel|call|fax|mobile|telefon)\b",
    ),
    Kind(
        "secret",
        r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{20,}+",
        lambda value, digits: F.lit(False), r"^[0-9A-Fa-f]+$", r"(?i)\b(token|secret|key|password|passwd)\b",
    ),
)


def proposed(docs: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """``docs`` with all proposed spans in ``into``, in the order of KINDS and then by place."""
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    matches = {kind: f"_{into}_{kind.name}_matches" for kind in KINDS}
    between = {kind: f"_{into}_{kind.name}_between" for kind in KINDS}
    found = docs.withColumns({name: F.regexp_extract_all(body, F.lit(kind.pattern), F.lit(0)) for kind, name in matches.items()})
    found = found.withColumns({between[kind]: F.when(F.size(name) > 0, F.split(body, kind.pattern, -1)) for kind, name in matches.items()})
    found = found.withColumn(into, F.concat(*(_spans(kind, F.col(matches[kind]), F.col(between[kind])) for kind in KINDS)))
    return found.drop(*matches.values(), *between.values())


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each number of an array joined with all before it, such as running sums.

    Every pass joins each number with the one so many places before it, and doubles
    the distance, so the work grows little faster than the array.
    """
    known = F.transform(values, lambda x: F.coalesce(x, F.lit(0)))

    def widen(done: Column, distance: Column) -> Column:
        return F.transform(done, lambda x, place: F.coalesce(join(x, F.get(done, place - distance)), x))

    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int"))
    return F.aggregate(F.transform(passes, lambda k: F.pow(F.lit(2), k).cast("int")), known, widen)


def _spans(kind: Kind, matches: Column, between: Column) -> Column:
    """Places follow from the lengths of the matches and of the texts between them."""
    ends = _running(F.transform(matches, lambda match, k: F.length(F.get(between, k)) + F.length(match)), Column.__add__)
    places = F.zip_with(ends, matches, lambda end, match: F.struct((end - F.length(match)).alias("start"), end.alias("end")))
    judged = F.transform(F.arrays_zip(places.alias("place"), matches.alias("value"), F.slice(between, 1, F.size(matches)).alias("before")), lambda x: _judged(kind, x["place"], x["value"], x["before"]))
    return F.when(F.size(matches) > 0, judged).otherwise(F.array().cast(SPANS))


def _judged(kind: Kind, place: Column, value: Column, before: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    before = F.substring(before, -CONTEXT, CONTEXT)
    exact = kind.exact(value, digits)
    votes = F.concat_ws("", *(vote.cast("int").cast("string") for vote in (exact, value.rlike(kind.known), before.rlike(kind.context))))
    features = F.array(
        F.lit(f"kind {kind.name}"),
        F.concat(F.lit(f"{kind.name} votes "), votes),
        F.concat(F.lit(f"{kind.name} length "), F.least(F.length(value), F.lit(64)).cast("string")),
        F.when(before == "", "at start").when(before.rlike(r"[\s(\"'=:]$"), "after gap").otherwise("after text"),
    )
    return F.struct(F.lit(kind.name).alias("kind"), place.start.alias("start"), place.end.alias("end"), exact.alias("exact"), votes.alias("votes"), features.alias("features"))


def likelihoods(found: DataFrame, spans: str = "spans") -> dict[str, float]:
    """How likely each vote pattern, "kind votes", is personal data.

    Expectation-maximisation runs as one expression over the counts of all
    patterns, 8 for each kind at most. Every labeler has a chance to vote for what is
    and for what isn't personal data; every kind has its own share of real spans.
    """
    counts = found.select(F.explode(spans).alias("s")).groupBy("s.kind", "s.votes").agg(F.count("*").cast("double").alias("n"))
    voted = F.transform(F.sequence(F.lit(1), F.lit(LABELERS)), lambda k: F.substring("votes", k, F.lit(1)).cast("double"))
    patterns = F.col("patterns")

    def total(rows: Column, value: Callable[[Column], Column]) -> Column:
        return F.aggregate(rows, F.lit(0.0), lambda done, row: done + value(row))

    def chance(part: Column, whole: Column) -> Column:
        return (part + 1) / (whole + 2)  # one vote each way keeps chances between 0 and 1

    def rates(rows: Column, real: str) -> Column:
        return F.array(*(chance(total(rows, lambda row: row[real] * row.voted[k]), total(rows, lambda row: row[real])) for k in range(LABELERS)))

    def fits(row: Column, rate: Column) -> Column:
        return reduce(Column.__mul__, (row.voted[k] * rate[k] + (1 - row.voted[k]) * (1 - rate[k]) for k in range(LABELERS)))

    def judge(rows: Column, model: Column, row: Column) -> Column:
        own = F.filter(rows, lambda other: other.kind == row.kind)
        share = chance(total(own, lambda other: other.real), total(own, lambda other: other.n))
        real = share * fits(row, model.real)
        return real / (real + (1 - share) * fits(row, model.other))

    def improve(likely: Column, _: Column) -> Column:
        rows = F.zip_with(patterns, likely, lambda row, p: F.struct(row.kind.alias("kind"), row.n.alias("n"), row.voted.alias("voted"), (row.n * p).alias("real"), (row.n * (1 - p)).alias("other")))
        models = F.transform(F.array(F.struct(rows.alias("rows"))), lambda x: F.struct(x.rows.alias("rows"), F.struct(rates(x.rows, "real").alias("real"), rates(x.rows, "other").alias("other")).alias("model")))
        return F.transform(models, lambda x: F.transform(x.rows, lambda row: judge(x.rows, x.model, row)))[0]

    listed = counts.select(F.struct("kind", "votes", "n", voted.alias("voted")).alias("row")).agg(F.sort_array(F.collect_list("row")).alias("patterns"))
    majority = F.transform(patterns, lambda row: F.when(total(row.voted, lambda vote: vote) * 2 >= LABELERS, 0.9).otherwise(0.1))
    judged = listed.select("patterns", F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), majority, improve).alias("likely")).first()
    return {f"{row.kind} {row.votes}": p for row, p in zip(judged.patterns, judged.likely, strict=True)}


def _looked_up(table: dict[str, float], key: Column) -> Column:
    known = F.create_map(*(F.lit(x) for item in ({"": 0.0} | table).items() for x in item))
    return F.coalesce(F.element_at(known, key), F.lit(0.0))


def classifier(found: DataFrame, spans: str = "spans") -> dict[str, float]:
    """Naive Bayes weights of span features, trained on the probabilities that the votes give; "" is the bias."""
    likely = _looked_up(likelihoods(found, spans), F.concat_ws(" ", "s.kind", "s.votes"))
    rows = found.select(F.explode(spans).alias("s")).select("s.features", likely.alias("p"))
    sums = rows.select(F.explode(F.concat("features", F.array(F.lit("")))).alias("feature"), "p").groupBy("feature").agg(F.sum("p").alias("real"), F.sum(1 - F.col("p")).alias("other"))
    seen = {row.feature: (row.real + 1, row.other + 1) for row in sums.collect()}
    if not seen:
        return {"": 0.0}
    real, other = seen.pop("")
    return {"": math.log(real / other)} | {feature: math.log(r / real) - math.log(o / other) for feature, (r, o) in seen.items()}


def accepted(weights: dict[str, float], spans: str = "spans") -> Column:
    """The spans that are exact or that the classifier takes for personal data."""
    table = {feature: weight for feature, weight in weights.items() if feature}
    score = lambda span: F.aggregate(span.features, F.lit(weights[""]), lambda total, feature: total + _looked_up(table, feature))
    return F.filter(spans, lambda span: span.exact | (score(span) > 0))


def find(docs: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """``docs`` with the accepted spans in ``into``; its columns are stored once in between."""
    found = stored(proposed(docs, text, into), "spans")
    return found.withColumn(into, accepted(classifier(found, into), into))


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every accepted span replaced by its kind in brackets.

    Of overlapping spans, the first names the gap.
    """
    into, gaps, reached, blocks = free_names(docs, "spans", "gaps", "reached", "blocks")
    body = F.col(f"`{text}`")
    ordered = F.array_sort(F.transform(into, lambda span: F.struct(span.start.alias("start"), span.end.alias("end"), span.kind.alias("kind"))))
    found = find(docs, text, into).withColumn(gaps, ordered)
    found = found.withColumn(reached, _running(F.transform(gaps, lambda gap: gap.end), F.greatest))
    found = found.withColumn(blocks, F.when(F.size(gaps) > 0, F.regexp_extract_all(body, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))))

    def named(gap: Column, k: Column) -> Column:
        before = F.coalesce(F.get(reached, k - 1), F.lit(0))
        name = F.concat(F.lit("["), F.upper(gap.kind), F.lit("]"))
        return F.when(gap.start >= before, F.concat(_part(F.col(blocks), before, gap.start), name)).otherwise("")

    clean = F.concat(F.array_join(F.transform(gaps, named), ""), _part(F.col(blocks), F.element_at(reached, -1), F.length(body)))
    return found.withColumn(text, F.when(F.size(gaps) > 0, clean).otherwise(body)).drop(into, gaps, reached, blocks)


def _part(blocks: Column, start: Column, end: Column) -> Column:
    """A text's characters from start to end, out of its blocks, so that none are counted from the text's start."""
    first, last = F.floor(start / BLOCK).cast("int"), F.floor(end / BLOCK).cast("int")
    inner = F.array_join(F.slice(blocks, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
    tail = F.coalesce(F.substring(F.get(blocks, last), F.lit(1), end % BLOCK), F.lit(""))
    across = F.concat(F.substring(F.get(blocks, first), start % BLOCK + 1, F.lit(BLOCK)), inner, tail)
    return F.when(start == end, "").when(first == last, F.substring(F.get(blocks, first), start % BLOCK + 1, end - start)).otherwise(across)
