"""Conversations expanded into training examples, one for each assistant turn.

An example holds all turns up to its reply, marked up by the template, and says
which characters are trainable: the reply's text alone. Turns after the last
reply make a last example without any. Control strings inside texts are escaped
with a backslash, which reading undoes, so a text can't open or close a turn.

Turns are ordered by number, then role and text where numbers repeat. A NULL
text or role is empty. Only DataFrame functions are used. A conversation is one
value here, as it is for whoever trains on it; examples are made one at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """A backslash more in every ``<|``, however many it has already."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def examples(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, n_turns, formatted, loss_start, loss_chars): counted in code points, both 0 without a reply."""
    said = F.struct(F.col(f"`{turn}`").alias("turn"), F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    turns = rows.groupBy(F.col(f"`{conv_id}`").alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    parts = turns.select("conv_id", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(OPEN), F.url_encode(t.role), F.lit("\n")).alias("head"), escaped(t.text).alias("body"), (t.role == "assistant").alias("reply"),
    )).alias("parts"))
    marked = parts.select("conv_id", "parts", F.transform("parts", lambda p: F.concat(p.head, p.body, F.lit(CLOSE))).alias("marked"))
    each = marked.select("conv_id", "marked", F.size("parts").alias("size"), F.posexplode("parts").alias("at", "part")).where("part.reply OR at + 1 = size")
    before = F.array_join(F.slice("marked", F.lit(1), F.col("at")), "")
    built = each.select("conv_id", (F.col("at") + 1).cast("long").alias("n_turns"), "part", before.alias("before"))
    start = F.length("before") + F.length("part.head")
    return built.select(
        "conv_id", "n_turns", F.concat("before", "part.head", "part.body", F.lit(CLOSE)).alias("formatted"),
        F.when(F.col("part.reply"), start).otherwise(0).alias("loss_start"), F.when(F.col("part.reply"), F.length("part.body")).otherwise(0).alias("loss_chars"),
    )


def trainable(formatted: Column, loss_start: Column, loss_chars: Column) -> Column:
    """The text under an example's loss mask, as it was said."""
    return unescaped(F.substring(formatted, loss_start + 1, loss_chars))


def turns_of(formatted: Column) -> Column:
    """The turns (role, text) read back from an example."""
    marked = F.split(formatted, r"<\|im_end\|>\n", -1)
    bare = F.transform(F.slice(marked, F.lit(1), F.size(marked) - 1), lambda part: F.substring(part, len(OPEN) + 1, F.length(part)))
    return F.transform(bare, lambda part: F.struct(
        F.url_decode(F.substring_index(part, "\n", 1)).alias("role"), unescaped(F.substring(part, F.instr(part, "\n") + 1, F.length(part))).alias("text"),
    ))


def digests(made: DataFrame) -> DataFrame:
    """One row for each conversation, with counts and digests of what its examples say when read back."""
    reply = F.when(F.col("loss_start") > 0, trainable(F.col("formatted"), F.col("loss_start"), F.col("loss_chars")))
    told = F.array_join(F.transform(turns_of(F.col("formatted")), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    longest = F.max_by(F.struct("n_turns", "formatted"), "n_turns")
    read = made.withColumn("reply", reply).groupBy("conv_id").agg(
        longest.alias("last"), F.sort_array(F.collect_list(F.when(F.col("loss_start") > 0, F.struct("n_turns", "reply")))).alias("replies"), F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    read = read.select("conv_id", "last.n_turns", F.col("last.formatted").alias("formatted"), F.array_join("replies.reply", "").alias("said"), "formatted_chars")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read.select(
        "conv_id", "n_turns", digest(told).alias("turns_sha256"), F.length("said").cast("long").alias("loss_chars"), digest(F.col("said")).alias("loss_sha256"), "formatted_chars",
    )
