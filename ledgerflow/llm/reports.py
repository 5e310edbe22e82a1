"""The operators applied to a folder of tables, one function of (spark, folder) each.

Every report covers all rows and whole texts, and returns counts and digests
instead of the texts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm import decontamination, licenses, mixing, near_duplicates, ngrams, packing, personal_data, quality, repeats, toxicity, whitening
from ledgerflow.llm.stored import stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measurements and whether the standard policy keeps it."""
    rows = quality.ledger(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "quality.*")
    failed = F.col("failed")
    return rows.select(
        "doc_id", *quality.MEASUREMENTS[:5], quality.rejected(quality.BASE, failed).alias("base_failed"),
        (~quality.rejected(quality.STANDARD, failed)).alias("kept"), failed.alias("failed_rules"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words inside benchmark passages, and a digest of the items they come from."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.scan(docs, _table(spark, folder, "benchmark")).select("doc_id", "leaks")
    n_hit = decontamination.hit_words(F.col("leaks"))
    return found.select(
        "doc_id", "leaks.n_words", n_hit.alias("n_hit"), F.size("leaks.items").cast("long").alias("n_items"),
        _sha256(F.array_join(F.array_sort("leaks.items"), ",")).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's personal data: counts and a digest of what meets an exact rule, and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    proposed = stored(personal_data.proposed(docs).select("doc_id", "spans"), "spans")
    found = proposed.withColumn("spans", personal_data.accepted(personal_data.classifier(proposed)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    exact = F.filter("spans", lambda span: span.exact)
    kinds = F.transform(exact, lambda span: span.kind)
    counts = ((F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone"))
    return found.select("doc_id", *counts, _sha256(listed(exact)).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of equal texts and group of near duplicates."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training windows, with a checksum of its ids."""
    pieces = packing.pack(_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licenses.notices(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, by a network that never sees the labels of one document in five."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    texts, labels = toxicity.labelled_sample(docs, _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.scores(toxicity.train(texts, labels), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without its passages of 200 bytes that occur more than once."""
    rows = repeats.without_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log probability by a model that never reads one document in seven."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    rows = ngrams.log_probabilities(docs, ~held_out)
    return rows.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 150 % of the corpus takes of each document, with sources weighted 5, 2, 1 in turn."""
    size = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    docs = stored(_table(spark, folder, "documents").select("doc_id", "source", F.coalesce(size, F.lit(0)).alias("size")), "sizes")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", F.when(turn == 1, 5).when(turn == 2, 2).otherwise(1))
    aims = mixing.targets(sources, 1.5, 2, size="source_size")
    aims = aims.withColumnRenamed("source", "aim")
    rows = docs.join(aims, F.col("source").eqNullSafe(F.col("aim")))
    mixed = mixing.copies(rows, F.try_divide("target", "source_size"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable embedding along the 16 leading components of all different embeddings, in steps of 1/64.

    ``deviation`` is NULL where it exceeds 64 bits; ``exact_deviation`` never is.
    """
    entries = F.col("embedding")
    usable = entries.isNotNull() & ~F.exists(entries, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform(entries, lambda x: F.floor(x.cast("double") * 64).cast("long") + 1_000_000)
    rows = _table(spark, folder, "embeddings").where(usable).select("vec_id", steps.alias("steps"))
    model = whitening.fit(rows.select("steps").distinct(), "steps", 16)
    shares = F.lit([float(share) for share in model.explained()]).cast("array<double>")
    found = rows.select("vec_id", model.apply(F.col("steps")).alias("found")).select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
    return found.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", F.get(shares, "place").alias("explained"), F.lit(model.identity_error).alias("identity_error"), F.col("deviation").alias("exact_deviation"),
    )
