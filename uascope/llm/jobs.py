"""Corpus jobs over a folder of tables: each takes a session and the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uascope.llm import alignment, dedup, html, infill, mixing, packing, passages, personal, quality, scoring, search, secrets, sharding
from uascope.llm.text import describe_spans, stage


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, the two base checks and the verdict of the rule table for each document."""
    measured = quality.measure(documents(spark, folder))
    q = F.col("quality")
    failed = (q["n_words"] < 20) | (100 * q["n_repeat_words"] > 30 * q["n_words"])
    counts = [q[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return measured.select("doc_id", *counts, failed.alias("base_failed"), (~failed & quality.passes(q)).alias("kept"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups on three-word shingles with a similarity of 85 percent or more."""
    return dedup.near_duplicates(documents(spark, folder), shingle_words=3, percent=85)


def _digest(found: Column, base: tuple[str, ...]) -> list[Column]:
    """Counts of the base kinds, a hash over their spans, and all spans."""
    counts = [F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in base]
    own = F.filter(found, lambda s: s["kind"].isin(*base))
    return [*counts, F.sha2(describe_spans(own), 256).alias("base_sha256"), describe_spans(found).alias("spans")]


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential in every document: counts of the generic kinds and all spans."""
    found = secrets.find_secrets(documents(spark, folder))
    return found.select("doc_id", *_digest(F.col("secrets"), ("assign", "access", "hex")))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Documents over 16 shards by their id, and over 17 for comparison."""
    return sharding.assign_shards(documents(spark, folder), 16).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in windows of 4,096 tokens."""
    return packing.pack_documents(documents(spark, folder))


DOMAIN_TARGETS = {"good": 0.96, "poor": 0.03, "toxic": 0.01}


def domain_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled documents, each as good, poor or toxic text."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", domain.alias("domain"))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Rates and copies that bring good, poor and toxic text to their target shares."""
    rates = mixing.mixing_rates(documents(spark, folder), domain_labels(spark, folder), DOMAIN_TARGETS)
    shares = [F.coalesce(F.try_element_at("posterior", F.lit(d)), F.lit(0.0)).alias(f"p_{d}") for d in DOMAIN_TARGETS]
    return rates.select("doc_id", "n_tokens", *shares, "rate", "copies")


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the strict kinds and all spans."""
    found = personal.find_personal_data(documents(spark, folder))
    return found.select("doc_id", *_digest(F.col("spans"), personal.STRICT))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents, learnt from about nine in ten of them."""
    remainder = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10
    return scoring.score_texts(documents(spark, folder), remainder == 0)


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html.extract_text(spark.read.parquet(f"{folder}/pages.parquet"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every fiftieth document among all documents."""
    return search.search_similar(documents(spark, folder), F.col("doc_id") % 50 == 0)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document, with a hash over the groups."""
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = alignment.align_tokens(documents(spark, folder)).select("doc_id", "n_a", "n_b", "n_groups", "links", digest)
    aligned = stage(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    return alignment.weigh_links(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's form for fill-in-the-middle training, with hashes of the output and of the text rebuilt from it."""
    found = infill.fill_in_middle(documents(spark, folder))
    back = infill.restored(F.col("output"), F.col("form"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256")
    )


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes and more that occur elsewhere too."""
    found = passages.remove_repeats(documents(spark, folder))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
