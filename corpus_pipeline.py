"""Prepare a document table for training: filter, fold copies, mask secrets, mix and pack.

Each stage takes a session, the documents and the folder of tables, and returns a DataFrame.
``run`` writes every stage's result to the shared work folder before the next one reads it,
so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uascope.llm import dedup, jobs, mixing, packing, quality, secrets
from uascope.llm.text import stage


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.filter_quality(docs)


def fold_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return dedup.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials replaced in their texts."""
    return secrets.mask_secrets(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Good text as it is, and toxic text down to one token in a hundred."""
    return mixing.mix(docs, jobs.domain_labels(spark, folder), {"good": 0.99, "toxic": 0.01})


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces in windows of 4,096 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", fold_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_domains),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = jobs.documents(spark, folder)
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return docs
