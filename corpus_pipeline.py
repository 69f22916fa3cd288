"""Cleaning of a document corpus for training, as stages that each read what the last one kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrenchline.llm import decontamination, piece_codec, secrets, simhash_links, toxicity
from wrenchline.llm.jobs import piece_model, table
from wrenchline.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half."""
    model = toxicity.train(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    kept = toxicity.score_toxicity(docs, model, with_record=True).where("toxicity < 0.5")
    return kept.select("record.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    return simhash_links.one_of_each_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; texts are searched under their hashes, since ids may be null."""
    name = F.xxhash64("text").alias("name")
    leaks = decontamination.find_leaks(docs.select(name, "text"), table(spark, sf_dir, "benchmark"), id_col="name")
    rows = docs.select(name, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("record"))
    return rows.join(leaks.select("name").distinct(), "name", "left_anti").select("record.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live-looking secrets masked."""
    return secrets.mask_live_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that remains."""
    return piece_codec.encode_documents(docs, piece_model()).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_leaks),
    ("secret_scans", mask_secrets),
    ("piece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokenized corpus; every stage is written to the shared work folder before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        kept = stage(spark, docs, sf_dir)
        kept.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(kept.schema).parquet(f"{folder}/{name}")
    return docs
