"""Runnable corpus jobs: each takes a SparkSession and the folder holding the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wrenchline.llm import (
    decontamination,
    filter_audit,
    fingerprints,
    licenses,
    neighbours,
    packing,
    piece_codec,
    secrets,
    sharding,
    simhash_links,
    substring_dedup,
    suffix_dedup,
    toxicity,
    vector_codes,
)
from wrenchline.session import new_work_dir, ship_library

SHARDS = 24


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ship_library(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, with its offending sentences."""
    docs = table(spark, root, "documents")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, table(spark, root, "labels")))
    return scored.select("doc_id", toxicity.is_held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "offending")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each document that holds at least four fifths of a benchmark item."""
    return decontamination.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def passage_removals(spark: SparkSession, root: str) -> DataFrame:
    """What removal of 50-word passages shared with earlier documents leaves of each document."""
    out = substring_dedup.without_repeated_passages(table(spark, root, "documents"))
    return out.select("doc_id", "n_words", "n_removed", sha256(F.col("kept")).alias("kept_sha256"))


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and its group of near-duplicates."""
    out = simhash_links.link_near_duplicates(table(spark, root, "documents"))
    return out.select("doc_id", fingerprints.hexadecimal(F.col("fingerprint")).alias("fingerprint"), "component_id")


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    out = piece_codec.encode_documents(table(spark, root, "documents"), piece_model())
    return out.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                      sha256(F.col("decoded")).alias("decoded_sha256"))


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of documents and of copies whose last third comes from the next document.

    ``near_edited`` and ``near_next`` show how far a fingerprint tells an edited copy from
    another text; ``n_near`` counts the documents within three bits of it.
    """
    pairs = neighbours.with_next(table(spark, root, "documents"))
    size, third = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - third), F.substring("next_text", F.lit(1), third))
    keys = ["part", "extra", "place", "id", "n_chars", "edited_sha256"]
    texts = (pairs.withColumn("edited", F.coalesce(edited, F.col("text")))
             .select("part", "extra", "place", "id", "text", "edited", size.cast("long").alias("n_chars"),
                     sha256(F.col("edited")).alias("edited_sha256")))
    prints = fingerprints.simhash(texts, keys, {"fingerprint": "text", "edited_fingerprint": "edited"})
    following = F.lead("fingerprint").over(Window.partitionBy("part").orderBy("place"))
    prints = prints.withColumn("next", following).where("not extra")
    path = new_work_dir(spark, "fingerprints")
    prints.write.parquet(path)
    prints = spark.read.schema(prints.schema).parquet(path)
    own = F.col("fingerprint")
    return prints.join(fingerprints.near_counts(prints), "fingerprint").select(
        F.when(F.col("id") > -2 ** 63, F.col("id")).alias("doc_id"), "n_chars", "edited_sha256",
        fingerprints.hexadecimal(own).alias("fingerprint"),
        fingerprints.hexadecimal(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        fingerprints.likeness(own, F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(own, F.col("next")).alias("near_next"), "n_near")


def byte_string_removals(spark: SparkSession, root: str) -> DataFrame:
    """What removal of all copies of repeated 400-byte strings leaves of each document."""
    out = suffix_dedup.without_repeated_bytes(table(spark, root, "documents"), keep_first=False)
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_findings(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(table(spark, root, "documents"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, by kind and place, and how many look live."""
    return secrets.scan_secrets(table(spark, root, "documents"))


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """Where each document stands after the corpus is shuffled into shards."""
    docs, path = table(spark, root, "documents"), new_work_dir(spark, "shards")
    sharding.write_shards(docs, path, SHARDS)
    text = F.coalesce("record.text", F.lit(""))
    rows = sharding.read_shards(docs, path).select(
        "shard", "bucket", "position", F.col("record.doc_id").alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.slots(rows).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        sharding.shard_of(F.col("doc_id"), SHARDS + 1, sharding.SEED).alias("grown_shard"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove, for every order in which they can run."""
    return filter_audit.audit_filters(table(spark, root, "documents"), table(spark, root, "labels"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 2,048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(table(spark, root, "documents"), vocabulary).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_code_table(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's code and error, the error of all vectors with its label, and the codebooks' digest."""
    coded, books = vector_codes.compress_vectors(table(spark, root, "embeddings"))
    path = new_work_dir(spark, "vector_codes")
    coded.write.parquet(path)
    coded = spark.read.schema(coded.schema).parquet(path)
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))
