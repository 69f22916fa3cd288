"""Global random order by a two-pass external shuffle, written as shards.

The first pass scatters records uniformly over buckets that fit in memory; the second orders
each bucket by a Fisher-Yates shuffle and writes it. Any order of all records is reachable,
and no task ever holds more than a few buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

BUCKET_BYTES = 32 * 1024 ** 2
SEED = 17


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard whose seeded hash of the key is highest.

    A further shard can only win rows for itself, so growing by one moves no row between
    the shards that exist.
    """
    scores = [F.xxhash64(F.lit(seed), F.lit(s), key) for s in range(shards)]
    return F.array_position(F.array(*scores), F.greatest(*scores)).cast("int") - 1 if shards > 1 else F.lit(0)


def write_shards(docs: DataFrame, path: str, shards: int, key_col: str = "doc_id", text_col: str = "text",
                 seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write all records in a seeded random order to ``path``/shard=N.

    Each file row holds bucket, position (in its bucket) and the whole record, so clashing
    column names do no harm. Null keys share a shard, as any repeated key does; their buckets
    still differ by text. An empty table writes no shard.
    """
    size = F.octet_length(F.coalesce(F.col(text_col), F.lit(""))) + 8
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    key = F.col(key_col)
    scattered = docs.select(
        shard_of(key, shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed + 1), key, F.col(text_col)), F.lit(buckets)).cast("int").alias("bucket"),
        F.struct(key.alias("key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("record")).alias("row"))
    # Sorted buckets and rows make a repeated task draw the same numbers again.
    (scattered.repartition(shards * buckets, "shard", "bucket")
     .groupBy("shard", "bucket").agg(F.sort_array(F.collect_list("row")).alias("rows"))
     .sortWithinPartitions("shard", "bucket")
     .select("shard", "bucket", F.posexplode(F.shuffle("rows", F.lit(seed))).alias("position", "row"))
     .select("shard", "bucket", "position", "row.record")
     .write.partitionBy("shard").parquet(path))


def read_shards(docs: DataFrame, path: str) -> DataFrame:
    """(bucket, position, record, shard) as written from ``docs``; no rows where that was empty."""
    fields = StructType([StructField("bucket", IntegerType()), StructField("position", IntegerType()),
                         StructField("record", docs.schema), StructField("shard", IntegerType())])
    return docs.sparkSession.read.schema(fields).parquet(path)


def slots(rows: DataFrame) -> DataFrame:
    """``rows`` of written shards with ``slot``, the gapless place of each record in its shard.

    Only the counts of the buckets are ordered; they are few, and every bucket's rows follow
    from its own first slot.
    """
    counts = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return (rows.join(first, ["shard", "bucket"])
            .withColumn("slot", F.col("first") + F.col("position")).drop("first"))
