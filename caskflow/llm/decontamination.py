"""Find documents that contain test items of a benchmark.

An item is the set of its runs of five words, and a document contains it when it
holds at least 80 % of them.  Items are partitioned by size.  Each partition has
its own number of minimum hashes, so that a containing document holds at least
one of an item's signature shingles almost surely: that happens with the
containment itself per hash, however long the document is.

Documents are searched for signature shingles first.  Only those that hold one are
read again, to verify the exact containment by all shingles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskflow.operators.aggregate import materialize

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
MISS = 1e-6
BROADCAST_ROWS = 1_000_000


def shingle_hashes(text: str) -> Column:
    """Hashes of all runs of five lower-case words; texts of one to four words
    have a single run of all of them, and texts without words have none."""
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\s]+", " ")), " ")
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size("_words") - SHINGLE_WORDS, F.lit(0))),
                       lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(SHINGLE_WORDS)]))
    return words, runs


def _exploded(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row (keys, hash) per run of words."""
    words, runs = shingle_hashes("text")
    return (rows.select(*keys, words.alias("_words")).where("_words[0] <> ''")
            .select(*keys, F.explode(runs).alias("hash")))


def item_signatures(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(item, hash, size, signature) for every distinct shingle of every item.

    ``signature`` marks shingles with a minimum hash.  A partition's number of
    hash functions follows from the smallest share of shingles that any of its
    sizes allows.  One hash is enough only where even the largest size needs all."""
    grams = _exploded(items, ["item"]).distinct()
    sized = grams.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("item")))
    partition = F.floor(F.log2("size"))
    most = F.pow(F.lit(2.0), partition + 1) - 1
    share = F.when(F.ceil(most * containment) == most, 1 - 1e-9).otherwise(containment)
    hashes = F.ceil(F.log(F.lit(MISS)) / F.log(1 - share)).cast("int")
    picks = sized.withColumn("seed", F.explode(F.sequence(F.lit(1), hashes))).groupBy(
        "item", "seed").agg(F.min_by("hash", F.xxhash64("hash", "seed")).alias("hash"))
    return sized.join(picks.select("item", "hash").distinct().withColumn("picked", F.lit(True)),
                      ["item", "hash"], "left").select(
        "item", "hash", "size", F.coalesce("picked", F.lit(False)).alias("signature"))


def text_id() -> Column:
    """Tells rows without a doc_id apart; NULL for rows with one."""
    return F.when(F.col("doc_id").isNull(), F.sha2(F.coalesce("text", F.lit("")), 256))


def contained_items(documents: DataFrame, benchmark: DataFrame,
                    containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id``, ``text_id``, ``item_id`` and exact ``containment`` of each item
    that a document contains.

    Items of fewer than five words match only texts that equal them, and items
    without words match nothing.  Rows that repeat a doc_id count as one document;
    equal items are reported under each of their ids.  Rows without an id are told
    apart by ``text_id``, a hash of their text, which is NULL for all others.  Other
    columns are not read."""
    items = benchmark.select(F.col("item_id"), "text").where("text is not null").withColumn(
        "item", F.sha2("text", 256))
    grams = materialize(item_signatures(items.select("item", "text").dropDuplicates(["item"]), containment))
    # A benchmark is small; one that is not meets the documents by a shuffle.
    small = grams.count() <= BROADCAST_ROWS
    side = F.broadcast if small else (lambda rows: rows)
    texts = documents.select("doc_id", text_id().alias("text_id"), "text")
    signatures = grams.where("signature").select("hash").distinct()
    suspects = materialize(_exploded(texts, ["doc_id", "text_id"]).join(side(signatures), "hash", "left_semi")
                           .select("doc_id", "text_id").distinct())
    same = texts.doc_id.eqNullSafe(suspects.doc_id) & texts.text_id.eqNullSafe(suspects.text_id)
    hits = _exploded(texts.join(suspects, same, "left_semi"), ["doc_id", "text_id"]).join(side(grams), "hash")
    found = hits.groupBy("doc_id", "text_id", "item", "hash").agg(
        F.first("size").alias("size"), F.first("signature").alias("signature")).groupBy(
        "doc_id", "text_id", "item").agg(
        F.max("signature").alias("candidate"), (F.count(F.lit(1)) / F.first("size")).alias("containment"))
    return found.where(F.col("candidate") & (F.col("containment") >= containment)).join(
        items.select("item", "item_id"), "item").select("doc_id", "text_id", "item_id", "containment")


def benchmark_leaks(spark, sf_dir: str) -> DataFrame:
    """Benchmark items inside the documents under ``sf_dir``."""
    return contained_items(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                           spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
