"""Remove passages of several lines that other documents hold already.

Lines are hashed, and a rolling hash over each line and its successor marks the
places where a document agrees with another.  A chunk is a run of such places:
it begins and ends where the agreement does, so text inserted before a passage
shifts no boundary.  A chunk is removed only where its lines equal, byte for
byte, as many lines in a row of one earlier document or place, all of which stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskflow.operators.aggregate import materialize

MIN_WORDS = 25
LONG_LINE_WORDS = 50


def _laid_out(documents: DataFrame, keep: list[str]) -> DataFrame:
    """The documents by ``_row``, a digest of id and text, so that both joins with
    whole texts find them in place.  Copies under other ids lie apart."""
    text = F.coalesce("text", F.lit(""))
    row = F.unhex(F.md5(F.concat_ws(":", F.col("doc_id").isNull().cast("string"), F.length(text).cast("string"),
                                    F.col("doc_id").cast("string"), text).cast("binary")))
    return materialize(documents.select(row.alias("_row"), "doc_id", "text", *keep).repartition("_row"),
                       bucket_by="_row")


def _once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row.  As a plain projection it would
    be merged into the functions that use it and run again for every line."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def _places(rows: DataFrame) -> DataFrame:
    """(_row, line, span, hash) of every pair of neighbouring lines,
    and of each line long enough to be a passage by itself."""
    rows = _once(rows, "lines", F.transform(_lines_of("text"), lambda x: F.struct(
        F.xxhash64(x).alias("hash"), (_word_count(x) >= LONG_LINE_WORDS).alias("long"))))
    pairs = F.transform(F.sequence(F.lit(1), F.size("lines") - 1), lambda i: F.struct(
        (i - 1).alias("line"), F.lit(2).alias("span"),
        F.xxhash64(F.get("lines", i - 1).hash, F.get("lines", i).hash).alias("hash")))
    single = F.filter(F.transform("lines", lambda x, i: F.struct(
        i.alias("line"), F.when(x.long, 1).otherwise(0).alias("span"), x.hash.alias("hash"))),
        lambda p: p.span > 0)
    return rows.select("_row", F.explode(F.concat(
        F.when(F.size("lines") > 1, pairs).otherwise(F.array()), single)).alias("p")).select("_row", "p.*")


def _lines_of(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _word_count(line: Column) -> Column:
    return F.length(line) - F.length(F.translate(line, " ", "")) + 1


def _repeated_lines(rows: DataFrame, min_words: int) -> DataFrame:
    """(_row, removed): the first and last line of every passage to
    remove, for each document that has any."""
    places = materialize(_places(rows.select("_row", "text")))
    again = materialize(places.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    marked = (places.join(again, "hash").groupBy("_row")
              .agg(F.collect_set(F.struct("line", "span", "hash")).alias("places")))
    # Only agreeing places carry their bytes from here on.
    bytes_of = F.transform("places", lambda p: F.struct(
        p.line.alias("line"), p.span.alias("span"), p.hash.alias("hash"),
        F.array_join(F.slice("lines", p.line + 1, p.span), "\n").alias("bytes")))
    held = materialize(
        _once(rows.select("_row", "doc_id", "text").join(marked, "_row"), "lines", _lines_of("text"))
        .select("_row", "doc_id", F.explode(bytes_of).alias("p")).select("_row", "doc_id", "p.*"))
    place = F.struct("doc_id", "_row", "line")
    first = materialize(held.groupBy("hash", "span", "bytes").agg(F.min(place).alias("first")))
    extra = held.join(first, ["hash", "span", "bytes"]).where(place != F.col("first"))
    lines = extra.select("_row", "line", F.col("first._row").alias("source"), F.col("first.line").alias("from"),
                         F.posexplode(F.split("bytes", "\n", -1)).alias("k", "text")).select(
        "_row", (F.col("line") + F.col("k")).alias("line"), "source",
        (F.col("from") + F.col("k")).alias("source_line"), _word_count(F.col("text")).alias("words")).distinct()
    found = materialize(_long_runs(lines, min_words))
    # A line whose source goes too is no copy of anything that stays.
    gone = found.select(F.col("_row").alias("source"), F.col("line").alias("source_line")).distinct()
    standing = _long_runs(found.join(gone, ["source", "source_line"], "left_anti"), min_words)
    run = F.col("line") - F.row_number().over(Window.partitionBy("_row").orderBy("line"))
    return (standing.select("_row", "line").distinct().withColumn("run", run).groupBy("_row", "run")
            .agg(F.min("line").alias("from"), F.max("line").alias("to")).groupBy("_row")
            .agg(F.collect_list(F.struct("from", "to")).alias("removed")))


def _long_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The lines that stand in a run of at least ``min_words`` words which follows
    one and the same run of a source document, line by line."""
    same = ["_row", "source", F.col("line") - F.col("source_line")]
    run = F.col("line") - F.row_number().over(Window.partitionBy(*same).orderBy("line"))
    return lines.withColumn("run", run).withColumn(
        "total", F.sum("words").over(Window.partitionBy(*same, "run"))).where(
        F.col("total") >= min_words).drop("run", "total")


def remove_repeated_chunks(documents: DataFrame, min_words: int = MIN_WORDS,
                           keep: list[str] | None = None) -> DataFrame:
    """``doc_id``, the remaining ``text`` and ``removed_lines`` of every document,
    with the columns named in ``keep``.

    A passage counts from ``min_words`` words over at least two lines, or as a
    single line of ``LONG_LINE_WORDS`` words.  Its first occurrence, by doc_id and
    place, stays.  Where passages overlap, lines stay rather than stand nowhere.  A copy of a whole document is left with an empty text, not
    dropped.  NULL texts stay NULL.  Rows that repeat both id and text are the
    same document and are treated alike.  Other columns are not read."""
    rows = _laid_out(documents, keep or [])
    removed = materialize(_repeated_lines(rows, min_words))
    kept = F.filter(F.split("text", "\n", -1), lambda x, i: ~F.exists(
        "removed", lambda r: (r["from"] <= i) & (i <= r["to"])))
    count = F.aggregate("removed", F.lit(0), lambda n, r: n + r["to"] - r["from"] + 1)
    return rows.join(removed, "_row", "left").select(
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(
            F.array_join(kept, "\n")).alias("text"),
        F.coalesce(count, F.lit(0)).alias("removed_lines"), *(keep or []))


def documents_without_repeated_chunks(spark, sf_dir: str) -> DataFrame:
    """Every document under ``sf_dir`` without the passages it repeats."""
    return remove_repeated_chunks(spark.read.parquet(f"{sf_dir}/documents.parquet"))
