"""Draw the documents that are most like a target collection.

Importance resampling over hashed word features: a feature that is commoner in the
target than in the corpus raises a document's weight, and a fixed random number per
document turns weights into a draw without replacement.

Texts are cut into lines, and the features of each distinct line are worked out
once and multiplied by how often the line occurs.  Features that span lines are
added for each document."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskflow.operators.aggregate import materialize
from caskflow.operators.ranking import number_rows

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
# A line above this share of all lines is joined by broadcast: at most 1,000 such lines exist.
HOT_SHARE = 0.001
_LINE = ["_key", "_check"]
_ROW = ["doc_id", "_text"]


def _lines(text: Column | str) -> Column:
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.split(plain, "\n")


def _words(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(WORD), F.lit(0))


def _bucket(feature: Column, buckets: int) -> Column:
    return (F.crc32(feature.cast("binary")) % buckets).cast("int")


def _runs(words: str, width: int, buckets: int, line_of: str | None = None) -> Column:
    """Buckets of all runs of ``width`` words of an array column or, with the line of
    each word, of the runs that span lines.  Both must be stored columns: an
    expression would be worked out again for every position."""
    starts = F.sequence(F.lit(0), F.size(words) - width)
    if line_of:
        starts = F.filter(starts, lambda at: F.get(line_of, at) != F.get(line_of, at + (width - 1)))
    return F.when(F.size(words) >= width, F.transform(starts, lambda at: _bucket(
        F.concat_ws(" ", *[F.get(words, at + k) for k in range(width)]), buckets))).otherwise(F.array())


def _distinct_lines(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """Every distinct line that has words: two hashes, how often it occurs, its
    number of words and the buckets of its runs of 1 to ``longest`` words."""
    lines = docs.select(F.explode(_lines("text")).alias("line")).where(F.col("line").rlike(WORD))
    return materialize(lines.groupBy("line").agg(F.count(F.lit(1)).alias("times"))
                       .withColumn("_words", _words(F.col("line")))
                       .select(*_line_keys(F.col("line")), "times", F.size("_words").alias("words"),
                               F.concat(*[_runs("_words", width, buckets) for width in range(1, longest + 1)])
                               .alias("features")))


def _line_keys(line: Column) -> list[Column]:
    return [F.xxhash64(line).alias("_key"), F.xxhash64(line, F.lit(1)).alias("_check")]


def _seams(docs: DataFrame, longest: int, buckets: int) -> DataFrame | None:
    """For each row the buckets of the runs that begin in one line and end in
    another.  None where a run is a single word."""
    if longest < 2:
        return None
    per_line = docs.select("doc_id", F.xxhash64("text").alias("_text"),
                           F.transform(_lines("text"), _words).alias("_lines"))
    placed = per_line.select(*_ROW, F.flatten("_lines").alias("_words"), F.flatten(F.transform(
        "_lines", lambda words, line: F.transform(words, lambda _: line))).alias("_line_of"))
    return materialize(placed.select(*_ROW, F.concat(*[
        _runs("_words", width, buckets, "_line_of") for width in range(2, longest + 1)]).alias("features")))


def _counts(lines: DataFrame, seams: DataFrame | None, name: str) -> DataFrame:
    """Occurrences of each bucket."""
    found = lines.select(F.explode("features").alias("bucket"), "times")
    if seams is not None:
        found = found.unionByName(seams.select(F.explode("features").alias("bucket"), F.lit(1).alias("times")))
    return found.groupBy("bucket").agg(F.sum("times").alias(name))


def _gains(corpus: DataFrame, target: DataFrame, buckets: int) -> Column:
    """1000 times the log-ratio of target to corpus frequency, as an array with one
    whole number per bucket."""
    both = corpus.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket")) \
        .join(corpus, "bucket", "left").join(target, "bucket", "left").fillna(0)
    totals = both.agg(F.struct(F.sum("s").cast("double").alias("s"), F.sum("t").cast("double").alias("t"))).scalar()
    gain = F.floor(1000 * F.log(((F.col("t") + 1).cast("double") * (totals["s"] + buckets))
                                / ((F.col("s") + 1).cast("double") * (totals["t"] + buckets))))
    # One number per bucket comes to the driver, whatever the size of the corpus.
    found = {row.bucket: row.gain for row in both.select("bucket", gain.alias("gain")).collect()}
    return F.split(F.lit(",".join(str(found[b]) for b in range(buckets))), ",").cast("array<bigint>")


def _sums(lines: DataFrame, seams: DataFrame | None, docs: DataFrame, gains: Column) -> DataFrame:
    """Words, features and summed gains of every row of ``docs``."""
    gain = F.aggregate("features", F.lit(0).cast("long"), lambda total, b: total + F.get(gains, b))
    scored = materialize(lines.select(*_LINE, "times", "words", F.size("features").alias("features"),
                                      gain.alias("gain")))
    parts = materialize(docs.select("doc_id", F.xxhash64("text").alias("_text"),
                                    F.posexplode(_lines("text")).alias("_at", "line"))
                        .select(*_ROW, (F.col("_at") == 0).cast("long").alias("copies"),
                                *_line_keys(F.col("line"))))
    common = scored.where(F.col("times") > scored.agg(F.sum("times")).scalar() * HOT_SHARE).drop("times")
    held = F.broadcast(common)
    rest = parts.join(held.select(*_LINE), _LINE, "left_anti").join(
        scored.drop("times"), _LINE, "left")
    found = parts.join(held, _LINE).unionByName(rest).drop(*_LINE)
    if seams is not None:
        across = F.aggregate("features", F.lit(0).cast("long"), lambda total, b: total + F.get(gains, b))
        found = found.unionByName(seams.select(
            *_ROW, F.lit(0).cast("long").alias("copies"), F.lit(0).alias("words"),
            F.size("features").alias("features"), across.alias("gain")))
    # Equal rows are summed together, so each has its share of the sums.
    sums = found.groupBy(*_ROW).agg(F.sum("copies").alias("copies"), *[
        F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("words", "features", "gain")])
    one = [F.expr(f"{c} div copies").alias(c) for c in ("words", "features", "gain")]
    return sums.select("doc_id", F.explode(F.expr("sequence(1, copies)")), *one).drop("col")


def sample_like(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
                longest: int = 1, buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Weigh every row of ``docs`` by its likeness to the texts of ``target`` and draw
    ``percent`` per cent of those with at least ``least_words`` words.

    Features are runs of 1 to ``longest`` words, hashed into ``buckets``.  Returns
    ``doc_id``, ``n_features``, ``weight`` (the floored mean gain of the features, 0
    without any), ``score`` (weight plus the random part, which depends on ``seed`` and
    id only) and ``rank`` from 1 for the drawn rows, highest score first and smaller
    ids first among equals, else NULL.  A NULL text has no words, repeated rows are
    rows of their own, a NULL id draws the number of an empty one, and other columns
    are not read."""
    docs, target = docs.select("doc_id", "text"), target.select(F.lit(0).alias("doc_id"), "text")
    lines, seams = _distinct_lines(docs, longest, buckets), _seams(docs, longest, buckets)
    wanted = _counts(_distinct_lines(target, longest, buckets), _seams(target, longest, buckets), "t")
    sums = _sums(lines, seams, docs, _gains(_counts(lines, seams, "s"), wanted, buckets))

    weight = F.when(F.col("features") == 0, F.lit(0).cast("long")).otherwise(
        F.expr("(gain - pmod(gain, features)) div features"))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    luck = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = materialize(sums.select("doc_id", "words", F.col("features").alias("n_features"), weight.alias("weight"))
                         .withColumn("score", F.col("weight") + luck))
    columns = ["doc_id", "n_features", "weight", "score"]
    long_enough = F.col("words") >= least_words
    size = scored.agg(F.floor(F.count_if(long_enough) * percent / 100)).scalar()
    ranked = number_rows(scored.where(long_enough).select(*columns), [F.desc("score"), F.asc("doc_id")], "rank")
    return ranked.withColumn("rank", F.when(F.col("rank") <= size, F.col("rank"))).unionByName(
        scored.where(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank")))


def documents_like_benchmark(spark, sf_dir: str) -> DataFrame:
    """Draw a tenth of the documents under ``sf_dir``, those most like its benchmark."""
    return sample_like(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                       spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
