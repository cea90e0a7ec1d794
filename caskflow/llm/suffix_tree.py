"""Score texts with a probabilistic suffix tree.

The tree predicts each letter of a text, and its end, from up to ``DEPTH`` bytes
before it, which reach into earlier words.  A longer context is kept only where its
next-letter distribution diverges enough from that of the context without its first
byte.  Distributions are smoothed towards those of shorter contexts.  A letter is
predicted from the longest context kept, and a text's probability is the product
over its letters.  Word counts play no part in it; they give a plain base score.

All counts come from the whole training corpus.  The tree is a table that grows with
the corpus, and no context is left out for being rare.  Frequent words and contexts
are scored where the texts are read, rare ones by a join."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskflow.llm.labelled import held_out
from caskflow.llm.text_arrays import BLANK, LOWER, TextBlock, Words, counted, find_words, mix, text_blocks
from caskflow.operators.aggregate import materialize

DEPTH = 5
DEPTH_BITS = 8 * (DEPTH + 1)
DIVERGENCE = 12.0
PRIOR = 4.0
FREQUENT_WORDS = 2e-7
FREQUENT_WINDOWS = 1e-7
SLOT_BITS = 22
HELD_KEYS = 1 << 21
BATCH_ROWS = 1 << 16
# A text's end counts as a word with this hash.
END_OF_TEXT = 0


def letter_windows(block: TextBlock, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every letter of every text, and its end, with up to ``DEPTH`` bytes before it
    as one number, and the index of its text.

    From high to low, the number holds how many bytes stand before the letter,
    these bytes, and the letter.  Words are in lower case with one space after each.
    Each text has a space in front, as context only, and a line feed as its end."""
    length, texts = words.end - words.start, len(block)
    size = np.bincount(words.text, length + 1, minlength=texts).astype(np.int64) + 2
    end = np.cumsum(size)
    start = end - size
    data = np.full(end[-1], ord(" "), dtype=np.int64)
    letters = LOWER[block.data[~BLANK[block.data]]]
    shift = np.arange(len(length)) + 2 * words.text + 1
    data[np.arange(len(letters)) + np.repeat(shift, length)] = letters
    data[end - 1] = ord("\n")
    window = data.copy()
    for k in range(1, DEPTH + 1):
        window[k:] |= data[:-k] << (8 * k)
    window |= DEPTH << DEPTH_BITS
    for depth in range(1, DEPTH):
        at = (start + depth)[depth < size]
        window[at] = window[at] & ((1 << 8 * (depth + 1)) - 1) | depth << DEPTH_BITS
    return np.delete(window, start), np.repeat(np.arange(texts), size - 1)


def _words_and_ends(words: Words, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every word and of each text's end."""
    return (np.append(words.hash.view(np.int64), np.full(texts, END_OF_TEXT)),
            np.append(words.text, np.arange(texts)))


def _summed(keys: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, with the sum of their times."""
    keys, times = np.concatenate(keys), np.concatenate(times)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times


def count_corpus(documents: DataFrame) -> DataFrame:
    """(is_word, key, times): every word's hash and every letter window of
    ``documents`` (text, learn) with its count in the rows to learn from.

    Tasks add up counts of up to ``HELD_KEYS`` keys before they hand them on."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {True: ([], []), False: ([], [])}

        def hand_on(is_word: bool) -> Iterator[pa.RecordBatch]:
            keys, times = held[is_word]
            for at in range(0, len(keys[0]) if keys else 0, BATCH_ROWS):
                part = keys[0][at:at + BATCH_ROWS]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), is_word)), pa.array(part), pa.array(times[0][at:at + BATCH_ROWS])],
                    names=["is_word", "key", "times"])
            held[is_word] = [], []

        for batch in batches:
            learn = np.array(batch.column("learn")).astype(bool)
            for block in text_blocks(batch.column("text"), 1 << 20):
                words = find_words(block)
                for is_word, (found, text) in ((True, _words_and_ends(words, len(block))),
                                               (False, letter_windows(block, words))):
                    learned, (keys, times) = learn[block.first + text], held[is_word]
                    for part, weight in ((learned, 1), (~learned, 0)):
                        distinct, count = np.unique(found[part], return_counts=True)
                        keys.append(distinct)
                        times.append(count * weight)
                    if sum(map(len, keys)) > HELD_KEYS:
                        keys, times = _summed(keys, times)
                        held[is_word] = [keys], [times]
                        if len(keys) > HELD_KEYS // 2:
                            yield from hand_on(is_word)
        for is_word, (keys, times) in held.items():
            if keys:
                keys, times = _summed(keys, times)
                held[is_word] = [keys], [times]
                yield from hand_on(is_word)

    return (documents.select("text", "learn").mapInArrow(count, "is_word boolean, key long, times long")
            .groupBy("is_word", "key").agg(F.sum("times").alias("times")))


def _shortened(window: str, depth: int) -> Column:
    """The window with only the last ``depth`` bytes before its letter."""
    return F.col(window).bitwiseAND((1 << 8 * (depth + 1)) - 1).bitwiseOR(F.lit(depth << DEPTH_BITS))


def fit_suffix_tree(windows: DataFrame) -> DataFrame:
    """(window, chance): the tree's probability of each window's last letter.

    The tree grows level by level, from no context to ``DEPTH`` bytes.  A context
    is kept if it tells more than ``DIVERGENCE`` nats over its counts beyond what
    the context one byte shorter tells; otherwise the shorter one's chances hold.
    A context has at most 256 letters and 256 longer contexts, so no group is large."""
    context = Window.partitionBy(F.shiftright("window", 8))
    levels: list[DataFrame] = []
    for depth in range(DEPTH + 1):
        level = (windows.where(F.col("window") >= depth << DEPTH_BITS)
                 .groupBy(_shortened("window", depth).alias("window")).agg(F.sum("times").alias("times"))
                 .withColumn("total", F.sum("times").over(context))
                 .withColumn("share", F.try_divide("times", "total")))
        smoothed = (F.col("times") + PRIOR * F.col("before")) / (F.col("total") + PRIOR)
        if levels:
            shorter = levels[-1].select(F.col("window").alias("shorter"), F.col("chance").alias("before"),
                                        F.col("share").alias("expected"))
            told = F.when(F.col("times") > 0,
                          F.col("times") * F.log(F.try_divide("share", "expected"))).otherwise(0.0)
            level = (level.withColumn("shorter", _shortened("window", depth - 1)).join(shorter, "shorter")
                     .withColumn("told", F.sum(told).over(context)))
            chance = F.when(F.col("told") > DIVERGENCE, smoothed).otherwise(F.col("before"))
        else:
            level, chance = level.withColumn("before", F.lit(1 / 256)), smoothed
        levels.append(materialize(level.select("window", "share", chance.alias("chance"))))
    return reduce(DataFrame.unionByName, levels).select("window", "chance")


def _sorted_arrays(rows: DataFrame) -> dict[str, np.ndarray]:
    """The columns of a small table, in the order of its ``key``."""
    table = rows.toArrow()
    order = np.argsort(np.array(table.column("key")))
    return {name: np.array(table.column(name))[order] for name in table.column_names}


class _Prices:
    """Prices of keys that every task holds.  Most are found in one step by a slot of
    their hash, and those that share it with another by search."""

    def __init__(self, table: dict[str, np.ndarray]):
        self.table, self.keys = table, table["key"]
        self.place = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        self.place[self._slot(self.keys)] = np.arange(len(self.keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each wanted key stands in the table, and whether it is there."""
        if not len(self.keys):
            return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
        at = self.place[self._slot(wanted)]
        hit = self.keys[at] == wanted
        left = np.flatnonzero(~hit)
        at[left] = np.minimum(np.searchsorted(self.keys, wanted[left]), len(self.keys) - 1)
        hit[left] = self.keys[at[left]] == wanted[left]
        return at, hit


def score_texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and log10 probabilities of every row of ``documents``
    (doc_id, text, learn), learning from the rows where ``learn`` is true.

    Words are what stands between white space, in lower case (A-Z), and each text
    has one end besides.  Returns ``n_tokens`` (words and end), ``n_known`` (those
    seen in training), ``train_tokens``, ``base_score`` (add-one word frequencies)
    and ``score`` (the suffix tree).  NULL and empty texts have just their end.
    Repeated rows are scored each."""
    spark = documents.sparkSession
    counts = materialize(count_corpus(documents))
    totals = {r.is_word: r for r in counts.groupBy("is_word").agg(
        F.sum("times").alias("times"), F.count_if(F.col("times") > 0).alias("distinct")).collect()}
    total, distinct = (totals[True].times, totals[True].distinct) if totals else (0, 0)
    letters = totals[False].times if totals else 0
    # Both kinds of keys have a price; a share of all can be reached by 1 / share keys at most.
    words = counts.where("is_word").select(
        "is_word", "key", (F.col("times") > 0).alias("known"),
        (F.log10(F.col("times") + 1) - math.log10(total + distinct + 1)).alias("price"),
        ((F.col("times") >= max(1.0, total * FREQUENT_WORDS)) | (F.col("key") == END_OF_TEXT)).alias("often"))
    windows = counts.where("NOT is_word").select(F.col("key").alias("window"), "times")
    tree = fit_suffix_tree(windows).join(windows, "window").select(
        F.lit(False).alias("is_word"), F.col("window").alias("key"), F.lit(False).alias("known"),
        F.log10("chance").alias("price"), (F.col("times") >= max(1.0, letters * FREQUENT_WINDOWS)).alias("often"))
    prices = materialize(words.unionByName(tree))
    shared = spark.sparkContext.broadcast([
        _sorted_arrays(prices.where(F.col("often") & (F.col("is_word") == kind)).select("key", "known", "price"))
        for kind in (True, False)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        row, prices = TaskContext.get().partitionId() << 40, [_Prices(table) for table in shared.value]
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found, size = find_words(block), len(block)
                rows = row + np.arange(size)
                row += size
                rare, sums = [], []
                for known, (keys, text) in zip(prices, (_words_and_ends(found, size), letter_windows(block, found))):
                    at, hit = known.find(keys)
                    at, own = at[hit], text[hit]
                    sums.append([np.bincount(own, known.table[c][at], minlength=size) for c in ("known", "price")])
                    rare.append(counted(text[~hit], keys[~hit]))
                text, keys, times = (np.concatenate(x) for x in zip(*rare))
                blank = np.zeros(len(text))
                ids = batch.column("doc_id").slice(block.first, size)
                # A text's own row carries its number as key, which spreads these
                # rows; it has neither kind, so it meets no price.
                kind = pa.array(np.repeat([True, False], [len(r[0]) for r in rare]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.append(rows, rows[text])),
                    pa.concat_arrays([ids, pa.nulls(len(text), ids.type)]),
                    pa.concat_arrays([pa.nulls(size, pa.bool_()), kind]),
                    pa.array(np.append(mix(rows.astype(np.uint64)).view(np.int64), keys)),
                    pa.array(np.append(1 + np.bincount(found.text, minlength=size), times)),
                    *[pa.array(np.append(s, blank)) for s in (sums[0][0], sums[0][1], sums[1][1])]],
                    names=["row", "doc_id", "is_word", "key", "times", "known_sum", "base_sum", "tree_sum"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    tokens = documents.select("doc_id", "text").mapInArrow(
        read, f"row long, doc_id {kind}, is_word boolean, key long, times long, "
              "known_sum double, base_sum double, tree_sum double")
    priced = F.col("times") * F.col("price")
    scores = tokens.join(prices.where("NOT often"), ["is_word", "key"], "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.sum(F.when(F.col("is_word").isNull(), F.col("times"))).alias("n_tokens"),
        F.sum(F.col("known_sum") + F.when(F.col("known"), F.col("times")).otherwise(0)).cast("long").alias("n_known"),
        F.sum(F.col("base_sum") + F.when(F.col("is_word"), priced).otherwise(0.0)).alias("base_score"),
        F.sum(F.col("tree_sum") + F.when(~F.col("is_word"), priced).otherwise(0.0)).alias("score"))
    return scores.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                         "base_score", "score")


def score_documents(spark, sf_dir: str) -> DataFrame:
    """Probability of every document under ``sf_dir``; a seventh is held out."""
    out = held_out("doc_id", 7, 2)
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", (~out).alias("learn"))
    return score_texts(rows).select("doc_id", out.alias("held_out"), "n_tokens", "n_known",
                                    "train_tokens", "base_score", "score")
