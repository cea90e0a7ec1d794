"""Toxicity scores from character n-grams.

A text is the set of its character n-grams (bytes of the lower-case text,
hashed to ``SLOTS`` features).  Each feature present counts its naive Bayes
log-count ratio, the logarithm of how much more common it is in toxic than in
other training texts.  A logistic model over these ratios gives the score."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.llm.labelled import descend, held_out, scored, sigmoid, training_texts
from caskflow.llm.text_arrays import BLANK, LOWER, TextBlock, distinct, text_blocks

SIZES = (5, 8)
SLOTS = 1 << 20
FEATURES = 20_000
TRAINING_ROWS = 20_000
THRESHOLD = 0.3

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_PLAIN = np.where(BLANK, 32, LOWER).astype(np.uint64)


def _grams(block: TextBlock, column: np.ndarray | None) -> np.ndarray:
    """text * width + feature of every distinct feature of each text.  With
    ``column``, slots are renumbered by it and those below 0 are left out."""
    size = len(block.data)
    letters = _PLAIN[block.data]
    owner = np.repeat(np.arange(len(block)), np.diff(block.offsets))
    width = SLOTS if column is None else len(column)
    found, code = [], letters
    for n in range(2, max(SIZES) + 1):
        code = (code[:max(size - n + 1, 0)] << np.uint64(8)) | letters[n - 1:]
        if n not in SIZES or not len(code):
            continue
        slot = ((code * _SPREAD) >> np.uint64(44)).astype(np.int32)
        whole = owner[:len(code)] == owner[n - 1:]
        if column is not None:
            slot = column[slot]
            whole &= slot >= 0
        at = np.flatnonzero(whole)
        found.append(owner[at] * width + slot[at])
    return distinct(np.concatenate(found)) if found else np.zeros(0, np.int64)


def _class_counts(training: DataFrame) -> np.ndarray:
    """Texts of class 0 and 1 with each feature; the last column counts texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, SLOTS + 1), dtype=np.int64)
        for batch in batches:
            label = batch.column(0).to_numpy(False)
            held[:, SLOTS] += np.bincount(label, minlength=2)
            for block in text_blocks(batch.column(1)):
                text, slot = np.divmod(_grams(block, None), SLOTS)
                for kind in (0, 1):
                    held[kind, :SLOTS] += np.bincount(
                        slot[label[block.first + text] == kind], minlength=SLOTS)
        used = np.flatnonzero(held.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, held[:, used])],
                                         names=["slot", "clean", "toxic"])

    table = (training.mapInArrow(count, "slot long, clean long, toxic long").groupBy("slot")
             .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where("slot = %d or clean + toxic > 2" % SLOTS).toArrow())
    counts = np.zeros((2, SLOTS + 1))
    slot = table.column("slot").to_numpy()
    counts[0, slot], counts[1, slot] = table.column("clean").to_numpy(), table.column("toxic").to_numpy()
    return counts


@dataclass
class ToxicityModel:
    """Feature column of each slot (-1: unused), weight per feature, intercept."""

    column: np.ndarray
    weight: np.ndarray
    intercept: float

    def score(self, block: TextBlock) -> np.ndarray:
        text, column = np.divmod(_grams(block, self.column), len(self.column))
        total = np.bincount(text, self.weight[column], minlength=len(block))
        return sigmoid(total + self.intercept)


def fit_toxicity(training: DataFrame) -> ToxicityModel:
    """Learn from rows (label, text) with labels 0 and 1.

    The ``FEATURES`` most telling features take part.  They and the sample of
    rows bound what the fit holds.  With a single class, or no rows at all,
    every text scores that class's smoothed share."""
    counts = _class_counts(training)
    rows = counts[:, SLOTS]
    share = (rows[1] + 0.5) / (rows.sum() + 1)
    intercept = float(np.log(share / (1 - share)))
    column = np.full(SLOTS, -1, dtype=np.int32)
    if not rows.all():
        return ToxicityModel(column, np.zeros(1), intercept)
    rate = (counts[:, :SLOTS] + 1) / (rows[:, None] + 2)
    ratio = np.log(rate[1] / rate[0])
    seen = counts[:, :SLOTS].sum(axis=0)
    expected = seen * rows[1] / rows.sum()
    telling = np.where(seen > 2, (counts[1, :SLOTS] - expected) ** 2 / (expected + 1e-9), 0)
    chosen = np.argsort(-telling, kind="stable")[:FEATURES]
    chosen = chosen[telling[chosen] > 4]
    column[chosen] = np.arange(len(chosen))
    ratio = ratio[chosen]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                text, feature = np.divmod(_grams(block, column), SLOTS)
                offsets = np.searchsorted(text, np.arange(len(block) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(feature.astype(np.int32)))],
                    names=["label", "features"])

    table = training.mapInArrow(features, "label int, features array<int>").toArrow().combine_chunks()
    label = table.column("label").to_numpy().astype(float)
    lists = table.column("features").combine_chunks()
    feature = lists.flatten().to_numpy()
    text = np.repeat(np.arange(len(label)), lists.value_lengths().to_numpy(False))
    value = ratio[feature]

    def slope(w: np.ndarray) -> np.ndarray:
        margin = np.bincount(text, value * w[feature], minlength=len(label)) + w[-1]
        off = (sigmoid(margin) - label) / len(label)
        pull = np.bincount(feature, value * off[text], minlength=len(ratio))
        return np.append(pull, off.sum()) + np.append(1e-4 * w[:-1], 0)

    w = descend(slope, np.append(np.zeros(len(ratio)), intercept), steps=150, rate=0.02)
    return ToxicityModel(column, w[:-1] * ratio if len(ratio) else np.zeros(1), float(w[-1]))


def score_toxicity(documents: DataFrame, labels: DataFrame,
                   training_rows: int = TRAINING_ROWS, keep: list[str] | None = None) -> DataFrame:
    """``doc_id`` (or the columns ``keep``), ``held_out``, ``score`` (0 to 1) and ``predicted`` of every row.

    Learns from at most ``training_rows`` labelled rows and scores every whole
    text.  NULL and empty texts have no features and score the model's base
    rate.  Repeated rows are scored alike; other columns are not read."""
    model = fit_toxicity(training_texts(documents, labels, "toxic", training_rows))
    keep = keep or ["doc_id"]
    return scored(documents, model.score, list(dict.fromkeys([*keep, "doc_id"]))).select(
        *keep, held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def toxicity_of_documents(spark, sf_dir: str) -> DataFrame:
    """Toxicity of every document under ``sf_dir``."""
    return score_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/labels.parquet"))
