"""Document quality learned from pairs of texts.

A Bradley-Terry model gives each text a worth, linear in a few measures of its
characters and words, such that the better text of a pair wins with probability
sigmoid(worth difference).  The model is fitted by logistic loss on feature
differences of (good, poor) training pairs.  A quantile of the training worths
then sets where texts begin to be accepted."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.llm.labelled import descend, held_out, scored, sigmoid, training_texts
from caskflow.llm.text_arrays import TextBlock, find_words, text_blocks

TRAINING_ROWS = 20_000
PAIRS = 60_000
THRESHOLD = 0.7

_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"|", b"#$%&*+=<>@^~\\{}[]_/",
          b".,;:", b"\n", b" \t\r", b"'\"()-`", bytes(range(128, 256)), b"aeiouAEIOU"]
_KIND_OF = np.zeros((len(_KINDS), 256), dtype=bool)
for _row, _bytes in enumerate(_KINDS):
    _KIND_OF[_row, list(_bytes)] = True


def quality_measures(block: TextBlock) -> np.ndarray:
    """One row per text: shares of character kinds, word lengths and repeats.
    An empty text has only zeros."""
    texts, size = len(block), np.maximum(np.diff(block.offsets), 1)
    owner = np.repeat(np.arange(texts), np.diff(block.offsets))
    # 256 counts per text would be heavy for short texts, so kinds are counted.
    shares = [np.bincount(owner[kind[block.data]], minlength=texts) / size for kind in _KIND_OF]
    words = find_words(block)
    count = np.bincount(words.text, minlength=texts)
    each = np.maximum(count, 1)
    length = (words.end - words.start).astype(float)
    mean = np.bincount(words.text, length, minlength=texts) / each
    repeats = []
    for step in (1, 2, 3):
        same = ((words.hash[step:] == words.hash[:-step]) & (words.text[step:] == words.text[:-step]))
        repeats.append(np.bincount(words.text[step:][same], minlength=texts) / each)
    long = np.bincount(words.text[length > 15], minlength=texts) / each
    short = np.bincount(words.text[length <= 1], minlength=texts) / each
    base = np.stack([*shares, *repeats, long, short], axis=1)
    # Square roots tell "none" from "a little", which plain shares hardly do.
    return np.column_stack([base, np.sqrt(base), np.log1p(mean), np.log1p(count) / 10])


@dataclass
class QualityModel:
    """Standardised measures' weights, and the line from worth to score."""

    mean: np.ndarray
    scale: np.ndarray
    weight: np.ndarray
    cut: float

    def worth(self, measures: np.ndarray) -> np.ndarray:
        return np.clip((measures - self.mean) / self.scale, -8, 8) @ self.weight

    def score(self, block: TextBlock) -> np.ndarray:
        # The accepted quantile lies exactly at the threshold.
        shift = np.log(THRESHOLD / (1 - THRESHOLD))
        return sigmoid(self.worth(quality_measures(block)) - self.cut + shift)


def fit_quality(training: DataFrame, pairs: int = PAIRS) -> QualityModel:
    """Learn from rows (label, text) with labels 1 (good) and 0 (poor).

    ``pairs`` preference pairs join every row of the rarer class with rows of
    the other, evenly.  The cut is the worth quantile that errs least on the
    training rows, half-way to its neighbour.  Without both classes all texts
    are of equal worth and are accepted."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found = quality_measures(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)),
                     pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1])
                     .cast(pa.list_(pa.float64()))], names=["label", "measures"])

    table = training.mapInArrow(measure, "label int, measures array<double>").toArrow()
    label = table.column("label").to_numpy()
    values = table.column("measures").combine_chunks().flatten().to_numpy()
    width = 2 * (len(_KINDS) + 5) + 2
    values = values.reshape(len(label), width)
    if len(np.unique(label)) < 2:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), -1.0)
    mean, scale = values.mean(axis=0), values.std(axis=0) + 1e-3
    z = np.clip((values - mean) / scale, -8, 8)
    z = z[np.lexsort((*z.T, label))]
    poor, good = z[:int((label == 0).sum())], z[int((label == 0).sum()):]
    draw = np.random.default_rng(7)
    difference = good[draw.permutation(pairs) % len(good)] - poor[draw.permutation(pairs) % len(poor)]

    def slope(w: np.ndarray) -> np.ndarray:
        return -(sigmoid(-(difference @ w)) @ difference) / pairs + 1e-4 * w

    weight = descend(slope, np.zeros(width), steps=300, rate=0.05)
    worth = np.concatenate([poor @ weight, good @ weight])
    is_good = np.arange(len(worth)) >= len(poor)
    order = np.argsort(worth, kind="stable")
    # Rejecting the k lowest loses their good texts and keeps the other poor ones.
    lost = np.append(0, np.cumsum(is_good[order])) * len(poor) / len(good)
    kept = len(poor) - np.append(0, np.cumsum(~is_good[order]))
    best = int(np.argmin(lost + kept))
    ends = np.concatenate([[worth[order[0]] - 1], worth[order], [worth[order[-1]] + 1]])
    return QualityModel(mean, scale, weight, float(ends[best] + ends[best + 1]) / 2)


def score_quality(documents: DataFrame, labels: DataFrame,
                  training_rows: int = TRAINING_ROWS, keep: list[str] | None = None) -> DataFrame:
    """``doc_id`` (or the columns ``keep``), ``held_out``, ``score`` (0 to 1) and ``predicted`` of every row.

    Learns from at most ``training_rows`` labelled rows and scores every whole
    text.  NULL and empty texts are scored as texts whose measures are all zero.
    Repeated rows are scored alike; other columns are not read."""
    model = fit_quality(training_texts(documents, labels, "quality", training_rows))
    keep = keep or ["doc_id"]
    return scored(documents, model.score, list(dict.fromkeys([*keep, "doc_id"]))).select(
        *keep, held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def quality_of_documents(spark, sf_dir: str) -> DataFrame:
    """Quality of every document under ``sf_dir``."""
    return score_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                         spark.read.parquet(f"{sf_dir}/labels.parquet"))
