"""Labelled training rows, and scores from functions over Arrow texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from caskflow.llm.text_arrays import TextBlock, text_blocks
from caskflow.operators.aggregate import materialize

HELD_OUT_OF, HELD_OUT = 4, 2


def held_out(doc_id: Column | str, of: int = HELD_OUT_OF, part: int = HELD_OUT) -> Column:
    """True for the documents whose labels no model may learn from.  A NULL id
    is not held out."""
    value = F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary"))
    return value % of == part


def training_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(label, text) of at most ``rows`` labelled documents, held-out ones never
    among them.  Which rows are taken depends on their ids only, so a corpus of
    any size gives an even sample.  NULL labels are left out."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).dropDuplicates(["doc_id"]))
    # The join sends at most ``rows`` ids and labels to the tasks.
    return materialize(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                       .join(F.broadcast(chosen), "doc_id").select("label", "text"))


def scored(documents: DataFrame, score: Callable[[TextBlock], np.ndarray],
           keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the ``score`` that a function gives each whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score(block) for block in text_blocks(batch.column("_text"))]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in keep], pa.array(np.concatenate(scores or [np.zeros(0)]))],
                names=[*keep, "score"])

    kept = documents.select(*keep)
    return documents.select(*keep, F.col("text").alias("_text")).mapInArrow(
        run, StructType([*kept.schema.fields, StructField("score", DoubleType())]))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def descend(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray,
            steps: int, rate: float) -> np.ndarray:
    """Minimise by full-batch gradient steps with momentum and per-weight scale."""
    weight, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        slope = gradient(weight)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope * slope
        weight -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weight
