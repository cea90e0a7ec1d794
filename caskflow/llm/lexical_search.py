"""Ranked lexical search: the documents that best match each query text.

Scores are sums over the query's terms of a whole-number weight (rarer terms weigh
more) times a saturating term frequency.  A first pass keeps each document's counts of
the terms that are asked for.  The second pass searches batches of documents.  In a
batch the posting list of a term is cut into blocks of similar documents, and each
block is summarised by the highest value of every term in it.  No document of a block
can score more than its summary, so a block is read only where the summary reaches
the k-th best score found so far."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskflow.llm.text_arrays import counted, find_words, text_blocks
from caskflow.operators.aggregate import materialize

# Bytes that part terms: all ASCII characters but letters and digits.
APART = np.ones(256, dtype=bool)
APART[128:] = False
for _first, _last in ("09", "AZ", "az"):
    APART[ord(_first):ord(_last) + 1] = False

QUERIES_AT_ONCE = 2_000
BATCH_ROWS = 8_192
LIST_ROWS = 1_024


@dataclass
class Queries:
    """Some queries over a shared vocabulary.  ``terms`` holds each query's term
    numbers; terms are numbered by falling weight."""

    terms: list[np.ndarray]
    weight: np.ndarray


class Best:
    """The k best documents of each query: higher scores first, then smaller ids."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.score = [np.zeros(0, dtype=np.int64)] * queries
        self.doc = [np.zeros(0, dtype=np.int64)] * queries
        # A document must reach this score to count; at first any score above 0.
        self.least = np.ones(queries, dtype=np.int64)

    def add(self, query: int, score: np.ndarray, doc: np.ndarray) -> None:
        fine = score >= self.least[query]
        score = np.append(self.score[query], score[fine])
        doc = np.append(self.doc[query], doc[fine])
        order = np.lexsort((doc, -score))[:self.k]
        self.score[query], self.doc[query] = score[order], doc[order]
        if len(order) == self.k:
            self.least[query] = max(1, score[order[-1]])


@dataclass
class Documents:
    """A batch of documents as rows of (term, value) pairs."""

    doc: np.ndarray
    offsets: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def dense(self, rows: np.ndarray, columns: np.ndarray, vocabulary: int) -> np.ndarray:
        """Values of some rows in some terms."""
        place = np.full(vocabulary, -1)
        place[columns] = np.arange(len(columns))
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.offsets[rows] - ends + sizes, sizes)
        column = place[self.term[at]]
        held = column >= 0
        found = np.zeros((len(rows), len(columns)))
        found[np.repeat(np.arange(len(rows)), sizes)[held], column[held]] = self.value[at][held]
        return found


def similar_blocks(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows that puts similar ones side by side, and where each
    block starts in it.  Rows join the most similar of about sqrt(n) of them."""
    count = len(rows)
    if count < 16:
        return np.arange(count), np.zeros(1, dtype=int)
    unit = rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
    centres = unit[::max(1, int(count ** 0.5))]
    nearest = np.argmax(unit @ centres.T, axis=1)
    order = np.argsort(nearest, kind="stable")
    return order, np.flatnonzero(np.diff(nearest[order], prepend=-1))


def search_batch(docs: Documents, queries: Queries, best: Best) -> int:
    """Offer the batch's documents to ``best``; returns how many scores were worked out.

    Lists are taken from the rarest term on.  In a query's list only documents
    without its rarer terms are new, so the terms left bound what they can score."""
    vocabulary, weight = len(queries.weight), queries.weight.astype(float)
    by_term = np.argsort(docs.term, kind="stable")
    starts = np.searchsorted(docs.term[by_term], np.arange(vocabulary + 1))
    row_of = np.repeat(np.arange(len(docs.doc)), np.diff(docs.offsets))[by_term]
    highest = np.zeros(vocabulary)
    np.maximum.at(highest, docs.term, docs.value)
    users: list[list[tuple[int, int]]] = [[] for _ in range(vocabulary)]
    left = []
    for number, terms in enumerate(queries.terms):
        left.append(np.cumsum((weight[terms] * highest[terms])[::-1])[::-1])
        for place, term in enumerate(terms):
            users[term].append((number, place))
    read = 0
    for term in range(vocabulary):
        rows = row_of[starts[term]:starts[term + 1]]
        asking = [(q, at) for q, at in users[term] if left[q][at] >= best.least[q]]
        if not len(rows) or not asking:
            continue
        columns = np.unique(np.concatenate([queries.terms[q] for q, _ in asking]))
        for first in range(0, len(rows), LIST_ROWS):
            part = rows[first:first + LIST_ROWS]
            values = docs.dense(part, columns, vocabulary)
            order, blocks = similar_blocks(values)
            values, part = values[order], part[order]
            summary = np.maximum.reduceat(values, blocks, axis=0)
            sizes = np.diff(np.append(blocks, len(part)))
            for q, at in asking:
                own = np.searchsorted(columns, queries.terms[q])
                reach = summary[:, own[at:]] @ weight[queries.terms[q][at:]]
                open_rows = np.flatnonzero(np.repeat(reach >= best.least[q], sizes))
                if at and len(open_rows):
                    open_rows = open_rows[~values[np.ix_(open_rows, own[:at])].any(axis=1)]
                if len(open_rows):
                    # Whole numbers below 2**53, so the product is exact.
                    score = values[np.ix_(open_rows, own[at:])] @ weight[queries.terms[q][at:]]
                    best.add(q, score.astype(np.int64), docs.doc[part[open_rows]])
                    read += len(open_rows)
    return read


def _query_terms(items: DataFrame) -> DataFrame:
    """The distinct term hashes of each item id."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words = find_words(block, APART)
                text, term, _ = counted(words.text, words.hash)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + block.first)), pa.array(term.view(np.int64))],
                    names=["item_id", "term"])
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, term long"
    return items.select("item_id", "text").mapInArrow(hashes, schema).groupBy("item_id").agg(
        F.collect_set("term").alias("terms"))


def _term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of terms and, for the terms of the sorted
    ``vocabulary`` of hashes, their places in it and their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words = find_words(block, APART)
                place = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
                asked = vocabulary[place] == words.hash
                text, term, times = counted(words.text[asked], place[asked])
                offsets = pa.array(np.searchsorted(text, np.arange(len(block) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)),
                     pa.array(np.bincount(words.text, minlength=len(block))),
                     *[pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (term, times)]],
                    names=["doc_id", "n", "terms", "times"])
    return materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, times array<int>").where("n > 0"))


def _search(counts: DataFrame, vocabulary: np.ndarray, asked: list[np.ndarray], k: int) -> DataFrame:
    """(query, doc_id, score): the k best documents that each task found."""
    documents, length = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row per term of the vocabulary.
    frequency = np.zeros(len(vocabulary), dtype=np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[row.term] = row["count"]
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * frequency + 1))).astype(np.int64)
    order = np.argsort(-weight, kind="stable")
    number = np.argsort(order)
    queries = Queries([np.sort(number[np.searchsorted(vocabulary, terms)]) for terms in asked], weight[order])

    def documents_of(table: pa.Table) -> Documents:
        terms, times = (table.column(c).combine_chunks() for c in ("terms", "times"))
        sizes = np.diff(np.array(terms.offsets))
        tf = np.array(times.flatten()).astype(np.int64)
        norm = 10 + 90 * np.array(table.column("n")) * documents // length
        return Documents(np.array(table.column("doc_id")), np.append(0, np.cumsum(sizes)),
                         number[np.array(terms.flatten())],
                         1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(norm, sizes)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, held = Best(len(queries.terms), k), []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BATCH_ROWS:
                search_batch(documents_of(pa.Table.from_batches(held)), queries, best)
                held = []
        if held:
            search_batch(documents_of(pa.Table.from_batches(held)), queries, best)
        for query, (doc, score) in enumerate(zip(best.doc, best.score)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(doc), query)), pa.array(doc), pa.array(score)],
                names=["query", "doc_id", "score"])

    return counts.where(F.col("doc_id").isNotNull()).mapInArrow(search, "query long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``docs`` that score highest for each item: ``item_id``,
    ``rank`` from 1, ``doc_id`` and ``score``.

    Only scores above 0 count, and equal scores are ranked by smaller id.  Terms are
    runs of letters, digits and non-ASCII characters, with A-Z lower-cased, and are
    told apart by 64-bit hashes.  Rows that share an item id are one item.  NULL and
    empty texts have no terms.  Documents without an id count in the statistics but are
    never returned, repeated rows are returned each, and other columns are not read.
    Queries are taken ``QUERIES_AT_ONCE``, so any number of them can be asked."""
    terms = materialize(_query_terms(items))
    groups = max(1, -(-terms.count() // QUERIES_AT_ONCE))
    found = None
    for group in range(groups):
        asked = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()
        hashes = [np.array(row.terms, dtype=np.int64).view(np.uint64) for row in asked]
        vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.zeros(1, dtype=np.uint64)
        ids = docs.sparkSession.createDataFrame(
            [(n, row.item_id) for n, row in enumerate(asked)],
            f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        part = _search(_term_counts(docs, vocabulary), vocabulary, hashes, k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        part = part.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
            .join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")
        found = part if found is None else found.unionByName(part)
    return found


def documents_for_benchmark(spark, sf_dir: str) -> DataFrame:
    """The ten best documents under ``sf_dir`` for each item of its benchmark."""
    return best_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
