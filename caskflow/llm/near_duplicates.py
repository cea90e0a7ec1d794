"""Near-duplicate documents by improved consistent weighted sampling.

A document is a weighted set: its runs of five words, each weighted by term
frequency times inverse document frequency.  Consistent weighted sampling draws
a few shingles per document such that two documents draw the same one with a
probability equal to their weighted Jaccard similarity.  Samples are joined in
bands, documents that share a band become candidates, and each candidate is
verified by the weighted Jaccard similarity of the whole texts.

Document frequencies are counted over all distinct texts, by hashed shingle, in a
table of fixed size (``FREQUENCY_SLOTS``).  Exact copies count once: a text held
many times would make its own shingles weigh little, and the few that a near copy
changed would outweigh them.  What a slot's strangers add to a
shingle's share of the documents does not depend on the corpus size, so weights
mean the same at every scale and the table stays small enough to send to tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskflow.llm.text_arrays import counted, distinct, find_words, mix, shingles, text_blocks
from caskflow.operators.aggregate import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
FREQUENCY_SLOTS = 1 << 18
BANDS = 8
ROWS = 3
# Members that a task compares with one copy of their hub's text.
HUB_MEMBERS = 64
# Members of a bucket whose samples are looked at together, and how many are in all groups.
GROUP = 1_000
CENTRAL = 8
# A hub is compared with the rows that share as many of the 24 samples.
LEAST_SHARED = 12
BROADCAST_ROWS = 1_000_000
_SAMPLES = BANDS * ROWS
_POOL = 1 << 14


def _slots(hashed: np.ndarray) -> np.ndarray:
    return (hashed >> np.uint64(46)).astype(np.int64)


def _weighted_shingles(block, idf: np.ndarray):
    """Distinct shingles of each text with their TF-IDF weights."""
    text, hashed, count = counted(*shingles(find_words(block), len(block), SHINGLE_WORDS))
    return text, hashed, count * idf[_slots(hashed)]


def inverse_document_frequency(texts: DataFrame) -> np.ndarray:
    """ln((texts + 1) / (texts with the slot's shingles + 1)) + 1 for each of the
    ``FREQUENCY_SLOTS`` slots.  Every row of ``texts`` (text, copies) is one of
    ``copies`` equal ones, which count as one together."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(FREQUENCY_SLOTS), 0.0
        for batch in batches:
            part = 1 / batch.column(1).to_numpy()
            rows += part.sum()
            for block in text_blocks(batch.column(0)):
                text, hashed = shingles(find_words(block), len(block), SHINGLE_WORDS)
                pairs = distinct(text * FREQUENCY_SLOTS + _slots(hashed))
                held += np.bincount(pairs % FREQUENCY_SLOTS, part[block.first + pairs // FREQUENCY_SLOTS],
                                    minlength=FREQUENCY_SLOTS)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1)), pa.array(np.append(held[used], rows))],
            names=["slot", "held"])

    # Whole numbers again, whatever the order in which the parts were added.
    rows = (texts.select("text", "copies").mapInArrow(count, "slot long, held double")
            .groupBy("slot").agg(F.round(F.sum("held")).alias("held")).toArrow())
    slot, held = (rows.column(c).to_numpy() for c in ("slot", "held"))
    frequency = np.zeros(FREQUENCY_SLOTS)
    frequency[slot[slot >= 0]] = held[slot >= 0]
    documents = held[slot < 0].sum()
    return np.log((documents + 1) / (frequency + 1)) + 1


def _gamma_pool() -> tuple[np.ndarray, np.ndarray]:
    """Draws from Gamma(2, 1) and the logarithms of others, fixed for all time."""
    uniform = (mix(np.arange(1, 4 * _POOL + 1, dtype=np.uint64)) >> np.uint64(11)) / 2.0 ** 53
    a, b, c, d = -np.log(uniform.reshape(4, _POOL) + 1e-18)
    return (a + b).astype(np.float32), np.log(c + d).astype(np.float32)


def weighted_samples(text: np.ndarray, hashed: np.ndarray, weight: np.ndarray,
                     texts: int) -> np.ndarray:
    """``_SAMPLES`` consistent weighted samples of each text, one row a text.
    Rows of texts without shingles stay 0."""
    out = np.zeros((texts, _SAMPLES), dtype=np.uint64)
    if not len(text):
        return out
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    length = np.diff(np.append(first, len(text)))
    rate, log_c = _gamma_pool()
    log_weight = np.log(weight).astype(np.float32)
    for k in range(_SAMPLES):
        bits = hashed * (mix(np.array([k + 7], dtype=np.uint64)) | np.uint64(1))
        bits ^= bits >> np.uint64(31)
        r = rate[(bits >> np.uint64(50)).astype(np.int32)]
        shift = (bits & np.uint64(0xFFFFFF)).astype(np.float32) * np.float32(2.0 ** -24)
        level = np.floor(log_weight / r + shift)
        rank = log_c[((bits >> np.uint64(24)) & np.uint64(_POOL - 1)).astype(np.int32)]
        rank = rank - r * (level - shift + 1)
        least = np.minimum.reduceat(rank, first)
        at = np.flatnonzero(rank == np.repeat(least, length))
        owner = text[at]
        key = hashed[at] + level[at].astype(np.int64).astype(np.uint64)
        at = np.lexsort((key, owner))
        owner, key = owner[at], key[at]
        one = np.append(True, owner[1:] != owner[:-1])
        out[owner[one], k] = mix(key[one])
    return out


def _signatures(texts: DataFrame, idf) -> DataFrame:
    """(id, samples) of each row of ``texts`` (id, text) that has any word."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for block in text_blocks(batch.column(1)):
                text, hashed, weight = _weighted_shingles(block, idf.value)
                drawn = weighted_samples(text, hashed, weight, len(block)).view(np.int64)
                some = np.unique(text)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(block.first, len(block)).take(pa.array(some)),
                     pa.ListArray.from_arrays(
                         pa.array(np.arange(len(some) + 1, dtype=np.int32) * _SAMPLES),
                         pa.array(drawn[some].ravel()))],
                    names=["id", "samples"])

    return texts.select("id", "text").mapInArrow(sign, "id string, samples array<long>")


def _similar(pairs: DataFrame, documents: DataFrame, idf, similarity: float) -> DataFrame:
    """The rows of ``pairs`` (id, hub) whose whole texts are similar enough.

    Only the texts to compare move.  A hub with many members is sent to as many
    parts as it needs, and each member to one of them."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            both = pa.chunked_array([batch.column("text"), batch.column("hub_text")])
            rows = batch.num_rows
            order = np.arange(2 * rows).reshape(2, rows).T.ravel()
            # An even block boundary would split a pair, so blocks are cut by hand.
            both = both.combine_chunks().take(pa.array(order))
            size = pa.compute.fill_null(pa.compute.binary_length(both), 0).to_numpy(False)
            cut = np.cumsum(size.reshape(-1, 2).sum(axis=1)) >> 21
            for part in np.unique(cut):
                where = np.flatnonzero(cut == part)
                column = both.slice(2 * where[0], 2 * len(where))
                block = next(text_blocks(column, block_bytes=1 << 62))
                text, hashed, weight = _weighted_shingles(block, idf.value)
                order = np.lexsort((hashed, text // 2))
                pair, hashed, weight = text[order] // 2, hashed[order], weight[order]
                same = np.flatnonzero((pair[1:] == pair[:-1]) & (hashed[1:] == hashed[:-1]))
                shared = np.bincount(pair[same], np.minimum(weight[same], weight[same + 1]),
                                     minlength=len(where))
                total = np.bincount(pair, weight, minlength=len(where))
                kept.append(where[shared >= similarity * (total - shared) - 1e-9])
            kept = np.concatenate(kept) if kept else np.zeros(0, dtype=np.int64)
            yield batch.select(["id", "hub"]).take(pa.array(kept))

    hubs = pairs.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / HUB_MEMBERS).alias("parts"))
    pairs = materialize(pairs.join(hubs, "hub"))
    wanted = pairs.select("id").union(pairs.select("hub")).distinct()
    texts = materialize(documents.select("id", "text").join(wanted, "id", "left_semi")
                        .dropDuplicates(["id"]), bucket_by="id")
    members = texts.join(pairs, "id").select(
        "id", "hub", F.pmod(F.xxhash64("id"), "parts").alias("part"), "text")
    hub_texts = texts.join(pairs.select(F.col("hub").alias("id"), "parts").distinct(), "id").select(
        F.col("id").alias("hub"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
        F.col("text").alias("hub_text"))
    return materialize(members.join(hub_texts, ["hub", "part"]).select("id", "hub", "text", "hub_text")
                       .mapInArrow(verify, "id string, hub string"))


def _agreement(samples: np.ndarray) -> np.ndarray:
    """How many samples each pair of rows shares."""
    shared = np.zeros((len(samples), len(samples)), dtype=np.int16)
    for column in samples.T:
        shared += column[:, None] == column[None, :]
    np.fill_diagonal(shared, 0)
    return shared


def pairs_to_compare(samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of a group to compare first, such that most similar ones end up
    connected.

    The row that agrees most with the others is their hub: an original connects
    copies that are unlike each other.  Rows that share too few samples with it get a
    hub of their own.  What stays apart is left to :func:`links_apart`."""
    count = len(samples)
    if count == 2:
        return np.array([1]), np.array([0])
    shared, member, hub = _agreement(samples), [], []
    left = np.arange(count)
    while len(left) > 1:
        among = shared[np.ix_(left, left)]
        centre = int(among.sum(axis=1).argmax())
        near = among[centre] >= LEAST_SHARED
        member.append(left[near])
        hub.append(np.full(near.sum(), left[centre]))
        near[centre] = True
        left = left[~near]
    return np.concatenate(member), np.concatenate(hub)


def links_apart(texts: pa.Array, label: np.ndarray, apart: np.ndarray, idf: np.ndarray,
                similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect each row marked ``apart`` with every class that holds a
    similar row.  Each is compared with all rows of other labels, as whole texts."""
    label, member, other = label.copy(), [], []
    text, hashed, weight = _weighted_shingles(next(text_blocks(texts, block_bytes=1 << 62)), idf)
    names, column = np.unique(hashed, return_inverse=True)
    total, own = np.bincount(text, weight, minlength=len(texts)), np.zeros(len(names))
    starts = np.searchsorted(text, np.arange(len(texts) + 1))
    for row in np.flatnonzero(apart):
        mine = slice(starts[row], starts[row + 1])
        own[column[mine]] = weight[mine]
        shared = np.bincount(text, np.minimum(weight, own[column]), minlength=len(texts))
        own[column[mine]] = 0
        similar = np.flatnonzero((label != label[row])
                                 & (shared >= similarity * (total + total[row] - shared) - 1e-9))
        classes, first = np.unique(label[similar], return_index=True)
        member.append(np.full(len(first), row))
        other.append(similar[first])
        label[np.isin(label, classes)] = label[row]
    return tuple(np.concatenate([np.zeros(0, dtype=np.int64), *x]) for x in (member, other))


def _candidates(members: DataFrame, signatures: DataFrame) -> DataFrame:
    """Pairs (id, hub) to compare among ``members`` (bucket, id).

    Large buckets are dealt into groups of about ``GROUP`` members.  The members that
    meet most others over all their buckets are in every group of a bucket, so that
    the groups connect."""
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = materialize(members.join(shared, "bucket").withColumn("groups", F.ceil(F.col("size") / GROUP)))
    large = members.where("groups > 1")
    met = large.groupBy("id").agg(F.sum("size").alias("met"))
    first = Window.partitionBy("bucket").orderBy(F.desc("met"), "id")
    central = large.join(met, "id").withColumn("n", F.row_number().over(first)).where(F.col("n") <= CENTRAL)
    place = F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1))
    dealt = members.select("bucket", F.pmod(F.xxhash64("id"), "groups").alias("part"), "id").union(
        central.select("bucket", place.alias("part"), "id")).dropDuplicates(["bucket", "part", "id"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, starts, ends in _groups(batches, ["bucket", "part"]):
            samples = held.column("samples").combine_chunks().flatten().to_numpy().reshape(-1, _SAMPLES)
            found = [(s + m, s + h) for s, e in zip(starts, ends) if e - s > 1
                     for m, h in [pairs_to_compare(samples[s:e])]]
            yield from _pairs(held, found)

    return dealt.join(signatures, "id").repartition("bucket", "part").sortWithinPartitions(
        "bucket", "part", "id").select("bucket", "part", "id", "samples").mapInArrow(
        choose, "id string, hub string").distinct()


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]):
    """Tables of whole groups of rows that are equal in ``keys``, with the groups'
    starts and ends.  The rows come sorted by ``keys``."""
    held = None
    for batch in _and_none(batches):
        if batch is not None:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
        if held is None or not held.num_rows:
            continue
        values = np.array([held.column(k).to_numpy() for k in keys])
        starts = np.flatnonzero(np.append(True, (values[:, 1:] != values[:, :-1]).any(axis=0)))
        # The last group may go on in the next batch.
        ends = np.append(starts[1:], held.num_rows) if batch is None else starts[1:]
        if len(ends):
            yield held, starts, ends
            held = held.slice(ends[-1])


def _pairs(held: pa.Table, found: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    if found:
        ids = held.column("id").combine_chunks()
        member, hub = (pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found))
        yield pa.RecordBatch.from_arrays([ids.take(member), ids.take(hub)], names=["id", "hub"])


def _links_apart(members: DataFrame, documents: DataFrame, idf, similarity: float) -> DataFrame:
    """Verified links (id, hub) between the classes that still meet in a bucket of
    ``members`` (bucket, id, label).

    All rows outside a bucket's largest class are compared with all of its rows, so no
    link is missed.  Both sides are dealt into blocks of about ``GROUP`` rows, and a
    group holds one block of each; pairs exist only inside a task."""
    sizes = members.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("rows"))
    mixed = sizes.groupBy("bucket").agg(
        F.max_by("label", F.struct("rows", "label")).alias("largest"), F.sum("rows").alias("size"),
        (F.sum("rows") - F.max("rows")).alias("outside")).where("outside > 0")
    members = materialize(members.join(mixed, "bucket").select(
        "bucket", "id", "label", (F.col("label") != F.col("largest")).alias("apart"),
        F.ceil(F.col("outside") / GROUP).alias("rows"), F.ceil(F.col("size") / GROUP).alias("columns")))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    block = lambda count: F.pmod(F.xxhash64("id"), count)
    dealt = members.select("bucket", every("rows").alias("row"), block("columns").alias("column"), "id", "label",
                           F.lit(False).alias("apart")).union(
        members.where("apart").select("bucket", block("rows").alias("row"), every("columns").alias("column"),
                                      "id", "label", "apart")).groupBy("bucket", "row", "column", "id", "label").agg(
        F.max("apart").alias("apart"))
    texts = documents.select("id", "text").join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, starts, ends in _groups(batches, ["bucket", "row", "column"]):
            label = held.column("label").combine_chunks().dictionary_encode().indices.to_numpy()
            text, apart = held.column("text").combine_chunks(), np.array(held.column("apart"))
            yield from _pairs(held, [
                (s + m, s + h) for s, e in zip(starts, ends)
                for m, h in [links_apart(text.slice(s, e - s), label[s:e], apart[s:e], idf.value, similarity)]])

    return materialize(dealt.join(texts, "id").repartition("bucket", "row", "column").sortWithinPartitions(
        "bucket", "row", "column", "id").select("bucket", "row", "column", "id", "label", "apart", "text").mapInArrow(
        compare, "id string, hub string").distinct())


def _and_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _links(signatures: DataFrame, documents: DataFrame, idf, similarity: float) -> DataFrame:
    """Verified links that connect similar documents that share a band.

    Most members of a bucket are connected by comparing each with a hub.  Those that
    are still apart from others are then compared with all of them."""
    bands = F.array(*[F.xxhash64(F.lit(b), *[F.col("samples")[b * ROWS + r] for r in range(ROWS)])
                      for b in range(BANDS)])
    members = signatures.select(F.explode(bands).alias("bucket"), "id")
    links = _similar(_candidates(members, signatures), documents, idf, similarity)
    members = members.join(_classes(links), "id", "left").select(
        "bucket", "id", F.coalesce("root", "id").alias("label"))
    return links.unionByName(_links_apart(members, documents, idf, similarity))


def _classes(links: DataFrame) -> DataFrame:
    """(id, root): the smallest id that each linked document is connected to."""
    both = materialize(links.select("id", F.col("hub").alias("other")).union(
        links.select(F.col("hub").alias("id"), F.col("id").alias("other"))).distinct())
    labels = materialize(both.groupBy("id").agg(F.least("id", F.min("other")).alias("root")))
    while True:
        near = both.join(labels.withColumnRenamed("id", "other"), "other").select("id", "root")
        # A root's own root shortens long chains by half in every pass.
        far = labels.join(labels.select(F.col("id").alias("root"), F.col("root").alias("top")),
                          "root").select("id", F.col("top").alias("root"))
        after = materialize(near.unionByName(far).unionByName(labels)
                            .groupBy("id").agg(F.min("root").alias("root")))
        if after.join(labels, ["id", "root"], "left_anti").isEmpty():
            return after
        labels = after


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document with the class of near-duplicates it belongs to.

    Returns ``doc_id``, ``class_id`` (the smallest doc_id of the class) and
    ``text_id`` (a digest of the text).  Equal texts are copies; NULL and empty
    texts count as equal, empty texts.  Texts of one to four words have a single
    shingle, so they match equal word sequences only.  A document without any
    match is a class of its own.  Rows that repeat an id are kept, and a NULL id
    never names a class that has another.  Other columns are not read."""
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "id", F.sha2("text", 256))
    owners = materialize(rows.groupBy("id").agg(
        F.min("doc_id").alias("owner"), F.count(F.lit(1)).alias("copies")))
    repeated = owners.where("copies > 1").select("id", "copies")
    if repeated.count() <= BROADCAST_ROWS:
        repeated = F.broadcast(repeated)
    idf = documents.sparkSession.sparkContext.broadcast(inverse_document_frequency(
        rows.join(repeated, "id", "left").select("text", F.coalesce("copies", F.lit(1)).alias("copies"))))
    signatures = materialize(_signatures(rows, idf).groupBy("id").agg(
        F.first("samples").alias("samples")))
    links = _links(signatures, rows, idf, similarity)
    members = rows.select("doc_id", "id")
    roots = owners.drop("copies").join(_classes(links), "id", "left").withColumn(
        "root", F.coalesce("root", "id"))
    names = roots.groupBy("root").agg(F.min("owner").alias("class_id"))
    return members.join(roots.join(names, "root").select("id", "class_id"), "id").select(
        "doc_id", "class_id", F.col("id").alias("text_id"))


def near_duplicates_of_documents(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate class of every document under ``sf_dir``."""
    return near_duplicate_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
