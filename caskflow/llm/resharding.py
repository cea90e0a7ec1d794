"""Move documents between shards so that every shard holds its share of rows
and as few bytes as possible change place.

Rows of one old shard and similar size form a block.  A minimum-cost flow from
blocks to new shards decides how many rows of each block go where: staying is
free, moving costs the block's mean row size.  The network has a node per block
(at most 32 sizes per old shard), so solving it does not depend on the number
of rows.  Spark counts the blocks before and deals out the rows after."""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_ROWS = 5000


def minimum_cost_flow(supply: list[int], demand: list[int],
                      cost: list[list[float]]) -> list[list[int]]:
    """Units sent from each source to each sink, at the least total cost.

    Adds cheapest augmenting paths until all supply is placed; total demand
    must be at least the total supply."""
    sources, sinks = len(supply), len(demand)
    sent = [[0] * sinks for _ in range(sources)]
    left, room = list(supply), list(demand)
    while any(left):
        distance = [0.0 if units else float("inf") for units in left] + [float("inf")] * sinks
        before = [-1] * (sources + sinks)
        queue = deque(i for i, units in enumerate(left) if units)
        while queue:
            node = queue.popleft()
            if node < sources:
                steps = [(sources + j, cost[node][j]) for j in range(sinks)]
            else:
                j = node - sources
                steps = [(i, -cost[i][j]) for i in range(sources) if sent[i][j]]
            for other, price in steps:
                if distance[node] + price < distance[other] - 1e-9:
                    distance[other] = distance[node] + price
                    before[other] = node
                    queue.append(other)
        end = min((j for j in range(sinks) if room[j]), key=lambda j: distance[sources + j])
        path = [sources + end]
        while before[path[-1]] >= 0:
            path.append(before[path[-1]])
        path.reverse()
        steps = list(zip(path, path[1:]))
        units = min([left[path[0]], room[end],
                     *(sent[b][a - sources] for a, b in steps if a >= sources)])
        for a, b in steps:
            if a < sources:
                sent[a][b - sources] += units
            else:
                sent[b][a - sources] -= units
        left[path[0]] -= units
        room[end] -= units
    return sent


def row_capacities(old_rows: dict[int, int], shards: int) -> list[int]:
    """Equal row counts; the odd rows stay where most rows are already."""
    each, odd = divmod(sum(old_rows.values()), shards)
    fullest = sorted(range(shards), key=lambda s: (-old_rows.get(s, 0), s))[:odd]
    return [each + (s in fullest) for s in range(shards)]


def reshard(rows: DataFrame, old_shard: Column, size: Column, shards: int,
            order: list[str]) -> DataFrame:
    """Add ``old_shard``, ``shard`` and ``slot`` to every row.

    ``shard`` runs from 0 to ``shards`` - 1 with row counts at most one apart,
    and ``slot`` numbers the rows of a shard from 0 without gaps.  Only blocks of
    rows that a flow of least moved bytes picks leave their old shard.  Rows are
    dealt by ``order``; equal rows are interchangeable.  Columns of ``rows`` with
    one of the three names are replaced.  No rows give no rows."""
    rows = rows.withColumns({"old_shard": old_shard.cast("int"), "_size": size}).withColumn(
        "_class", F.floor(F.log2(F.greatest("_size", F.lit(1)))).cast("int"))
    blocks = [r.asDict() for r in rows.groupBy("old_shard", "_class").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_size").alias("bytes"))
        .orderBy("old_shard", "_class").collect()]
    held: dict[int, int] = {}
    for b in blocks:
        held[b["old_shard"]] = held.get(b["old_shard"], 0) + b["rows"]
    sent = minimum_cost_flow(
        [b["rows"] for b in blocks], row_capacities(held, shards),
        [[0.0 if s == b["old_shard"] else b["bytes"] / b["rows"] for s in range(shards)]
         for b in blocks])
    parts, slots = [], [0] * shards
    for b, flows in zip(blocks, sent):
        start = 0
        for shard, units in enumerate(flows):
            if units:
                parts.append((b["old_shard"], b["_class"], start, start + units, shard,
                              slots[shard] - start))
                start, slots[shard] = start + units, slots[shard] + units
    spark = rows.sparkSession
    parts = spark.createDataFrame(
        parts, "old_shard int, _class int, _from long, _to long, shard int, _shift long")

    # Ranks within a block come from many small buckets and the rows before each.
    buckets = max(1, sum(held.values()) // _BUCKET_ROWS)
    block = ["old_shard", "_class"]
    rows = rows.drop("shard", "slot").withColumn(
        "_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = rows.groupBy(*block, "_bucket").agg(F.count(F.lit(1)).alias("_rows")).withColumn(
        "_before", F.sum("_rows").over(Window.partitionBy(*block).orderBy("_bucket")) - F.col("_rows"))
    within = Window.partitionBy(*block, "_bucket").orderBy(*order)
    ranked = rows.withColumn("_rank", F.row_number().over(within) - 1).join(
        before.drop("_rows"), [*block, "_bucket"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    dealt = ranked.join(F.broadcast(parts), block).where("_rank >= _from and _rank < _to")
    return dealt.withColumn("slot", F.col("_rank") + F.col("_shift")).drop(
        *[c for c in dealt.columns if c.startswith("_")])


def write_changed_shards(placed: DataFrame, folder: str) -> list[int]:
    """Write the shards that gain or lose rows under ``folder``, one
    ``shard=<n>`` folder each, and return their numbers.  Files of all other
    shards stay valid as they are."""
    moves = placed.where("old_shard <> shard").select("old_shard", "shard").distinct().collect()
    changed = sorted({s for row in moves for s in row})
    placed.where(F.col("shard").isin(changed)).repartition("shard", F.floor(F.col("slot") / 100_000)) \
        .write.partitionBy("shard").parquet(folder)
    return changed


def document_shards(spark, sf_dir: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, starting from one shard per source.

    ``size`` is the text's UTF-8 length plus 1 (a NULL text counts 1)."""
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.crc32(F.coalesce("source", F.lit("")).cast("binary")), F.lit(shards)).alias("home"))
    placed = reshard(rows, F.col("home"), F.col("size"), shards, ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")
