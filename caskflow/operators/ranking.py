"""Global ranks, row numbers, top-k lists and concentration without a single-partition sort.

A rank over a whole table would normally need one ordered partition.  Here rows
are sorted by range into partitions (:func:`in_order`) and written with their
partition and place.  Each partition's size then shifts the places behind it, so
the plan stays the same whatever the number of partitions.  A value held by many
rows is one row of the value table that is ranked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskflow.operators.aggregate import materialize

PART, PLACE = "_part", "_place"
_PLACE_BITS = 33


def in_order(df: DataFrame, order: list[Column]) -> DataFrame:
    """The rows sorted across partitions, with the partition (``_part``, ascending
    in ``order``) and the place in it (``_place``, from 0).

    The result is written once: another run of the range sort could cut the
    partitions elsewhere."""
    # monotonically_increasing_id is the partition number above 33 bits of row number.
    placed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn(PLACE, F.monotonically_increasing_id()))
    return placed.withColumn(PART, F.shiftright(PLACE, _PLACE_BITS)) \
        .withColumn(PLACE, F.col(PLACE).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)))


def part_offsets(placed: DataFrame, sums: dict[str, Column], within: list[str] | None = None) -> DataFrame:
    """For each partition of :func:`in_order` what the partitions before it add up
    to, one column per entry of ``sums`` and, with ``within``, per group."""
    keys = within or []
    earlier = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    return placed.groupBy(*keys, PART).agg(*[s.alias(n) for n, s in sums.items()]).select(
        *keys, PART, *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(n) for n in sums])


def number_rows(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """Add ``out``, the row number (long, from 1) in ``order`` over all rows.  Rows
    that tie in ``order`` are numbered in any sequence."""
    placed = in_order(df, order)
    offsets = part_offsets(placed, {"_offset": F.count(F.lit(1))})
    # One row per partition, so this side is small at any size of the table.
    return placed.join(F.broadcast(offsets), PART).withColumn(
        out, F.col("_offset") + F.col(PLACE) + 1).drop(PART, PLACE, "_offset")


def rank_by(df: DataFrame, value: str, out: str, dense: bool, descending: bool = True) -> DataFrame:
    """Add ``out``, the rank of ``value`` over all rows.

    ``dense`` gives ties one rank and no gaps (30, 30, 10 -> 1, 1, 2); otherwise
    ties share the lowest rank and the next rank skips (1, 1, 3)."""
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    values = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    if dense:
        ranked = number_rows(values, [order], "_rank")
    else:
        placed = in_order(values, [order])
        offsets = part_offsets(placed, {"_offset": F.sum("_rows")})
        before = Window.partitionBy(PART).orderBy(PLACE).rowsBetween(Window.unboundedPreceding, -1)
        ranked = placed.withColumn("_earlier", F.coalesce(F.sum("_rows").over(before), F.lit(0))) \
            .join(F.broadcast(offsets), PART) \
            .withColumn("_rank", F.col("_offset") + F.col("_earlier") + 1)
    ranked = ranked.select(F.col(value).alias("_ranked_value"), F.col("_rank").cast("int").alias(out))
    return df.join(ranked, F.col(value).eqNullSafe(F.col("_ranked_value"))).drop("_ranked_value")


def top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``; planned as a per-partition top-k merge."""
    return df.orderBy(*order).limit(n)


def concentration(grouped: DataFrame, measure: str, ns: list[int], tie_keys: list[str]) -> DataFrame:
    """Share of the total held by the top n groups for each n:
    columns top_n, groups, top_revenue (sum of the n largest), share_percent.
    Only the largest n rows leave the per-partition top-k merge."""
    order = [F.col(measure).desc(), *[F.col(k).asc_nulls_first() for k in tie_keys]]
    ranked = (grouped.orderBy(*order).limit(max(ns))
              .select(F.col(measure).alias("_m"), F.row_number().over(Window.orderBy(*order))
                      .alias("_pos")))
    sums = ranked.agg(*[F.coalesce(F.sum(F.when(F.col("_pos") <= n, F.col("_m"))), F.lit(0))
                        .alias(f"_top_{n}") for n in ns])
    rows = [F.struct(F.lit(n).alias("top_n"), F.col(f"_top_{n}").cast("decimal(38,2)")
                     .alias("top_revenue")) for n in ns]
    exploded = sums.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")
    totals = grouped.agg(F.struct(F.count(F.lit(1)).alias("groups"),
                                  F.sum(measure).alias("total"))).scalar()
    return exploded.select(
        "top_n", totals.getField("groups").cast("long").alias("groups"), "top_revenue",
        F.try_divide(F.col("top_revenue").cast("double") * F.lit(100.0),
                     totals.getField("total").cast("double")).alias("share_percent"))


def concentration_by(grouped: DataFrame, tags: list[str], measure: str,
                     wanted: dict[tuple, list[int]]) -> DataFrame:
    """Concentration of several sets of groups at once.

    ``tags`` name the set a row of ``grouped`` belongs to, and ``wanted`` lists the
    sizes n for each set.  Only the largest groups of a set pass the shuffle.
    Returns the tags, top_n, groups, top_value and share_percent; a set without
    groups has 0 groups and no share."""
    largest = max(n for ns in wanted.values() for n in ns)
    order = Window.partitionBy(*tags).orderBy(F.col(measure).desc())
    top = grouped.withColumn("_pos", F.row_number().over(order)).where(F.col("_pos") <= largest)
    per_set = grouped.groupBy(*tags).agg(F.count(F.lit(1)).alias("groups"),
                                         F.sum(measure).alias("_total"))
    rows = F.array(*[F.struct(*[F.lit(v).alias(t) for t, v in zip(tags, values)],
                              F.lit(n).alias("top_n")) for values, ns in wanted.items() for n in ns])
    targets = (grouped.sparkSession.range(1).select(F.explode(rows).alias("w")).select("w.*")
               .join(F.broadcast(per_set), tags, "left"))
    sums = top.join(F.broadcast(targets.select(*tags, "top_n")), tags) \
        .where(F.col("_pos") <= F.col("top_n")) \
        .groupBy(*tags, "top_n").agg(F.sum(measure).alias("_top"))
    top_value = F.coalesce(F.col("_top"), F.lit(0)).cast("decimal(38,2)")
    return targets.join(sums, [*tags, "top_n"], "left").select(
        *tags, F.col("top_n").cast("int"),
        F.coalesce(F.col("groups"), F.lit(0)).cast("long").alias("groups"),
        top_value.alias("top_value"),
        F.try_divide(top_value.cast("double") * F.lit(100.0),
                     F.col("_total").cast("double")).alias("share_percent"))
