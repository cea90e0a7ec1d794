"""Exact quantiles and medians computed across the cluster.

The values are first reduced to a histogram (value, count) with map-side
combining, sorted by range into partitions and written once.  The partitions'
counts then tell which of them hold the wanted positions, and only those are
looked through, so no task ever holds the whole column.  A q quantile of n values
interpolates linearly at position (n - 1) * q, counted from 0.

:func:`exact_quantiles_by` does the same for many groups at once (for example
several measures stacked in one column), sharing one histogram pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskflow.operators.ranking import PART, PLACE, in_order

_GROUP = "_group"


def exact_quantiles_by(df: DataFrame, group: str, column: str,
                       probs: dict[str, float]) -> DataFrame:
    """One row per group that has values: the group and a double column per
    entry of ``probs``.  NULL and NaN are left out."""
    hist = in_order(
        df.select(F.col(group).alias(_GROUP), F.col(column).cast("double").alias("_x"))
          .where(F.col("_x").isNotNull() & ~F.isnan("_x"))
          .groupBy(_GROUP, "_x").agg(F.count(F.lit(1)).alias("_n")), [F.col(_GROUP), F.col("_x")])
    whole = Window.partitionBy(_GROUP)
    earlier = whole.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    parts = hist.groupBy(_GROUP, PART).agg(F.sum("_n").alias("_in")).select(
        _GROUP, PART, "_in", F.coalesce(F.sum("_in").over(earlier), F.lit(0)).alias("_offset"),
        (F.sum("_in").over(whole) - 1).alias("_last"))
    wanted = {n: F.col("_last") * F.lit(q) for n, q in probs.items()}

    def covers(position: Column, start: Column, end: Column) -> Column:
        return (start <= position) & (position < end)

    def any_wanted(start: Column, end: Column) -> Column:
        found = F.lit(False)
        for at in wanted.values():
            found = found | covers(F.floor(at), start, end) | covers(F.ceil(at), start, end)
        return found

    parts = parts.where(any_wanted(F.col("_offset"), F.col("_offset") + F.col("_in")))
    running = Window.partitionBy("_of", "_part_of").orderBy(PLACE).rowsBetween(
        Window.unboundedPreceding, 0)
    spans = parts.join(hist.select(F.col(_GROUP).alias("_of"), F.col(PART).alias("_part_of"), PLACE,
                                   "_x", "_n"),
                       F.col(_GROUP).eqNullSafe(F.col("_of")) & (F.col(PART) == F.col("_part_of"))) \
        .withColumn("_end", F.col("_offset") + F.sum("_n").over(running)) \
        .withColumn("_start", F.col("_end") - F.col("_n"))

    def value_at(position: Column) -> Column:
        return F.max(F.when(covers(position, F.col("_start"), F.col("_end")), F.col("_x")))

    picked = spans.where(any_wanted(F.col("_start"), F.col("_end"))).groupBy(_GROUP).agg(
        *[value_at(F.floor(at)).alias(f"_lo_{n}") for n, at in wanted.items()],
        *[value_at(F.ceil(at)).alias(f"_hi_{n}") for n, at in wanted.items()],
        *[F.max(at - F.floor(at)).alias(f"_between_{n}") for n, at in wanted.items()])
    return picked.select(F.col(_GROUP).alias(group), *[
        (F.col(f"_lo_{n}") + (F.col(f"_hi_{n}") - F.col(f"_lo_{n}")) * F.col(f"_between_{n}")).alias(n)
        for n in probs])


def exact_quantiles(df: DataFrame, column: str, probs: dict[str, float]) -> DataFrame:
    """One row with a double column per entry of ``probs`` (NULL when empty)."""
    grouped = exact_quantiles_by(df.withColumn("_one", F.lit(1)), "_one", column, probs)
    return grouped.groupBy().agg(*[F.max(n).alias(n) for n in probs])


def median_of(df: DataFrame, column: str) -> Column:
    """Exact interpolated median of a column, as a scalar subquery."""
    return exact_quantiles(df, column, {"median": 0.5}).scalar()


def stacked(df: DataFrame, columns: dict[str, Column | str] | list[str]) -> DataFrame:
    """Several measures under one another: their ``name`` and value ``x``."""
    columns = columns if isinstance(columns, dict) else dict(zip(columns, columns))
    pairs = F.array(*[F.struct(F.lit(name).alias("name"),
                               (F.col(c) if isinstance(c, str) else c).cast("double").alias("x"))
                      for name, c in columns.items()])
    return df.select(F.explode(pairs).alias("p")).select("p.name", "p.x")


def medians_of(df: DataFrame, columns: dict[str, Column | str]) -> dict[str, Column]:
    """Exact medians of several columns (NULLs ignored) from one pass of the
    grouped kernel; each returned Column reads one shared scalar subquery."""
    medians = exact_quantiles_by(stacked(df, columns), "name", "x", {"median": 0.5})
    row = medians.groupBy().agg(*[F.max(F.when(F.col("name") == name, F.col("median")))
                                  .alias(name) for name in columns])
    shared = row.select(F.struct(*columns)).scalar()
    return {name: shared.getField(name) for name in columns}
