"""Grouping kernels shared by the reports.

``summarise`` groups one fact table.  ``align`` compares several tables on the
same grain: it stacks their measures with ``unionByName`` and runs a single
``groupBy``, so each side is combined map-side before one shuffle, NULL keys
match NULL keys, and a side without the key counts zero.  Grand totals enter
the row expressions as scalar subqueries, which Spark runs once and inlines
as a constant, so no cross join or single-partition window is needed."""

from __future__ import annotations

import uuid
from functools import reduce
from weakref import WeakValueDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskflow.functions.numbers import MONEY, money_sum, pct, qty_sum
from caskflow.session import shared_dir

LONG = "long"


def materialize(df: DataFrame, bucket_by: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read
    it back, cutting its lineage.

    Used where one intermediate feeds several global statistics (medians,
    quantiles) and the final projection, so it is computed a single time and
    a lost executor re-reads files instead of recomputing the plan.

    ``bucket_by`` names a column that later joins use.  The files are then laid
    out by it, as a table of the session, so those joins do not shuffle them."""
    spark, name = df.sparkSession, uuid.uuid4().hex
    path = f"{shared_dir(spark)}/caskflow-intermediate/{name}"
    if bucket_by is None:
        df.write.parquet(path)
        written = spark.read.parquet(path)
    else:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        df.write.bucketBy(buckets, bucket_by).format("parquet").option("path", path).saveAsTable(
            _table(path))
        written = spark.table(_table(path))
    _WRITTEN.append(path)
    _FRAMES[path] = written
    return written


def _table(path: str) -> str:
    return f"caskflow_{path.rsplit('/', 1)[-1]}"


_WRITTEN: list[str] = []
_FRAMES: WeakValueDictionary[str, DataFrame] = WeakValueDictionary()


def drop_intermediates(spark) -> int:
    """Delete the intermediate folders :func:`materialize` wrote in this
    process, and nothing else.  Call it when the DataFrames built on them are
    no longer needed; returns how many folders were removed."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _WRITTEN:
        written = _WRITTEN.pop()
        spark.sql(f"DROP TABLE IF EXISTS {_table(written)}")
        path = jvm.org.apache.hadoop.fs.Path(written)
        if path.getFileSystem(conf).delete(path, True):
            removed += 1
    return removed


def drop_intermediate(df: DataFrame) -> None:
    """Delete the folder behind one result of :func:`materialize`."""
    spark = df.sparkSession
    path = next((p for p in _WRITTEN if df is _FRAMES.get(p)), None)
    if path:
        _WRITTEN.remove(path)
        _FRAMES.pop(path)
        spark.sql(f"DROP TABLE IF EXISTS {_table(path)}")
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def summarise(df: DataFrame, keys: list[str], measures: dict[str, Column]) -> DataFrame:
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in measures.items()])


def align(sides: list[tuple[DataFrame, dict[str, Column | str]]], keys: list[str],
          kinds: dict[str, str], flags: list[str] | None = None) -> DataFrame:
    """Zero-filled sums of each side's measures per key.

    ``sides`` pairs a DataFrame with ``{output: source column}``; ``kinds`` maps
    each output to ``long`` or ``money``.  ``flags`` names one presence flag per
    side, true when that side holds the key."""
    flags = flags or []
    parts = []
    for index, (df, mapping) in enumerate(sides):
        cols = [F.col(k) for k in keys]
        for name, kind in kinds.items():
            dtype = LONG if kind == LONG else MONEY
            source = mapping.get(name)
            if source is None:
                cols.append(F.lit(None).cast(dtype).alias(name))
            else:
                src = F.col(source) if isinstance(source, str) else source
                cols.append(src.cast(dtype).alias(name))
        cols += [F.lit(i == index).alias(flag) for i, flag in enumerate(flags)]
        parts.append(df.select(*cols))
    stacked = reduce(lambda a, b: a.unionByName(b), parts)
    aggs = [(qty_sum(n) if kind == LONG else money_sum(n)).alias(n) for n, kind in kinds.items()]
    aggs += [F.max(flag).alias(flag) for flag in flags]
    return stacked.groupBy(*keys).agg(*aggs)


class Totals:
    """Grand totals of several columns of one DataFrame, fetched by a single
    scalar subquery.  Because the subquery aggregates every column the main
    plan also reads, adaptive execution reuses the main plan's shuffle for it
    instead of scanning the inputs again."""

    def __init__(self, df: DataFrame, columns: list[str]):
        self.columns = list(dict.fromkeys(columns))
        self._row = df.agg(F.struct(*[F.sum(c).alias(c) for c in self.columns])).scalar()

    def __getitem__(self, column: str) -> Column:
        return self._row.getField(column)

    def share(self, column: str) -> Column:
        """100 * value / total; NULL when the total is 0."""
        return pct(F.col(column), self[column])


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if f.dataType.typeName() in ("long", "integer", "decimal", "double")]


def grand_totals(df: DataFrame) -> Totals:
    """Totals of every numeric column of ``df``."""
    return Totals(df, numeric_columns(df))


def grand_total(df: DataFrame, column: str) -> Column:
    """The column's total over ``df``, as a scalar subquery."""
    return Totals(df, [column])[column]


def share_of_total(df: DataFrame, measure: str, out: str | None = None) -> DataFrame:
    """Add 100 * value / grand total of ``measure`` (NULL when the total is 0)."""
    return with_shares(df, {out or f"{measure}_share": measure})


def label_counts(df: DataFrame, label: Column | str, out: str = "rows") -> DataFrame:
    """Rows per label (or per any derived value, such as the sign of a balance)."""
    col = F.col(label) if isinstance(label, str) else label
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(out))


def with_shares(df: DataFrame, shares: dict[str, str]) -> DataFrame:
    """Add ``{share column: measure}`` shares of the grand total."""
    totals = Totals(df, list(shares.values()))
    return df.select("*", *[totals.share(m).alias(n) for n, m in shares.items()])


def sales_sums() -> dict[str, Column]:
    return {"sales_quantity": qty_sum("sales_quantity"),
            "sales_revenue": money_sum("sales_dollars")}


def purchase_sums() -> dict[str, Column]:
    return {"purchase_quantity": qty_sum("quantity"),
            "purchase_spending": money_sum("dollars")}


SALES_SIDE = {"sales_quantity": "sales_quantity", "sales_revenue": "sales_dollars"}
PURCHASE_SIDE = {"purchase_quantity": "quantity", "purchase_spending": "dollars"}
SALES_PURCHASE_KINDS = {"sales_quantity": LONG, "sales_revenue": "money",
                        "purchase_quantity": LONG, "purchase_spending": "money"}


def sales_against_purchases(sales: DataFrame, purchases: DataFrame,
                            keys: list[str]) -> DataFrame:
    """The four zero-filled sums per key over sales and purchases."""
    return align([(sales, SALES_SIDE), (purchases, PURCHASE_SIDE)], keys, SALES_PURCHASE_KINDS)
