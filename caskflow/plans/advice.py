"""Advice to stores, and how good past advice was."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskflow.functions import STRICT, qty_sum, with_product_key
from caskflow.operators import materialize
from caskflow.plans.data import RetailData
from caskflow.plans.marts import save_mart
from caskflow.plans.rules import inventory_risk_categories, opportunity_recommendations, strict_product_facts
from caskflow.plans.sales import PRODUCT
from caskflow.plans.sql_prelude import strict_key_sql, with_loaded_tables

# Numbers in one matrix of a task: stores by stores, or products by stores.
CELLS = 1 << 22


def _whole_keys(products: DataFrame) -> DataFrame:
    """Rows with the product key, without those whose key lacks a part."""
    keyed = with_product_key(products, "product_key", STRICT, placeholders=False, size_out="_size")
    return keyed.where(F.col("product_key").isNotNull() & (F.col("_size") != "")
                       & ~F.col("product_key").rlike(r"^[^|]*\|\|")).drop("_size")


def assortment_recommendations(sales: DataFrame, closing: DataFrame, n: int = 10) -> DataFrame:
    """For each store the ``n`` products that it neither sells nor stocks but that
    stores with similar sales do best with.

    Two stores are as similar as the cosine of their revenue per product.  A product
    scores the sum, over the other stores, of similarity times its share of that
    store's revenue.  One row per product holds the stores that know it, so neither
    pairs of stores nor scores of single products are ever rows to shuffle: tasks
    multiply blocks of products and return sums and the best products only."""
    spellings = sales.groupBy("store_number", *PRODUCT).agg(F.sum("sales_dollars").alias("revenue"))
    stocked = closing.select("store_number", *PRODUCT).distinct().withColumn("revenue", F.lit(None).cast("decimal(38,2)"))
    products = materialize(
        _whole_keys(spellings.unionByName(stocked)).groupBy("product_key", "store_number").agg(
            F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"))
        .groupBy("product_key").agg(F.sort_array(F.collect_list(F.struct("store_number", "revenue"))).alias("known")))
    stores = products.select(F.inline("known")).groupBy("store_number").agg(
        F.sum("revenue").alias("total"), F.sqrt(F.sum(F.col("revenue") ** 2)).alias("length")).where(
        "total > 0").orderBy("store_number").toArrow()
    number, total, length = (np.array(stores.column(c)) for c in ("store_number", "total", "length"))
    width = max(1, CELLS // max(len(number), 1))
    scores = [_best_products(products, number, total, length, slice(first, first + width), n)
              for first in range(0, max(len(number), 1), width)]
    best = Window.partitionBy("store_number").orderBy(F.desc("score"), "product_key")
    return reduce(DataFrame.unionByName, scores).withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= n).select("store_number", "rank", "product_key", "score")


def _blocks(batches: Iterator[pa.RecordBatch], number: np.ndarray):
    """Blocks of products, by key, as (keys, product, store, revenue): one entry for
    each of the stores ``number`` that knows a product, with positions for both."""
    for batch in batches:
        for first in range(0, batch.num_rows, max(1, CELLS // max(len(number), 1))):
            block = batch.slice(first, max(1, CELLS // max(len(number), 1)))
            block = block.take(pc.sort_indices(block.column("product_key")))
            known = block.column("known")
            product = np.repeat(np.arange(len(known)), np.array(pc.list_value_length(known)))
            store, revenue = (np.array(x) for x in known.flatten().flatten())
            at = np.minimum(np.searchsorted(number, store), len(number) - 1)
            taking_part = number[at] == store
            yield block.column("product_key"), product[taking_part], at[taking_part], revenue[taking_part]


def _best_products(products: DataFrame, number: np.ndarray, total: np.ndarray, length: np.ndarray,
                   part: slice, n: int) -> DataFrame:
    """(store_number, product_key, score): for the stores ``number[part]``, rows that
    hold the ``n`` best products that each does not know."""
    schema, sc = "store_number long, product_key string, score double", products.sparkSession.sparkContext
    if not len(number):
        return products.sparkSession.createDataFrame([], schema)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(number[part]), len(number)))
        for keys, product, store, revenue in _blocks(batches, number):
            parts = np.zeros((len(keys), len(number)))
            parts[product, store] = revenue / length[store]
            sums += parts[:, part].T @ parts
        row, other = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(other), pa.array(sums[row, other])],
                                         names=["row", "other", "similarity"])

    found = products.mapInArrow(multiply, "row long, other long, similarity double").groupBy("row", "other").agg(
        F.sum("similarity").alias("similarity")).toArrow()
    row, other = (np.array(found.column(c)) for c in ("row", "other"))
    alike = np.zeros((len(number), len(number[part])))
    alike[other, row] = np.array(found.column("similarity"))
    shared = sc.broadcast(alike)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alike, targets = shared.value, number[part]
        for keys, product, store, revenue in _blocks(batches, number):
            count = np.bincount(product, minlength=len(keys))
            first, order = np.cumsum(count) - count, np.argsort(-count, kind="stable")
            scores = np.zeros((len(keys), len(targets)))
            # Every product adds its stores in the same order, so equal ones tie exactly.
            for k in range(count.max(initial=0)):
                rows = order[:np.count_nonzero(count > k)]
                at = first[rows] + k
                scores[rows] += alike[store[at]] * (revenue[at] / total[store[at]])[:, None]
            inside = (store >= part.start) & (store < part.stop)
            scores[product[inside], store[inside] - part.start] = 0
            best = np.argsort(-scores, axis=0, kind="stable")[:n]
            value = np.take_along_axis(scores, best, axis=0)
            rank, target = np.nonzero(value > 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(targets[target]), keys.take(pa.array(best[rank, target])), pa.array(value[rank, target])],
                names=["store_number", "product_key", "score"])

    return products.mapInArrow(score, schema)


def book_stock(opening: DataFrame, purchases: DataFrame, sales: DataFrame, day: date) -> DataFrame:
    """The opening rows with the stock they should hold at the end of ``day``: units
    received since the count are added and units sold taken off, down to 0."""
    moves = purchases.select("inventory_id", F.col("receiving_date").alias("_day"), F.col("quantity").alias("_units")) \
        .unionByName(sales.select("inventory_id", F.col("sales_date").alias("_day"),
                                  (-F.col("sales_quantity")).alias("_units"))) \
        .where(F.col("_day") <= F.lit(day)).groupBy("inventory_id", "_day").agg(F.sum("_units").alias("_units"))
    since = opening.select("inventory_id", "snapshot_date").distinct().join(moves, "inventory_id").where(
        F.col("_day") >= F.col("snapshot_date")).groupBy("inventory_id", "snapshot_date").agg(
        F.sum("_units").alias("_units"))
    stock = F.greatest(F.col("on_hand") + F.coalesce("_units", F.lit(0)), F.lit(0)).cast("long")
    return opening.join(since, ["inventory_id", "snapshot_date"], "left").withColumn("on_hand", stock).select(
        *opening.columns)


def recommendation_backtest(master: DataFrame, sales: DataFrame, purchases: DataFrame, opening: DataFrame,
                            cutoff: date = date(2024, 6, 30), window_days: int = 90) -> DataFrame:
    """The advice that was due on a past day, with each product's units in the
    ``window_days`` before and after it.  Nothing after ``cutoff`` reaches the advice."""
    past_sales = sales.where(F.col("sales_date") <= F.lit(cutoff))
    past_purchases = purchases.where(F.col("receiving_date") <= F.lit(cutoff))
    advice = opportunity_recommendations(inventory_risk_categories(strict_product_facts(
        master, past_sales, past_purchases, opening, book_stock(opening, past_purchases, past_sales, cutoff))))
    days = F.datediff("sales_date", F.lit(cutoff))
    around = sales.where(days.between(1 - window_days, window_days)).groupBy(*PRODUCT).agg(
        F.sum(F.when(days <= 0, F.col("sales_quantity"))).alias("before"),
        F.sum(F.when(days > 0, F.col("sales_quantity"))).alias("after"))
    units = with_product_key(around, "strict_key", STRICT).groupBy("strict_key").agg(
        qty_sum("before").alias("units_before"), qty_sum("after").alias("units_after"))
    return advice.select("strict_key", "recommendation_category", "recommendation_priority").join(
        units, "strict_key", "left").fillna(0, ["units_before", "units_after"])


def backtest_by_category(backtest: DataFrame) -> DataFrame:
    """Products and their units before and after, per recommendation category."""
    return backtest.groupBy("recommendation_category").agg(
        F.count(F.lit(1)).alias("products"), F.sum("units_before").alias("units_before"),
        F.sum("units_after").alias("units_after"))


# Reference SQL (DuckDB): similarities by pairs of stores, scores by pairs of store and product.
ASSORTMENT_RECOMMENDATIONS_SQL = with_loaded_tables(f"""
, keyed AS (SELECT store_number, {strict_key_sql('brand', 'description', 'size')} AS k, sales_dollars AS d, true AS sold
            FROM sales UNION ALL
            SELECT store_number, {strict_key_sql('brand', 'description', 'size')}, NULL, false FROM end_inventory),
whole AS (SELECT * FROM keyed WHERE k NOT LIKE '%MISSING%'),
r AS (SELECT store_number AS s, k, CAST(SUM(d) AS DOUBLE) AS v FROM whole WHERE sold GROUP BY 1, 2),
t AS (SELECT s, SUM(v) AS total, SQRT(SUM(v * v)) AS length FROM r GROUP BY 1 HAVING SUM(v) > 0),
x AS (SELECT s, k, v / length AS u, v / total AS share FROM r JOIN t USING (s)),
sim AS (SELECT a.s AS s, b.s AS o, SUM(a.u * b.u) AS c FROM x a JOIN x b ON a.k = b.k AND a.s <> b.s GROUP BY 1, 2),
score AS (SELECT sim.s, x.k, SUM(c * share) AS score FROM sim JOIN x ON x.s = sim.o GROUP BY 1, 2)
SELECT s, CAST(ROW_NUMBER() OVER (PARTITION BY s ORDER BY score DESC, k) AS INT) AS rank, k, score FROM score
WHERE score > 0 AND NOT EXISTS (SELECT 1 FROM whole WHERE store_number = s AND whole.k = score.k)
QUALIFY rank <= 10""")


# Jobs over a folder of raw exports.

def assortment_recommendations_from_raw(spark, raw_dir):
    data = RetailData(spark, raw_dir)
    return assortment_recommendations(data.sales, data.end_inventory)


def recommendation_backtest_from_raw(spark, raw_dir):
    """The backtest; its sums per category are saved beside it."""
    data = RetailData(spark, raw_dir)
    found = save_mart(spark, raw_dir, "recommendation_backtest", recommendation_backtest(
        data.products, data.sales, data.purchases, data.begin_inventory))
    save_mart(spark, raw_dir, "recommendation_backtest_by_category", backtest_by_category(found))
    return found
