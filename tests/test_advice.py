"""Advice to stores, the backtest of past advice, and restated sales."""

import datetime

from pyspark.sql import functions as F

from caskflow.plans import advice
from caskflow.plans.data import RetailData
from caskflow.sources import SALES, clean

CUTOFF = datetime.date(2024, 6, 30)


def test_backtest_never_sees_later_rows(spark, data_root):
    data = RetailData(spark, f"{data_root}/odd")
    later = F.col("sales_date") > F.lit(CUTOFF)
    changed = data.sales.withColumn("sales_quantity", F.when(later, F.lit(500)).otherwise(F.col("sales_quantity"))) \
        .withColumn("brand", F.when(later & (F.col("brand") % 2 == 0), F.lit(1)).otherwise(F.col("brand")))
    found, after_change = ({r.strict_key: r for r in advice.recommendation_backtest(
        data.products, sales, data.purchases, data.begin_inventory).collect()} for sales in (data.sales, changed))
    known = lambda rows: {k: (r.recommendation_category, r.recommendation_priority, r.units_before) for k, r in rows.items()}
    assert known(found) == known(after_change)
    assert sum(r.units_after for r in found.values()) > 0
    by_category = advice.backtest_by_category(spark.createDataFrame(list(found.values()))).collect()
    assert sum(r.products for r in by_category) == len(found)


def test_book_stock_adds_and_takes_off_units_since_the_count(spark):
    day = lambda d: datetime.date(2024, 1, d)
    opening = spark.createDataFrame([("a", 5, day(1)), ("b", 1, day(1)), ("c", 2, day(1))],
                                    "inventory_id string, on_hand long, snapshot_date date")
    bought = spark.createDataFrame([("a", day(3), 4), ("a", day(9), 100), ("x", day(2), 1)],
                                   "inventory_id string, receiving_date date, quantity long")
    sold = spark.createDataFrame([("a", day(2), 1), ("b", day(2), 3), ("b", datetime.date(2023, 12, 31), 9)],
                                 "inventory_id string, sales_date date, sales_quantity long")
    found = advice.book_stock(opening, bought, sold, day(5))
    assert {r.inventory_id: r.on_hand for r in found.collect()} == {"a": 8, "b": 0, "c": 2}


def test_assortment_scores_are_summed_without_joining_stores_to_products(spark, monkeypatch):
    sold = {(1, "a"): 6, (1, "b"): 2, (2, "a"): 3, (2, "c"): 4, (2, "d"): 4, (3, "b"): 5, (3, "d"): 1, (3, "e"): 2, (4, "f"): 0}
    product = "store_number long, brand long, description string, size string"
    sales = spark.createDataFrame([(s, 1, p, "1L", v) for (s, p), v in sold.items()], f"{product}, d int").select(
        "store_number", "brand", "description", "size", F.col("d").cast("decimal(18,2)").alias("sales_dollars"))
    closing = spark.createDataFrame([(1, 1, "e", "1L"), (4, 1, "a", "1L")], product)
    # Three stores sell; similarities of two at a time fit this limit.
    monkeypatch.setattr(advice, "CELLS", 6)
    found = advice.assortment_recommendations(sales, closing, 2)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()

    stores, products = (1, 2, 3), "abcdef"
    value = lambda s, p: sold.get((s, p), 0)
    length = lambda s: sum(value(s, p) ** 2 for p in products) ** 0.5
    alike = lambda s, o: sum(value(s, p) * value(o, p) for p in products) / length(s) / length(o)
    expected = {}
    for s in stores:
        scores = [(-sum(alike(s, o) * value(o, p) / sum(value(o, q) for q in products) for o in stores if o != s), p)
                  for p in products if (s, p) not in sold and (s, p) != (1, "e")]
        expected.update({(s, rank): (p.upper(), -score) for rank, (score, p) in
                         enumerate(sorted(x for x in scores if x[0] < 0)[:2], 1)})
    rows = {(r.store_number, r["rank"]): (r.product_key.split("|")[1].upper(), r.score) for r in found.collect()}
    assert {k: v[0] for k, v in rows.items()} == {k: v[0] for k, v in expected.items()}
    assert all(abs(rows[k][1] - expected[k][1]) < 1e-12 for k in rows)
