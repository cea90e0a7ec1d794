"""Checks of the reports that have no SQL statement: brute force with pandas or
NumPy, and consistency with reports that do."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from caskflow.functions import STRICT, with_product_key
from caskflow.plans import marts, quality, rules, sales, views
from caskflow.plans.data import RetailData


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return RetailData(spark, f"{data_root}/odd")


def test_approximate_quantiles_stay_within_rank_error(spark, odd):
    approx = {r["measure"]: r for r in sales.sales_distribution_approx(odd.sales).collect()}
    frame = odd.sales.select(*sales.DISTRIBUTION_MEASURES).toPandas().astype(float)
    for measure in sales.DISTRIBUTION_MEASURES:
        values = np.sort(frame[measure].dropna().to_numpy())
        n = len(values)
        for name, q in sales.QUANTILES.items():
            got = approx[measure][name]
            lo, hi = np.searchsorted(values, got, "left"), np.searchsorted(values, got, "right")
            assert lo < hi, "an approximate quantile is a value of the column"
            target = q * n
            assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_table_profile_matches_pandas(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/purchase_lines.parquet")
    profile = {r["column_name"]: r for r in quality.table_profile({"purchase_lines": raw}).collect()}
    frame = raw.toPandas()
    duplicates = len(frame) - len(frame.drop_duplicates())
    for position, column in enumerate(raw.columns, start=1):
        row = profile[column]
        assert row["column_position"] == position
        assert row["null_count"] == int(frame[column].isna().sum())
        assert row["row_count"] == len(frame) and row["duplicate_rows"] == duplicates


def test_product_mart_conserves_totals_and_keys(spark, odd):
    mart = marts.product_intelligence(odd.products, odd.sales, odd.purchases, odd.begin_inventory,
                                      odd.end_inventory)
    assert mart.count() == mart.select("product_key").distinct().count()
    totals = mart.agg(F.sum("sales_revenue"), F.sum("purchase_quantity"),
                      F.sum("end_inventory_quantity")).first()
    assert totals[0] == odd.sales.agg(F.sum("sales_dollars")).first()[0]
    assert totals[1] == odd.purchases.agg(F.sum("quantity")).first()[0]
    assert totals[2] == odd.end_inventory.agg(F.sum("on_hand")).first()[0]
    segments = {r[0] for r in mart.select("product_segment").distinct().collect()}
    assert segments <= {"High Sales / High Purchase", "High Sales / Lower Purchase",
                        "Lower Sales / High Purchase", "Lower Sales / Lower Purchase"}


def test_inventory_mart_agrees_with_risk_view_and_invariants(spark, odd):
    facts = rules.strict_product_facts(odd.products, odd.sales, odd.purchases,
                                       odd.begin_inventory, odd.end_inventory)
    mart = rules.inventory_intelligence(facts)
    assert len(mart.columns) == 34
    risk = rules.inventory_risk_categories(facts)
    left = mart.select(F.col("product_key").alias("strict_key"), "risk_category",
                       F.col("risk_signal_count").cast("int").alias("risk_count"))
    assert left.exceptAll(risk.select("strict_key", "risk_category", "risk_count")).count() == 0
    checks = quality.mart_invariants(mart).collect()
    assert all(r["passed"] for r in checks), [r for r in checks if not r["passed"]]


def test_feed_order_columns_and_priority_counts(spark, odd):
    facts = rules.strict_product_facts(odd.products, odd.sales, odd.purchases,
                                       odd.begin_inventory, odd.end_inventory)
    feed = rules.recommendation_feed(rules.business_recommendations(
        rules.business_opportunities(rules.inventory_intelligence(facts))))
    assert feed.columns == rules.FEED_COLUMNS
    rows = feed.collect()
    keys = [(-r["recommendation_priority_score"], -float(r["sales_revenue"])) for r in rows]
    assert keys == sorted(keys)
    counts = rules.priority_counts(feed).collect()
    assert sum(r["products"] for r in counts) == len(rows)
    assert all(r["recommendation"] and r["recommended_action"] for r in rows)


def test_vendor_advice_covers_every_product_sold(spark, odd):
    facts = rules.strict_product_facts(odd.products, odd.sales, odd.purchases,
                                       odd.begin_inventory, odd.end_inventory)
    feed = rules.recommendation_feed(rules.business_recommendations(
        rules.business_opportunities(rules.inventory_intelligence(facts))))
    number = odd.sales.groupBy("vendor_number").agg(F.sum("sales_dollars").alias("r")) \
        .orderBy(F.col("r").desc()).first()["vendor_number"]
    # A re-cased spelling of a product sold, and the same product again.
    line = odd.sales.where((F.col("vendor_number") == number) & F.col("description").isNotNull()).limit(1)
    sales = odd.sales.unionByName(line.withColumn("description", F.lower("description")))
    advice = views.vendor_recommendations(sales, feed, number).collect()
    sold = with_product_key(odd.sales.where(F.col("vendor_number") == number), "key", STRICT)
    assert sorted(r.product_key for r in advice) == sorted(
        r.key for r in sold.select("key").distinct().collect())
    assert all(r.recommendation for r in advice)
