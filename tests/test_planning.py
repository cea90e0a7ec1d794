"""Planning reports, leader lists and the dashboard refresh on stored tables."""

import datetime

import pytest
from pyspark.sql import functions as F

from caskflow.plans import dashboard, leaders, marts, planning
from caskflow.plans.data import RetailData

SALE = "brand long, description string, size string, sales_quantity long, sales_date date"


def _sales(spark, units):
    """Made-up monthly sales: {(brand, month): units} in 2024."""
    return spark.createDataFrame([(b, "Oak", "1L", n, datetime.date(2024, m, 5)) for (b, m), n in units.items()], SALE)


def test_last_month_never_reaches_its_own_forecast(spark):
    units = {(b, m): 10 * b + m for b in (1, 2, 3) for m in range(1, 6)} | {(4, 5): 7}
    before = {r.product_key: r for r in planning.product_demand_forecast(_sales(spark, units)).collect()}
    changed = {k: n * 100 if k[1] == 5 else n for k, n in units.items()}
    after = {r.product_key: r for r in planning.product_demand_forecast(_sales(spark, changed)).collect()}
    assert {k: r.backtest_units for k, r in before.items()} == {k: r.backtest_units for k, r in after.items()}
    assert before["4|OAK|1000ml"].backtest_units is None and before["4|OAK|1000ml"].last_month_units == 7
    assert all(r.forecast_units >= 0 for r in after.values())


def test_demand_forecast_of_no_sales_is_empty(spark):
    assert planning.product_demand_forecast(spark.createDataFrame([], SALE)).collect() == []


def test_demand_forecast_beats_one_constant(spark, data_root):
    forecast = planning.product_demand_forecast(RetailData(spark, f"{data_root}/sf0.01").sales)
    tested = forecast.where("backtest_units is not null")
    rmse = planning.demand_test_error(forecast).first().rmse
    # No constant has a smaller error than the standard deviation.
    assert rmse < tested.agg(F.stddev_pop("last_month_units")).first()[0]


def test_price_leaders_share_a_short_list_and_break_ties_by_number(spark):
    rows = [(3, "C", 2.0, 1, 1), (1, "A", 2.0, 1, 1), (2, "B", None, 1, 1)]
    prices = spark.createDataFrame(rows, "vendor_number long, vendor_name string, weighted_price double, "
                                         "distinct_descriptions long, purchase_spending long")
    found = leaders.purchase_price_leaders(prices).orderBy("side", "rank").collect()
    assert [(r.side, r["rank"], r.vendor_number) for r in found] == [
        ("highest", 1, 1), ("highest", 2, 3), ("lowest", 1, 1), ("lowest", 2, 3)]


def test_refresh_publishes_all_marts_and_counts_the_upload_once(spark, data_root):
    raw_dir = f"{data_root}/odd"
    first = dashboard.refresh_dashboard_from_raw(spark, raw_dir).collect()
    assert sorted(map(tuple, first), key=str) == sorted(
        map(tuple, dashboard.refresh_dashboard_from_raw(spark, raw_dir).collect()), key=str)
    data = RetailData(spark, raw_dir)
    upload = dashboard.clean(data.raw("sales_upload"), dashboard.SALES, 1)
    total = sum(df.agg(F.sum("sales_dollars")).first()[0] for df in (
        data.sales, dashboard.valid_rows(upload, dashboard.SALES)))
    assert {r.sales_revenue for r in first if r.mart != "sales_forecast"} == {total}
    assert len(first) == 11


def test_marts_from_sums_equal_marts_from_all_lines(spark):
    attributes = "brand long, description string, size string, volume string, classification string"
    keys = f"store_number long, vendor_number long, vendor_name string, {attributes}"
    row = lambda store, brand, *sums: (store, 7, None, brand, f"wine {brand}", "750mL", None, "1", *sums)
    lines = [row(s, b, q, d) for s in (1, 2, None) for b in (5, 6) for q, d in ((3, 4.25), (None, 1.5), (2, None))]
    sales = spark.createDataFrame(lines, f"{keys}, sales_quantity long, sales_dollars double").withColumn(
        "sales_dollars", F.col("sales_dollars").cast("decimal(18,2)"))
    bought = sales.where("brand = 5").withColumnsRenamed({"sales_quantity": "quantity", "sales_dollars": "dollars"})
    facts = (dashboard.mart_sums(sales, "sales_quantity", "sales_dollars"),
             dashboard.mart_sums(bought, "quantity", "dollars"))
    assert [f.count() for f in facts] == [6, 3]
    for mart in (marts.vendor_intelligence, marts.store_intelligence, marts.store_product_intelligence):
        assert sorted(map(str, mart(*facts).collect())) == sorted(map(str, mart(sales, bought).collect()))
