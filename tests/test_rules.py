"""Hand-made cases for the rules: product keys, quadrants, ranks, outliers,
trend line, masters and the opportunity rule chain."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caskflow.functions import LOOSE, STRICT, loose_key, strict_key, with_product_key
from caskflow.plans import comparisons, forecast, masters, rules, sales
from caskflow.plans.loads import accepted_invoices, rejected_invoices

SIZES = [("1.75L", "1750ml", "1750ml"), ("1.75 L", "1750ml", "1750ml"),
         ("1750 mL", "1750ml", "1750ml"), ("Liter", "1000ml", "liter"),
         ("186.5mL", "186ml", "186.5ml"), (".5L", "500ml", ".5l"),
         ("50mL 4 Pk", "50ml 4 pk", "50ml4pk"), (None, "__MISSING_SIZE__", "__MISSING_SIZE__"),
         ("   ", "__MISSING_SIZE__", "__MISSING_SIZE__")]


@pytest.mark.parametrize("size,loose,strict", SIZES)
def test_size_profiles(spark, size, loose, strict):
    df = spark.createDataFrame([(1, "x", size)], "brand long, description string, size string")
    keyed = with_product_key(with_product_key(df, "lk", LOOSE), "sk", STRICT).first()
    assert keyed["lk"] == f"1|x|{loose}"
    assert keyed["sk"] == f"1|X|{strict}"
    row = df.select(loose_key(F.col("brand"), F.col("description"), F.col("size")).alias("l"),
                    strict_key(F.col("brand"), F.col("description"), F.col("size")).alias("s")).first()
    assert (row["l"], row["s"]) == (keyed["lk"], keyed["sk"])


@pytest.mark.parametrize("description,loose,strict", [
    ("Ann's Red-Blend", "ann s red blend", "ANN'S RED-BLEND"),
    ("!!!", "__MISSING_DESCRIPTION__", "!!!"),
    ("  Old  Oak   Vodka ", "old oak vodka", "OLD OAK VODKA"),
    (None, "__MISSING_DESCRIPTION__", "__MISSING_DESCRIPTION__")])
def test_description_profiles(spark, description, loose, strict):
    df = spark.createDataFrame([(None, description, "750mL")],
                               "brand long, description string, size string")
    keyed = with_product_key(with_product_key(df, "lk", LOOSE), "sk", STRICT).first()
    assert keyed["lk"] == f"__MISSING_BRAND__|{loose}|750ml"
    assert keyed["sk"] == f"__MISSING_BRAND__|{strict}|750ml"


def _sales(spark, rows):
    schema = ("store_number long, brand long, description string, size string, "
              "vendor_number long, vendor_name string, classification string, "
              "sales_quantity long, sales_dollars decimal(18,2), sales_date date, "
              "inventory_id string")
    return spark.createDataFrame(rows, schema)


def _purchases(spark, rows):
    schema = ("store_number long, brand long, description string, size string, "
              "vendor_number long, vendor_name string, classification string, "
              "quantity long, dollars decimal(18,2), po_date date")
    return spark.createDataFrame(rows, schema)


def test_ranks_with_ties(spark):
    day = dt.date(2024, 1, 1)
    rows = [(s, 1, "a", "b", 1, "v", "1", 1, Decimal(r), day, f"{s}_x_1")
            for s, r in [(1, "30"), (2, "30"), (3, "10")]]
    out = {r["store_number"]: r for r in sales.store_quantity_revenue(_sales(spark, rows)).collect()}
    assert [out[s]["revenue_rank"] for s in (1, 2, 3)] == [1, 1, 3]
    dense = {r["store_number"]: r["revenue_rank"]
             for r in sales.store_sales_contribution(_sales(spark, rows)).collect()}
    assert [dense[s] for s in (1, 2, 3)] == [1, 1, 2]


def test_median_quadrant_and_zero_fill(spark):
    day = dt.date(2024, 1, 1)
    sold = [(s, 1, "a", "b", 1, "v", "1", 1, Decimal(r), day, "i") for s, r in
            [(1, "10"), (2, "20"), (3, "30")]]
    bought = [(4, 1, "a", "b", 1, "v", "1", 5, Decimal("7"), day)]
    seg = {r["store_number"]: r["segment"] for r in comparisons.store_segmentation(
        _sales(spark, sold), _purchases(spark, bought)).collect()}
    # revenues 10, 20, 30, 0 -> median 15; spending 0, 0, 0, 7 -> median 0
    assert seg == {1: "Lower Sales / High Purchase", 2: "High Sales / High Purchase",
                   3: "High Sales / High Purchase", 4: "Lower Sales / High Purchase"}


def test_outlier_threshold_is_strict(spark):
    day = dt.date(2024, 1, 1)
    rows = [(1, 1, "a", "b", 1, "v", "1", q, Decimal("1.00"), day, f"id{q}") for q in (18, 19, 40)]
    out = sales.sales_outliers(_sales(spark, rows)).where("list = 'quantity'").collect()
    assert [r["sales_quantity"] for r in out] == [40, 19]
    assert {r["above_count"] for r in out} == {2}


def test_trend_line_and_forecast(spark):
    series = spark.createDataFrame([("2024-01", 10.0), ("2024-02", 14.0), ("2024-03", 12.0),
                                    ("2024-04", 20.0)], "month string, sales_revenue double")
    fit = forecast.sales_trend_fit(series)
    row = fit.first()
    assert row["slope"] == pytest.approx(2.8) and row["intercept"] == pytest.approx(7.0)
    assert forecast.sales_trend_metrics(fit).first()["r2"] == pytest.approx(0.7)
    future = forecast.sales_forecast(fit).orderBy("date").collect()
    assert [r["forecast_sales_revenue"] for r in future] == pytest.approx([21.0, 23.8, 26.6])
    assert future[0]["forecast_month"] == "May 2024"
    assert future[0]["date"] == dt.date(2024, 5, 1)


def test_single_month_trend_is_flat(spark):
    series = spark.createDataFrame([("2024-01", 10.0)], "month string, sales_revenue double")
    row = forecast.sales_trend_fit(series).first()
    assert (row["slope"], row["intercept"]) == (0.0, 10.0)


def test_store_master_city_rules(spark):
    schema = "store_number long, city string"
    begin = spark.createDataFrame([(1, None), (2, "nan"), (3, " A ")], schema)
    end = spark.createDataFrame([(1, "X"), (2, ""), (3, "A")], schema)
    out = {r["store_number"]: r["city"] for r in masters.store_master(begin, end).collect()}
    assert out == {1: "X", 2: None, 3: "A"}
    clash = spark.createDataFrame([(5, "B")], schema)
    with pytest.raises(Exception):
        masters.store_master(begin.unionByName(clash), end.unionByName(
            spark.createDataFrame([(5, "C")], schema))).collect()


def test_vendor_master_keeps_two_names(spark):
    schema = "vendor_number long, vendor_name string"
    p = spark.createDataFrame([(1, "ACME"), (1, "ACME CO"), (None, "X")], schema)
    i = spark.createDataFrame([(1, "ACME"), (2, None)], schema)
    out = sorted(tuple(r[1:]) for r in masters.vendor_master(p, i, i).collect())
    assert out == [(1, "ACME"), (1, "ACME CO")]


def test_invoices_keep_copies_once_and_reject_conflicts(spark):
    schema = "business_id long, po_number long, vendor_name string, dollars decimal(18,2)"
    rows = [(1, 1, "A", Decimal("5")), (1, 1, "A", Decimal("5")),
            (1, 2, "B", Decimal("1")), (1, 2, "B", Decimal("2")),
            (1, None, "C", None), (1, 3, None, None)]
    df = spark.createDataFrame(rows, schema)
    assert sorted(r["po_number"] for r in accepted_invoices(df).collect()) == [1, 3]
    rejected = rejected_invoices(df).collect()
    assert sorted((r["po_number"] or 0) for r in rejected) == [0, 2, 2]


RULE_ROWS = [
    # strict_key, sq, sr, pq, in_begin, in_end, end_value, quantity_change, risk_count
    ("replenish", 5, "50", 0, True, True, "0", -1, 1, "Potential Replenishment Signal"),
    ("declining", 5, "90", 0, True, True, "5", -2, 0, "High Sales With Declining Inventory"),
    ("overstock", 1, "1", 0, False, True, "500", None, 0, "Lower Sales With Higher Inventory"),
    ("supply", 1, "60", 9, True, True, "1", 3, 0, "Increasing Supply Exposure"),
    ("multi", 0, "0", 0, True, False, None, None, 3, "Multiple Inventory Risk Signals"),
    ("risk", 0, "0", 0, True, False, None, None, 1, "Inventory Risk Signal"),
    ("active", 2, "70", 0, False, False, None, None, 0, "Active Product"),
    ("idle", 0, "0", 0, False, False, None, None, 0, "Limited Activity"),
]


def test_all_eight_opportunity_rules(spark):
    schema = ("strict_key string, sales_quantity long, sales_revenue decimal(38,2), "
              "purchase_quantity long, in_begin boolean, in_end boolean, end_value decimal(38,2), "
              "quantity_change long, risk_count int")
    rows = [(k, sq, Decimal(sr), pq, b, e, None if v is None else Decimal(v), c, r)
            for k, sq, sr, pq, b, e, v, c, r, _ in RULE_ROWS]
    out = {r["strict_key"]: r["opportunity_signal"]
           for r in rules.opportunity_recommendations(spark.createDataFrame(rows, schema)).collect()}
    assert out == {k: want for k, *_, want in RULE_ROWS}
