"""Raw CSV round trip, staging of uploaded batches and the small shared operators."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caskflow.operators import label_counts, share_of_total
from caskflow.sources import clean_sales


def test_text_dates_and_numbers_are_strict(spark):
    # made-up raw lines with padded, malformed and impossible values
    rows = [("  1_A_1 ", " 3 ", "5", " Gin ", "750mL", "2", "20.5", "10.25", " 2024-02-29 ",
             "750", "1", "0.5", "9", "V "),
            ("1_A_2", "x", "5", "Gin", "750mL", "2.5", "NaN", "1", "2024-02-30", "750", "1", "",
             "9", None),
            ("1_A_3", "3", "5", "Gin", "750mL", "2", "1", "1", "1/5/2024", "750", "1", "1", "9",
             "V")]
    headers = ["InventoryId", "Store", "Brand", "Description", "Size", "SalesQuantity",
               "SalesDollars", "SalesPrice", "SalesDate", "Volume", "Classification", "ExciseTax",
               "VendorNo", "VendorName"]
    out = clean_sales(spark.createDataFrame(rows, headers)).orderBy("inventory_id").collect()
    first, second, third = out
    assert (first["inventory_id"], first["store_number"], first["description"]) == ("1_A_1", 3, "Gin")
    assert first["sales_dollars"] == Decimal("20.50") and first["sales_date"] == dt.date(2024, 2, 29)
    assert first["vendor_name"] == "V"
    assert second["store_number"] is None and second["sales_quantity"] is None
    assert second["sales_dollars"] is None and second["sales_date"] is None
    assert third["sales_date"] == dt.date(2024, 1, 5)


def test_share_of_total_and_label_counts(spark):
    df = spark.createDataFrame([("a", 30), ("b", 10), ("c", 0)], "k string, v long")
    shares = {r["k"]: r["v_share"] for r in share_of_total(df, "v").collect()}
    assert shares == pytest.approx({"a": 75.0, "b": 25.0, "c": 0.0})
    zero = spark.createDataFrame([("a", 0)], "k string, v long")
    assert share_of_total(zero, "v").first()["v_share"] is None
    signs = label_counts(df, F.when(F.col("v") > 0, "positive").otherwise("zero").alias("sign"))
    assert {r["sign"]: r["rows"] for r in signs.collect()} == {"positive": 2, "zero": 1}
