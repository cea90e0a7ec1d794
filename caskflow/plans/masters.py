"""Vendor, store and product masters derived from the loaded tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.functions import clean_text


def vendor_master(purchases: DataFrame, invoices: DataFrame, prices: DataFrame,
                  business_id: int = 1) -> DataFrame:
    """Distinct non-NULL (vendor_number, vendor_name) pairs of purchases,
    invoices and the price list.  Names compare exactly, so one number can
    have several rows; :func:`vendor_name_conflicts` reports them."""
    pairs = [df.select("vendor_number", "vendor_name") for df in (purchases, invoices, prices)]
    stacked = reduce(lambda a, b: a.unionByName(b), pairs)
    return (stacked.where(F.col("vendor_number").isNotNull() & F.col("vendor_name").isNotNull())
            .distinct()
            .select(F.lit(business_id).cast("long").alias("business_id"),
                    "vendor_number", "vendor_name"))


def vendor_name_conflicts(vendors: DataFrame) -> DataFrame:
    """Vendor numbers carried under more than one name, with the names."""
    return (vendors.groupBy("vendor_number")
            .agg(F.count(F.lit(1)).alias("name_count"),
                 F.sort_array(F.collect_set("vendor_name")).alias("names"))
            .where(F.col("name_count") > 1))


_CITY_BLANKS = ["", "nan", "None"]


def store_master(begin: DataFrame, end: DataFrame, business_id: int = 1) -> DataFrame:
    """One row per store of either snapshot with its single known city.

    Empty text and the texts ``nan`` and ``None`` count as no city.  A store
    with two different cities stops the job with an error when the rows are
    computed, so nothing is written."""
    def cities(df: DataFrame) -> DataFrame:
        city = clean_text(F.col("city"))
        return df.select("store_number",
                         F.when(city.isin(*_CITY_BLANKS), F.lit(None)).otherwise(city).alias("city"))
    both = cities(begin).unionByName(cities(end)).where(F.col("store_number").isNotNull())
    grouped = both.groupBy("store_number").agg(F.min("city").alias("_first"),
                                               F.max("city").alias("_last"))
    conflict = F.col("_first") != F.col("_last")
    message = F.concat(F.lit("store "), F.col("store_number").cast("string"),
                       F.lit(" has two cities: "), F.col("_first"), F.lit(", "), F.col("_last"))
    return grouped.select(F.lit(business_id).cast("long").alias("business_id"), "store_number",
                          F.when(conflict, F.raise_error(message).cast("string"))
                          .otherwise(F.col("_first")).alias("city"))


def product_master(prices: DataFrame, business_id: int = 1) -> DataFrame:
    """One row per (brand, description, size) of the price list, NULL parts
    kept as their own groups; volume and classification of the group's first
    row ordered by volume, then classification, NULLs last."""
    first = F.min_by(F.struct("volume", "classification"),
                     F.struct(F.col("volume").isNull(), F.col("volume"),
                              F.col("classification").isNull(), F.col("classification")))
    return (prices.groupBy("brand", "description", "size").agg(first.alias("_first"))
            .select(F.lit(business_id).cast("long").alias("business_id"), "brand", "description",
                    "size", "_first.volume", "_first.classification"))


def repeated_product_rows(prices: DataFrame) -> DataFrame:
    """How many price-list rows the product master folds away."""
    groups = prices.select("brand", "description", "size").distinct()
    return prices.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", groups.agg(F.count(F.lit(1))).scalar().alias("products"),
        (F.col("rows") - groups.agg(F.count(F.lit(1))).scalar()).alias("repeated_rows"))

