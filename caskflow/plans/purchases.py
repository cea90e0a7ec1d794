"""Purchase reports over the loaded purchase-order lines.

Purchase quantity and spending are the sums of ``quantity`` and ``dollars``;
unit cost is spending per unit; "lines" counts rows with non-NULL dollars.
Months come from the order date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskflow.functions import money_sum, pct, qty_sum, ratio, ratio_or_zero
from caskflow.operators import grand_totals, materialize, purchase_sums, rank_by, summarise
from caskflow.plans.data import RetailData
from caskflow.plans.sql_prelude import with_loaded_tables
from caskflow.plans.sales import PRODUCT, VENDOR, named_vendors


def purchase_kpis(purchases: DataFrame) -> DataFrame:
    return purchases.agg(F.count(F.lit(1)).alias("row_count"),
                         qty_sum("quantity").alias("purchase_quantity"),
                         money_sum("dollars").alias("purchase_spending"))


def _lines() -> F.Column:
    return F.count("dollars")


def monthly_purchase_trend(purchases: DataFrame) -> DataFrame:
    """Monthly purchasing with change against the previous month present.  The
    windows run over the monthly series (one row per month)."""
    monthly = summarise(purchases.withColumn("month", F.date_format("po_date", "yyyy-MM")),
                        ["month"], {**purchase_sums(), "line_count": _lines()})
    previous = F.lag("purchase_spending").over(Window.orderBy("month"))
    extremes = monthly.agg(F.struct(F.max("purchase_spending").alias("hi"),
                                    F.min("purchase_spending").alias("lo"))).scalar()
    return monthly.select("month", "purchase_quantity", "purchase_spending", "line_count",
                          previous.alias("previous_spending")).select(
        "*", (F.col("purchase_spending") - F.col("previous_spending")).cast("decimal(38,2)")
        .alias("spending_change"),
        pct(F.col("purchase_spending") - F.col("previous_spending"), "previous_spending")
        .alias("growth_percent"),
        (F.col("purchase_spending") == extremes.getField("hi")).alias("is_highest"),
        (F.col("purchase_spending") == extremes.getField("lo")).alias("is_lowest"))


def _by(purchases: DataFrame, keys: list[str]) -> DataFrame:
    grouped = materialize(summarise(purchases, keys, {**purchase_sums(), "line_count": _lines()}))
    shared = grouped.select(
        "*", pct("purchase_spending", grand_totals(grouped)["purchase_spending"])
        .alias("spending_share"),
        pct("purchase_quantity", grand_totals(grouped)["purchase_quantity"]).alias("quantity_share"))
    return rank_by(shared, "purchase_spending", "spending_rank", dense=True).select(
        *keys, "purchase_quantity", "purchase_spending", "line_count", "spending_share",
        "quantity_share", "spending_rank")


def purchase_by_store(purchases: DataFrame) -> DataFrame:
    return _by(purchases, ["store_number"])


def purchase_by_vendor(purchases: DataFrame) -> DataFrame:
    return _by(purchases, VENDOR)


def purchase_price_analysis(purchases: DataFrame) -> DataFrame:
    """Quantity-weighted purchase price per vendor and overall."""
    both = F.col("purchase_price").isNotNull() & F.col("quantity").isNotNull()
    priced = purchases.select(
        *VENDOR, "description", "dollars",
        F.when(both, F.col("purchase_price") * F.col("quantity")).alias("_value"),
        F.when(both, F.col("quantity")).alias("_units"))
    grouped = priced.groupBy(*VENDOR).agg(
        F.sum("_value").alias("_value"), F.sum("_units").alias("_units"),
        _lines().alias("line_count"), F.count_distinct("description").alias("distinct_descriptions"),
        money_sum("dollars").alias("purchase_spending"))
    overall = priced.agg(ratio(F.sum("_value"), F.sum("_units"))).scalar()
    return grouped.select(
        *VENDOR, ratio("_value", "_units").alias("weighted_price"),
        overall.alias("overall_weighted_price"), "line_count", "distinct_descriptions",
        "purchase_spending",
        pct("purchase_spending", grand_totals(grouped)["purchase_spending"]).alias("spending_share"))


def store_purchase_performance(purchases: DataFrame) -> DataFrame:
    grouped = materialize(summarise(purchases, ["store_number"], purchase_sums()))
    shared = grouped.select(
        "*", ratio("purchase_spending", "purchase_quantity").alias("unit_cost"),
        pct("purchase_spending", grand_totals(grouped)["purchase_spending"]).alias("spending_share"))
    return rank_by(shared, "purchase_spending", "spending_rank", dense=True).select(
        "store_number", "purchase_quantity", "purchase_spending", "unit_cost", "spending_share",
        "spending_rank")


def _performance(grouped: DataFrame, keys: list[str], cost_zero: bool = False) -> DataFrame:
    cost = (ratio_or_zero if cost_zero else ratio)("purchase_spending", "purchase_quantity")
    return grouped.select(
        *keys, "purchase_quantity", "purchase_spending", cost.alias("unit_cost"),
        pct("purchase_spending", grand_totals(grouped)["purchase_spending"]).alias("spending_share"),
        pct("purchase_quantity", grand_totals(grouped)["purchase_quantity"]).alias("quantity_share"))


def product_purchase_performance(purchases: DataFrame) -> DataFrame:
    return _performance(summarise(purchases, PRODUCT, purchase_sums()), PRODUCT)


def vendor_purchase_performance(purchases: DataFrame) -> DataFrame:
    grouped = summarise(named_vendors(purchases), VENDOR, purchase_sums())
    return _performance(grouped, VENDOR, cost_zero=True)


def classification_purchase_performance(purchases: DataFrame) -> DataFrame:
    grouped = summarise(purchases.where(F.col("classification").isNotNull()), ["classification"],
                        purchase_sums())
    return _performance(grouped, ["classification"])


# Reference SQL (DuckDB) for the purchase reports.
PURCHASE_KPIS_SQL = with_loaded_tables("""
SELECT COUNT(*) AS row_count, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS purchase_quantity,
       CAST(COALESCE(SUM(dollars), 0) AS DECIMAL(38,2)) AS purchase_spending
FROM purchases""")

PURCHASE_BY_STORE_SQL = with_loaded_tables("""
, s AS (SELECT store_number, CAST(SUM(quantity) AS BIGINT) AS q,
               CAST(SUM(dollars) AS DECIMAL(38,2)) AS d, COUNT(dollars) AS line_count
        FROM purchases GROUP BY 1)
SELECT store_number, q AS purchase_quantity, d AS purchase_spending, line_count,
       100.0 * CAST(d AS DOUBLE) / NULLIF((SELECT CAST(SUM(d) AS DOUBLE) FROM s), 0) AS spending_share,
       100.0 * CAST(q AS DOUBLE) / NULLIF((SELECT CAST(SUM(q) AS DOUBLE) FROM s), 0) AS quantity_share,
       CAST(DENSE_RANK() OVER (ORDER BY d DESC) AS INTEGER) AS spending_rank
FROM s""")

MONTHLY_PURCHASE_TREND_SQL = with_loaded_tables("""
, m AS (SELECT strftime(po_date, '%Y-%m') AS month, CAST(SUM(quantity) AS BIGINT) AS q,
               CAST(SUM(dollars) AS DECIMAL(38,2)) AS d, COUNT(dollars) AS line_count
        FROM purchases GROUP BY 1)
SELECT month, q AS purchase_quantity, d AS purchase_spending, line_count,
       LAG(d) OVER (ORDER BY month) AS previous_spending,
       CAST(d - LAG(d) OVER (ORDER BY month) AS DECIMAL(38,2)) AS spending_change,
       100.0 * CAST(d - LAG(d) OVER (ORDER BY month) AS DOUBLE)
         / NULLIF(CAST(LAG(d) OVER (ORDER BY month) AS DOUBLE), 0) AS growth_percent,
       d = (SELECT MAX(d) FROM m) AS is_highest, d = (SELECT MIN(d) FROM m) AS is_lowest
FROM m""")

PURCHASE_PRICE_ANALYSIS_SQL = with_loaded_tables("""
, v AS (SELECT vendor_number, vendor_name,
               SUM(CASE WHEN purchase_price IS NOT NULL AND quantity IS NOT NULL
                        THEN purchase_price * quantity END) AS pv,
               SUM(CASE WHEN purchase_price IS NOT NULL AND quantity IS NOT NULL
                        THEN quantity END) AS pu,
               COUNT(dollars) AS line_count, COUNT(DISTINCT description) AS distinct_descriptions,
               CAST(SUM(dollars) AS DECIMAL(38,2)) AS purchase_spending
        FROM purchases GROUP BY 1, 2)
SELECT vendor_number, vendor_name, CAST(pv AS DOUBLE) / NULLIF(CAST(pu AS DOUBLE), 0) AS weighted_price,
       (SELECT CAST(SUM(pv) AS DOUBLE) / NULLIF(CAST(SUM(pu) AS DOUBLE), 0) FROM v)
         AS overall_weighted_price,
       line_count, distinct_descriptions, purchase_spending,
       100.0 * CAST(purchase_spending AS DOUBLE)
         / NULLIF((SELECT CAST(SUM(purchase_spending) AS DOUBLE) FROM v), 0) AS spending_share
FROM v""")

VENDOR_PURCHASE_PERFORMANCE_SQL = with_loaded_tables("""
, v AS (SELECT vendor_number, COALESCE(vendor_name, 'UNKNOWN') AS vendor_name,
               CAST(SUM(quantity) AS BIGINT) AS q, CAST(SUM(dollars) AS DECIMAL(38,2)) AS d
        FROM purchases WHERE vendor_number IS NOT NULL GROUP BY 1, 2)
SELECT vendor_number, vendor_name, q AS purchase_quantity, d AS purchase_spending,
       COALESCE(CAST(d AS DOUBLE) / NULLIF(CAST(q AS DOUBLE), 0), 0) AS unit_cost,
       100.0 * CAST(d AS DOUBLE) / NULLIF((SELECT CAST(SUM(d) AS DOUBLE) FROM v), 0) AS spending_share,
       100.0 * CAST(q AS DOUBLE) / NULLIF((SELECT CAST(SUM(q) AS DOUBLE) FROM v), 0) AS quantity_share
FROM v""")

PURCHASE_BY_VENDOR_SQL = with_loaded_tables("""
, a AS (SELECT vendor_number, vendor_name, CAST(SUM(quantity) AS BIGINT) AS purchase_quantity,
               CAST(SUM(dollars) AS DECIMAL(38,2)) AS purchase_spending, COUNT(dollars) AS line_count
        FROM purchases GROUP BY 1, 2)
SELECT vendor_number, vendor_name, purchase_quantity, purchase_spending, line_count,
       100.0 * CAST(purchase_spending AS DOUBLE) / NULLIF((SELECT CAST(SUM(purchase_spending) AS DOUBLE) FROM a), 0) AS spending_share, 100.0 * CAST(purchase_quantity AS DOUBLE) / NULLIF((SELECT CAST(SUM(purchase_quantity) AS DOUBLE) FROM a), 0) AS quantity_share,
       CAST(DENSE_RANK() OVER (ORDER BY purchase_spending DESC) AS INTEGER) AS spending_rank
FROM a""")

STORE_PURCHASE_PERFORMANCE_SQL = with_loaded_tables("""
, a AS (SELECT store_number, CAST(SUM(quantity) AS BIGINT) AS purchase_quantity,
               CAST(SUM(dollars) AS DECIMAL(38,2)) AS purchase_spending FROM purchases GROUP BY 1)
SELECT store_number, purchase_quantity, purchase_spending,
       CAST(purchase_spending AS DOUBLE) / NULLIF(CAST(purchase_quantity AS DOUBLE), 0) AS unit_cost,
       100.0 * CAST(purchase_spending AS DOUBLE) / NULLIF((SELECT CAST(SUM(purchase_spending) AS DOUBLE) FROM a), 0) AS spending_share,
       CAST(DENSE_RANK() OVER (ORDER BY purchase_spending DESC) AS INTEGER) AS spending_rank
FROM a""")

PRODUCT_PURCHASE_PERFORMANCE_SQL = with_loaded_tables("""
, a AS (SELECT brand, description, size, CAST(SUM(quantity) AS BIGINT) AS purchase_quantity,
               CAST(SUM(dollars) AS DECIMAL(38,2)) AS purchase_spending
        FROM purchases GROUP BY 1, 2, 3)
SELECT brand, description, size, purchase_quantity, purchase_spending,
       CAST(purchase_spending AS DOUBLE) / NULLIF(CAST(purchase_quantity AS DOUBLE), 0) AS unit_cost,
       100.0 * CAST(purchase_spending AS DOUBLE) / NULLIF((SELECT CAST(SUM(purchase_spending) AS DOUBLE) FROM a), 0) AS spending_share, 100.0 * CAST(purchase_quantity AS DOUBLE) / NULLIF((SELECT CAST(SUM(purchase_quantity) AS DOUBLE) FROM a), 0) AS quantity_share
FROM a""")

CLASSIFICATION_PURCHASE_PERFORMANCE_SQL = with_loaded_tables("""
, a AS (SELECT classification, CAST(SUM(quantity) AS BIGINT) AS purchase_quantity,
               CAST(SUM(dollars) AS DECIMAL(38,2)) AS purchase_spending
        FROM purchases WHERE classification IS NOT NULL GROUP BY 1)
SELECT classification, purchase_quantity, purchase_spending,
       CAST(purchase_spending AS DOUBLE) / NULLIF(CAST(purchase_quantity AS DOUBLE), 0) AS unit_cost,
       100.0 * CAST(purchase_spending AS DOUBLE) / NULLIF((SELECT CAST(SUM(purchase_spending) AS DOUBLE) FROM a), 0) AS spending_share, 100.0 * CAST(purchase_quantity AS DOUBLE) / NULLIF((SELECT CAST(SUM(purchase_quantity) AS DOUBLE) FROM a), 0) AS quantity_share
FROM a""")

# Jobs over a folder of raw exports.

def _purchases(spark, raw_dir) -> DataFrame:
    return RetailData(spark, raw_dir).purchases


def purchase_kpis_from_raw(spark, raw_dir):
    return purchase_kpis(_purchases(spark, raw_dir))


def monthly_purchase_trend_from_raw(spark, raw_dir):
    return monthly_purchase_trend(_purchases(spark, raw_dir))


def purchase_by_store_from_raw(spark, raw_dir):
    return purchase_by_store(_purchases(spark, raw_dir))


def purchase_by_vendor_from_raw(spark, raw_dir):
    return purchase_by_vendor(_purchases(spark, raw_dir))


def purchase_price_analysis_from_raw(spark, raw_dir):
    return purchase_price_analysis(_purchases(spark, raw_dir))


def store_purchase_performance_from_raw(spark, raw_dir):
    return store_purchase_performance(_purchases(spark, raw_dir))


def product_purchase_performance_from_raw(spark, raw_dir):
    return product_purchase_performance(_purchases(spark, raw_dir))


def vendor_purchase_performance_from_raw(spark, raw_dir):
    return vendor_purchase_performance(_purchases(spark, raw_dir))


def classification_purchase_performance_from_raw(spark, raw_dir):
    return classification_purchase_performance(_purchases(spark, raw_dir))
