"""Short lists for managers: price leaders, the products most at risk, and how
much of purchasing and stock the largest stores, vendors and products hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskflow.operators import concentration_by, materialize, top_n
from caskflow.plans.data import RetailData
from caskflow.plans.inventory import (INVENTORY_RISK_SQL, PRODUCT_INVENTORY_SQL,
                                      inventory_risk_thresholds, product_inventory, risk_flags,
                                      store_inventory)
from caskflow.plans.purchases import PURCHASE_PRICE_ANALYSIS_SQL, purchase_price_analysis
from caskflow.plans.sales import CONCENTRATION, PRODUCT, VENDOR, dimension_totals
from caskflow.plans.sql_prelude import with_loaded_tables


def purchase_price_leaders(prices: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` vendors with the highest and with the lowest quantity-weighted
    purchase price.  Ties go by vendor number, then name."""
    priced = materialize(prices.where(F.col("weighted_price").isNotNull()))

    def side(name: str, price: Column) -> DataFrame:
        order = [price, *[F.col(k).asc() for k in VENDOR]]
        return top_n(priced, order, n).select(
            F.lit(name).alias("side"), F.row_number().over(Window.orderBy(*order)).alias("rank"),
            *VENDOR, "weighted_price", "distinct_descriptions", "purchase_spending")

    return side("highest", F.col("weighted_price").desc()).unionByName(
        side("lowest", F.col("weighted_price").asc()))


# What makes a product lead the list of a flag, largest first.
_SEVERITY = {
    "zero_ending_inventory": ["begin_quantity"],
    "large_quantity_decrease": ["-quantity_change"],
    "large_quantity_increase": ["quantity_change"],
    "large_value_decrease": ["-value_change"],
    "large_value_increase": ["value_change"],
    "high_ending_inventory_value": ["end_value"],
    "multiple_risk": ["risk_count", "end_value"],
}


def inventory_risk_leaders(flagged: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most affected products of each stock-risk flag, and of those with
    several flags.  ``flagged`` holds stock figures and flags per product."""
    flagged = materialize(flagged)
    entries = F.filter(F.array(*[F.struct(
        F.when(F.col(flag), F.lit(flag)).alias("flag"),
        *[F.expr(keys[min(i, len(keys) - 1)]).cast("decimal(38,2)").alias(f"_by{i}") for i in range(2)])
        for flag, keys in _SEVERITY.items()]), lambda e: e.flag.isNotNull())
    listed = flagged.select(F.explode(entries).alias("_e"), "*").select("_e.*", *flagged.columns)
    order = Window.partitionBy("flag").orderBy(F.col("_by0").desc(), F.col("_by1").desc(), *PRODUCT)
    leaders = listed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    counts = listed.groupBy("flag").agg(F.count(F.lit(1)).alias("flagged_products"))
    return leaders.join(F.broadcast(counts), "flag").select(
        "flag", "rank", *PRODUCT, "begin_quantity", "end_quantity", "quantity_change", "end_value",
        "value_change", "risk_count", "flagged_products")


def supply_concentration(purchases: DataFrame, begin: DataFrame, end: DataFrame) -> DataFrame:
    """Share of purchase spending held by the top n stores, vendors, products and
    classifications, and of closing stock value by stores and products."""
    def stock(dimension: str, grouped: DataFrame, keys: list[str]) -> DataFrame:
        return grouped.select(F.lit("closing_value").alias("measure"), F.lit(dimension).alias("dimension"),
                              F.array(*[F.col(k).cast("string") for k in keys]).alias("group_key"),
                              F.col("end_value").alias("value"))

    values = materialize(
        dimension_totals(purchases, "dollars").withColumn("measure", F.lit("purchase_spending"))
        .unionByName(stock("store", store_inventory(begin, end), ["store_number"]))
        .unionByName(stock("product", product_inventory(begin, end), PRODUCT)))
    wanted = {("purchase_spending", d): ns for d, _, ns in CONCENTRATION}
    wanted |= {("closing_value", "store"): [5, 10, 20], ("closing_value", "product"): [5, 10, 20, 50]}
    return concentration_by(values, ["measure", "dimension"], "value", wanted)


# Reference SQL (DuckDB) for the lists.
PURCHASE_PRICE_LEADERS_SQL = f"""
WITH prices AS (SELECT * FROM ({PURCHASE_PRICE_ANALYSIS_SQL}) WHERE weighted_price IS NOT NULL),
ranked AS (
  SELECT 'highest' AS side, ROW_NUMBER() OVER (ORDER BY weighted_price DESC, vendor_number, vendor_name) AS rank, *
  FROM prices
  UNION ALL
  SELECT 'lowest', ROW_NUMBER() OVER (ORDER BY weighted_price, vendor_number, vendor_name), * FROM prices)
SELECT side, rank, vendor_number, vendor_name, weighted_price, distinct_descriptions, purchase_spending
FROM ranked WHERE rank <= 10"""

INVENTORY_RISK_LEADERS_SQL = f"""
WITH risk AS ({INVENTORY_RISK_SQL}), stock AS ({PRODUCT_INVENTORY_SQL}),
joined AS (SELECT r.* EXCLUDE (end_value), s.* EXCLUDE (brand, description, size)
           FROM risk r JOIN stock s USING (brand, description, size)),
listed AS (""" + " UNION ALL ".join(
    f"SELECT '{flag}' AS flag, {keys[0]} AS a, {keys[-1]} AS b, * FROM joined WHERE {flag}"
    for flag, keys in _SEVERITY.items()) + """),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY flag ORDER BY a DESC, b DESC, brand, description, size) AS rank,
                  COUNT(*) OVER (PARTITION BY flag) AS flagged_products FROM listed)
SELECT flag, rank, brand, description, size, begin_quantity, end_quantity, quantity_change, end_value,
       value_change, risk_count, flagged_products
FROM ranked WHERE rank <= 20"""

SUPPLY_CONCENTRATION_SQL = with_loaded_tables("""
, stock AS (
  SELECT store_number, brand, COALESCE(description, '') AS description, COALESCE(size, '') AS size,
         CAST(0 AS DECIMAL(38,2)) AS v FROM begin_inventory
  UNION ALL
  SELECT store_number, brand, COALESCE(description, ''), COALESCE(size, ''), on_hand * price FROM end_inventory),
vals AS (
  SELECT 'purchase_spending' AS measure, 'store' AS dimension, SUM(dollars) AS v FROM purchases GROUP BY store_number
  UNION ALL SELECT 'purchase_spending', 'vendor', SUM(dollars) FROM purchases GROUP BY vendor_number, vendor_name
  UNION ALL SELECT 'purchase_spending', 'product', SUM(dollars) FROM purchases GROUP BY brand, description, size
  UNION ALL SELECT 'purchase_spending', 'classification', SUM(dollars) FROM purchases GROUP BY classification
  UNION ALL SELECT 'closing_value', 'store', SUM(v) FROM stock GROUP BY store_number
  UNION ALL SELECT 'closing_value', 'product', SUM(v) FROM stock GROUP BY brand, description, size),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY measure, dimension ORDER BY v DESC) AS pos FROM vals),
wanted AS (
  SELECT 'purchase_spending' AS measure, d AS dimension, unnest([5, 10, 20]) AS n FROM (VALUES ('store'), ('vendor')) t(d)
  UNION ALL SELECT 'purchase_spending', 'product', unnest([5, 10, 20, 50, 100])
  UNION ALL SELECT 'purchase_spending', 'classification', unnest([3, 5, 10])
  UNION ALL SELECT 'closing_value', 'store', unnest([5, 10, 20])
  UNION ALL SELECT 'closing_value', 'product', unnest([5, 10, 20, 50]))
SELECT measure, dimension, n AS top_n, COUNT(*) AS groups,
       CAST(SUM(CASE WHEN pos <= n THEN v END) AS DECIMAL(38,2)) AS top_value,
       100.0 * CAST(SUM(CASE WHEN pos <= n THEN v END) AS DOUBLE) / NULLIF(CAST(SUM(v) AS DOUBLE), 0) AS share_percent
FROM wanted JOIN ranked USING (measure, dimension) GROUP BY measure, dimension, n""")


# Jobs over a folder of raw exports.

def purchase_price_leaders_from_raw(spark, raw_dir):
    return purchase_price_leaders(purchase_price_analysis(RetailData(spark, raw_dir).purchases))


def inventory_risk_leaders_from_raw(spark, raw_dir):
    data = RetailData(spark, raw_dir)
    products = materialize(product_inventory(data.begin_inventory, data.end_inventory))
    return inventory_risk_leaders(risk_flags(products, inventory_risk_thresholds(products)))


def supply_concentration_from_raw(spark, raw_dir):
    data = RetailData(spark, raw_dir)
    return supply_concentration(data.purchases, data.begin_inventory, data.end_inventory)
