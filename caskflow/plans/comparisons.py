"""What was sold against what was bought, per month, store, product, vendor
and classification, and the median quadrants built on those comparisons.

Both sides go through :func:`caskflow.operators.align`: one shuffle, NULL keys
matching, a missing side counting zero.  Differences are sales minus
purchases and ratios are sales over purchases, NULL on a zero divisor; a value
ratio is not a profit margin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskflow.functions import pct, ratio, text_key
from caskflow.operators import grand_totals, materialize, medians_of, sales_against_purchases
from caskflow.plans.data import RetailData
from caskflow.plans.sql_prelude import with_loaded_tables
from caskflow.plans.sales import PRODUCT, VENDOR, named_vendors

SUMS = ["sales_quantity", "sales_revenue", "purchase_quantity", "purchase_spending"]


def _gap(name: str = "quantity_difference") -> Column:
    return (F.col("sales_quantity") - F.col("purchase_quantity")).alias(name)


def _amount_difference() -> Column:
    return (F.col("sales_revenue") - F.col("purchase_spending")).cast("decimal(38,2)") \
        .alias("amount_difference")


def _ratios() -> list[Column]:
    return [ratio("sales_quantity", "purchase_quantity").alias("quantity_ratio"),
            ratio("sales_revenue", "purchase_spending").alias("value_ratio")]


def _shares(aligned: DataFrame) -> list[Column]:
    return [pct("sales_revenue", grand_totals(aligned)["sales_revenue"]).alias("sales_share"),
            pct("purchase_spending", grand_totals(aligned)["purchase_spending"])
            .alias("purchase_share")]


def _overall(aligned: DataFrame) -> list[Column]:
    totals = grand_totals(aligned)
    return [ratio(totals["sales_quantity"], totals["purchase_quantity"])
            .alias("overall_quantity_ratio"),
            ratio(totals["sales_revenue"], totals["purchase_spending"])
            .alias("overall_value_ratio")]


def monthly_purchase_vs_sales(sales: DataFrame, purchases: DataFrame, start=None,
                              end=None) -> DataFrame:
    """Per month (sales by sale date, purchases by order date), optionally
    within one inclusive date range applied to both sides."""
    def months(df: DataFrame, date_col: str) -> DataFrame:
        if start is not None:
            df = df.where(F.col(date_col) >= F.lit(start).cast("date"))
        if end is not None:
            df = df.where(F.col(date_col) <= F.lit(end).cast("date"))
        return df.withColumn("month", F.date_format(date_col, "yyyy-MM"))
    aligned = sales_against_purchases(months(sales, "sales_date"), months(purchases, "po_date"),
                                      ["month"])
    return aligned.select("month", *SUMS, _gap(), _amount_difference(), *_ratios()) \
        .withColumnRenamed("value_ratio", "amount_ratio")


def _purchase_vs_sales(sales, purchases, keys, amount=True, overall=True) -> DataFrame:
    aligned = sales_against_purchases(sales, purchases, keys)
    cols = [*keys, *SUMS, _gap()]
    if amount:
        cols.append(_amount_difference())
    cols += _ratios() + _shares(aligned)
    if overall:
        cols += _overall(aligned)
    return aligned.select(*cols)


def store_purchase_vs_sales(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    return _purchase_vs_sales(sales, purchases, ["store_number"])


def product_purchase_vs_sales(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    return _purchase_vs_sales(sales, purchases, PRODUCT, amount=False, overall=False)


def vendor_purchase_vs_sales(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    return _purchase_vs_sales(sales, purchases, VENDOR)


def vendor_sales_vs_purchase(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Vendor comparison on cleaned names (no number dropped, no name UNKNOWN)."""
    aligned = sales_against_purchases(named_vendors(sales), named_vendors(purchases), VENDOR)
    return aligned.select(*VENDOR, *SUMS, _gap("quantity_gap"), *_ratios(),
                          ratio("sales_revenue", "sales_quantity").alias("asp"),
                          ratio("purchase_spending", "purchase_quantity").alias("unit_cost"),
                          *_shares(aligned))


def purchase_vs_sales_value(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    aligned = sales_against_purchases(sales, purchases, VENDOR)
    cost = ratio("purchase_spending", "purchase_quantity")
    value = ratio("sales_revenue", "sales_quantity")
    defined = cost.isNotNull() & value.isNotNull() & (cost != 0)
    return aligned.select(*VENDOR, *SUMS, cost.alias("unit_cost"), value.alias("unit_value"),
                          F.when(defined, value - cost).alias("value_difference"),
                          F.when(defined, value / cost).alias("value_ratio"))


def classification_sales_vs_purchase(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    classified = F.col("classification").isNotNull()
    aligned = sales_against_purchases(sales.where(classified), purchases.where(classified),
                                      ["classification"])
    gap = F.col("sales_quantity") - F.col("purchase_quantity")
    return aligned.select("classification", *SUMS, gap.alias("quantity_gap"), *_ratios(),
                          *_shares(aligned)).select(
        "*", (F.col("sales_share") - F.col("purchase_share")).alias("share_difference"),
        F.when(F.col("quantity_gap") > 0, "positive").when(F.col("quantity_gap") < 0, "negative")
        .otherwise("zero").alias("gap_sign"))


def quadrant(sales_median: Column, spending_median: Column) -> tuple[Column, Column]:
    """Scale labels against the medians; ``segment`` joins them with ' / '."""
    sales_scale = F.when(F.col("sales_revenue") >= sales_median, "High Sales") \
        .otherwise("Lower Sales")
    purchase_scale = F.when(F.col("purchase_spending") >= spending_median, "High Purchase") \
        .otherwise("Lower Purchase")
    return sales_scale, purchase_scale


def _segmentation(aligned: DataFrame, keys: list[str]) -> DataFrame:
    aligned = materialize(aligned)
    medians = medians_of(aligned, {"r": "sales_revenue", "s": "purchase_spending"})
    sales_scale, purchase_scale = quadrant(medians["r"], medians["s"])
    return aligned.select(*keys, *SUMS, _gap("quantity_gap"), *_shares(aligned),
                          F.concat(sales_scale, F.lit(" / "), purchase_scale).alias("segment"))


def store_segmentation(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    return _segmentation(sales_against_purchases(sales, purchases, ["store_number"]),
                         ["store_number"])


def product_segmentation(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    return _segmentation(sales_against_purchases(sales, purchases, PRODUCT), PRODUCT)


def vendor_segmentation(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    compared = materialize(vendor_sales_vs_purchase(sales, purchases).drop("asp", "unit_cost"))
    medians = medians_of(compared, {"r": "sales_revenue", "s": "purchase_spending"})
    sales_scale, purchase_scale = quadrant(medians["r"], medians["s"])
    balance = (F.when(F.col("quantity_ratio").isNull(), "No Purchase Data")
               .when(F.col("quantity_ratio") > 1, "Sales > Purchases")
               .when(F.col("quantity_ratio") < 1, "Sales < Purchases")
               .otherwise("Sales = Purchases"))
    return compared.select("*", sales_scale.alias("sales_scale"),
                           purchase_scale.alias("purchase_scale")).select(
        "*", F.concat("sales_scale", F.lit(" / "), "purchase_scale").alias("segment"),
        balance.alias("balance_label"))


def _members(store_seg: DataFrame, product_seg: DataFrame, vendor_seg: DataFrame) -> DataFrame:
    cols = ["segment", *SUMS, "quantity_gap"]
    return (store_seg.select(F.lit("store").alias("dimension"),
                             F.col("store_number").cast("string").alias("member"), *cols)
            .unionByName(product_seg.select(F.lit("product").alias("dimension"),
                                            text_key(*[F.col(c) for c in PRODUCT]).alias("member"),
                                            *cols))
            .unionByName(vendor_seg.select(F.lit("vendor").alias("dimension"),
                                           text_key(*[F.col(c) for c in VENDOR]).alias("member"),
                                           *cols)))


def segment_summary(store_seg: DataFrame, product_seg: DataFrame,
                    vendor_seg: DataFrame) -> DataFrame:
    """Members, totals and shares per quadrant of each segmentation.  Shares
    divide by the dimension's total, joined from a three-row aggregate."""
    members = _members(store_seg, product_seg, vendor_seg)
    per_segment = members.groupBy("dimension", "segment").agg(
        F.count(F.lit(1)).alias("members"),
        *[F.sum(c).cast("long" if "quantity" in c else "decimal(38,2)").alias(c)
          for c in SUMS], F.sum("quantity_gap").cast("long").alias("quantity_gap"))
    totals = per_segment.groupBy("dimension").agg(
        F.sum("sales_revenue").alias("_sales_total"),
        F.sum("purchase_spending").alias("_purchase_total"))
    return per_segment.join(F.broadcast(totals), "dimension").select(
        "dimension", "segment", "members", *SUMS, "quantity_gap",
        pct("sales_revenue", "_sales_total").alias("sales_share"),
        pct("purchase_spending", "_purchase_total").alias("purchase_share"))


MIXED = ["High Sales / Lower Purchase", "Lower Sales / High Purchase"]


def segment_leaders(store_seg: DataFrame, product_seg: DataFrame, vendor_seg: DataFrame,
                    n: int = 5, mixed_vendor_n: int = 10) -> DataFrame:
    """Top members by revenue inside each quadrant.  The per-group limit is
    applied before the shuffle, so each quadrant only ships its leaders."""
    members = _members(store_seg, product_seg, vendor_seg)
    order = Window.partitionBy("dimension", "segment").orderBy(
        F.col("sales_revenue").desc(), F.col("member").asc())
    limit = F.when((F.col("dimension") == "vendor") & F.col("segment").isin(*MIXED),
                   mixed_vendor_n).otherwise(n)
    ranked = members.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= F.lit(max(n, mixed_vendor_n))) \
        .where(F.col("rank") <= limit) \
        .select("dimension", "segment", "rank", "member", "sales_revenue", "purchase_spending")


# Reference SQL (DuckDB) for the comparisons.
_ALIGN_BY_STORE = """
, a AS (SELECT store_number, CAST(SUM(sq) AS BIGINT) AS sales_quantity,
               CAST(SUM(sr) AS DECIMAL(38,2)) AS sales_revenue,
               CAST(SUM(pq) AS BIGINT) AS purchase_quantity,
               CAST(SUM(ps) AS DECIMAL(38,2)) AS purchase_spending
        FROM (SELECT store_number, sales_quantity AS sq, sales_dollars AS sr, 0 AS pq,
                     CAST(0 AS DECIMAL(18,2)) AS ps FROM sales
              UNION ALL
              SELECT store_number, 0, CAST(0 AS DECIMAL(18,2)), quantity, dollars FROM purchases)
        GROUP BY store_number)
"""

STORE_PURCHASE_VS_SALES_SQL = with_loaded_tables(_ALIGN_BY_STORE + """
SELECT store_number, sales_quantity, sales_revenue, purchase_quantity, purchase_spending,
       sales_quantity - purchase_quantity AS quantity_difference,
       CAST(sales_revenue - purchase_spending AS DECIMAL(38,2)) AS amount_difference,
       CAST(sales_quantity AS DOUBLE) / NULLIF(CAST(purchase_quantity AS DOUBLE), 0) AS quantity_ratio,
       CAST(sales_revenue AS DOUBLE) / NULLIF(CAST(purchase_spending AS DOUBLE), 0) AS value_ratio,
       100.0 * CAST(sales_revenue AS DOUBLE)
         / NULLIF((SELECT CAST(SUM(sales_revenue) AS DOUBLE) FROM a), 0) AS sales_share,
       100.0 * CAST(purchase_spending AS DOUBLE)
         / NULLIF((SELECT CAST(SUM(purchase_spending) AS DOUBLE) FROM a), 0) AS purchase_share,
       (SELECT CAST(SUM(sales_quantity) AS DOUBLE) / NULLIF(CAST(SUM(purchase_quantity) AS DOUBLE), 0)
        FROM a) AS overall_quantity_ratio,
       (SELECT CAST(SUM(sales_revenue) AS DOUBLE) / NULLIF(CAST(SUM(purchase_spending) AS DOUBLE), 0)
        FROM a) AS overall_value_ratio
FROM a""")

STORE_SEGMENTATION_SQL = with_loaded_tables(_ALIGN_BY_STORE + """
, m AS (SELECT quantile_cont(CAST(sales_revenue AS DOUBLE), 0.5) AS mr,
               quantile_cont(CAST(purchase_spending AS DOUBLE), 0.5) AS mp FROM a)
SELECT store_number, sales_quantity, sales_revenue, purchase_quantity, purchase_spending,
       sales_quantity - purchase_quantity AS quantity_gap,
       100.0 * CAST(sales_revenue AS DOUBLE)
         / NULLIF((SELECT CAST(SUM(sales_revenue) AS DOUBLE) FROM a), 0) AS sales_share,
       100.0 * CAST(purchase_spending AS DOUBLE)
         / NULLIF((SELECT CAST(SUM(purchase_spending) AS DOUBLE) FROM a), 0) AS purchase_share,
       (CASE WHEN CAST(sales_revenue AS DOUBLE) >= (SELECT mr FROM m) THEN 'High Sales'
             ELSE 'Lower Sales' END) || ' / ' ||
       (CASE WHEN CAST(purchase_spending AS DOUBLE) >= (SELECT mp FROM m) THEN 'High Purchase'
             ELSE 'Lower Purchase' END) AS segment
FROM a""")

VENDOR_SEGMENTATION_SQL = with_loaded_tables("""
, a AS (SELECT vendor_number, vendor_name, CAST(SUM(sq) AS BIGINT) AS sales_quantity,
               CAST(SUM(sr) AS DECIMAL(38,2)) AS sales_revenue,
               CAST(SUM(pq) AS BIGINT) AS purchase_quantity,
               CAST(SUM(ps) AS DECIMAL(38,2)) AS purchase_spending
        FROM (SELECT vendor_number, COALESCE(vendor_name, 'UNKNOWN') AS vendor_name,
                     sales_quantity AS sq, sales_dollars AS sr, 0 AS pq,
                     CAST(0 AS DECIMAL(18,2)) AS ps FROM sales WHERE vendor_number IS NOT NULL
              UNION ALL
              SELECT vendor_number, COALESCE(vendor_name, 'UNKNOWN'), 0, CAST(0 AS DECIMAL(18,2)),
                     quantity, dollars FROM purchases WHERE vendor_number IS NOT NULL)
        GROUP BY 1, 2),
m AS (SELECT quantile_cont(CAST(sales_revenue AS DOUBLE), 0.5) AS mr,
             quantile_cont(CAST(purchase_spending AS DOUBLE), 0.5) AS mp FROM a),
r AS (
  SELECT *, sales_quantity - purchase_quantity AS quantity_gap,
         CAST(sales_quantity AS DOUBLE) / NULLIF(CAST(purchase_quantity AS DOUBLE), 0) AS quantity_ratio,
         CAST(sales_revenue AS DOUBLE) / NULLIF(CAST(purchase_spending AS DOUBLE), 0) AS value_ratio,
         100.0 * CAST(sales_revenue AS DOUBLE)
           / NULLIF((SELECT CAST(SUM(sales_revenue) AS DOUBLE) FROM a), 0) AS sales_share,
         100.0 * CAST(purchase_spending AS DOUBLE)
           / NULLIF((SELECT CAST(SUM(purchase_spending) AS DOUBLE) FROM a), 0) AS purchase_share,
         CASE WHEN CAST(sales_revenue AS DOUBLE) >= (SELECT mr FROM m) THEN 'High Sales'
              ELSE 'Lower Sales' END AS sales_scale,
         CASE WHEN CAST(purchase_spending AS DOUBLE) >= (SELECT mp FROM m) THEN 'High Purchase'
              ELSE 'Lower Purchase' END AS purchase_scale
  FROM a)
SELECT vendor_number, vendor_name, sales_quantity, sales_revenue, purchase_quantity,
       purchase_spending, quantity_gap, quantity_ratio, value_ratio, sales_share, purchase_share,
       sales_scale, purchase_scale, sales_scale || ' / ' || purchase_scale AS segment,
       CASE WHEN quantity_ratio IS NULL THEN 'No Purchase Data'
            WHEN quantity_ratio > 1 THEN 'Sales > Purchases'
            WHEN quantity_ratio < 1 THEN 'Sales < Purchases' ELSE 'Sales = Purchases' END
         AS balance_label
FROM r""")

PRODUCT_PURCHASE_VS_SALES_SQL = with_loaded_tables("""
, a AS (SELECT brand, description, size, CAST(SUM(sq) AS BIGINT) AS sales_quantity,
               CAST(SUM(sr) AS DECIMAL(38,2)) AS sales_revenue,
               CAST(SUM(pq) AS BIGINT) AS purchase_quantity,
               CAST(SUM(ps) AS DECIMAL(38,2)) AS purchase_spending
        FROM (SELECT brand, description, size, sales_quantity AS sq, sales_dollars AS sr, 0 AS pq,
                     CAST(0 AS DECIMAL(18,2)) AS ps FROM sales 
              UNION ALL
              SELECT brand, description, size, 0, CAST(0 AS DECIMAL(18,2)), quantity, dollars FROM purchases )
        GROUP BY brand, description, size)

SELECT brand, description, size, sales_quantity, sales_revenue, purchase_quantity, purchase_spending,
       sales_quantity - purchase_quantity AS quantity_difference,
       CAST(sales_quantity AS DOUBLE) / NULLIF(CAST(purchase_quantity AS DOUBLE), 0) AS quantity_ratio,
       CAST(sales_revenue AS DOUBLE) / NULLIF(CAST(purchase_spending AS DOUBLE), 0) AS value_ratio,
       100.0 * CAST(sales_revenue AS DOUBLE)
         / NULLIF((SELECT CAST(SUM(sales_revenue) AS DOUBLE) FROM a), 0) AS sales_share,
       100.0 * CAST(purchase_spending AS DOUBLE)
         / NULLIF((SELECT CAST(SUM(purchase_spending) AS DOUBLE) FROM a), 0) AS purchase_share
FROM a""")

PURCHASE_VS_SALES_VALUE_SQL = with_loaded_tables("""
, a AS (SELECT vendor_number, vendor_name, CAST(SUM(sq) AS BIGINT) AS sales_quantity,
               CAST(SUM(sr) AS DECIMAL(38,2)) AS sales_revenue,
               CAST(SUM(pq) AS BIGINT) AS purchase_quantity,
               CAST(SUM(ps) AS DECIMAL(38,2)) AS purchase_spending
        FROM (SELECT vendor_number, vendor_name, sales_quantity AS sq, sales_dollars AS sr, 0 AS pq,
                     CAST(0 AS DECIMAL(18,2)) AS ps FROM sales 
              UNION ALL
              SELECT vendor_number, vendor_name, 0, CAST(0 AS DECIMAL(18,2)), quantity, dollars FROM purchases )
        GROUP BY vendor_number, vendor_name)

, u AS (SELECT *, CAST(purchase_spending AS DOUBLE) / NULLIF(CAST(purchase_quantity AS DOUBLE), 0)
                    AS unit_cost,
               CAST(sales_revenue AS DOUBLE) / NULLIF(CAST(sales_quantity AS DOUBLE), 0) AS unit_value
        FROM a)
SELECT vendor_number, vendor_name, sales_quantity, sales_revenue, purchase_quantity,
       purchase_spending, unit_cost, unit_value,
       CASE WHEN unit_cost IS NOT NULL AND unit_value IS NOT NULL AND unit_cost <> 0
            THEN unit_value - unit_cost END AS value_difference,
       CASE WHEN unit_cost IS NOT NULL AND unit_value IS NOT NULL AND unit_cost <> 0
            THEN unit_value / unit_cost END AS value_ratio
FROM u""")

CLASSIFICATION_SALES_VS_PURCHASE_SQL = with_loaded_tables("""
, a AS (SELECT classification, CAST(SUM(sq) AS BIGINT) AS sales_quantity,
               CAST(SUM(sr) AS DECIMAL(38,2)) AS sales_revenue,
               CAST(SUM(pq) AS BIGINT) AS purchase_quantity,
               CAST(SUM(ps) AS DECIMAL(38,2)) AS purchase_spending
        FROM (SELECT classification, sales_quantity AS sq, sales_dollars AS sr, 0 AS pq,
                     CAST(0 AS DECIMAL(18,2)) AS ps FROM sales WHERE classification IS NOT NULL
              UNION ALL
              SELECT classification, 0, CAST(0 AS DECIMAL(18,2)), quantity, dollars FROM purchases WHERE classification IS NOT NULL)
        GROUP BY classification)

, c AS (SELECT classification, sales_quantity, sales_revenue, purchase_quantity, purchase_spending,
               sales_quantity - purchase_quantity AS quantity_gap,
               CAST(sales_quantity AS DOUBLE) / NULLIF(CAST(purchase_quantity AS DOUBLE), 0) AS quantity_ratio,
       CAST(sales_revenue AS DOUBLE) / NULLIF(CAST(purchase_spending AS DOUBLE), 0) AS value_ratio,
       100.0 * CAST(sales_revenue AS DOUBLE)
         / NULLIF((SELECT CAST(SUM(sales_revenue) AS DOUBLE) FROM a), 0) AS sales_share,
       100.0 * CAST(purchase_spending AS DOUBLE)
         / NULLIF((SELECT CAST(SUM(purchase_spending) AS DOUBLE) FROM a), 0) AS purchase_share
        FROM a)
SELECT *, sales_share - purchase_share AS share_difference,
       CASE WHEN quantity_gap > 0 THEN 'positive' WHEN quantity_gap < 0 THEN 'negative'
            ELSE 'zero' END AS gap_sign
FROM c""")

MONTHLY_PURCHASE_VS_SALES_SQL = with_loaded_tables("""
, a AS (SELECT month, CAST(SUM(sq) AS BIGINT) AS sales_quantity,
               CAST(SUM(sr) AS DECIMAL(38,2)) AS sales_revenue,
               CAST(SUM(pq) AS BIGINT) AS purchase_quantity,
               CAST(SUM(ps) AS DECIMAL(38,2)) AS purchase_spending
        FROM (SELECT strftime(sales_date, '%Y-%m') AS month, sales_quantity AS sq, sales_dollars AS sr, 0 AS pq,
                     CAST(0 AS DECIMAL(18,2)) AS ps FROM sales 
              UNION ALL
              SELECT strftime(po_date, '%Y-%m') AS month, 0, CAST(0 AS DECIMAL(18,2)), quantity, dollars FROM purchases )
        GROUP BY month)

SELECT month, sales_quantity, sales_revenue, purchase_quantity, purchase_spending,
       sales_quantity - purchase_quantity AS quantity_difference,
       CAST(sales_revenue - purchase_spending AS DECIMAL(38,2)) AS amount_difference,
       CAST(sales_quantity AS DOUBLE) / NULLIF(CAST(purchase_quantity AS DOUBLE), 0) AS quantity_ratio,
       CAST(sales_revenue AS DOUBLE) / NULLIF(CAST(purchase_spending AS DOUBLE), 0) AS amount_ratio
FROM a""")

VENDOR_PURCHASE_VS_SALES_SQL = with_loaded_tables("""
, a AS (SELECT vendor_number, vendor_name, CAST(SUM(sq) AS BIGINT) AS sales_quantity,
               CAST(SUM(sr) AS DECIMAL(38,2)) AS sales_revenue,
               CAST(SUM(pq) AS BIGINT) AS purchase_quantity,
               CAST(SUM(ps) AS DECIMAL(38,2)) AS purchase_spending
        FROM (SELECT vendor_number, vendor_name, sales_quantity AS sq, sales_dollars AS sr, 0 AS pq,
                     CAST(0 AS DECIMAL(18,2)) AS ps FROM sales 
              UNION ALL
              SELECT vendor_number, vendor_name, 0, CAST(0 AS DECIMAL(18,2)), quantity, dollars FROM purchases )
        GROUP BY vendor_number, vendor_name)

SELECT vendor_number, vendor_name, sales_quantity, sales_revenue, purchase_quantity, purchase_spending,
       sales_quantity - purchase_quantity AS quantity_difference,
       CAST(sales_revenue - purchase_spending AS DECIMAL(38,2)) AS amount_difference,
       CAST(sales_quantity AS DOUBLE) / NULLIF(CAST(purchase_quantity AS DOUBLE), 0) AS quantity_ratio,
       CAST(sales_revenue AS DOUBLE) / NULLIF(CAST(purchase_spending AS DOUBLE), 0) AS value_ratio,
       100.0 * CAST(sales_revenue AS DOUBLE) / NULLIF((SELECT CAST(SUM(sales_revenue) AS DOUBLE) FROM a), 0) AS sales_share, 100.0 * CAST(purchase_spending AS DOUBLE) / NULLIF((SELECT CAST(SUM(purchase_spending) AS DOUBLE) FROM a), 0) AS purchase_share,
       (SELECT CAST(SUM(sales_quantity) AS DOUBLE) / NULLIF(CAST(SUM(purchase_quantity) AS DOUBLE), 0)
        FROM a) AS overall_quantity_ratio,
       (SELECT CAST(SUM(sales_revenue) AS DOUBLE) / NULLIF(CAST(SUM(purchase_spending) AS DOUBLE), 0)
        FROM a) AS overall_value_ratio
FROM a""")

VENDOR_SALES_VS_PURCHASE_SQL = with_loaded_tables("""
, a AS (SELECT vendor_number, vendor_name, CAST(SUM(sq) AS BIGINT) AS sales_quantity,
               CAST(SUM(sr) AS DECIMAL(38,2)) AS sales_revenue,
               CAST(SUM(pq) AS BIGINT) AS purchase_quantity,
               CAST(SUM(ps) AS DECIMAL(38,2)) AS purchase_spending
        FROM (SELECT vendor_number, COALESCE(vendor_name, 'UNKNOWN') AS vendor_name, sales_quantity AS sq, sales_dollars AS sr, 0 AS pq,
                     CAST(0 AS DECIMAL(18,2)) AS ps FROM sales WHERE vendor_number IS NOT NULL
              UNION ALL
              SELECT vendor_number, COALESCE(vendor_name, 'UNKNOWN') AS vendor_name, 0, CAST(0 AS DECIMAL(18,2)), quantity, dollars FROM purchases WHERE vendor_number IS NOT NULL)
        GROUP BY vendor_number, vendor_name)

SELECT vendor_number, vendor_name, sales_quantity, sales_revenue, purchase_quantity, purchase_spending,
       sales_quantity - purchase_quantity AS quantity_gap, CAST(sales_quantity AS DOUBLE) / NULLIF(CAST(purchase_quantity AS DOUBLE), 0) AS quantity_ratio,
       CAST(sales_revenue AS DOUBLE) / NULLIF(CAST(purchase_spending AS DOUBLE), 0) AS value_ratio,
       CAST(sales_revenue AS DOUBLE) / NULLIF(CAST(sales_quantity AS DOUBLE), 0) AS asp,
       CAST(purchase_spending AS DOUBLE) / NULLIF(CAST(purchase_quantity AS DOUBLE), 0) AS unit_cost,
       100.0 * CAST(sales_revenue AS DOUBLE) / NULLIF((SELECT CAST(SUM(sales_revenue) AS DOUBLE) FROM a), 0) AS sales_share, 100.0 * CAST(purchase_spending AS DOUBLE) / NULLIF((SELECT CAST(SUM(purchase_spending) AS DOUBLE) FROM a), 0) AS purchase_share
FROM a""")

PRODUCT_SEGMENTATION_SQL = with_loaded_tables("""
, a AS (SELECT brand, description, size, CAST(SUM(sq) AS BIGINT) AS sales_quantity,
               CAST(SUM(sr) AS DECIMAL(38,2)) AS sales_revenue,
               CAST(SUM(pq) AS BIGINT) AS purchase_quantity,
               CAST(SUM(ps) AS DECIMAL(38,2)) AS purchase_spending
        FROM (SELECT brand, description, size, sales_quantity AS sq, sales_dollars AS sr, 0 AS pq,
                     CAST(0 AS DECIMAL(18,2)) AS ps FROM sales 
              UNION ALL
              SELECT brand, description, size, 0, CAST(0 AS DECIMAL(18,2)), quantity, dollars FROM purchases )
        GROUP BY brand, description, size)

, m AS (SELECT quantile_cont(CAST(sales_revenue AS DOUBLE), 0.5) AS mr,
               quantile_cont(CAST(purchase_spending AS DOUBLE), 0.5) AS mp FROM a)
SELECT brand, description, size, sales_quantity, sales_revenue, purchase_quantity, purchase_spending,
       sales_quantity - purchase_quantity AS quantity_gap,
       100.0 * CAST(sales_revenue AS DOUBLE) / NULLIF((SELECT CAST(SUM(sales_revenue) AS DOUBLE) FROM a), 0) AS sales_share, 100.0 * CAST(purchase_spending AS DOUBLE) / NULLIF((SELECT CAST(SUM(purchase_spending) AS DOUBLE) FROM a), 0) AS purchase_share,
       (CASE WHEN CAST(sales_revenue AS DOUBLE) >= (SELECT mr FROM m) THEN 'High Sales'
             ELSE 'Lower Sales' END) || ' / ' ||
       (CASE WHEN CAST(purchase_spending AS DOUBLE) >= (SELECT mp FROM m) THEN 'High Purchase'
             ELSE 'Lower Purchase' END) AS segment
FROM a""")

_SEGMENT_MEMBERS = "WITH st AS (" + STORE_SEGMENTATION_SQL + "), pr AS (" + \
    PRODUCT_SEGMENTATION_SQL + "), ve AS (" + VENDOR_SEGMENTATION_SQL + """),
members AS (
  SELECT 'store' AS dimension, CAST(store_number AS VARCHAR) AS member, segment, sales_quantity,
         sales_revenue, purchase_quantity, purchase_spending, quantity_gap FROM st
  UNION ALL
  SELECT 'product', COALESCE(CAST(brand AS VARCHAR), '<NULL>') || '|' || COALESCE(description, '<NULL>')
         || '|' || COALESCE(size, '<NULL>'), segment, sales_quantity, sales_revenue, purchase_quantity,
         purchase_spending, quantity_gap FROM pr
  UNION ALL
  SELECT 'vendor', COALESCE(CAST(vendor_number AS VARCHAR), '<NULL>') || '|'
         || COALESCE(vendor_name, '<NULL>'), segment, sales_quantity, sales_revenue,
         purchase_quantity, purchase_spending, quantity_gap FROM ve)
"""

SEGMENT_SUMMARY_SQL = _SEGMENT_MEMBERS + """
, s AS (SELECT dimension, segment, COUNT(*) AS members,
               CAST(SUM(sales_quantity) AS BIGINT) AS sales_quantity,
               CAST(SUM(sales_revenue) AS DECIMAL(38,2)) AS sales_revenue,
               CAST(SUM(purchase_quantity) AS BIGINT) AS purchase_quantity,
               CAST(SUM(purchase_spending) AS DECIMAL(38,2)) AS purchase_spending,
               CAST(SUM(quantity_gap) AS BIGINT) AS quantity_gap
        FROM members GROUP BY dimension, segment)
SELECT *, 100.0 * CAST(sales_revenue AS DOUBLE)
            / NULLIF(CAST(SUM(sales_revenue) OVER (PARTITION BY dimension) AS DOUBLE), 0) AS sales_share,
       100.0 * CAST(purchase_spending AS DOUBLE)
            / NULLIF(CAST(SUM(purchase_spending) OVER (PARTITION BY dimension) AS DOUBLE), 0)
         AS purchase_share
FROM s"""

SEGMENT_LEADERS_SQL = _SEGMENT_MEMBERS + """
, r AS (SELECT dimension, segment, CAST(ROW_NUMBER() OVER (PARTITION BY dimension, segment
               ORDER BY sales_revenue DESC, member ASC) AS INTEGER) AS rank, member, sales_revenue,
               purchase_spending FROM members)
SELECT * FROM r
WHERE rank <= CASE WHEN dimension = 'vendor' AND segment IN
                        ('High Sales / Lower Purchase', 'Lower Sales / High Purchase') THEN 10 ELSE 5 END"""

# Jobs over a folder of raw exports.

def _sides(spark, raw_dir):
    data = RetailData(spark, raw_dir)
    return data.sales, data.purchases


def monthly_purchase_vs_sales_from_raw(spark, raw_dir):
    return monthly_purchase_vs_sales(*_sides(spark, raw_dir))


def store_purchase_vs_sales_from_raw(spark, raw_dir):
    return store_purchase_vs_sales(*_sides(spark, raw_dir))


def product_purchase_vs_sales_from_raw(spark, raw_dir):
    return product_purchase_vs_sales(*_sides(spark, raw_dir))


def vendor_purchase_vs_sales_from_raw(spark, raw_dir):
    return vendor_purchase_vs_sales(*_sides(spark, raw_dir))


def vendor_sales_vs_purchase_from_raw(spark, raw_dir):
    return vendor_sales_vs_purchase(*_sides(spark, raw_dir))


def purchase_vs_sales_value_from_raw(spark, raw_dir):
    return purchase_vs_sales_value(*_sides(spark, raw_dir))


def classification_sales_vs_purchase_from_raw(spark, raw_dir):
    return classification_sales_vs_purchase(*_sides(spark, raw_dir))


def store_segmentation_from_raw(spark, raw_dir):
    return store_segmentation(*_sides(spark, raw_dir))


def product_segmentation_from_raw(spark, raw_dir):
    return product_segmentation(*_sides(spark, raw_dir))


def vendor_segmentation_from_raw(spark, raw_dir):
    return vendor_segmentation(*_sides(spark, raw_dir))


def _segmentations(spark, raw_dir):
    sales, purchases = _sides(spark, raw_dir)
    return (store_segmentation(sales, purchases), product_segmentation(sales, purchases),
            vendor_segmentation(sales, purchases))


def segment_summary_from_raw(spark, raw_dir):
    return segment_summary(*_segmentations(spark, raw_dir))


def segment_leaders_from_raw(spark, raw_dir):
    return segment_leaders(*_segmentations(spark, raw_dir))
