"""Business marts: headline totals, health indicators and the vendor, store,
cross and product intelligence tables.

In these marts ``quantity_balance`` is purchases minus sales.  Totals and
medians reach the row expressions as scalar subqueries, computed once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskflow.functions import (LOOSE, money_sum, pct, qty_sum, ratio, ratio_or_zero,
                                with_product_key)
from caskflow.operators import grand_totals, materialize, medians_of, sales_against_purchases
from caskflow.plans.comparisons import quadrant
from caskflow.plans.data import RetailData
from caskflow.plans.sql_prelude import with_loaded_tables
from caskflow.plans.sales import PRODUCT, VENDOR
from caskflow.sources import TableStore, export_csv

SUMS = ["sales_quantity", "sales_revenue", "purchase_quantity", "purchase_spending"]


def _stock(df: DataFrame) -> Column:
    return F.col("on_hand") * F.col("price")


def overall_kpis(sales: DataFrame, purchases: DataFrame, begin: DataFrame, end: DataFrame,
                 vendors: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """One row of totals; each table is aggregated once."""
    p = purchases.agg(F.struct(F.count(F.lit(1)).alias("rows"), qty_sum("quantity").alias("q"),
                               money_sum("dollars").alias("s"))).scalar()
    b = begin.agg(F.struct(qty_sum("on_hand").alias("q"), money_sum(_stock(begin)).alias("v"))) \
        .scalar()
    e = end.agg(F.struct(qty_sum("on_hand").alias("q"), money_sum(_stock(end)).alias("v"))).scalar()
    counts = [df.agg(F.count(F.lit(1))).scalar() for df in (vendors, stores, products)]
    return sales.agg(F.count(F.lit(1)).alias("sales_rows"),
                     qty_sum("sales_quantity").alias("sales_quantity"),
                     money_sum("sales_dollars").alias("sales_revenue")).select(
        "*", p.getField("rows").alias("purchase_rows"),
        p.getField("q").alias("purchase_quantity"), p.getField("s").alias("purchase_spending"),
        b.getField("q").alias("begin_quantity"), b.getField("v").alias("begin_value"),
        e.getField("q").alias("end_quantity"), e.getField("v").alias("end_value"),
        counts[0].alias("vendor_count"), counts[1].alias("store_count"),
        counts[2].alias("product_count"))


def business_health(kpis: DataFrame) -> DataFrame:
    """Twelve indicators from the totals row; NULL on a zero divisor."""
    qty_change = F.col("end_quantity") - F.col("begin_quantity")
    value_change = F.col("end_value") - F.col("begin_value")
    return kpis.select(
        ratio("sales_revenue", "purchase_spending").alias("sales_to_purchase_value"),
        ratio("purchase_quantity", "sales_quantity").alias("purchase_to_sales_quantity"),
        qty_change.alias("stock_quantity_change"),
        pct(qty_change, "begin_quantity").alias("stock_quantity_change_percent"),
        value_change.cast("decimal(38,2)").alias("stock_value_change"),
        pct(value_change, "begin_value").alias("stock_value_change_percent"),
        ratio("sales_revenue", "sales_quantity").alias("asp"),
        ratio("purchase_spending", "purchase_quantity").alias("unit_cost"),
        (F.col("sales_revenue") - F.col("purchase_spending")).cast("decimal(38,2)")
        .alias("revenue_minus_spending"),
        pct("end_value", "sales_revenue").alias("closing_value_percent_of_revenue"),
        ratio("sales_revenue", "store_count").alias("revenue_per_store"),
        ratio("end_value", "store_count").alias("closing_value_per_store"))


def headline_kpis(sales: DataFrame, purchases: DataFrame, begin: DataFrame,
                  end: DataFrame) -> DataFrame:
    p = purchases.agg(F.struct(money_sum("dollars").alias("s"), qty_sum("quantity").alias("q"))) \
        .scalar()
    b = begin.agg(qty_sum("on_hand")).scalar()
    e = end.agg(qty_sum("on_hand")).scalar()
    return sales.agg(money_sum("sales_dollars").alias("sales_revenue"),
                     qty_sum("sales_quantity").alias("sales_quantity")).select(
        "*", p.getField("s").alias("purchase_spending"), p.getField("q").alias("purchase_quantity"),
        b.alias("begin_quantity"), e.alias("end_quantity"))


def _balance() -> Column:
    return (F.col("purchase_quantity") - F.col("sales_quantity")).alias("quantity_balance")


def _contributions(aligned: DataFrame) -> list[Column]:
    return [F.coalesce(pct("sales_revenue", grand_totals(aligned)["sales_revenue"]), F.lit(0.0))
            .alias("sales_contribution_percent"),
            F.coalesce(pct("purchase_spending", grand_totals(aligned)["purchase_spending"]),
                       F.lit(0.0)).alias("purchase_contribution_percent")]


def _intelligence(aligned: DataFrame, keys: list[str], segment: str) -> DataFrame:
    aligned = materialize(aligned)
    medians = medians_of(aligned, {"r": "sales_revenue", "s": "purchase_spending"})
    sales_scale, purchase_scale = quadrant(medians["r"], medians["s"])
    balance = F.col("purchase_quantity") - F.col("sales_quantity")
    return aligned.select(
        *keys, *SUMS, *_contributions(aligned), _balance(),
        ratio_or_zero("sales_revenue", "purchase_spending").alias("sales_purchase_value_ratio"),
        ratio_or_zero("sales_revenue", "sales_quantity").alias("average_sales_value"),
        ratio_or_zero("purchase_spending", "purchase_quantity").alias("average_purchase_cost"),
        F.coalesce(pct(balance, "purchase_quantity"), F.lit(0.0)).alias("quantity_balance_percent"),
        F.concat(sales_scale, F.lit(" / "), purchase_scale).alias(segment))


def vendor_intelligence(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Vendor mart; every undefined ratio is 0."""
    return _intelligence(sales_against_purchases(sales, purchases, VENDOR), VENDOR,
                         "vendor_segment")


def store_intelligence(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Store mart; each ratio is 0 when its own divisor is 0."""
    return _intelligence(sales_against_purchases(sales, purchases, ["store_number"]),
                         ["store_number"], "store_segment")


def cross_signal() -> Column:
    sq, pq = F.col("sales_quantity"), F.col("purchase_quantity")
    balance = pq - sq
    return (F.when((pq == 0) & (sq > 0), "Sales Without Purchase")
            .when((sq == 0) & (pq > 0), "Purchase Without Sales")
            .when(balance < 0, "Sales Exceed Purchases")
            .when(balance > 0, "Purchases Exceed Sales")
            .otherwise("Balanced Activity"))


def _cross(sales: DataFrame, purchases: DataFrame, keys: list[str], shares: bool) -> DataFrame:
    aligned = sales_against_purchases(sales, purchases, keys)
    balance = F.col("purchase_quantity") - F.col("sales_quantity")
    cols = [*keys, *SUMS, _balance(),
            (F.col("sales_revenue") - F.col("purchase_spending")).cast("decimal(38,2)")
            .alias("revenue_minus_spending"),
            ratio_or_zero("sales_revenue", "purchase_spending").alias("sales_purchase_value_ratio")]
    if shares:
        cols += _contributions(aligned)
        cols.append(F.coalesce(pct(balance, "purchase_quantity"), F.lit(0.0))
                    .alias("quantity_balance_percent"))
    return aligned.select(*cols, cross_signal().alias("cross_signal"))


def vendor_store_intelligence(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    return _cross(sales, purchases, ["store_number", *VENDOR], shares=True)


def store_product_intelligence(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    return _cross(sales, purchases, ["store_number", *PRODUCT], shares=False)


def vendor_product_intelligence(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    return _cross(sales, purchases, [*VENDOR, *PRODUCT], shares=False)


PRODUCT_ATTRIBUTES = ["brand", "description", "size", "volume", "classification"]
STOCK_SUMS = {"sales_quantity": "long", "sales_revenue": "money", "purchase_quantity": "long",
              "purchase_spending": "money", "begin_inventory_quantity": "long",
              "begin_inventory_value": "money", "end_inventory_quantity": "long",
              "end_inventory_value": "money"}


def keyed_product_facts(master: DataFrame, sales: DataFrame, purchases: DataFrame,
                        begin: DataFrame, end: DataFrame, profile: str) -> DataFrame:
    """Per product key: attributes (master first, then sales, purchases and
    stock), the eight zero-filled sums and snapshot presence flags.

    The five inputs are stacked and reduced to one row per source and raw
    spelling (hashed and combined map-side), the key is computed on those distinct
    spellings only, and a second small aggregation folds spellings into keys."""
    def side(df: DataFrame, priority: int, sums: dict[str, Column]) -> DataFrame:
        cols = [F.lit(priority).alias("priority"), *[
            (F.col(c) if c in df.columns else F.lit(None).cast("string")).alias(c)
            for c in PRODUCT_ATTRIBUTES]]
        for name, kind in STOCK_SUMS.items():
            dtype = "long" if kind == "long" else "decimal(38,2)"
            cols.append((sums[name] if name in sums else F.lit(None)).cast(dtype).alias(name))
        return df.select(*cols)

    value = F.col("on_hand") * F.col("price")
    sides = [
        side(master, 0, {}),
        side(sales, 1, {"sales_quantity": F.col("sales_quantity"),
                        "sales_revenue": F.col("sales_dollars")}),
        side(purchases, 2, {"purchase_quantity": F.col("quantity"),
                            "purchase_spending": F.col("dollars")}),
        side(begin, 3, {"begin_inventory_quantity": F.col("on_hand"),
                        "begin_inventory_value": value}),
        side(end, 4, {"end_inventory_quantity": F.col("on_hand"),
                      "end_inventory_value": value}),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b), sides)

    sums = [F.sum(n).cast("long" if k == "long" else "decimal(38,2)").alias(n)
            for n, k in STOCK_SUMS.items()]
    # Attributes are grouping keys here: only numbers can be aggregated by hash.
    spellings = with_product_key(stacked.groupBy("priority", *PRODUCT_ATTRIBUTES).agg(*sums),
                                 "product_key", profile)
    attributes = F.struct("priority", *[x for c in PRODUCT_ATTRIBUTES for x in (
        F.col(c).isNull().alias(f"_{c}_missing"), F.col(c))])
    grouped = spellings.groupBy("product_key").agg(
        F.min(attributes).alias("_attrs"), *sums,
        F.max(F.col("priority") == 3).alias("_in_begin"),
        F.max(F.col("priority") == 4).alias("_in_end"))
    return grouped.select(
        "product_key", *[F.col(f"_attrs.{c}").alias(c) for c in PRODUCT_ATTRIBUTES],
        F.col("_attrs.priority").alias("_attribute_source"),
        *[F.coalesce(F.col(n), F.lit(0)).cast("long" if k == "long" else "decimal(38,2)").alias(n)
          for n, k in STOCK_SUMS.items()],
        F.col("_in_begin").alias("begin_inventory_present"),
        F.col("_in_end").alias("end_inventory_present"))


def product_intelligence(master: DataFrame, sales: DataFrame, purchases: DataFrame,
                         begin: DataFrame, end: DataFrame) -> DataFrame:
    """Product mart over loose keys.  Missing stock counts as zero, balance %
    divides by units sold and undefined ratios are NULL."""
    facts = materialize(keyed_product_facts(master, sales, purchases, begin, end, LOOSE)
                        .drop("_attribute_source", "begin_inventory_present",
                              "end_inventory_present"))
    medians = medians_of(facts, {"r": "sales_revenue", "s": "purchase_spending"})
    sales_scale, purchase_scale = quadrant(medians["r"], medians["s"])
    balance = F.col("purchase_quantity") - F.col("sales_quantity")
    qty_change = F.col("end_inventory_quantity") - F.col("begin_inventory_quantity")
    value_change = F.col("end_inventory_value") - F.col("begin_inventory_value")
    return facts.select(
        "product_key", *PRODUCT_ATTRIBUTES, *STOCK_SUMS,
        pct("sales_revenue", grand_totals(facts)["sales_revenue"]).alias("sales_contribution_percent"),
        pct("purchase_spending", grand_totals(facts)["purchase_spending"])
        .alias("purchase_contribution_percent"),
        pct("end_inventory_value", grand_totals(facts)["end_inventory_value"])
        .alias("inventory_value_contribution_percent"),
        balance.alias("quantity_balance"),
        ratio("sales_revenue", "purchase_spending").alias("sales_purchase_value_ratio"),
        ratio("sales_revenue", "sales_quantity").alias("average_sales_value"),
        ratio("purchase_spending", "purchase_quantity").alias("average_purchase_cost"),
        pct(balance, "sales_quantity").alias("quantity_balance_percent"),
        qty_change.alias("inventory_quantity_change"),
        value_change.cast("decimal(38,2)").alias("inventory_value_change"),
        pct(value_change, "begin_inventory_value").alias("inventory_value_growth_percent"),
        pct("end_inventory_value", "sales_revenue").alias("inventory_to_sales_percent"),
        F.concat(sales_scale, F.lit(" / "), purchase_scale).alias("product_segment"))


def save_mart(spark, raw_dir: str, name: str, mart: DataFrame, order: list | None = None) -> DataFrame:
    """Compute the mart once into the table store, export it as headered CSV
    next to it, and return the stored copy; both in ``order`` when given."""
    store = TableStore.for_source(spark, raw_dir)
    store.replace(mart, f"marts/{name}/parquet")
    saved = store.read(f"marts/{name}/parquet").select(*mart.columns)
    saved = saved.orderBy(*order) if order else saved
    export_csv(saved, store.path(f"marts/{name}/csv"))
    return saved


# Reference SQL (DuckDB) for the marts.
VENDOR_INTELLIGENCE_SQL = with_loaded_tables("""
, a AS (SELECT vendor_number, vendor_name, CAST(SUM(sq) AS BIGINT) AS sales_quantity,
               CAST(SUM(sr) AS DECIMAL(38,2)) AS sales_revenue,
               CAST(SUM(pq) AS BIGINT) AS purchase_quantity,
               CAST(SUM(ps) AS DECIMAL(38,2)) AS purchase_spending
        FROM (SELECT vendor_number, vendor_name, sales_quantity AS sq, sales_dollars AS sr,
                     0 AS pq, CAST(0 AS DECIMAL(18,2)) AS ps FROM sales
              UNION ALL
              SELECT vendor_number, vendor_name, 0, CAST(0 AS DECIMAL(18,2)), quantity, dollars
              FROM purchases)
        GROUP BY vendor_number, vendor_name),
m AS (SELECT quantile_cont(CAST(sales_revenue AS DOUBLE), 0.5) AS mr,
             quantile_cont(CAST(purchase_spending AS DOUBLE), 0.5) AS mp,
             CAST(SUM(sales_revenue) AS DOUBLE) AS tr, CAST(SUM(purchase_spending) AS DOUBLE) AS tp
      FROM a)
SELECT vendor_number, vendor_name, sales_quantity, sales_revenue, purchase_quantity,
       purchase_spending,
       COALESCE(100.0 * CAST(sales_revenue AS DOUBLE) / NULLIF((SELECT tr FROM m), 0), 0)
         AS sales_contribution_percent,
       COALESCE(100.0 * CAST(purchase_spending AS DOUBLE) / NULLIF((SELECT tp FROM m), 0), 0)
         AS purchase_contribution_percent,
       purchase_quantity - sales_quantity AS quantity_balance,
       COALESCE(CAST(sales_revenue AS DOUBLE) / NULLIF(CAST(purchase_spending AS DOUBLE), 0), 0)
         AS sales_purchase_value_ratio,
       COALESCE(CAST(sales_revenue AS DOUBLE) / NULLIF(CAST(sales_quantity AS DOUBLE), 0), 0)
         AS average_sales_value,
       COALESCE(CAST(purchase_spending AS DOUBLE) / NULLIF(CAST(purchase_quantity AS DOUBLE), 0), 0)
         AS average_purchase_cost,
       COALESCE(100.0 * CAST(purchase_quantity - sales_quantity AS DOUBLE)
         / NULLIF(CAST(purchase_quantity AS DOUBLE), 0), 0) AS quantity_balance_percent,
       (CASE WHEN CAST(sales_revenue AS DOUBLE) >= (SELECT mr FROM m) THEN 'High Sales'
             ELSE 'Lower Sales' END) || ' / ' ||
       (CASE WHEN CAST(purchase_spending AS DOUBLE) >= (SELECT mp FROM m) THEN 'High Purchase'
             ELSE 'Lower Purchase' END) AS vendor_segment
FROM a""")

HEADLINE_KPIS_SQL = with_loaded_tables("""
SELECT (SELECT CAST(COALESCE(SUM(sales_dollars), 0) AS DECIMAL(38,2)) FROM sales) AS sales_revenue,
       (SELECT CAST(COALESCE(SUM(sales_quantity), 0) AS BIGINT) FROM sales) AS sales_quantity,
       (SELECT CAST(COALESCE(SUM(dollars), 0) AS DECIMAL(38,2)) FROM purchases) AS purchase_spending,
       (SELECT CAST(COALESCE(SUM(quantity), 0) AS BIGINT) FROM purchases) AS purchase_quantity,
       (SELECT CAST(COALESCE(SUM(on_hand), 0) AS BIGINT) FROM begin_inventory) AS begin_quantity,
       (SELECT CAST(COALESCE(SUM(on_hand), 0) AS BIGINT) FROM end_inventory) AS end_quantity""")

VENDOR_STORE_INTELLIGENCE_SQL = with_loaded_tables("""
, a AS (SELECT store_number, vendor_number, vendor_name, CAST(SUM(sq) AS BIGINT) AS sales_quantity,
               CAST(SUM(sr) AS DECIMAL(38,2)) AS sales_revenue,
               CAST(SUM(pq) AS BIGINT) AS purchase_quantity,
               CAST(SUM(ps) AS DECIMAL(38,2)) AS purchase_spending
        FROM (SELECT store_number, vendor_number, vendor_name, sales_quantity AS sq, sales_dollars AS sr, 0 AS pq,
                     CAST(0 AS DECIMAL(18,2)) AS ps FROM sales 
              UNION ALL
              SELECT store_number, vendor_number, vendor_name, 0, CAST(0 AS DECIMAL(18,2)), quantity, dollars FROM purchases )
        GROUP BY store_number, vendor_number, vendor_name)

SELECT store_number, vendor_number, vendor_name, sales_quantity, sales_revenue, purchase_quantity, purchase_spending,
       purchase_quantity - sales_quantity AS quantity_balance,
       CAST(sales_revenue - purchase_spending AS DECIMAL(38,2)) AS revenue_minus_spending,
       COALESCE(CAST(sales_revenue AS DOUBLE) / NULLIF(CAST(purchase_spending AS DOUBLE), 0), 0)
         AS sales_purchase_value_ratio,
       COALESCE(100.0 * CAST(sales_revenue AS DOUBLE)
         / NULLIF((SELECT CAST(SUM(sales_revenue) AS DOUBLE) FROM a), 0), 0) AS sales_contribution_percent,
       COALESCE(100.0 * CAST(purchase_spending AS DOUBLE)
         / NULLIF((SELECT CAST(SUM(purchase_spending) AS DOUBLE) FROM a), 0), 0)
         AS purchase_contribution_percent,
       COALESCE(100.0 * CAST(purchase_quantity - sales_quantity AS DOUBLE)
         / NULLIF(CAST(purchase_quantity AS DOUBLE), 0), 0) AS quantity_balance_percent,
       CASE WHEN purchase_quantity = 0 AND sales_quantity > 0 THEN 'Sales Without Purchase'
            WHEN sales_quantity = 0 AND purchase_quantity > 0 THEN 'Purchase Without Sales'
            WHEN purchase_quantity - sales_quantity < 0 THEN 'Sales Exceed Purchases'
            WHEN purchase_quantity - sales_quantity > 0 THEN 'Purchases Exceed Sales'
            ELSE 'Balanced Activity' END AS cross_signal
FROM a""")

STORE_PRODUCT_INTELLIGENCE_SQL = with_loaded_tables("""
, a AS (SELECT store_number, brand, description, size, CAST(SUM(sq) AS BIGINT) AS sales_quantity,
               CAST(SUM(sr) AS DECIMAL(38,2)) AS sales_revenue,
               CAST(SUM(pq) AS BIGINT) AS purchase_quantity,
               CAST(SUM(ps) AS DECIMAL(38,2)) AS purchase_spending
        FROM (SELECT store_number, brand, description, size, sales_quantity AS sq, sales_dollars AS sr, 0 AS pq,
                     CAST(0 AS DECIMAL(18,2)) AS ps FROM sales 
              UNION ALL
              SELECT store_number, brand, description, size, 0, CAST(0 AS DECIMAL(18,2)), quantity, dollars FROM purchases )
        GROUP BY store_number, brand, description, size)

SELECT store_number, brand, description, size, sales_quantity, sales_revenue, purchase_quantity, purchase_spending,
       purchase_quantity - sales_quantity AS quantity_balance,
       CAST(sales_revenue - purchase_spending AS DECIMAL(38,2)) AS revenue_minus_spending,
       COALESCE(CAST(sales_revenue AS DOUBLE) / NULLIF(CAST(purchase_spending AS DOUBLE), 0), 0)
         AS sales_purchase_value_ratio,
       CASE WHEN purchase_quantity = 0 AND sales_quantity > 0 THEN 'Sales Without Purchase'
            WHEN sales_quantity = 0 AND purchase_quantity > 0 THEN 'Purchase Without Sales'
            WHEN purchase_quantity - sales_quantity < 0 THEN 'Sales Exceed Purchases'
            WHEN purchase_quantity - sales_quantity > 0 THEN 'Purchases Exceed Sales'
            ELSE 'Balanced Activity' END AS cross_signal
FROM a""")

VENDOR_PRODUCT_INTELLIGENCE_SQL = with_loaded_tables("""
, a AS (SELECT vendor_number, vendor_name, brand, description, size, CAST(SUM(sq) AS BIGINT) AS sales_quantity,
               CAST(SUM(sr) AS DECIMAL(38,2)) AS sales_revenue,
               CAST(SUM(pq) AS BIGINT) AS purchase_quantity,
               CAST(SUM(ps) AS DECIMAL(38,2)) AS purchase_spending
        FROM (SELECT vendor_number, vendor_name, brand, description, size, sales_quantity AS sq, sales_dollars AS sr, 0 AS pq,
                     CAST(0 AS DECIMAL(18,2)) AS ps FROM sales 
              UNION ALL
              SELECT vendor_number, vendor_name, brand, description, size, 0, CAST(0 AS DECIMAL(18,2)), quantity, dollars FROM purchases )
        GROUP BY vendor_number, vendor_name, brand, description, size)

SELECT vendor_number, vendor_name, brand, description, size, sales_quantity, sales_revenue, purchase_quantity, purchase_spending,
       purchase_quantity - sales_quantity AS quantity_balance,
       CAST(sales_revenue - purchase_spending AS DECIMAL(38,2)) AS revenue_minus_spending,
       COALESCE(CAST(sales_revenue AS DOUBLE) / NULLIF(CAST(purchase_spending AS DOUBLE), 0), 0)
         AS sales_purchase_value_ratio,
       CASE WHEN purchase_quantity = 0 AND sales_quantity > 0 THEN 'Sales Without Purchase'
            WHEN sales_quantity = 0 AND purchase_quantity > 0 THEN 'Purchase Without Sales'
            WHEN purchase_quantity - sales_quantity < 0 THEN 'Sales Exceed Purchases'
            WHEN purchase_quantity - sales_quantity > 0 THEN 'Purchases Exceed Sales'
            ELSE 'Balanced Activity' END AS cross_signal
FROM a""")

OVERALL_KPIS_SQL = with_loaded_tables("""
, cities AS (SELECT store_number, CASE WHEN trim(city) IN ('', 'nan', 'None') THEN NULL
                                       ELSE trim(city) END AS city
             FROM (SELECT store_number, city FROM begin_inventory
                   UNION ALL SELECT store_number, city FROM end_inventory)
             WHERE store_number IS NOT NULL)
SELECT (SELECT COUNT(*) FROM sales) AS sales_rows,
       (SELECT CAST(COALESCE(SUM(sales_quantity), 0) AS BIGINT) FROM sales) AS sales_quantity,
       (SELECT CAST(COALESCE(SUM(sales_dollars), 0) AS DECIMAL(38,2)) FROM sales) AS sales_revenue,
       (SELECT COUNT(*) FROM purchases) AS purchase_rows,
       (SELECT CAST(COALESCE(SUM(quantity), 0) AS BIGINT) FROM purchases) AS purchase_quantity,
       (SELECT CAST(COALESCE(SUM(dollars), 0) AS DECIMAL(38,2)) FROM purchases) AS purchase_spending,
       (SELECT CAST(COALESCE(SUM(on_hand), 0) AS BIGINT) FROM begin_inventory) AS begin_quantity,
       (SELECT CAST(COALESCE(SUM(on_hand * price), 0) AS DECIMAL(38,2)) FROM begin_inventory)
         AS begin_value,
       (SELECT CAST(COALESCE(SUM(on_hand), 0) AS BIGINT) FROM end_inventory) AS end_quantity,
       (SELECT CAST(COALESCE(SUM(on_hand * price), 0) AS DECIMAL(38,2)) FROM end_inventory)
         AS end_value,
       (SELECT COUNT(*) FROM (SELECT DISTINCT vendor_number, vendor_name FROM (
          SELECT vendor_number, vendor_name FROM purchases
          UNION ALL SELECT vendor_number, vendor_name FROM vendor_invoices
          UNION ALL SELECT vendor_number, vendor_name FROM price_list_clean)
          WHERE vendor_number IS NOT NULL AND vendor_name IS NOT NULL)) AS vendor_count,
       (SELECT COUNT(DISTINCT store_number) FROM cities) AS store_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT brand, description, size FROM price_list_clean))
         AS product_count""")

STORE_INTELLIGENCE_SQL = with_loaded_tables("""
, a AS (SELECT store_number, CAST(SUM(sq) AS BIGINT) AS sales_quantity,
               CAST(SUM(sr) AS DECIMAL(38,2)) AS sales_revenue,
               CAST(SUM(pq) AS BIGINT) AS purchase_quantity,
               CAST(SUM(ps) AS DECIMAL(38,2)) AS purchase_spending
        FROM (SELECT store_number, sales_quantity AS sq, sales_dollars AS sr, 0 AS pq,
                     CAST(0 AS DECIMAL(18,2)) AS ps FROM sales 
              UNION ALL
              SELECT store_number, 0, CAST(0 AS DECIMAL(18,2)), quantity, dollars FROM purchases )
        GROUP BY store_number)

, m AS (SELECT quantile_cont(CAST(sales_revenue AS DOUBLE), 0.5) AS mr,
               quantile_cont(CAST(purchase_spending AS DOUBLE), 0.5) AS mp FROM a)
SELECT store_number, sales_quantity, sales_revenue, purchase_quantity, purchase_spending,
       COALESCE(100.0 * CAST(sales_revenue AS DOUBLE) / NULLIF((SELECT CAST(SUM(sales_revenue) AS DOUBLE) FROM a), 0), 0) AS sales_contribution_percent,
       COALESCE(100.0 * CAST(purchase_spending AS DOUBLE) / NULLIF((SELECT CAST(SUM(purchase_spending) AS DOUBLE) FROM a), 0), 0) AS purchase_contribution_percent,
       purchase_quantity - sales_quantity AS quantity_balance,
       COALESCE(CAST(sales_revenue AS DOUBLE) / NULLIF(CAST(purchase_spending AS DOUBLE), 0), 0)
         AS sales_purchase_value_ratio,
       COALESCE(CAST(sales_revenue AS DOUBLE) / NULLIF(CAST(sales_quantity AS DOUBLE), 0), 0)
         AS average_sales_value,
       COALESCE(CAST(purchase_spending AS DOUBLE) / NULLIF(CAST(purchase_quantity AS DOUBLE), 0), 0)
         AS average_purchase_cost,
       COALESCE(100.0 * CAST(purchase_quantity - sales_quantity AS DOUBLE)
         / NULLIF(CAST(purchase_quantity AS DOUBLE), 0), 0) AS quantity_balance_percent,
       (CASE WHEN CAST(sales_revenue AS DOUBLE) >= (SELECT mr FROM m) THEN 'High Sales'
             ELSE 'Lower Sales' END) || ' / ' ||
       (CASE WHEN CAST(purchase_spending AS DOUBLE) >= (SELECT mp FROM m) THEN 'High Purchase'
             ELSE 'Lower Purchase' END) AS store_segment
FROM a""")

BUSINESS_HEALTH_SQL = """
SELECT CAST(sales_revenue AS DOUBLE) / NULLIF(CAST(purchase_spending AS DOUBLE), 0)
         AS sales_to_purchase_value,
       CAST(purchase_quantity AS DOUBLE) / NULLIF(CAST(sales_quantity AS DOUBLE), 0)
         AS purchase_to_sales_quantity,
       end_quantity - begin_quantity AS stock_quantity_change,
       100.0 * CAST(end_quantity - begin_quantity AS DOUBLE) / NULLIF(CAST(begin_quantity AS DOUBLE), 0)
         AS stock_quantity_change_percent,
       CAST(end_value - begin_value AS DECIMAL(38,2)) AS stock_value_change,
       100.0 * CAST(end_value - begin_value AS DOUBLE) / NULLIF(CAST(begin_value AS DOUBLE), 0)
         AS stock_value_change_percent,
       CAST(sales_revenue AS DOUBLE) / NULLIF(CAST(sales_quantity AS DOUBLE), 0) AS asp,
       CAST(purchase_spending AS DOUBLE) / NULLIF(CAST(purchase_quantity AS DOUBLE), 0) AS unit_cost,
       CAST(sales_revenue - purchase_spending AS DECIMAL(38,2)) AS revenue_minus_spending,
       100.0 * CAST(end_value AS DOUBLE) / NULLIF(CAST(sales_revenue AS DOUBLE), 0)
         AS closing_value_percent_of_revenue,
       CAST(sales_revenue AS DOUBLE) / NULLIF(CAST(store_count AS DOUBLE), 0) AS revenue_per_store,
       CAST(end_value AS DOUBLE) / NULLIF(CAST(store_count AS DOUBLE), 0) AS closing_value_per_store
FROM (""" + OVERALL_KPIS_SQL + ") k"

# Jobs over a folder of raw exports.

def overall_kpis_from_raw(spark, raw_dir):
    d = RetailData(spark, raw_dir)
    return overall_kpis(d.sales, d.purchases, d.begin_inventory, d.end_inventory, d.vendors,
                        d.stores, d.products)


def business_health_from_raw(spark, raw_dir):
    return business_health(overall_kpis_from_raw(spark, raw_dir))


def headline_kpis_from_raw(spark, raw_dir):
    d = RetailData(spark, raw_dir)
    return headline_kpis(d.sales, d.purchases, d.begin_inventory, d.end_inventory)


def vendor_intelligence_from_raw(spark, raw_dir):
    d = RetailData(spark, raw_dir)
    return save_mart(spark, raw_dir, "vendor_intelligence",
                     vendor_intelligence(d.sales, d.purchases))


def store_intelligence_from_raw(spark, raw_dir):
    d = RetailData(spark, raw_dir)
    return save_mart(spark, raw_dir, "store_intelligence", store_intelligence(d.sales, d.purchases))


def vendor_store_intelligence_from_raw(spark, raw_dir):
    d = RetailData(spark, raw_dir)
    return save_mart(spark, raw_dir, "vendor_store_intelligence",
                     vendor_store_intelligence(d.sales, d.purchases))


def store_product_intelligence_from_raw(spark, raw_dir):
    d = RetailData(spark, raw_dir)
    return save_mart(spark, raw_dir, "store_product_intelligence",
                     store_product_intelligence(d.sales, d.purchases))


def vendor_product_intelligence_from_raw(spark, raw_dir):
    d = RetailData(spark, raw_dir)
    return save_mart(spark, raw_dir, "vendor_product_intelligence",
                     vendor_product_intelligence(d.sales, d.purchases))


def product_intelligence_from_raw(spark, raw_dir):
    d = RetailData(spark, raw_dir)
    return save_mart(spark, raw_dir, "product_intelligence",
                     product_intelligence(d.products, d.sales, d.purchases, d.begin_inventory,
                                          d.end_inventory))
