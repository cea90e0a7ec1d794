"""Consumer views behind the dashboard: headline figures, fixed mart
listings, one vendor's scorecard and that vendor's product advice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskflow.functions import STRICT, with_product_key
from caskflow.plans.dashboard import marts_of, publish_marts
from caskflow.plans.data import RetailData
from caskflow.plans.marts import VENDOR_INTELLIGENCE_SQL, headline_kpis, vendor_intelligence
from caskflow.plans.rules import (business_opportunities, business_recommendations,
                                  inventory_intelligence, recommendation_feed,
                                  strict_product_facts)
from caskflow.plans.sales import PRODUCT
from caskflow.sources import TableStore


def vendor_scorecard(vendor_mart: DataFrame, vendor_number: Column | int) -> DataFrame:
    """The vendor's own totals; with several names, the highest-revenue row
    (smallest name on a tie).  No row for an unknown number."""
    number = vendor_number if isinstance(vendor_number, Column) else F.lit(vendor_number)
    rows = vendor_mart.where(F.col("vendor_number") == number)
    best = rows.groupBy("vendor_number").agg(F.min_by(
        F.struct("vendor_name", "sales_quantity", "sales_revenue", "purchase_quantity",
                 "purchase_spending"),
        F.struct(-F.col("sales_revenue"), F.col("vendor_name"))).alias("_best"))
    return best.select("vendor_number", "_best.*")


def vendor_recommendations(sales: DataFrame, feed: DataFrame,
                           vendor_number: Column | int) -> DataFrame:
    """Advice, category and priority for each distinct product the vendor sold.

    Products meet the feed by their strict product key, so every spelling of a
    product counts as one; the smallest spelling is shown."""
    number = vendor_number if isinstance(vendor_number, Column) else F.lit(vendor_number)
    sold = sales.where(F.col("vendor_number") == number).select(*PRODUCT).distinct()
    products = with_product_key(sold, "product_key", STRICT).groupBy("product_key").agg(
        F.min(F.struct(*PRODUCT)).alias("_sold"))
    advice = ["recommendation", "recommendation_category", "recommendation_priority",
              "recommendation_priority_score"]
    return products.join(feed.select("product_key", *advice), "product_key", "left").select(
        number.cast("long").alias("vendor_number"), *[F.col(f"_sold.{c}") for c in PRODUCT],
        "product_key", *advice)


def top_vendor_number(sales: DataFrame) -> Column:
    """The vendor number with the most revenue, as a scalar subquery."""
    per_vendor = sales.groupBy("vendor_number").agg(F.sum("sales_dollars").alias("r"))
    return per_vendor.agg(F.max_by("vendor_number", "r")).scalar()


# Listing of each mart view: the projected columns and the sort, first key first.
LISTINGS = {
    "vendors": (["vendor_number", "vendor_name", "sales_quantity", "sales_revenue",
                 "purchase_quantity", "purchase_spending", "vendor_segment"], [("sales_revenue", False)]),
    "stores": (["store_number", "sales_quantity", "sales_revenue", "purchase_quantity",
                "purchase_spending", "store_segment"],
               [("sales_revenue", False)]),
    "products": (["product_key", "brand", "description", "size", "sales_revenue",
                  "product_segment"], [("sales_revenue", False)]),
    "inventory": (["product_key", "brand", "description", "size", "end_inventory_quantity",
                   "end_inventory_value", "risk_category"], [("end_inventory_value", False)]),
    "recommendations": (["product_key", "brand", "description", "size",
                         "recommendation_category", "recommendation_priority",
                         "recommendation", "recommendation_priority_score", "sales_revenue"],
                        [("recommendation_priority_score", False), ("sales_revenue", False)]),
    "forecast": (["date", "forecast_month", "forecast_sales_revenue"], [("date", True)]),
}


def mart_listing(view: str, mart: DataFrame) -> DataFrame:
    """One view's projection in its order (a distributed range sort)."""
    columns, order = LISTINGS[view]
    return mart.select(*columns).orderBy(
        *[F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in order])


def _sort_key(view: str) -> Column:
    _, order = LISTINGS[view]
    keys = []
    for column, asc in order:
        value = (F.unix_date(F.col(column)) if column == "date" else F.col(column)).cast("double")
        keys.append(value if asc else -value)
    while len(keys) < 2:
        keys.append(F.lit(0.0))
    return F.array(*keys)


def mart_listings(marts: dict[str, DataFrame]) -> DataFrame:
    """All views at once: view name, its sort key and the row as JSON,
    ordered by view and then each view's own order."""
    parts = [mart.select(F.lit(view).alias("view"), _sort_key(view).alias("sort_key"),
                         F.to_json(F.struct(*LISTINGS[view][0]), {"ignoreNullFields": "false"}).alias("item"))
             for view, mart in marts.items()]
    union = reduce(lambda a, b: a.unionByName(b), parts)
    return union.orderBy("view", F.col("sort_key").asc_nulls_last(), "item")


# Reference SQL (DuckDB) for the vendor scorecard of the top-revenue vendor.
VENDOR_SCORECARD_SQL = "WITH vi AS (" + VENDOR_INTELLIGENCE_SQL + """),
top AS (SELECT vendor_number FROM vi GROUP BY vendor_number ORDER BY SUM(sales_revenue) DESC LIMIT 1)
SELECT vendor_number, vendor_name, sales_quantity, sales_revenue, purchase_quantity, purchase_spending
FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY sales_revenue DESC, vendor_name ASC) AS rn
      FROM vi WHERE vendor_number = (SELECT vendor_number FROM top))
WHERE rn = 1"""

# Jobs over a folder of raw exports.

def headline_kpis_from_raw(spark, raw_dir):
    d = RetailData(spark, raw_dir)
    return headline_kpis(d.sales, d.purchases, d.begin_inventory, d.end_inventory)


def vendor_scorecard_from_raw(spark, raw_dir, vendor_number: int | None = None):
    d = RetailData(spark, raw_dir)
    number = top_vendor_number(d.sales) if vendor_number is None else vendor_number
    return vendor_scorecard(vendor_intelligence(d.sales, d.purchases), number)


def _feed(d: RetailData) -> DataFrame:
    facts = strict_product_facts(d.products, d.sales, d.purchases, d.begin_inventory,
                                 d.end_inventory)
    return recommendation_feed(business_recommendations(business_opportunities(
        inventory_intelligence(facts))))


def vendor_recommendations_from_raw(spark, raw_dir, vendor_number: int | None = None):
    d = RetailData(spark, raw_dir)
    number = top_vendor_number(d.sales) if vendor_number is None else vendor_number
    return vendor_recommendations(d.sales, _feed(d), number)


# Published mart behind each view.
SAVED_MARTS = {"vendors": "vendor_intelligence", "stores": "store_intelligence",
               "products": "product_intelligence", "inventory": "inventory_intelligence",
               "recommendations": "business_recommendations", "forecast": "sales_forecast"}


def saved_listings(store: TableStore, business_id: int = 1) -> DataFrame:
    """All views over one published version of the business's marts."""
    read = store.published(marts_of(business_id))
    return mart_listings({view: read(name) for view, name in SAVED_MARTS.items()})


def mart_listing_from_raw(spark, raw_dir, business_id: int = 1):
    """Listings of the marts published for the folder, which are built when there
    are none yet."""
    store = TableStore.for_source(spark, raw_dir, "marts")
    if not store.is_published(marts_of(business_id)):
        publish_marts(RetailData(spark, raw_dir, business_id).clean_once(), store)
    return saved_listings(store, business_id)
