"""Refresh everything behind the dashboard after an upload, and load several
businesses into one store.

All marts are rebuilt from the stored tables and published together, so a reader
never sees a new mart beside an old one.  Before that, every mart must show the
revenue of the sales table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.operators import materialize
from caskflow.operators.aggregate import drop_intermediate
from caskflow.plans import marts
from caskflow.plans.data import RetailData, StoredRetailData
from caskflow.plans.forecast import sales_forecast, sales_trend_fit
from caskflow.plans.loads import (QUARANTINE, LoadError, load_inventory_snapshots, load_price_list,
                                  load_purchases, load_sales)
from caskflow.plans.rules import (business_opportunities, business_recommendations,
                                  inventory_intelligence, recommendation_feed, strict_product_facts)
from caskflow.plans.sales import VENDOR, monthly_sales
from caskflow.sources import SALES, TableStore, clean, invalid_rows, valid_rows, with_reasons

SALES_MARTS = ["vendor_intelligence", "store_intelligence", "product_intelligence",
               "inventory_intelligence", "vendor_store_intelligence", "store_product_intelligence",
               "vendor_product_intelligence", "business_opportunities", "business_recommendations",
               "recommendation_feed"]


def marts_of(business_id: int) -> str:
    """Name of the group under which one business's marts are published."""
    return f"dashboard/business_{business_id}"


def append_upload(upload: DataFrame, store: TableStore, name: str, business_id: int = 1) -> None:
    """Append a file's valid rows to the tenant's sales and set the others aside.
    Appending under the same ``name`` again changes nothing."""
    rows = with_reasons(clean(upload, SALES, business_id), SALES)
    store.append_tenant(invalid_rows(rows), "sales_quarantine", business_id, name)
    store.append_tenant(valid_rows(rows, SALES), "sales", business_id, name)


def load_stock_and_purchases(spark: SparkSession, exports: dict[str, DataFrame], store: TableStore,
                             business_id: int = 1) -> None:
    load_purchases(spark, exports["purchase_lines"], store, business_id, QUARANTINE)
    load_inventory_snapshots(spark, exports["opening_stock"], exports["closing_stock"], store,
                             business_id, QUARANTINE)


def load_exports(spark: SparkSession, exports: dict[str, DataFrame], store: TableStore,
                 business_id: int = 1) -> None:
    """Load one business's raw exports; invalid rows go to its quarantine tables."""
    load_sales(spark, exports["pos_sales"], store, business_id, QUARANTINE)
    load_stock_and_purchases(spark, exports, store, business_id)


def mart_sums(facts: DataFrame, quantity: str, dollars: str) -> DataFrame:
    """Sums of a fact table for each combination of the marts' keys and product
    attributes.  Every mart adds these up instead of reading all lines again."""
    keys = [c for c in ("store_number", *VENDOR, *marts.PRODUCT_ATTRIBUTES) if c in facts.columns]
    return materialize(facts.groupBy(*keys).agg(
        F.sum(quantity).alias(quantity), F.sum(dollars).cast("decimal(38,2)").alias(dollars)))


def publish_marts(data: RetailData, store: TableStore) -> None:
    """Build every mart from ``data`` and publish all of them, or none."""
    def build(save) -> None:
        facts = (mart_sums(data.sales, "sales_quantity", "sales_dollars"),
                 mart_sums(data.purchases, "quantity", "dollars"))
        stock = (data.begin_inventory, data.end_inventory)
        for name in ("vendor_intelligence", "store_intelligence", "vendor_store_intelligence",
                     "store_product_intelligence", "vendor_product_intelligence"):
            save(name, getattr(marts, name)(*facts))
        save("product_intelligence", marts.product_intelligence(data.products, *facts, *stock))
        inventory = save("inventory_intelligence", inventory_intelligence(
            strict_product_facts(data.products, *facts, *stock)))
        opportunities = save("business_opportunities", business_opportunities(inventory))
        advice = save("business_recommendations", business_recommendations(opportunities))
        save("recommendation_feed", recommendation_feed(advice))
        save("sales_forecast", sales_forecast(sales_trend_fit(monthly_sales(data.sales))))
        for sums in facts:
            drop_intermediate(sums)

    def check(read) -> None:
        expected = data.sales.agg(F.sum("sales_dollars")).first()[0] or 0
        for row in manifest(read).where(F.col("mart") != "sales_forecast").collect():
            if (row.sales_revenue or 0) != expected:
                raise LoadError(f"{row.mart}: revenue {row.sales_revenue}, expected {expected}")

    store.publish(marts_of(data.business_id), build, check)


def manifest(read) -> DataFrame:
    """Rows and revenue of every mart; ``read`` returns a mart by its name."""
    parts = [read(name).agg(F.lit(name).alias("mart"), F.count(F.lit(1)).alias("row_count"),
                            F.sum("sales_revenue").cast("decimal(38,2)").alias("sales_revenue"))
             for name in SALES_MARTS]
    parts.append(read("sales_forecast").agg(
        F.lit("sales_forecast").alias("mart"), F.count(F.lit(1)).alias("row_count"),
        F.lit(None).cast("decimal(38,2)").alias("sales_revenue")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def business_headlines(store: TableStore, business_ids: list[int]) -> DataFrame:
    """Headline figures of each business from its stored tables."""
    rows = []
    for number in business_ids:
        data = StoredRetailData(store, number)
        rows.append(marts.headline_kpis(data.sales, data.purchases, data.begin_inventory, data.end_inventory)
                    .select(F.lit(number).cast("long").alias("business_id"), "*"))
    return reduce(lambda a, b: a.unionByName(b), rows)


def refresh_dashboard_from_raw(spark: SparkSession, raw_dir: str, business_id: int = 1) -> DataFrame:
    """Load the folder's exports, append its sales upload, publish every mart and
    return their manifest."""
    store = TableStore.for_source(spark, raw_dir, "dashboard")
    raw = RetailData(spark, raw_dir, business_id).raw
    load_exports(spark, {name: raw(name) for name in (
        "pos_sales", "purchase_lines", "opening_stock", "closing_stock")}, store, business_id)
    load_price_list(spark, raw("price_list"), store)
    append_upload(raw("sales_upload"), store, "sales-upload", business_id)
    publish_marts(StoredRetailData(store, business_id), store)
    return manifest(store.published(marts_of(business_id)))
