"""Inventory mart over strict product keys and the rule chain built on it:
risk flags and categories, descriptive signals, opportunity signals,
recommendations and the published feed.

Every ordered rule list is a ``when`` chain where the first match wins and a
NULL comparison is false.  Thresholds are parameters; the defaults are the
fixed values the dashboards were tuned with.  Medians are exact and enter as
scalar subqueries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskflow.functions import STRICT, pct, ratio
from caskflow.operators import materialize, medians_of
from caskflow.plans.comparisons import quadrant
from caskflow.plans.data import RetailData
from caskflow.plans.sql_prelude import STRICT_FACTS_SQL, with_loaded_tables
from caskflow.plans.inventory import RISK_FLAGS, risk_count
from caskflow.plans.marts import PRODUCT_ATTRIBUTES, keyed_product_facts, save_mart


@dataclass(frozen=True)
class RiskThresholds:
    """Fixed risk thresholds (units and money) used by the inventory mart."""
    quantity_decrease: float = -1174
    quantity_increase: float = 1876
    value_decrease: float = -17226.41
    value_increase: float = 29500.03
    high_ending_value: float = 76636.53


# Category label of each risk flag, in the order the first true flag decides.
RISK_LABELS = {
    "zero_ending_inventory": "Zero Ending Inventory",
    "large_quantity_decrease": "Large Quantity Decrease",
    "large_quantity_increase": "Large Quantity Increase",
    "large_value_decrease": "Large Value Decrease",
    "large_value_increase": "Large Value Increase",
    "high_ending_inventory_value": "High Inventory Value",
}
MULTIPLE_RISK = "Multiple Risk Signals"
NO_RISK = "No Major Risk Signal"


def strict_product_facts(master, sales, purchases, begin, end) -> DataFrame:
    """Per strict key: master attributes (NULL outside the master), the eight
    sums and snapshot presence."""
    facts = keyed_product_facts(master, sales, purchases, begin, end, STRICT)
    from_master = F.col("_attribute_source") == 0
    return facts.select("product_key", *[F.when(from_master, F.col(c)).alias(c)
                                         for c in PRODUCT_ATTRIBUTES],
                        *[c for c in facts.columns if c not in PRODUCT_ATTRIBUTES
                          and c not in ("product_key", "_attribute_source")])


def _risk_columns(t: RiskThresholds, both: Column, in_end: Column, qty_change: Column,
                  value_change: Column, end_qty: Column, end_value: Column) -> dict[str, Column]:
    return {
        "zero_ending_inventory": in_end & (end_qty == 0),
        "large_quantity_decrease": both & (qty_change <= F.lit(t.quantity_decrease)),
        "large_quantity_increase": both & (qty_change >= F.lit(t.quantity_increase)),
        "large_value_decrease": both & (value_change <= F.lit(t.value_decrease)),
        "large_value_increase": both & (value_change >= F.lit(t.value_increase)),
        "high_ending_inventory_value": in_end & (end_value >= F.lit(t.high_ending_value)),
    }


def risk_category(count: Column) -> Column:
    chain = F.when(count >= 3, F.lit(MULTIPLE_RISK))
    for flag, label in RISK_LABELS.items():
        chain = chain.when(F.col(flag), F.lit(label))
    return chain.otherwise(F.lit(NO_RISK))


def inventory_intelligence(facts: DataFrame,
                           thresholds: RiskThresholds = RiskThresholds()) -> DataFrame:
    """The inventory mart: stock changes only where both snapshots hold the
    product, ratios NULL when undefined, six risk flags, count and category."""
    in_begin, in_end = F.col("begin_inventory_present"), F.col("end_inventory_present")
    both = in_begin & in_end
    qty_change = F.when(both, F.col("end_inventory_quantity") - F.col("begin_inventory_quantity"))
    value_change = F.when(both, F.col("end_inventory_value") - F.col("begin_inventory_value"))
    balance = F.col("purchase_quantity") - F.col("sales_quantity")
    growth = F.when(both & (F.col("begin_inventory_value") > 0),
                    pct(value_change, "begin_inventory_value"))
    to_sales = F.when(in_end & (F.col("sales_revenue") > 0),
                      pct("end_inventory_value", "sales_revenue"))
    flags = _risk_columns(thresholds, both, in_end, qty_change, value_change,
                          F.col("end_inventory_quantity"), F.col("end_inventory_value"))
    base = facts.select(
        "product_key", *PRODUCT_ATTRIBUTES, "sales_quantity", "sales_revenue",
        "purchase_quantity", "purchase_spending", "begin_inventory_quantity",
        "begin_inventory_value", "end_inventory_quantity", "end_inventory_value",
        "begin_inventory_present", "end_inventory_present",
        (in_begin | in_end).alias("inventory_present"),
        qty_change.alias("inventory_quantity_change"),
        value_change.cast("decimal(38,2)").alias("inventory_value_change"),
        growth.alias("inventory_value_growth_percent"),
        balance.alias("quantity_balance"),
        pct(balance, "purchase_quantity").alias("quantity_balance_percent"),
        ratio("sales_revenue", "purchase_spending").alias("sales_purchase_value_ratio"),
        ratio("sales_revenue", "sales_quantity").alias("average_sales_value"),
        ratio("purchase_spending", "purchase_quantity").alias("average_purchase_cost"),
        to_sales.alias("ending_inventory_to_sales_percent"),
        *[F.coalesce(flags[f], F.lit(False)).alias(f) for f in
          ("zero_ending_inventory", "large_quantity_decrease", "large_quantity_increase",
           "high_ending_inventory_value", "large_value_decrease", "large_value_increase")])
    counted = base.withColumn("risk_signal_count", risk_count(RISK_FLAGS))
    return counted.withColumn("risk_category", risk_category(F.col("risk_signal_count")))


def inventory_risk_categories(facts: DataFrame,
                              thresholds: RiskThresholds = RiskThresholds()) -> DataFrame:
    """Compact risk view of the inventory mart, one row per strict key."""
    mart = inventory_intelligence(facts, thresholds)
    in_end = F.col("end_inventory_present")
    return mart.select(
        F.col("product_key").alias("strict_key"), "sales_quantity", "sales_revenue",
        "purchase_quantity", F.col("begin_inventory_present").alias("in_begin"),
        in_end.alias("in_end"),
        F.when(in_end, F.col("end_inventory_quantity")).alias("end_quantity"),
        F.when(in_end, F.col("end_inventory_value")).alias("end_value"),
        F.col("inventory_quantity_change").alias("quantity_change"),
        F.col("inventory_value_change").alias("value_change"), *RISK_FLAGS,
        F.col("risk_signal_count").cast("int").alias("risk_count"), "risk_category")


# The eight ordered opportunity rules: signal, its priority, recommendation
# category, recommendation priority and score.
OPPORTUNITY_RULES = [
    ("Potential Replenishment Signal", "Review First", "Replenishment", "High", 3),
    ("High Sales With Declining Inventory", "Review First", "Inventory Replenishment", "High", 3),
    ("Lower Sales With Higher Inventory", "Review", "Inventory Optimization", "Medium", 2),
    ("Increasing Supply Exposure", "Review", "Purchasing Review", "Medium", 2),
    ("Multiple Inventory Risk Signals", "Review", "Risk Investigation", "High", 3),
    ("Inventory Risk Signal", "Monitor", "Risk Monitoring", "Medium", 2),
    ("Active Product", "Normal Monitoring", "Performance Monitoring", "Normal", 1),
    ("Limited Activity", "Low Activity", "Low Activity Review", "Low", 0),
]


def _rule_conditions(revenue_median: Column, stock_median: Column, sq: Column, sr: Column,
                     pq: Column, in_begin: Column, in_end: Column, end_value: Column,
                     qty_change: Column, risks: Column) -> list[Column]:
    both = in_begin & in_end
    return [
        (sq > 0) & in_end & (end_value == 0),
        (sr >= revenue_median) & (sq > 0) & both & (qty_change < 0),
        (sr < revenue_median) & in_end & (end_value >= stock_median),
        (pq > sq) & (qty_change > 0),
        risks >= 3,
        risks >= 1,
        sr > 0,
    ]


def _first_match(conditions: list[Column], position: int) -> Column:
    values = [rule[position] for rule in OPPORTUNITY_RULES]
    chain = F.when(F.coalesce(conditions[0], F.lit(False)), F.lit(values[0]))
    for cond, value in zip(conditions[1:], values[1:]):
        chain = chain.when(F.coalesce(cond, F.lit(False)), F.lit(value))
    return chain.otherwise(F.lit(values[-1]))


def opportunity_recommendations(risk: DataFrame) -> DataFrame:
    """Opportunity and recommendation labels per strict key from the risk view.
    Revenue median over all rows, stock median over rows in the closing count."""
    risk = materialize(risk)
    medians = medians_of(risk, {"revenue": "sales_revenue",
                                "stock": F.when(F.col("in_end"), F.col("end_value"))})
    revenue_median, stock_median = medians["revenue"], medians["stock"]
    conds = _rule_conditions(revenue_median, stock_median, F.col("sales_quantity"),
                             F.col("sales_revenue"), F.col("purchase_quantity"), F.col("in_begin"),
                             F.col("in_end"), F.col("end_value"), F.col("quantity_change"),
                             F.col("risk_count"))
    return risk.select("strict_key", *[_first_match(conds, i).alias(name) for i, name in enumerate(
        ["opportunity_signal", "opportunity_priority", "recommendation_category",
         "recommendation_priority"])],
        _first_match(conds, 4).cast("int").alias("recommendation_score"))


def business_opportunities(mart: DataFrame) -> DataFrame:
    """Adds the scale quadrant, four descriptive signals and the prioritised
    opportunity signal to each inventory-mart row."""
    mart = materialize(mart)
    in_end, in_begin = F.col("end_inventory_present"), F.col("begin_inventory_present")
    sq, pq = F.col("sales_quantity"), F.col("purchase_quantity")
    end_value = F.col("end_inventory_value")
    medians = medians_of(mart, {"revenue": "sales_revenue", "quantity": "sales_quantity",
                                "stock": F.when(in_end, F.col("end_inventory_value")),
                                "spending": "purchase_spending"})
    revenue_median, quantity_median = medians["revenue"], medians["quantity"]
    stock_median = medians["stock"]
    sales_scale, purchase_scale = quadrant(revenue_median, medians["spending"])
    balance = F.col("quantity_balance")
    change = F.col("inventory_quantity_change")
    conds = _rule_conditions(revenue_median, stock_median, sq, F.col("sales_revenue"), pq,
                             in_begin, in_end, end_value, change, F.col("risk_signal_count"))
    return mart.select(
        "*", F.concat(sales_scale, F.lit(" / "), purchase_scale).alias("business_scale_segment"),
        F.when(sq == 0, "No Sales").when(sq >= quantity_median, "Higher Sales Quantity")
        .otherwise("Lower Sales Quantity").alias("sales_velocity_signal"),
        F.when(~in_end, "No Ending Inventory Evidence").when(end_value == 0, "Zero Ending Inventory")
        .when(end_value >= stock_median, "Higher Inventory Exposure")
        .otherwise("Lower Inventory Exposure").alias("inventory_exposure_signal"),
        F.when((pq == 0) & (sq > 0), "Sales Without Purchase Data")
        .when(pq == 0, "No Purchase Activity").when(balance > 0, "Purchases Exceed Sales")
        .when(balance < 0, "Sales Exceed Purchases").otherwise("Balanced Quantity")
        .alias("quantity_balance_signal"),
        F.when(~(in_begin & in_end), "Incomplete Inventory History")
        .when(change > 0, "Inventory Increased").when(change < 0, "Inventory Decreased")
        .otherwise("Inventory Unchanged").alias("inventory_movement_signal"),
        _first_match(conds, 0).alias("opportunity_signal"),
        _first_match(conds, 1).alias("opportunity_priority"))


# Advice per opportunity signal, in our own words.
ADVICE = {
    "Potential Replenishment Signal":
        "Selling product with an empty closing shelf: check stock and reorder.",
    "High Sales With Declining Inventory":
        "Strong seller whose stock is falling: plan replenishment before it runs out.",
    "Lower Sales With Higher Inventory":
        "Slow seller holding a lot of stock value: reduce orders or promote it.",
    "Increasing Supply Exposure":
        "More bought than sold while stock grows: review purchase quantities.",
    "Multiple Inventory Risk Signals":
        "Several stock risk signals at once: investigate this product first.",
    "Inventory Risk Signal":
        "One stock risk signal: keep an eye on its movement.",
    "Active Product":
        "Selling normally: keep monitoring its performance.",
    "Limited Activity":
        "Little or no sales activity: review whether to keep listing it.",
}
ACTIVE_WITH_FALLING_STOCK = "Selling normally but stock fell: confirm the reorder plan."

# Action per recommendation category, in our own words.
ACTIONS = {
    "Replenishment": "Raise a purchase order for this product.",
    "Inventory Replenishment": "Schedule a replenishment order.",
    "Inventory Optimization": "Cut reorder quantities or run a markdown.",
    "Purchasing Review": "Review open purchase orders with the vendor.",
    "Risk Investigation": "Audit the stock records and recent movements.",
    "Risk Monitoring": "Add the product to the weekly stock review.",
    "Performance Monitoring": "Track sales and stock in the regular report.",
    "Low Activity Review": "Decide whether to delist or relocate the product.",
    "General Review": "Review the product's sales and stock.",
}


def _lookup(column: Column, table: dict[str, str], default: str | None = None) -> Column:
    chain = None
    for key, value in table.items():
        chain = F.when(column == key, value) if chain is None else chain.when(column == key, value)
    return chain.otherwise(F.lit(default)) if default is not None else chain


def business_recommendations(opportunities: DataFrame) -> DataFrame:
    """Category, priority, score, advice and action per opportunity row,
    ordered by score, risk count, revenue and closing value, all descending."""
    signal = F.col("opportunity_signal")
    signals = [rule[0] for rule in OPPORTUNITY_RULES]

    def by_signal(position: int) -> Column:
        return _lookup(signal, {rule[0]: rule[position] for rule in OPPORTUNITY_RULES})
    risky = F.col("risk_signal_count") > 0
    known = signal.isin(*signals)
    category = F.when(known, by_signal(2)).otherwise("General Review")
    priority = F.when(known, by_signal(3)).when(risky, "Medium").otherwise("Low")
    score = F.when(known, by_signal(4)).when(risky, 2).otherwise(0).cast("int")
    falling = F.col("end_inventory_present") & (F.col("inventory_quantity_change") < 0)
    advice = F.when((signal == "Active Product") & F.coalesce(falling, F.lit(False)),
                    ACTIVE_WITH_FALLING_STOCK).otherwise(
        _lookup(signal, ADVICE, "Review this product's sales and stock."))
    with_category = opportunities.select(
        "*", category.alias("recommendation_category"), priority.alias("recommendation_priority"),
        score.alias("recommendation_priority_score"), advice.alias("recommendation"))
    return with_category.withColumn(
        "recommended_action", _lookup(F.col("recommendation_category"), ACTIONS,
                                      ACTIONS["General Review"])).orderBy(
        F.col("recommendation_priority_score").desc(), F.col("risk_signal_count").desc(),
        F.col("sales_revenue").desc(), F.col("end_inventory_value").desc(),
        F.col("product_key").asc())


FEED_COLUMNS = [
    "product_key", "brand", "description", "size", "classification", "sales_quantity",
    "sales_revenue", "purchase_quantity", "purchase_spending", "end_inventory_quantity",
    "end_inventory_value", "risk_category", "business_scale_segment", "sales_velocity_signal",
    "inventory_exposure_signal", "quantity_balance_signal", "inventory_movement_signal",
    "opportunity_signal", "opportunity_priority", "recommendation_category",
    "recommendation_priority", "recommendation", "recommended_action",
    "recommendation_priority_score",
]


def _feed_order() -> list:
    return [F.col("recommendation_priority_score").desc(), F.col("sales_revenue").desc(),
            F.col("product_key").asc()]


def recommendation_feed(recommendations: DataFrame) -> DataFrame:
    """The published 24-column feed, by score then revenue, descending."""
    return recommendations.select(*FEED_COLUMNS).orderBy(*_feed_order())


def priority_counts(feed: DataFrame) -> DataFrame:
    return feed.groupBy("recommendation_priority").agg(F.count(F.lit(1)).alias("products"))


# Reference SQL (DuckDB) for the strict-key risk view and the opportunity rules.
INVENTORY_RISK_CATEGORIES_SQL = with_loaded_tables(STRICT_FACTS_SQL + """
SELECT strict_key, sales_quantity, sales_revenue, purchase_quantity, in_begin, in_end,
       end_quantity, end_value, quantity_change, value_change, zero_ending_inventory,
       large_quantity_decrease, large_quantity_increase, large_value_decrease,
       large_value_increase, high_ending_inventory_value, risk_count,
       CASE WHEN risk_count >= 3 THEN 'Multiple Risk Signals'
            WHEN zero_ending_inventory THEN 'Zero Ending Inventory'
            WHEN large_quantity_decrease THEN 'Large Quantity Decrease'
            WHEN large_quantity_increase THEN 'Large Quantity Increase'
            WHEN large_value_decrease THEN 'Large Value Decrease'
            WHEN large_value_increase THEN 'Large Value Increase'
            WHEN high_ending_inventory_value THEN 'High Inventory Value'
            ELSE 'No Major Risk Signal' END AS risk_category
FROM counted""")

OPPORTUNITY_RECOMMENDATIONS_SQL = with_loaded_tables(STRICT_FACTS_SQL + """
, med AS (SELECT quantile_cont(CAST(sales_revenue AS DOUBLE), 0.5) AS rm,
                 (SELECT quantile_cont(CAST(end_value AS DOUBLE), 0.5) FROM counted WHERE in_end) AS sm
          FROM counted),
ruled AS (
  SELECT strict_key, CASE
    WHEN sales_quantity > 0 AND in_end AND end_value = 0 THEN 1
    WHEN CAST(sales_revenue AS DOUBLE) >= (SELECT rm FROM med) AND sales_quantity > 0
         AND in_begin AND in_end AND quantity_change < 0 THEN 2
    WHEN CAST(sales_revenue AS DOUBLE) < (SELECT rm FROM med) AND in_end
         AND CAST(end_value AS DOUBLE) >= (SELECT sm FROM med) THEN 3
    WHEN purchase_quantity > sales_quantity AND quantity_change > 0 THEN 4
    WHEN risk_count >= 3 THEN 5 WHEN risk_count >= 1 THEN 6
    WHEN sales_revenue > 0 THEN 7 ELSE 8 END AS r
  FROM counted)
SELECT strict_key,
  ['Potential Replenishment Signal', 'High Sales With Declining Inventory',
   'Lower Sales With Higher Inventory', 'Increasing Supply Exposure',
   'Multiple Inventory Risk Signals', 'Inventory Risk Signal', 'Active Product',
   'Limited Activity'][r] AS opportunity_signal,
  ['Review First', 'Review First', 'Review', 'Review', 'Review', 'Monitor', 'Normal Monitoring',
   'Low Activity'][r] AS opportunity_priority,
  ['Replenishment', 'Inventory Replenishment', 'Inventory Optimization', 'Purchasing Review',
   'Risk Investigation', 'Risk Monitoring', 'Performance Monitoring',
   'Low Activity Review'][r] AS recommendation_category,
  ['High', 'High', 'Medium', 'Medium', 'High', 'Medium', 'Normal', 'Low'][r]
    AS recommendation_priority,
  CAST([3, 3, 2, 2, 3, 2, 1, 0][r] AS INTEGER) AS recommendation_score
FROM ruled""")

# Jobs over a folder of raw exports.

def strict_facts_from_raw(spark, raw_dir) -> DataFrame:
    d = RetailData(spark, raw_dir)
    return strict_product_facts(d.products, d.sales, d.purchases, d.begin_inventory,
                                d.end_inventory)


def inventory_intelligence_from_raw(spark, raw_dir):
    return inventory_intelligence(strict_facts_from_raw(spark, raw_dir))


def inventory_risk_categories_from_raw(spark, raw_dir):
    return inventory_risk_categories(strict_facts_from_raw(spark, raw_dir))


def opportunity_recommendations_from_raw(spark, raw_dir):
    return opportunity_recommendations(inventory_risk_categories_from_raw(spark, raw_dir))


def business_opportunities_from_raw(spark, raw_dir):
    return business_opportunities(inventory_intelligence_from_raw(spark, raw_dir))


def business_recommendations_from_raw(spark, raw_dir):
    return business_recommendations(business_opportunities_from_raw(spark, raw_dir))


def recommendation_feed_from_raw(spark, raw_dir):
    return recommendation_feed(business_recommendations_from_raw(spark, raw_dir))


def recommendation_priority_counts_from_raw(spark, raw_dir):
    return priority_counts(recommendation_feed_from_raw(spark, raw_dir))


def build_recommendation_feed_from_raw(spark, raw_dir):
    """Whole job: load the raw files into the table store, build the strict
    inventory mart, opportunities and recommendations, and save the feed."""
    from caskflow.plans.loads import QUARANTINE, load_inventory_snapshots, load_price_list, \
        load_purchases, load_sales
    from caskflow.plans.masters import product_master
    from caskflow.sources import TableStore
    store = TableStore.for_source(spark, raw_dir)
    raw = RetailData(spark, raw_dir)
    sales = load_sales(spark, raw.raw("pos_sales"), store, mode=QUARANTINE).table
    purchases = load_purchases(spark, raw.raw("purchase_lines"), store, mode=QUARANTINE).table
    begin, end = load_inventory_snapshots(spark, raw.raw("opening_stock"),
                                          raw.raw("closing_stock"), store, mode=QUARANTINE)
    prices = load_price_list(spark, raw.raw("price_list"), store)
    facts = strict_product_facts(product_master(prices), sales, purchases, begin.table, end.table)
    feed = recommendation_feed(business_recommendations(business_opportunities(
        inventory_intelligence(facts))))
    return save_mart(spark, raw_dir, "recommendation_feed", feed, _feed_order())
