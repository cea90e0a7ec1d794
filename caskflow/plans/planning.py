"""Operational planning: what to reorder, what will sell next month, which days
sold unusually, and which orders were billed differently from what was received."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskflow.functions import STRICT, with_product_key
from caskflow.operators import materialize
from caskflow.plans.data import RetailData
from caskflow.plans.marts import save_mart
from caskflow.plans.sales import PRODUCT
from caskflow.plans.sql_prelude import with_loaded_tables
from caskflow.sources import PURCHASES, VENDOR_INVOICES


def replenishment_plan(sales: DataFrame, purchases: DataFrame, closing: DataFrame,
                       window_days: int = 90) -> DataFrame:
    """Per shelf item: days of cover and the units that run short before an order
    placed on the day of the stock count arrives.

    Demand is the mean of the last ``window_days`` days.  Lead time is the mean over
    the brand's purchase lines, or over all lines for a brand never bought."""
    since = closing.agg(F.date_sub(F.min("snapshot_date"), window_days)).scalar()
    daily = sales.where(F.col("sales_date") > since).groupBy("inventory_id", "sales_date").agg(
        F.sum("sales_quantity").alias("_units"))
    counted = closing.select("inventory_id", "snapshot_date").distinct()
    sold = counted.join(daily, "inventory_id").where(
        (F.col("sales_date") <= F.col("snapshot_date"))
        & (F.col("sales_date") > F.date_sub("snapshot_date", window_days))).groupBy(
        "inventory_id", "snapshot_date").agg(F.sum("_units").alias("_sold"))
    days = F.datediff("receiving_date", "po_date")
    lead = purchases.groupBy("brand").agg(F.avg(days).alias("_lead"))
    units = F.coalesce("_sold", F.lit(0))
    plan = closing.join(sold, ["inventory_id", "snapshot_date"], "left").join(lead, "brand", "left").select(
        "inventory_id", "store_number", "brand", "on_hand", units.cast("long").alias("units_sold"),
        F.coalesce("_lead", purchases.agg(F.avg(days)).scalar()).alias("lead_days"))
    demand = F.col("units_sold") / F.lit(float(window_days))
    short = demand * F.col("lead_days") - F.col("on_hand")
    return plan.select(
        "*", F.when(F.col("units_sold") > 0, F.col("on_hand") / demand).alias("days_of_cover"),
        F.when(short.isNotNull(), F.greatest(short, F.lit(0.0))).alias("shortfall_units"))


DECAYS = [0.5, 0.7, 0.85, 1.0]


def product_demand_forecast(sales: DataFrame) -> DataFrame:
    """Units of every product: the last month's, a forecast of it from earlier
    months only, and a forecast of the next month.

    The forecast is a weighted mean of the monthly units since the first month with
    sales; a month counts ``decay`` times as much as the one after it.  Each forecast
    uses the decay that predicts the month before its own best over all products."""
    month = (F.year("sales_date") * 12 + F.month("sales_date")).alias("month")
    spellings = sales.groupBy(*PRODUCT, month).agg(F.sum("sales_quantity").alias("units"))
    monthly = materialize(with_product_key(spellings, "product_key", STRICT)
                          .groupBy("product_key", "month").agg(F.sum("units").alias("units")))
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    if last is None:
        return monthly.select("product_key", F.col("units").alias("last_month_units"),
                              *[F.lit(None).cast("double").alias(c) for c in ("backtest_units", "forecast_units")])

    def predicted(target: int, decay: float):
        weights = sum(decay ** k for k in range(target - first)) or 1.0
        earlier = F.when(F.col("month") < target, F.col("units") * F.pow(
            F.lit(decay), F.lit(target - 1) - F.col("month")))
        return F.greatest(F.sum(earlier) / F.lit(weights), F.lit(0.0) * F.sum(earlier))

    def units_of(target: int):
        return F.coalesce(F.sum(F.when(F.col("month") == target, F.col("units"))), F.lit(0))

    targets = [last - 1, last, last + 1]
    products = materialize(monthly.groupBy("product_key").agg(
        *[units_of(t).alias(f"units_{t - last + 1}") for t in targets[:2]],
        *[predicted(t, d).alias(f"forecast_{t - last + 1}_{i}") for t in targets for i, d in enumerate(DECAYS)]))
    errors = products.agg(*[F.avg((F.col(f"forecast_{t}_{i}") - F.col(f"units_{t}")) ** 2).alias(f"{t}_{i}")
                            for t in range(2) for i in range(len(DECAYS))]).first()
    best = [min(range(len(DECAYS)), key=lambda i: (errors[f"{t}_{i}"] is None, errors[f"{t}_{i}"]))
            if errors[f"{t}_0"] is not None else len(DECAYS) - 1 for t in range(2)]
    return products.select("product_key", F.col("units_1").cast("long").alias("last_month_units"),
                           F.col(f"forecast_1_{best[0]}").alias("backtest_units"),
                           F.col(f"forecast_2_{best[1]}").alias("forecast_units"))


def demand_test_error(forecast: DataFrame) -> DataFrame:
    """One row: products tested and the root mean squared error on the last month."""
    error = F.col("backtest_units") - F.col("last_month_units")
    return forecast.agg(F.count("backtest_units").alias("products"), F.sqrt(F.avg(error * error)).alias("rmse"))


def store_revenue_anomalies(sales: DataFrame, threshold: float = 3) -> DataFrame:
    """Days on which a store's revenue lies more than ``threshold`` standard
    deviations from its mean for that day of the week."""
    daily = sales.groupBy("store_number", "sales_date").agg(
        F.sum("sales_dollars").cast("decimal(38,2)").alias("sales_revenue"))
    revenue = F.col("sales_revenue").cast("double")
    same_day = Window.partitionBy("store_number", F.weekday("sales_date"))
    usual = daily.select("*", F.avg(revenue).over(same_day).alias("usual_revenue"),
                         F.stddev_samp(revenue).over(same_day).alias("_spread"))
    return usual.select(
        "store_number", "sales_date", "sales_revenue", "usual_revenue",
        F.try_divide(revenue - F.col("usual_revenue"), F.col("_spread")).alias("deviation")).where(
        F.abs("deviation") > threshold)


def match_vendor_invoices(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compare each order's received lines with its invoice and say how they differ.

    Copies of an invoice count once.  Repeated order lines count each, and are the
    finding when the totals agree without them."""
    distinct = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_n"))
    orders = distinct.groupBy("po_number").agg(
        F.sum(F.col("quantity") * F.col("_n")).alias("line_quantity"),
        F.sum(F.col("dollars") * F.col("_n")).cast("decimal(38,2)").alias("line_dollars"),
        F.sum(F.col("_n") - 1).alias("repeated_lines"),
        F.sum("quantity").alias("_once_quantity"), F.sum("dollars").alias("_once_dollars"))
    billed = invoices.distinct().groupBy("po_number").agg(
        F.sum("quantity").alias("invoice_quantity"),
        F.sum("dollars").cast("decimal(38,2)").alias("invoice_dollars"), F.lit(True).alias("_billed"))

    def agree(quantity: str, dollars: str):
        return (F.col(quantity) == F.col("invoice_quantity")) & (
            F.abs(F.col(dollars) - F.col("invoice_dollars")) <= F.lit("0.01").cast("decimal(3,2)"))

    status = (F.when(F.col("_billed").isNull(), "No Invoice")
              .when(F.col("repeated_lines").isNull(), "No Order Lines")
              .when(agree("line_quantity", "line_dollars"), "Matched")
              .when(agree("_once_quantity", "_once_dollars"), "Repeated Lines")
              .when(F.col("line_quantity") == F.col("invoice_quantity"), "Amount Differs")
              .otherwise("Quantity Differs"))
    return orders.join(billed, "po_number", "full").select(
        "po_number", "line_quantity", "line_dollars",
        F.coalesce("repeated_lines", F.lit(0)).cast("long").alias("repeated_lines"),
        "invoice_quantity", "invoice_dollars", status.alias("status"))


# Reference SQL (DuckDB) for the plans.
REPLENISHMENT_PLAN_SQL = with_loaded_tables("""
, lead AS (SELECT brand, AVG(date_diff('day', po_date, receiving_date)) AS l FROM purchases GROUP BY 1),
p AS (
  SELECT e.inventory_id, e.store_number, e.brand, e.on_hand,
         CAST(COALESCE((SELECT SUM(s.sales_quantity) FROM sales s WHERE s.inventory_id = e.inventory_id
           AND s.sales_date <= e.snapshot_date AND s.sales_date > e.snapshot_date - 90), 0) AS BIGINT) AS units_sold,
         COALESCE(l, (SELECT AVG(date_diff('day', po_date, receiving_date)) FROM purchases)) AS lead_days
  FROM end_inventory e LEFT JOIN lead USING (brand))
SELECT *, CASE WHEN units_sold > 0 THEN on_hand * 90.0::DOUBLE / units_sold END AS days_of_cover,
       CASE WHEN lead_days IS NOT NULL THEN GREATEST(units_sold / 90.0::DOUBLE * lead_days - on_hand, 0) END
         AS shortfall_units
FROM p""")

STORE_REVENUE_ANOMALIES_SQL = with_loaded_tables("""
, d AS (SELECT store_number, sales_date, CAST(SUM(sales_dollars) AS DECIMAL(38,2)) AS r FROM sales GROUP BY 1, 2),
w AS (SELECT *, AVG(CAST(r AS DOUBLE)) OVER k AS mean, STDDEV_SAMP(CAST(r AS DOUBLE)) OVER k AS spread FROM d
      WINDOW k AS (PARTITION BY store_number, dayofweek(sales_date)))
SELECT store_number, sales_date, r AS sales_revenue, mean AS usual_revenue, (r - mean) / spread AS deviation
FROM w WHERE spread > 0 AND ABS((r - mean) / spread) > 3""")

MATCH_VENDOR_INVOICES_SQL = with_loaded_tables("""
, l AS (SELECT po_number, SUM(quantity) AS q, SUM(dollars) AS d, COUNT(*) AS n FROM purchases_typed GROUP BY 1),
u AS (SELECT po_number, SUM(quantity) AS uq, SUM(dollars) AS ud, COUNT(*) AS un
      FROM (SELECT DISTINCT * FROM purchases_typed) GROUP BY 1),
i AS (SELECT po_number, SUM(quantity) AS iq, SUM(dollars) AS id, true AS billed FROM invoice_rows GROUP BY 1)
SELECT po_number, CAST(q AS BIGINT) AS line_quantity, CAST(d AS DECIMAL(38,2)) AS line_dollars,
       COALESCE(n - un, 0) AS repeated_lines, CAST(iq AS BIGINT) AS invoice_quantity,
       CAST(id AS DECIMAL(38,2)) AS invoice_dollars,
       CASE WHEN billed IS NULL THEN 'No Invoice' WHEN n IS NULL THEN 'No Order Lines'
            WHEN q = iq AND ABS(d - id) <= 0.01 THEN 'Matched'
            WHEN uq = iq AND ABS(ud - id) <= 0.01 THEN 'Repeated Lines'
            WHEN q = iq THEN 'Amount Differs' ELSE 'Quantity Differs' END AS status
FROM l JOIN u USING (po_number) FULL JOIN i USING (po_number)""")


# Jobs over a folder of raw exports.

def replenishment_plan_from_raw(spark, raw_dir):
    data = RetailData(spark, raw_dir)
    return save_mart(spark, raw_dir, "replenishment_plan", replenishment_plan(
        data.sales, data.purchases, data.end_inventory))


def product_demand_forecast_from_raw(spark, raw_dir):
    forecast = save_mart(spark, raw_dir, "product_demand_forecast", product_demand_forecast(
        RetailData(spark, raw_dir).sales))
    save_mart(spark, raw_dir, "product_demand_test_error", demand_test_error(forecast))
    return forecast


def store_revenue_anomalies_from_raw(spark, raw_dir):
    return store_revenue_anomalies(RetailData(spark, raw_dir).sales)


def match_vendor_invoices_from_raw(spark, raw_dir):
    data = RetailData(spark, raw_dir)
    return match_vendor_invoices(data.cleaned("purchase_lines", PURCHASES),
                                 data.cleaned("vendor_invoice", VENDOR_INVOICES))
