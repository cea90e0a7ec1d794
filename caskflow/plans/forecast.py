"""Straight-line revenue trend on monthly sales and its forecast.

The series is the months that have sales, in order, at positions 1..n (a
month without sales is skipped, not zero).  Slope and intercept are the
ordinary least-squares line of revenue on position, fitted with Spark's
``regr_slope`` / ``regr_intercept`` aggregates per series; one month gives
slope 0 and the intercept that month's revenue.  ``by`` columns fit one line
per store (or vendor, product...) in a single job: the position window is
partitioned by series and only spans that series' months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskflow.plans.data import RetailData
from caskflow.plans.sales import monthly_sales
from caskflow.plans.sql_prelude import with_loaded_tables


def monthly_revenue(sales: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = by or []
    keyed = sales.withColumn("month", F.date_format("sales_date", "yyyy-MM"))
    return keyed.groupBy(*by, "month").agg(F.sum("sales_dollars").alias("sales_revenue"))


def _positions(series: DataFrame, by: list[str]) -> DataFrame:
    order = Window.partitionBy(*by).orderBy("month") if by else Window.orderBy("month")
    return series.select(*by, "month", F.row_number().over(order).alias("position"),
                         F.col("sales_revenue").cast("double").alias("sales_revenue"))


def _line(points: DataFrame, by: list[str]) -> DataFrame:
    """slope, intercept, n and the last month per series."""
    fit = points.groupBy(*by).agg(
        F.regr_slope("sales_revenue", "position").alias("_slope"),
        F.regr_intercept("sales_revenue", "position").alias("_intercept"),
        F.avg("sales_revenue").alias("_mean"), F.count(F.lit(1)).alias("n"),
        F.max("month").alias("last_month"))
    return fit.select(*by, F.coalesce("_slope", F.lit(0.0)).alias("slope"),
                      F.coalesce("_intercept", F.col("_mean")).alias("intercept"), "n",
                      "last_month")


def sales_trend_fit(series: DataFrame) -> DataFrame:
    """Fitted values of the trend line on one monthly series (month,
    sales_revenue).  The series has one row per month, so its ordered window
    and the one-row fit stay small."""
    points = _positions(series, [])
    line = _line(points, []).select(F.struct("slope", "intercept")).scalar()
    slope, intercept = line.getField("slope"), line.getField("intercept")
    return points.select("month", F.col("position").cast("int"), "sales_revenue",
                         (intercept + slope * F.col("position")).alias("fitted_revenue"),
                         slope.alias("slope"), intercept.alias("intercept"))


def sales_trend_metrics(fit: DataFrame) -> DataFrame:
    mean = fit.agg(F.avg("sales_revenue")).scalar()
    error = F.col("sales_revenue") - F.col("fitted_revenue")
    sums = fit.agg(F.count(F.lit(1)).alias("months"), F.sum(error * error).alias("_sse"),
                   F.sum((F.col("sales_revenue") - mean) ** 2).alias("_sst"),
                   F.avg(F.abs(error)).alias("mae"), F.avg(error * error).alias("_mse"))
    return sums.select(F.col("months").cast("long"),
                       F.when(F.col("_sst") != 0, F.lit(1.0) - F.col("_sse") / F.col("_sst"))
                       .alias("r2"), "mae", F.sqrt("_mse").alias("rmse"))


def _future(line: DataFrame, by: list[str], periods: int) -> DataFrame:
    stepped = line.select(*by, "slope", "intercept", "n", "last_month",
                          F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("k"))
    start = F.to_date(F.concat(F.col("last_month"), F.lit("-01")))
    date = F.add_months(start, F.col("k"))
    return stepped.select(*by, date.alias("date"),
                          F.date_format(date, "MMMM yyyy").alias("forecast_month"),
                          (F.col("intercept") + F.col("slope") * (F.col("n") + F.col("k")))
                          .alias("forecast_sales_revenue"), "slope", "intercept")


def sales_forecast(fit: DataFrame, periods: int = 3) -> DataFrame:
    """The trend line extended ``periods`` months past the last month."""
    line = fit.groupBy().agg(F.first("slope").alias("slope"),
                             F.first("intercept").alias("intercept"),
                             F.count(F.lit(1)).alias("n"), F.max("month").alias("last_month"))
    return _future(line.where(F.col("n") > 0), [], periods).drop("slope", "intercept")


def store_sales_forecast(sales: DataFrame, periods: int = 3,
                         by: list[str] | None = None) -> DataFrame:
    """One trend line per store (or other ``by`` columns) and its forecast."""
    by = by or ["store_number"]
    points = _positions(monthly_revenue(sales, by), by)
    return _future(_line(points, by), by, periods)


# Reference SQL (DuckDB) for the per-store forecast.
STORE_SALES_FORECAST_SQL = with_loaded_tables("""
, m AS (SELECT store_number, strftime(sales_date, '%Y-%m') AS month, SUM(sales_dollars) AS r
        FROM sales GROUP BY 1, 2),
p AS (SELECT store_number, month, CAST(r AS DOUBLE) AS y,
             ROW_NUMBER() OVER (PARTITION BY store_number ORDER BY month) AS x FROM m),
f AS (SELECT store_number, COALESCE(regr_slope(y, x), 0) AS slope,
             COALESCE(regr_intercept(y, x), AVG(y)) AS intercept, COUNT(*) AS n,
             MAX(month) AS last_month FROM p GROUP BY 1),
k AS (SELECT range AS k FROM range(1, 4)),
d AS (SELECT f.*, k.k, CAST(CAST(last_month || '-01' AS DATE) + to_months(CAST(k.k AS INTEGER))
                          AS DATE) AS date FROM f, k)
SELECT store_number, date, strftime(date, '%B %Y') AS forecast_month,
       intercept + slope * (n + k) AS forecast_sales_revenue, slope, intercept
FROM d""")

_TREND = """
, m AS (SELECT strftime(sales_date, '%Y-%m') AS month, SUM(sales_dollars) AS r FROM sales GROUP BY 1),
p AS (SELECT month, CAST(ROW_NUMBER() OVER (ORDER BY month) AS INTEGER) AS position,
             CAST(r AS DOUBLE) AS sales_revenue FROM m),
f AS (SELECT COALESCE(regr_slope(sales_revenue, position), 0) AS slope,
             COALESCE(regr_intercept(sales_revenue, position), AVG(sales_revenue)) AS intercept,
             COUNT(*) AS n, MAX(month) AS last_month FROM p),
fit AS (SELECT month, position, sales_revenue, intercept + slope * position AS fitted_revenue,
               slope, intercept FROM p, f)
"""

SALES_TREND_FIT_SQL = with_loaded_tables(_TREND + "SELECT * FROM fit")

SALES_TREND_METRICS_SQL = with_loaded_tables(_TREND + """
, e AS (SELECT sales_revenue - fitted_revenue AS err, sales_revenue,
               (SELECT AVG(sales_revenue) FROM fit) AS mean FROM fit)
SELECT COUNT(*) AS months,
       CASE WHEN SUM((sales_revenue - mean) ^ 2) <> 0
            THEN 1 - SUM(err * err) / SUM((sales_revenue - mean) ^ 2) END AS r2,
       AVG(ABS(err)) AS mae, SQRT(AVG(err * err)) AS rmse
FROM e""")

SALES_FORECAST_SQL = with_loaded_tables(_TREND + """
, k AS (SELECT range AS k FROM range(1, 4)),
d AS (SELECT f.*, k.k, CAST(CAST(last_month || '-01' AS DATE) + to_months(CAST(k.k AS INTEGER))
                          AS DATE) AS date FROM f, k)
SELECT date, strftime(date, '%B %Y') AS forecast_month,
       intercept + slope * (n + k) AS forecast_sales_revenue
FROM d""")

BUILD_SALES_FORECAST_SQL = SALES_FORECAST_SQL

# Jobs over a folder of raw exports.

def _fit(spark, raw_dir) -> DataFrame:
    return sales_trend_fit(monthly_sales(RetailData(spark, raw_dir).sales))


def sales_trend_fit_from_raw(spark, raw_dir):
    return _fit(spark, raw_dir)


def sales_trend_metrics_from_raw(spark, raw_dir):
    return sales_trend_metrics(_fit(spark, raw_dir))


def sales_forecast_from_raw(spark, raw_dir):
    return sales_forecast(_fit(spark, raw_dir))


def store_sales_forecast_from_raw(spark, raw_dir):
    return store_sales_forecast(RetailData(spark, raw_dir).sales)


def build_sales_forecast_from_raw(spark, raw_dir, periods: int = 3):
    """Whole job: load the raw sales, build the monthly series, fit the trend
    and write a headered forecast file."""
    from caskflow.plans.loads import QUARANTINE, load_sales
    from caskflow.sources import TableStore
    store = TableStore.for_source(spark, raw_dir)
    loaded = load_sales(spark, RetailData(spark, raw_dir).raw("pos_sales"), store,
                        mode=QUARANTINE).table
    forecast = sales_forecast(sales_trend_fit(monthly_sales(loaded)), periods)
    (forecast.coalesce(1).write.mode("overwrite").option("header", True)
     .csv(store.path("marts/sales_forecast")))
    return store.spark.read.option("header", True).schema(
        "date date, forecast_month string, forecast_sales_revenue double") \
        .csv(store.path("marts/sales_forecast"))
