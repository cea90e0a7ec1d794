"""Sales reports over the loaded sales table.

Sales quantity and revenue are the sums of ``sales_quantity`` and
``sales_dollars``; an average selling price (ASP) is revenue per unit, never
the mean of the unit price.  Groupings keep NULL keys as their own group
unless a report says otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caskflow.functions import money_sum, pct, qty_sum, ratio, ratio_or_zero
from caskflow.operators import concentration_by, grand_totals, materialize, rank_by, sales_sums, summarise
from caskflow.operators.quantiles import exact_quantiles_by
from caskflow.plans.data import RetailData
from caskflow.plans.sql_prelude import with_loaded_tables

PRODUCT = ["brand", "description", "size"]
VENDOR = ["vendor_number", "vendor_name"]


def _month(col: str) -> F.Column:
    return F.date_format(F.col(col), "yyyy-MM")


def store_sales(sales: DataFrame) -> DataFrame:
    return summarise(sales, ["store_number"], sales_sums())


def store_asp(sales: DataFrame) -> DataFrame:
    per_store = store_sales(sales)
    totals = grand_totals(per_store)
    overall = ratio(totals["sales_revenue"], totals["sales_quantity"])
    return per_store.select("*", ratio("sales_revenue", "sales_quantity").alias("asp"),
                            overall.alias("overall_asp"))


def store_quantity_revenue(sales: DataFrame) -> DataFrame:
    per_store = materialize(store_sales(sales).withColumn(
        "asp", ratio("sales_revenue", "sales_quantity")))
    ranked = rank_by(per_store, "sales_quantity", "quantity_rank", dense=False)
    ranked = rank_by(ranked, "sales_revenue", "revenue_rank", dense=False)
    return ranked.select("store_number", "sales_quantity", "sales_revenue", "asp",
                         "quantity_rank", "revenue_rank",
                         (F.col("quantity_rank") - F.col("revenue_rank")).alias("rank_gap"))


def _contribution(sales: DataFrame, keys: list[str]) -> DataFrame:
    grouped = materialize(summarise(sales, keys, {"line_count": F.count(F.lit(1)), **sales_sums()}))
    shared = grouped.select(
        "*", pct("sales_revenue", grand_totals(grouped)["sales_revenue"]).alias("revenue_share"),
        pct("sales_quantity", grand_totals(grouped)["sales_quantity"]).alias("quantity_share"))
    return rank_by(shared, "sales_revenue", "revenue_rank", dense=True).select(
        *keys, "line_count", "sales_quantity", "sales_revenue", "revenue_share",
        "quantity_share", "revenue_rank")


def store_sales_contribution(sales: DataFrame) -> DataFrame:
    return _contribution(sales, ["store_number"])


def store_sales_performance(sales: DataFrame) -> DataFrame:
    grouped = materialize(store_sales(sales))
    shared = grouped.select(
        "*", ratio("sales_revenue", "sales_quantity").alias("asp"),
        pct("sales_revenue", grand_totals(grouped)["sales_revenue"]).alias("revenue_share"))
    return rank_by(shared, "sales_revenue", "revenue_rank", dense=True).select(
        "store_number", "sales_quantity", "sales_revenue", "asp", "revenue_share", "revenue_rank")


def product_sales(sales: DataFrame) -> DataFrame:
    return summarise(sales, PRODUCT, sales_sums())


def product_sales_contribution(sales: DataFrame) -> DataFrame:
    return _contribution(sales, PRODUCT)


def _performance(grouped: DataFrame, keys: list[str], asp_zero: bool = False) -> DataFrame:
    asp = (ratio_or_zero if asp_zero else ratio)("sales_revenue", "sales_quantity")
    return grouped.select(
        *keys, "sales_quantity", "sales_revenue", asp.alias("asp"),
        pct("sales_revenue", grand_totals(grouped)["sales_revenue"]).alias("revenue_share"),
        pct("sales_quantity", grand_totals(grouped)["sales_quantity"]).alias("quantity_share"))


def product_sales_performance(sales: DataFrame) -> DataFrame:
    return _performance(product_sales(sales), PRODUCT)


def vendor_sales(sales: DataFrame) -> DataFrame:
    return summarise(sales, VENDOR, sales_sums())


def named_vendors(df: DataFrame) -> DataFrame:
    """Drop rows without a vendor number and name unnamed vendors UNKNOWN."""
    return (df.where(F.col("vendor_number").isNotNull())
            .withColumn("vendor_name", F.coalesce(F.col("vendor_name"), F.lit("UNKNOWN"))))


def vendor_sales_performance(sales: DataFrame) -> DataFrame:
    return _performance(vendor_sales(named_vendors(sales)), VENDOR, asp_zero=True)


def classification_sales_performance(sales: DataFrame) -> DataFrame:
    grouped = summarise(sales.where(F.col("classification").isNotNull()), ["classification"],
                        sales_sums())
    return _performance(grouped, ["classification"])


def monthly_sales(sales: DataFrame) -> DataFrame:
    return summarise(sales.withColumn("month", _month("sales_date")), ["month"], sales_sums())


def monthly_sales_growth(sales: DataFrame) -> DataFrame:
    """Month-over-month change.  The window runs over the monthly series, one
    row per month, so its single ordered partition stays small."""
    series = monthly_sales(sales)
    previous = F.lag("sales_revenue").over(Window.orderBy("month"))
    return series.select(
        "month", "sales_quantity", "sales_revenue", previous.alias("previous_revenue")).select(
        "*", (F.col("sales_revenue") - F.col("previous_revenue")).cast("decimal(38,2)")
        .alias("revenue_change"),
        pct(F.col("sales_revenue") - F.col("previous_revenue"), "previous_revenue")
        .alias("growth_percent"))


def monthly_seasonality(sales: DataFrame) -> DataFrame:
    keyed = sales.select(F.month("sales_date").alias("month_number"),
                         F.date_format("sales_date", "MMMM").alias("month_name"),
                         "sales_quantity", "sales_dollars")
    grouped = summarise(keyed, ["month_number", "month_name"], sales_sums())
    mean = grouped.agg(F.avg(F.col("sales_revenue").cast("double"))).scalar()
    return grouped.select(
        "month_number", "month_name", "sales_quantity", "sales_revenue",
        pct("sales_revenue", grand_totals(grouped)["sales_revenue"]).alias("revenue_share"),
        pct("sales_quantity", grand_totals(grouped)["sales_quantity"]).alias("quantity_share"),
        pct(F.col("sales_revenue").cast("double") - mean, mean).alias("percent_vs_mean"))


def sales_by_weekday(sales: DataFrame) -> DataFrame:
    keyed = sales.select(F.weekday("sales_date").alias("weekday"),
                         F.date_format("sales_date", "EEEE").alias("weekday_name"),
                         "sales_quantity", "sales_dollars")
    grouped = summarise(keyed, ["weekday", "weekday_name"], sales_sums())
    return _performance(grouped, ["weekday", "weekday_name"])


def sales_by_city(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales per store city.  Sales are first reduced per store, so the join
    with the store master only sees one row per store."""
    per_store = summarise(sales, ["store_number"], sales_sums())
    cities = stores.select("store_number", "city")
    joined = per_store.join(cities, "store_number", "left")
    return joined.groupBy("city").agg(qty_sum("sales_quantity").alias("sales_quantity"),
                                      money_sum("sales_revenue").alias("sales_revenue"),
                                      F.count_distinct("store_number").alias("store_count"))


DISTRIBUTION_MEASURES = ["sales_quantity", "sales_dollars", "sales_price"]
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95, "p99": 0.99}


def _stacked_measures(sales: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x"))
                      for m in DISTRIBUTION_MEASURES])
    return sales.select(F.explode(pairs).alias("p")).select("p.measure", "p.x")


def _distribution(sales: DataFrame, quantiles: DataFrame) -> DataFrame:
    stats = sales.agg(*[e for m in DISTRIBUTION_MEASURES for e in (
        F.count(m).alias(f"{m}_n"), F.avg(F.col(m).cast("double")).alias(f"{m}_mean"),
        F.stddev_samp(F.col(m).cast("double")).alias(f"{m}_std"),
        F.min(m).cast("double").alias(f"{m}_min"), F.max(m).cast("double").alias(f"{m}_max"))])
    rows = F.array(*[F.struct(
        F.lit(m).alias("measure"), F.col(f"{m}_n").cast("long").alias("n"),
        F.col(f"{m}_mean").alias("mean"), F.col(f"{m}_std").alias("std"),
        F.col(f"{m}_min").alias("min"), F.col(f"{m}_max").alias("max"))
        for m in DISTRIBUTION_MEASURES])
    per_measure = stats.select(F.explode(rows).alias("r")).select("r.*")
    joined = per_measure.join(F.broadcast(quantiles), "measure", "left")
    return joined.select("measure", "n", "mean", "std", "min", *QUANTILES, "max")


def sales_distribution(sales: DataFrame) -> DataFrame:
    """Exact statistics; quantiles interpolate at (n - 1) * q.  The three
    measures share one histogram pass of the quantile kernel."""
    return _distribution(sales, exact_quantiles_by(_stacked_measures(sales), "measure", "x",
                                                   QUANTILES))


def sales_distribution_approx(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As :func:`sales_distribution` with quantiles from Spark's bounded-memory
    quantile sketch (rank error at most n / accuracy)."""
    probs = list(QUANTILES.values())
    sketch = _stacked_measures(sales).groupBy("measure").agg(
        F.percentile_approx("x", probs, accuracy).alias("v"))
    quantiles = sketch.select("measure", *[F.col("v")[i].alias(k) for i, k in enumerate(QUANTILES)])
    return _distribution(sales, quantiles)


OUTLIER_COLUMNS = ["inventory_id", "store_number", "brand", "description", "size", "sales_date",
                   "sales_quantity", "sales_dollars"]


def sales_outliers(sales: DataFrame, quantity_threshold: float = 18,
                   amount_threshold: float = 275.88, n: int = 20) -> DataFrame:
    """Lines strictly above each threshold: their count and the n largest.

    Sales are read once; a line above both thresholds is tagged for both lists."""
    lists = {"quantity": ("sales_quantity", "sales_dollars", quantity_threshold),
             "amount": ("sales_dollars", "sales_quantity", amount_threshold)}
    tags = F.filter(F.array(*[F.when(F.col(measure) > F.lit(threshold), F.struct(
        F.lit(name).alias("list"), F.col(measure).cast("double").alias("_first"),
        F.col(other).cast("double").alias("_last"))) for name, (measure, other, threshold) in lists.items()]),
        lambda tag: tag.isNotNull())
    above = materialize(sales.select(*OUTLIER_COLUMNS, F.explode(tags).alias("t")).select(
        "t.*", *OUTLIER_COLUMNS))
    order = Window.partitionBy("list").orderBy(
        F.desc("_first"), F.asc("sales_date"), F.asc("inventory_id"), F.asc("store_number"), F.desc("_last"))
    # Only the n first lines of each partition pass the shuffle.
    top = above.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    counts = above.groupBy("list").agg(F.count(F.lit(1)).alias("above_count"))
    return top.join(F.broadcast(counts), "list").select("list", "above_count", "rank", *OUTLIER_COLUMNS)


CONCENTRATION = [("store", ["store_number"], [5, 10, 20]),
                 ("product", PRODUCT, [5, 10, 20, 50, 100]),
                 ("vendor", VENDOR, [5, 10, 20]),
                 ("classification", ["classification"], [3, 5, 10])]


def dimension_totals(facts: DataFrame, amount: str) -> DataFrame:
    """(dimension, group_key, value): ``amount`` summed per store, product, vendor
    and classification in one pass; each line is tagged with its group in every
    dimension."""
    tags = F.array(*[F.struct(F.lit(d).alias("dimension"),
                              F.array(*[F.col(k).cast("string") for k in keys]).alias("group_key"),
                              (F.col("classification").isNotNull() if d == "classification"
                               else F.lit(True)).alias("_keep"))
                     for d, keys, _ in CONCENTRATION])
    return (facts.select(F.explode(tags).alias("t"), amount).where("t._keep")
            .groupBy("t.dimension", "t.group_key").agg(F.sum(amount).alias("value")))


def sales_concentration(sales: DataFrame) -> DataFrame:
    """Revenue share of the top n stores, products, vendors and classifications."""
    shares = concentration_by(dimension_totals(sales, "sales_dollars"), ["dimension"], "value",
                              {(d,): ns for d, _, ns in CONCENTRATION})
    return shares.withColumnRenamed("top_value", "top_revenue")


# Reference SQL (DuckDB) for the sales reports.
STORE_SALES_SQL = with_loaded_tables("""
SELECT store_number, CAST(SUM(sales_quantity) AS BIGINT) AS sales_quantity,
       CAST(COALESCE(SUM(sales_dollars), 0) AS DECIMAL(38,2)) AS sales_revenue
FROM sales GROUP BY store_number""")

STORE_ASP_SQL = with_loaded_tables("""
, s AS (SELECT store_number, CAST(SUM(sales_quantity) AS BIGINT) AS q,
               CAST(SUM(sales_dollars) AS DECIMAL(38,2)) AS r FROM sales GROUP BY 1)
SELECT store_number, q AS sales_quantity, r AS sales_revenue,
       CAST(r AS DOUBLE) / NULLIF(CAST(q AS DOUBLE), 0) AS asp,
       (SELECT CAST(SUM(r) AS DOUBLE) / NULLIF(CAST(SUM(q) AS DOUBLE), 0) FROM s) AS overall_asp
FROM s""")

STORE_QUANTITY_REVENUE_SQL = with_loaded_tables("""
, s AS (SELECT store_number, CAST(SUM(sales_quantity) AS BIGINT) AS q,
               CAST(SUM(sales_dollars) AS DECIMAL(38,2)) AS r FROM sales GROUP BY 1)
SELECT store_number, q AS sales_quantity, r AS sales_revenue,
       CAST(r AS DOUBLE) / NULLIF(CAST(q AS DOUBLE), 0) AS asp,
       CAST(RANK() OVER (ORDER BY q DESC) AS INTEGER) AS quantity_rank,
       CAST(RANK() OVER (ORDER BY r DESC) AS INTEGER) AS revenue_rank,
       CAST(RANK() OVER (ORDER BY q DESC) - RANK() OVER (ORDER BY r DESC) AS INTEGER) AS rank_gap
FROM s""")

PRODUCT_SALES_CONTRIBUTION_SQL = with_loaded_tables("""
, s AS (SELECT brand, description, size, COUNT(*) AS line_count,
               CAST(SUM(sales_quantity) AS BIGINT) AS q,
               CAST(SUM(sales_dollars) AS DECIMAL(38,2)) AS r FROM sales GROUP BY 1, 2, 3)
SELECT brand, description, size, line_count, q AS sales_quantity, r AS sales_revenue,
       100.0 * CAST(r AS DOUBLE) / NULLIF((SELECT CAST(SUM(r) AS DOUBLE) FROM s), 0) AS revenue_share,
       100.0 * CAST(q AS DOUBLE) / NULLIF((SELECT CAST(SUM(q) AS DOUBLE) FROM s), 0) AS quantity_share,
       CAST(DENSE_RANK() OVER (ORDER BY r DESC) AS INTEGER) AS revenue_rank
FROM s""")

VENDOR_SALES_SQL = with_loaded_tables("""
SELECT vendor_number, vendor_name, CAST(SUM(sales_quantity) AS BIGINT) AS sales_quantity,
       CAST(SUM(sales_dollars) AS DECIMAL(38,2)) AS sales_revenue
FROM sales GROUP BY 1, 2""")

MONTHLY_SALES_GROWTH_SQL = with_loaded_tables("""
, m AS (SELECT strftime(sales_date, '%Y-%m') AS month, CAST(SUM(sales_quantity) AS BIGINT) AS q,
               CAST(SUM(sales_dollars) AS DECIMAL(38,2)) AS r FROM sales GROUP BY 1)
SELECT month, q AS sales_quantity, r AS sales_revenue,
       LAG(r) OVER (ORDER BY month) AS previous_revenue,
       CAST(r - LAG(r) OVER (ORDER BY month) AS DECIMAL(38,2)) AS revenue_change,
       100.0 * CAST(r - LAG(r) OVER (ORDER BY month) AS DOUBLE)
         / NULLIF(CAST(LAG(r) OVER (ORDER BY month) AS DOUBLE), 0) AS growth_percent
FROM m""")

SALES_BY_WEEKDAY_SQL = with_loaded_tables("""
, w AS (SELECT CAST(isodow(sales_date) - 1 AS INTEGER) AS weekday, dayname(sales_date) AS weekday_name,
               CAST(SUM(sales_quantity) AS BIGINT) AS q, CAST(SUM(sales_dollars) AS DECIMAL(38,2)) AS r
        FROM sales GROUP BY 1, 2)
SELECT weekday, weekday_name, q AS sales_quantity, r AS sales_revenue,
       CAST(r AS DOUBLE) / NULLIF(CAST(q AS DOUBLE), 0) AS asp,
       100.0 * CAST(r AS DOUBLE) / NULLIF((SELECT CAST(SUM(r) AS DOUBLE) FROM w), 0) AS revenue_share,
       100.0 * CAST(q AS DOUBLE) / NULLIF((SELECT CAST(SUM(q) AS DOUBLE) FROM w), 0) AS quantity_share
FROM w""")

CLASSIFICATION_SALES_PERFORMANCE_SQL = with_loaded_tables("""
, c AS (SELECT classification, CAST(SUM(sales_quantity) AS BIGINT) AS q,
               CAST(SUM(sales_dollars) AS DECIMAL(38,2)) AS r
        FROM sales WHERE classification IS NOT NULL GROUP BY 1)
SELECT classification, q AS sales_quantity, r AS sales_revenue,
       CAST(r AS DOUBLE) / NULLIF(CAST(q AS DOUBLE), 0) AS asp,
       100.0 * CAST(r AS DOUBLE) / NULLIF((SELECT CAST(SUM(r) AS DOUBLE) FROM c), 0) AS revenue_share,
       100.0 * CAST(q AS DOUBLE) / NULLIF((SELECT CAST(SUM(q) AS DOUBLE) FROM c), 0) AS quantity_share
FROM c""")

SALES_DISTRIBUTION_SQL = with_loaded_tables("""
, v AS (SELECT 'sales_quantity' AS measure, CAST(sales_quantity AS DOUBLE) AS x FROM sales
        UNION ALL SELECT 'sales_dollars', CAST(sales_dollars AS DOUBLE) FROM sales
        UNION ALL SELECT 'sales_price', CAST(sales_price AS DOUBLE) FROM sales)
SELECT measure, COUNT(x) AS n, AVG(x) AS mean, STDDEV_SAMP(x) AS std, MIN(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       quantile_cont(x, 0.9) AS p90, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99,
       MAX(x) AS max
FROM v GROUP BY measure""")

SALES_OUTLIERS_SQL = with_loaded_tables("""
, q AS (SELECT 'quantity' AS list, COUNT(*) OVER () AS above_count,
               CAST(ROW_NUMBER() OVER (ORDER BY sales_quantity DESC, sales_date, inventory_id,
                    store_number, sales_dollars DESC) AS INTEGER) AS rank,
               inventory_id, store_number, brand, description, size, sales_date, sales_quantity,
               sales_dollars
        FROM sales WHERE sales_quantity > 18),
a AS (SELECT 'amount' AS list, COUNT(*) OVER () AS above_count,
             CAST(ROW_NUMBER() OVER (ORDER BY sales_dollars DESC, sales_date, inventory_id,
                  store_number, sales_quantity DESC) AS INTEGER) AS rank,
             inventory_id, store_number, brand, description, size, sales_date, sales_quantity,
             sales_dollars
      FROM sales WHERE sales_dollars > 275.88)
SELECT * FROM q WHERE rank <= 20 UNION ALL SELECT * FROM a WHERE rank <= 20""")

SALES_CONCENTRATION_SQL = with_loaded_tables("""
, g AS (
  SELECT 'store' AS dimension, SUM(sales_dollars) AS r FROM sales GROUP BY store_number
  UNION ALL SELECT 'product', SUM(sales_dollars) FROM sales GROUP BY brand, description, size
  UNION ALL SELECT 'vendor', SUM(sales_dollars) FROM sales GROUP BY vendor_number, vendor_name
  UNION ALL SELECT 'classification', SUM(sales_dollars) FROM sales
            WHERE classification IS NOT NULL GROUP BY classification),
ranked AS (SELECT dimension, r, ROW_NUMBER() OVER (PARTITION BY dimension ORDER BY r DESC) AS pos
           FROM g),
ns AS (SELECT * FROM (VALUES ('store', 5), ('store', 10), ('store', 20), ('product', 5),
                             ('product', 10), ('product', 20), ('product', 50), ('product', 100),
                             ('vendor', 5), ('vendor', 10), ('vendor', 20), ('classification', 3),
                             ('classification', 5), ('classification', 10)) t(dimension, top_n)),
out AS (
  SELECT ns.dimension, CAST(ns.top_n AS INTEGER) AS top_n,
         (SELECT COUNT(*) FROM g WHERE g.dimension = ns.dimension) AS groups,
         CAST(COALESCE((SELECT SUM(r) FROM ranked WHERE ranked.dimension = ns.dimension
                        AND pos <= ns.top_n), 0) AS DECIMAL(38,2)) AS top_revenue,
         (SELECT CAST(SUM(r) AS DOUBLE) FROM g WHERE g.dimension = ns.dimension) AS total
  FROM ns)
SELECT dimension, top_n, groups, top_revenue,
       100.0 * CAST(top_revenue AS DOUBLE) / NULLIF(total, 0) AS share_percent
FROM out""")

SALES_BY_CITY_SQL = with_loaded_tables("""
, c AS (SELECT store_number, CASE WHEN trim(city) IN ('', 'nan', 'None') THEN NULL
                                  ELSE trim(city) END AS city
        FROM (SELECT store_number, city FROM begin_inventory
              UNION ALL SELECT store_number, city FROM end_inventory)),
stores AS (SELECT store_number, MIN(city) AS city FROM c GROUP BY store_number)
SELECT st.city, CAST(SUM(s.sales_quantity) AS BIGINT) AS sales_quantity,
       CAST(SUM(s.sales_dollars) AS DECIMAL(38,2)) AS sales_revenue,
       COUNT(DISTINCT s.store_number) AS store_count
FROM sales s LEFT JOIN stores st ON s.store_number = st.store_number
GROUP BY st.city""")

MONTHLY_SEASONALITY_SQL = with_loaded_tables("""
, m AS (SELECT CAST(month(sales_date) AS INTEGER) AS month_number, monthname(sales_date) AS month_name,
               CAST(SUM(sales_quantity) AS BIGINT) AS q, CAST(SUM(sales_dollars) AS DECIMAL(38,2)) AS r
        FROM sales GROUP BY 1, 2),
t AS (SELECT CAST(SUM(r) AS DOUBLE) AS tr, CAST(SUM(q) AS DOUBLE) AS tq,
             AVG(CAST(r AS DOUBLE)) AS mean FROM m)
SELECT month_number, month_name, q AS sales_quantity, r AS sales_revenue,
       100.0 * CAST(r AS DOUBLE) / NULLIF((SELECT tr FROM t), 0) AS revenue_share,
       100.0 * CAST(q AS DOUBLE) / NULLIF((SELECT tq FROM t), 0) AS quantity_share,
       100.0 * (CAST(r AS DOUBLE) - (SELECT mean FROM t)) / NULLIF((SELECT mean FROM t), 0)
         AS percent_vs_mean
FROM m""")

VENDOR_SALES_PERFORMANCE_SQL = with_loaded_tables("""
, v AS (SELECT vendor_number, COALESCE(vendor_name, 'UNKNOWN') AS vendor_name,
               CAST(SUM(sales_quantity) AS BIGINT) AS q, CAST(SUM(sales_dollars) AS DECIMAL(38,2)) AS r
        FROM sales WHERE vendor_number IS NOT NULL GROUP BY 1, 2)
SELECT vendor_number, vendor_name, q AS sales_quantity, r AS sales_revenue,
       COALESCE(CAST(r AS DOUBLE) / NULLIF(CAST(q AS DOUBLE), 0), 0) AS asp,
       100.0 * CAST(r AS DOUBLE) / NULLIF((SELECT CAST(SUM(r) AS DOUBLE) FROM v), 0) AS revenue_share,
       100.0 * CAST(q AS DOUBLE) / NULLIF((SELECT CAST(SUM(q) AS DOUBLE) FROM v), 0) AS quantity_share
FROM v""")

STORE_SALES_CONTRIBUTION_SQL = with_loaded_tables("""
, a AS (SELECT store_number, COUNT(*) AS line_count, CAST(SUM(sales_quantity) AS BIGINT) AS sales_quantity,
               CAST(SUM(sales_dollars) AS DECIMAL(38,2)) AS sales_revenue FROM sales GROUP BY 1)
SELECT store_number, line_count, sales_quantity, sales_revenue,
       100.0 * CAST(sales_revenue AS DOUBLE) / NULLIF((SELECT CAST(SUM(sales_revenue) AS DOUBLE) FROM a), 0) AS revenue_share, 100.0 * CAST(sales_quantity AS DOUBLE) / NULLIF((SELECT CAST(SUM(sales_quantity) AS DOUBLE) FROM a), 0) AS quantity_share,
       CAST(DENSE_RANK() OVER (ORDER BY sales_revenue DESC) AS INTEGER) AS revenue_rank
FROM a""")

STORE_SALES_PERFORMANCE_SQL = with_loaded_tables("""
, a AS (SELECT store_number, CAST(SUM(sales_quantity) AS BIGINT) AS sales_quantity,
               CAST(SUM(sales_dollars) AS DECIMAL(38,2)) AS sales_revenue FROM sales GROUP BY 1)
SELECT store_number, sales_quantity, sales_revenue,
       CAST(sales_revenue AS DOUBLE) / NULLIF(CAST(sales_quantity AS DOUBLE), 0) AS asp,
       100.0 * CAST(sales_revenue AS DOUBLE) / NULLIF((SELECT CAST(SUM(sales_revenue) AS DOUBLE) FROM a), 0) AS revenue_share,
       CAST(DENSE_RANK() OVER (ORDER BY sales_revenue DESC) AS INTEGER) AS revenue_rank
FROM a""")

PRODUCT_SALES_SQL = with_loaded_tables("""
SELECT brand, description, size, CAST(SUM(sales_quantity) AS BIGINT) AS sales_quantity,
       CAST(SUM(sales_dollars) AS DECIMAL(38,2)) AS sales_revenue
FROM sales GROUP BY brand, description, size""")

PRODUCT_SALES_PERFORMANCE_SQL = with_loaded_tables("""
, a AS (SELECT brand, description, size, CAST(SUM(sales_quantity) AS BIGINT) AS sales_quantity,
               CAST(SUM(sales_dollars) AS DECIMAL(38,2)) AS sales_revenue
        FROM sales GROUP BY brand, description, size)
SELECT brand, description, size, sales_quantity, sales_revenue,
       CAST(sales_revenue AS DOUBLE) / NULLIF(CAST(sales_quantity AS DOUBLE), 0) AS asp,
       100.0 * CAST(sales_revenue AS DOUBLE) / NULLIF((SELECT CAST(SUM(sales_revenue) AS DOUBLE) FROM a), 0) AS revenue_share, 100.0 * CAST(sales_quantity AS DOUBLE) / NULLIF((SELECT CAST(SUM(sales_quantity) AS DOUBLE) FROM a), 0) AS quantity_share
FROM a""")

MONTHLY_SALES_SQL = with_loaded_tables("""
SELECT strftime(sales_date, '%Y-%m') AS month, CAST(SUM(sales_quantity) AS BIGINT) AS sales_quantity,
       CAST(SUM(sales_dollars) AS DECIMAL(38,2)) AS sales_revenue
FROM sales GROUP BY 1""")

# Jobs over a folder of raw exports.

def _sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RetailData(spark, raw_dir).sales


def store_sales_from_raw(spark, raw_dir):
    return store_sales(_sales(spark, raw_dir))


def store_asp_from_raw(spark, raw_dir):
    return store_asp(_sales(spark, raw_dir))


def store_quantity_revenue_from_raw(spark, raw_dir):
    return store_quantity_revenue(_sales(spark, raw_dir))


def store_sales_contribution_from_raw(spark, raw_dir):
    return store_sales_contribution(_sales(spark, raw_dir))


def store_sales_performance_from_raw(spark, raw_dir):
    return store_sales_performance(_sales(spark, raw_dir))


def product_sales_from_raw(spark, raw_dir):
    return product_sales(_sales(spark, raw_dir))


def product_sales_contribution_from_raw(spark, raw_dir):
    return product_sales_contribution(_sales(spark, raw_dir))


def product_sales_performance_from_raw(spark, raw_dir):
    return product_sales_performance(_sales(spark, raw_dir))


def vendor_sales_from_raw(spark, raw_dir):
    return vendor_sales(_sales(spark, raw_dir))


def vendor_sales_performance_from_raw(spark, raw_dir):
    return vendor_sales_performance(_sales(spark, raw_dir))


def classification_sales_performance_from_raw(spark, raw_dir):
    return classification_sales_performance(_sales(spark, raw_dir))


def monthly_sales_from_raw(spark, raw_dir):
    return monthly_sales(_sales(spark, raw_dir))


def monthly_sales_growth_from_raw(spark, raw_dir):
    return monthly_sales_growth(_sales(spark, raw_dir))


def monthly_seasonality_from_raw(spark, raw_dir):
    return monthly_seasonality(_sales(spark, raw_dir))


def sales_by_weekday_from_raw(spark, raw_dir):
    return sales_by_weekday(_sales(spark, raw_dir))


def sales_by_city_from_raw(spark, raw_dir):
    data = RetailData(spark, raw_dir)
    return sales_by_city(data.sales, data.stores)


def sales_distribution_from_raw(spark, raw_dir):
    return sales_distribution(_sales(spark, raw_dir))


def sales_distribution_approx_from_raw(spark, raw_dir):
    return sales_distribution_approx(_sales(spark, raw_dir))


def sales_outliers_from_raw(spark, raw_dir):
    return sales_outliers(_sales(spark, raw_dir))


def sales_concentration_from_raw(spark, raw_dir):
    return sales_concentration(_sales(spark, raw_dir))
