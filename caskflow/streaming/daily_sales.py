"""Daily sales per store, kept up to date while sales files arrive.

Each micro-batch is reduced to one row per store and date and stored under the
batch's own name, so a replayed batch replaces itself.  A reader sums these rows:
late lines count on their own date, and nothing waits for a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.functions import money_sum, qty_sum
from caskflow.plans.sql_prelude import with_loaded_tables
from caskflow.sources import SALES, TableStore, invalid_rows
from caskflow.sources.raw import valid_rows
from caskflow.streaming.uploads import export_files, stream_sales_files

DAY = ["store_number", "sales_date"]


def start_daily_sales_stream(spark: SparkSession, folder: str, store: TableStore,
                             business_id: int = 1, **options):
    """Start the stream over ``folder``; ``options`` are those of
    :func:`caskflow.streaming.uploads.stream_sales_files`."""
    def add(rows: DataFrame, batch_id: int) -> None:
        daily = valid_rows(rows, SALES).groupBy(*DAY).agg(
            F.count(F.lit(1)).alias("line_count"), qty_sum("sales_quantity").alias("sales_quantity"),
            money_sum("sales_dollars").alias("sales_revenue"))
        store.append_tenant(invalid_rows(rows), "daily_sales_quarantine", business_id, f"batch-{batch_id}")
        store.append_tenant(daily, "daily_sales", business_id, f"batch-{batch_id}")

    return stream_sales_files(spark, folder, add, store.path(
        f"_checkpoints/daily_sales/business_id={business_id}"), business_id, **options)


def store_daily_sales(store: TableStore, business_id: int = 1) -> DataFrame:
    """Current totals per store and date."""
    return store.read("daily_sales", business_id=business_id).groupBy(*DAY).agg(
        F.sum("line_count").alias("line_count"), qty_sum("sales_quantity").alias("sales_quantity"),
        money_sum("sales_revenue").alias("sales_revenue"))


# Reference SQL (DuckDB): the same totals from the whole file at once.
STORE_DAILY_SALES_SQL = with_loaded_tables("""
SELECT store_number, sales_date, COUNT(*) AS line_count, CAST(SUM(sales_quantity) AS BIGINT) AS sales_quantity,
       CAST(SUM(sales_dollars) AS DECIMAL(38,2)) AS sales_revenue
FROM sales GROUP BY 1, 2""")


def stream_store_daily_sales_from_raw(spark: SparkSession, raw_dir: str, business_id: int = 1) -> DataFrame:
    """Stream the folder's sales lines until all are consumed; return the totals."""
    store = TableStore.for_source(spark, raw_dir)
    start_daily_sales_stream(spark, export_files(raw_dir, "pos_sales"), store, business_id).awaitTermination()
    return store_daily_sales(store, business_id)
