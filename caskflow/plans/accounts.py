"""Figures for the books: gross profit at purchase cost, what vendors are owed, the
excise tax return, and book stock followed day by day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskflow.functions import money_sum, qty_sum
from caskflow.plans.data import RetailData
from caskflow.plans.marts import save_mart
from caskflow.plans.sql_prelude import with_loaded_tables

SHELF = ["store_number", "brand"]


def gross_profit(sales: DataFrame, purchases: DataFrame, opening: DataFrame, prices: DataFrame) -> DataFrame:
    """Per store and brand: revenue less the cost of the units sold, first in first out.

    The opening count comes first, at the brand's lowest list price, then purchases by
    receiving date.  Units sold beyond all that came in take the list price too.  An
    amount that needs a list price the brand lacks is NULL."""
    order = ["receiving_date", "po_number", "purchase_price"]
    bought = purchases.where("quantity > 0").groupBy(*SHELF, *order).agg(F.sum("quantity").alias("units"))
    counted = opening.where("on_hand > 0").groupBy(*SHELF).agg(F.sum("on_hand").alias("units"))
    layers = bought.select(*SHELF, *order, "units", F.lit(False).alias("at_list")).unionByName(
        counted.select(*SHELF, "units", F.lit(True).alias("at_list")), allowMissingColumns=True)
    sold = sales.groupBy(*SHELF).agg(qty_sum("sales_quantity").alias("sales_quantity"),
                                     money_sum("sales_dollars").alias("sales_revenue"))
    lists = prices.groupBy("brand").agg(F.min("purchase_price").alias("list_cost"))
    # Shelves that only had empty or negative rows count too.
    shelves = sold.select(*SHELF).union(purchases.select(*SHELF)).union(opening.select(*SHELF)).distinct()
    shelves = shelves.join(sold, SHELF, "left").join(lists, "brand", "left").fillna(
        0, ["sales_quantity", "sales_revenue"])

    first_in = Window.partitionBy(*SHELF).orderBy(F.desc("at_list"), *order)
    split = shelves.join(layers, SHELF, "left").withColumn("_end", F.sum("units").over(first_in)) \
        .withColumn("_sold", F.greatest(F.lit(0), F.least("units", F.col("sales_quantity") - F.col("_end") + F.col("units")))) \
        .withColumn("_cost", F.when(F.col("at_list"), F.col("list_cost")).otherwise(F.col("purchase_price")))

    def cost(units) -> tuple:
        """Cost of some units of each layer, and whether all their prices are known."""
        return money_sum(units * F.col("_cost")), F.count_if((units > 0) & F.col("_cost").isNull()) == 0

    left = F.col("units") - F.col("_sold")
    (sold_cost, sold_known), (left_cost, left_known) = cost(F.col("_sold")), cost(left)
    sums = split.groupBy(*SHELF, "sales_quantity", "sales_revenue", "list_cost").agg(
        qty_sum("units").alias("_in"), sold_cost.alias("_sold_cost"), sold_known.alias("_sold_known"),
        qty_sum(left).alias("remaining_quantity"), left_cost.alias("_left_cost"), left_known.alias("_left_known"))
    beyond = F.greatest(F.col("sales_quantity") - F.col("_in"), F.lit(0))
    total = F.when(F.col("_sold_known"), F.when(beyond > 0, F.col("_sold_cost") + beyond * F.col("list_cost"))
                   .otherwise(F.col("_sold_cost"))).cast("decimal(38,2)")
    return sums.withColumn("cost_of_sales", total).select(
        *SHELF, "sales_quantity", "sales_revenue", "cost_of_sales",
        (F.col("sales_revenue") - F.col("cost_of_sales")).cast("decimal(38,2)").alias("gross_profit"),
        "remaining_quantity", F.when(F.col("_left_known"), F.col("_left_cost")).alias("remaining_cost"))


_UNDATED = "vendor_number IS NULL OR invoice_date IS NULL OR pay_date IS NULL"


def vendor_payables(invoices: DataFrame) -> DataFrame:
    """What each vendor was owed at every month's end: invoices received by then and
    paid later, and how much of it fell due in the month after."""
    month = F.explode(F.sequence(F.trunc("invoice_date", "month"), F.trunc("pay_date", "month"),
                                 F.expr("interval 1 month")))
    open_on = invoices.where(~F.expr(_UNDATED) & (F.col("pay_date") > F.col("invoice_date"))).select(
        "*", month.alias("_month")).withColumn("month_end", F.last_day("_month")).where("month_end < pay_date")
    next_month = F.trunc("pay_date", "month") == F.add_months("_month", 1)
    return open_on.groupBy("month_end", "vendor_number").agg(
        F.count(F.lit(1)).alias("open_invoices"), money_sum("dollars").alias("open_dollars"),
        money_sum("freight").alias("open_freight"),
        money_sum(F.when(next_month, F.col("dollars"))).alias("due_next_month"))


def undated_invoices(invoices: DataFrame) -> DataFrame:
    """Number and dollars of the invoices that :func:`vendor_payables` leaves out for
    want of a vendor number or a date."""
    return invoices.where(_UNDATED).agg(F.count(F.lit(1)).alias("invoices"), money_sum("dollars").alias("dollars"))


def excise_tax_return(sales: DataFrame) -> DataFrame:
    """Units, litres and tax per month and classification, and how many lines lack a
    usable volume (in millilitres) or a tax amount."""
    volume = F.when(F.col("volume").rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.col("volume").try_cast("double"))
    return sales.groupBy(F.date_format("sales_date", "yyyy-MM").alias("month"), "classification").agg(
        qty_sum("sales_quantity").alias("sales_quantity"),
        F.coalesce(F.sum(F.col("sales_quantity") * volume / 1000), F.lit(0.0)).alias("litres"),
        money_sum("excise_tax").alias("excise_tax"), F.count_if(volume.isNull()).alias("lines_without_volume"),
        F.count_if(F.col("excise_tax").isNull()).alias("lines_without_tax"))


def stock_ledger(sales: DataFrame, purchases: DataFrame, opening: DataFrame, closing: DataFrame,
                 first_day: date = date(2024, 1, 1), last_day: date = date(2024, 12, 31)) -> DataFrame:
    """Per stocked item: book stock at the end of the period, the days on which it was
    sold out, and the difference to the closing count.

    Movements are summed per item and day.  Between two of them the stock stands
    still, so no row per day is needed."""
    item = "inventory_id"
    within = lambda day: F.col(day).between(F.lit(first_day), F.lit(last_day))
    zero = F.lit(0).cast("long")
    moves = opening.select(item, F.lit(first_day).alias("day"), F.col("on_hand").alias("opened"),
                           zero.alias("received"), zero.alias("sold")).unionByName(
        purchases.where(within("receiving_date")).select(
            item, F.col("receiving_date").alias("day"), zero.alias("opened"), F.col("quantity").alias("received"),
            zero.alias("sold"))).unionByName(
        sales.where(within("sales_date")).select(
            item, F.col("sales_date").alias("day"), zero.alias("opened"), zero.alias("received"),
            F.col("sales_quantity").alias("sold")))
    daily = moves.groupBy(item, "day").agg(*[F.sum(c).alias(c) for c in ("opened", "received", "sold")])
    in_time = Window.partitionBy(item).orderBy("day")
    stock = F.sum(F.col("opened") + F.col("received") - F.col("sold")).over(in_time)
    until = F.coalesce(F.lead("day").over(in_time), F.date_add(F.lit(last_day), 1))
    out = F.col("stock") <= 0
    book = daily.withColumn("stock", stock).withColumn("days", F.datediff(until, "day")).groupBy(item).agg(
        *[F.sum(c).alias(c) for c in ("opened", "received", "sold")],
        qty_sum(F.when(out, F.col("days"))).alias("sold_out_days"), F.min(F.when(out, F.col("day"))).alias("first_sold_out"))
    counted = closing.groupBy(item).agg(F.sum("on_hand").alias("counted_quantity"))
    joined = book.join(counted, item, "full").fillna(0, ["opened", "received", "sold", "sold_out_days"])
    booked = F.col("opened") + F.col("received") - F.col("sold")
    return joined.select(
        item, F.col("opened").alias("opening_quantity"), F.col("received").alias("received_quantity"),
        F.col("sold").alias("sold_quantity"), booked.alias("book_quantity"), "sold_out_days", "first_sold_out",
        "counted_quantity", (F.col("counted_quantity") - booked).alias("difference"))


# Reference SQL (DuckDB), by unit or by day where the reports work with sums.
VENDOR_PAYABLES_SQL = with_loaded_tables("""
, m AS (SELECT CAST(last_day(d) AS DATE) AS month_end
        FROM range(DATE '2000-01-01', DATE '2040-01-01', INTERVAL 1 MONTH) t(d))
SELECT month_end, vendor_number, COUNT(*) AS open_invoices,
       CAST(COALESCE(SUM(dollars), 0) AS DECIMAL(38,2)) AS open_dollars,
       CAST(COALESCE(SUM(freight), 0) AS DECIMAL(38,2)) AS open_freight,
       CAST(COALESCE(SUM(dollars) FILTER (pay_date <= last_day(month_end + INTERVAL 1 DAY)), 0) AS DECIMAL(38,2))
         AS due_next_month
FROM vendor_invoices JOIN m ON invoice_date <= month_end AND pay_date > month_end
WHERE vendor_number IS NOT NULL GROUP BY 1, 2""")

EXCISE_TAX_RETURN_SQL = with_loaded_tables("""
, v AS (SELECT *, CASE WHEN regexp_full_match(volume, '[0-9]+(\\.[0-9]+)?') THEN CAST(volume AS DOUBLE) END AS ml
        FROM sales)
SELECT strftime(sales_date, '%Y-%m') AS month, classification, CAST(SUM(sales_quantity) AS BIGINT) AS sales_quantity,
       COALESCE(SUM(sales_quantity * ml / 1000), 0) AS litres,
       CAST(COALESCE(SUM(excise_tax), 0) AS DECIMAL(38,2)) AS excise_tax,
       COUNT(*) FILTER (ml IS NULL) AS lines_without_volume, COUNT(*) FILTER (excise_tax IS NULL) AS lines_without_tax
FROM v GROUP BY 1, 2""")

STOCK_LEDGER_SQL = with_loaded_tables("""
, days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
moves AS (SELECT inventory_id, receiving_date AS day, quantity AS r, 0 AS s FROM purchases
          UNION ALL SELECT inventory_id, sales_date, 0, sales_quantity FROM sales),
per_day AS (SELECT inventory_id, day, SUM(r) AS r, SUM(s) AS s FROM moves
            WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1, 2),
o AS (SELECT inventory_id, SUM(on_hand) AS q FROM begin_inventory GROUP BY 1),
c AS (SELECT inventory_id, SUM(on_hand) AS q FROM end_inventory GROUP BY 1),
items AS (SELECT inventory_id FROM o UNION SELECT inventory_id FROM c UNION SELECT inventory_id FROM per_day),
book AS (SELECT i.inventory_id, days.day, COALESCE(r, 0) AS r, COALESCE(s, 0) AS s, o.q AS opened,
                COALESCE(o.q, 0) + SUM(COALESCE(r, 0) - COALESCE(s, 0)) OVER w AS stock,
                o.q IS NOT NULL OR COUNT(p.day) OVER w > 0 AS known
         FROM items i CROSS JOIN days LEFT JOIN per_day p ON p.inventory_id = i.inventory_id AND p.day = days.day
         LEFT JOIN o ON o.inventory_id = i.inventory_id
         WINDOW w AS (PARTITION BY i.inventory_id ORDER BY days.day)),
b AS (SELECT inventory_id, COALESCE(MAX(opened), 0) AS oq, SUM(r) AS rq, SUM(s) AS sq,
             COUNT(*) FILTER (known AND stock <= 0) AS out_days, MIN(day) FILTER (known AND stock <= 0) AS first_out
      FROM book GROUP BY 1)
SELECT b.inventory_id, CAST(oq AS BIGINT), CAST(rq AS BIGINT), CAST(sq AS BIGINT), CAST(oq + rq - sq AS BIGINT),
       out_days, first_out, CAST(c.q AS BIGINT), CAST(c.q - (oq + rq - sq) AS BIGINT)
FROM b LEFT JOIN c USING (inventory_id)""")

GROSS_PROFIT_SQL = with_loaded_tables("""
, price AS (SELECT brand, MIN(purchase_price) AS p FROM price_list_clean GROUP BY 1),
stock AS (SELECT store_number, brand, on_hand AS n, NULL::DATE AS d, NULL::BIGINT AS po, price.p AS cost, 0 AS late
          FROM begin_inventory LEFT JOIN price USING (brand)
          UNION ALL SELECT store_number, brand, quantity, receiving_date, po_number, purchase_price, 1 FROM purchases),
units AS (SELECT store_number, brand, cost, ROW_NUMBER() OVER (
            PARTITION BY store_number, brand ORDER BY late, d, po, cost) AS place
          FROM (SELECT *, unnest(range(n)) FROM stock WHERE n > 0)),
sold AS (SELECT store_number, brand, SUM(sales_quantity) AS q, SUM(sales_dollars) AS r FROM sales GROUP BY 1, 2),
shelf AS (SELECT store_number, brand FROM sold UNION SELECT store_number, brand FROM stock),
u AS (SELECT store_number, brand, COUNT(*) AS n, COUNT(*) FILTER (place > COALESCE(q, 0)) AS left_n,
             SUM(cost) FILTER (place <= COALESCE(q, 0)) AS used, SUM(cost) FILTER (place > COALESCE(q, 0)) AS kept,
             COUNT(*) FILTER (place <= COALESCE(q, 0) AND cost IS NULL) AS used_unknown,
             COUNT(*) FILTER (place > COALESCE(q, 0) AND cost IS NULL) AS kept_unknown
      FROM units LEFT JOIN sold USING (store_number, brand) GROUP BY 1, 2),
c AS (SELECT shelf.store_number, shelf.brand, COALESCE(q, 0) AS q, COALESCE(r, 0) AS r, COALESCE(left_n, 0) AS left_n,
             CASE WHEN COALESCE(used_unknown, 0) = 0 THEN COALESCE(used, 0)
                  + CASE WHEN COALESCE(q, 0) > COALESCE(n, 0) THEN (q - COALESCE(n, 0)) * p ELSE 0 END END AS cost,
             CASE WHEN COALESCE(kept_unknown, 0) = 0 THEN COALESCE(kept, 0) END AS kept
      FROM shelf LEFT JOIN sold USING (store_number, brand) LEFT JOIN u USING (store_number, brand)
      LEFT JOIN price ON price.brand = shelf.brand)
SELECT store_number, brand, CAST(q AS BIGINT), CAST(r AS DECIMAL(38,2)), CAST(cost AS DECIMAL(38,2)),
       CAST(r - cost AS DECIMAL(38,2)), left_n, CAST(kept AS DECIMAL(38,2)) FROM c""")


# Jobs over a folder of raw exports.

def gross_profit_from_raw(spark, raw_dir):
    data = RetailData(spark, raw_dir)
    return save_mart(spark, raw_dir, "gross_profit", gross_profit(
        data.sales, data.purchases, data.begin_inventory, data.price_list))


def vendor_payables_from_raw(spark, raw_dir):
    """The payables; number and dollars of the invoices left out are saved beside them."""
    invoices = RetailData(spark, raw_dir).vendor_invoices
    save_mart(spark, raw_dir, "undated_invoices", undated_invoices(invoices))
    return save_mart(spark, raw_dir, "vendor_payables", vendor_payables(invoices))


def excise_tax_return_from_raw(spark, raw_dir):
    return excise_tax_return(RetailData(spark, raw_dir).sales)


def stock_ledger_from_raw(spark, raw_dir):
    data = RetailData(spark, raw_dir)
    return save_mart(spark, raw_dir, "stock_ledger", stock_ledger(
        data.sales, data.purchases, data.begin_inventory, data.end_inventory))
