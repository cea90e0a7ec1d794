"""Stock movement between the opening and the closing shelf count.

Here an item or product missing from one snapshot counts as zero stock.  The
two snapshots are stacked and grouped once per grain, which is a single
shuffle and keeps a hot store or product from landing in one join task.  The
value of a stock row is ``on_hand * price``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskflow.functions import money_sum, pct, qty_sum
from caskflow.operators import align, exact_quantiles_by, grand_totals, materialize
from caskflow.operators.quantiles import stacked
from caskflow.plans.data import RetailData
from caskflow.plans.sql_prelude import with_loaded_tables

ATTRIBUTES = ["store_number", "city", "brand", "description", "size"]
STOCK_KINDS = {"begin_quantity": "long", "end_quantity": "long",
               "begin_value": "money", "end_value": "money"}


def stock_value(df: DataFrame) -> Column:
    return (F.col("on_hand") * F.col("price")).cast("decimal(38,2)")


def inventory_begin_vs_end(begin: DataFrame, end: DataFrame) -> DataFrame:
    """Per inventory id: both quantities and values, their changes and where
    the id appears; attributes from the closing row when there is one."""
    def side(df: DataFrame, is_end: bool) -> DataFrame:
        return df.select("inventory_id", *ATTRIBUTES, F.lit(is_end).alias("_is_end"),
                         F.col("on_hand").alias("_q"), stock_value(df).alias("_v"))
    stacked = side(begin, False).unionByName(side(end, True))
    when_end, when_begin = F.col("_is_end"), ~F.col("_is_end")
    grouped = stacked.groupBy("inventory_id").agg(
        F.max_by(F.struct(*ATTRIBUTES), F.col("_is_end")).alias("_attrs"),
        qty_sum(F.when(when_begin, F.col("_q"))).alias("begin_quantity"),
        qty_sum(F.when(when_end, F.col("_q"))).alias("end_quantity"),
        money_sum(F.when(when_begin, F.col("_v"))).alias("begin_value"),
        money_sum(F.when(when_end, F.col("_v"))).alias("end_value"),
        F.max(when_begin.cast("int")).alias("_in_begin"),
        F.max(when_end.cast("int")).alias("_in_end"))
    status = (F.when((F.col("_in_begin") == 1) & (F.col("_in_end") == 1), "Present in both")
              .when(F.col("_in_begin") == 1, "Beginning only").otherwise("Ending only"))
    return grouped.select(
        "inventory_id", *[F.col(f"_attrs.{a}").alias(a) for a in ATTRIBUTES],
        "begin_quantity", "end_quantity",
        (F.col("end_quantity") - F.col("begin_quantity")).alias("quantity_change"),
        "begin_value", "end_value",
        (F.col("end_value") - F.col("begin_value")).cast("decimal(38,2)").alias("value_change"),
        status.alias("status"))


def _levels(items: DataFrame, levels: list[tuple[str, Column]], measures: dict[str, Column]):
    """Roll items up at several levels in one pass: each item is tagged with
    its (level, group key) pairs by ``explode`` and grouped once."""
    tags = F.array(*[F.struct(F.lit(level).alias("level"), key.alias("group_key"))
                     for level, key in levels])
    keyed = items.select(F.explode(tags).alias("_tag"), "*").select("_tag.*", *items.columns)
    rolled = keyed.groupBy("level", "group_key").agg(
        F.count(F.lit(1)).alias("items"), *[e.alias(n) for n, e in measures.items()])
    # The parts are joined after grouping, so text that holds a bar merges nothing.
    return rolled.withColumn("group_key", F.array_join("group_key", "|", "<NULL>"))


def _group_keys(with_all: bool) -> list[tuple[str, Column]]:
    keys = [("store", ["store_number"]), ("product", ["brand", "description", "size"])]
    parts = [(level, F.array(*[F.col(c).cast("string") for c in columns])) for level, columns in keys]
    return ([("all", F.array(F.lit("all")))] if with_all else []) + parts


def inventory_quantity_change(items: DataFrame) -> DataFrame:
    """Items labelled Increased / Decreased / No Change, rolled up by store and
    by product."""
    change = F.col("quantity_change")
    return _levels(items, _group_keys(False), {
        "begin_quantity": qty_sum("begin_quantity"), "end_quantity": qty_sum("end_quantity"),
        "quantity_change": qty_sum("quantity_change"),
        "increased_items": F.count_if(change > 0), "decreased_items": F.count_if(change < 0),
        "unchanged_items": F.count_if(change == 0)})


def inventory_value_analysis(items: DataFrame) -> DataFrame:
    """Value change overall, by store and by product, with value growth and the
    count of items whose value rose, fell or held."""
    change = F.col("value_change")
    rolled = _levels(items, _group_keys(True), {
        "begin_value": money_sum("begin_value"), "end_value": money_sum("end_value"),
        "value_change": money_sum("value_change"),
        "value_increased_items": F.count_if(change > 0),
        "value_decreased_items": F.count_if(change < 0),
        "unchanged_items": F.count_if(change == 0)})
    growth = F.coalesce(pct("value_change", "begin_value"), F.lit(0.0))
    return rolled.select("level", "group_key", "items", "begin_value", "end_value",
                         "value_change", growth.alias("growth_percent"), "value_increased_items",
                         "value_decreased_items", "unchanged_items")


def _stock_sides(begin: DataFrame, end: DataFrame, keys: list[str]) -> DataFrame:
    def side(df: DataFrame, prefix: str):
        return (df.select(*keys, "on_hand", stock_value(df).alias("_value")),
                {f"{prefix}_quantity": "on_hand", f"{prefix}_value": "_value"})
    return align([side(begin, "begin"), side(end, "end")], keys, STOCK_KINDS)


def _with_changes(aligned: DataFrame, keys: list[str]) -> DataFrame:
    return aligned.select(
        *keys, "begin_quantity", "end_quantity",
        (F.col("end_quantity") - F.col("begin_quantity")).alias("quantity_change"),
        "begin_value", "end_value",
        (F.col("end_value") - F.col("begin_value")).cast("decimal(38,2)").alias("value_change"),
        pct("end_value", grand_totals(aligned)["end_value"]).alias("end_value_share"))


def store_inventory(begin: DataFrame, end: DataFrame) -> DataFrame:
    return _with_changes(_stock_sides(begin, end, ["store_number"]), ["store_number"])


PRODUCT = ["brand", "description", "size"]


def _blank_text(df: DataFrame) -> DataFrame:
    return df.withColumn("description", F.coalesce("description", F.lit(""))) \
             .withColumn("size", F.coalesce("size", F.lit("")))


def product_inventory(begin: DataFrame, end: DataFrame) -> DataFrame:
    """Stock per product across stores; NULL description or size become ''."""
    return _with_changes(_stock_sides(_blank_text(begin), _blank_text(end), PRODUCT), PRODUCT)


def inventory_risk_thresholds(products: DataFrame) -> DataFrame:
    """1st and 99th percentiles of quantity and value change, 99th of closing
    value, each exact and interpolated."""
    extremes = {"p01": 0.01, "p99": 0.99}
    found = exact_quantiles_by(stacked(products, ["quantity_change", "value_change", "end_value"]),
                               "name", "x", extremes)
    return found.groupBy().agg(*[
        F.max(F.when(F.col("name") == measure, F.col(p))).alias(f"{measure}_{p}")
        for measure in ("quantity_change", "value_change", "end_value") for p in extremes
        if (measure, p) != ("end_value", "p01")])


RISK_FLAGS = ["zero_ending_inventory", "large_quantity_decrease", "large_quantity_increase",
              "large_value_decrease", "large_value_increase", "high_ending_inventory_value"]


def risk_count(flags: list[str]) -> Column:
    return reduce(lambda a, b: a + b, [F.col(f).cast("int") for f in flags])


def risk_flags(products: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add six flags per product against the thresholds, with no presence guard
    (a missing snapshot counts zero), and their count."""
    t = thresholds.select(F.struct("*")).scalar()
    flags = {
        "zero_ending_inventory": F.col("end_quantity") == 0,
        "large_quantity_decrease": F.col("quantity_change") <= t.getField("quantity_change_p01"),
        "large_quantity_increase": F.col("quantity_change") >= t.getField("quantity_change_p99"),
        "large_value_decrease": F.col("value_change") <= t.getField("value_change_p01"),
        "large_value_increase": F.col("value_change") >= t.getField("value_change_p99"),
        "high_ending_inventory_value": F.col("end_value") >= t.getField("end_value_p99"),
    }
    flagged = products.select("*", *[F.coalesce(c, F.lit(False)).alias(n) for n, c in flags.items()])
    return flagged.select("*", risk_count(RISK_FLAGS).alias("risk_count")) \
        .withColumn("multiple_risk", F.col("risk_count") >= 2)


def inventory_risk(products: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Every product with its closing value, risk flags and their count."""
    return risk_flags(products, thresholds).select(
        *PRODUCT, "end_value", *RISK_FLAGS, "risk_count", "multiple_risk")


# Reference SQL (DuckDB) for stock movement.
INVENTORY_BEGIN_VS_END_SQL = with_loaded_tables("""
SELECT COALESCE(e.inventory_id, b.inventory_id) AS inventory_id,
       CASE WHEN e.inventory_id IS NOT NULL THEN e.store_number ELSE b.store_number END AS store_number,
       CASE WHEN e.inventory_id IS NOT NULL THEN e.city ELSE b.city END AS city,
       CASE WHEN e.inventory_id IS NOT NULL THEN e.brand ELSE b.brand END AS brand,
       CASE WHEN e.inventory_id IS NOT NULL THEN e.description ELSE b.description END AS description,
       CASE WHEN e.inventory_id IS NOT NULL THEN e.size ELSE b.size END AS size,
       COALESCE(b.on_hand, 0) AS begin_quantity, COALESCE(e.on_hand, 0) AS end_quantity,
       COALESCE(e.on_hand, 0) - COALESCE(b.on_hand, 0) AS quantity_change,
       CAST(COALESCE(b.on_hand * b.price, 0) AS DECIMAL(38,2)) AS begin_value,
       CAST(COALESCE(e.on_hand * e.price, 0) AS DECIMAL(38,2)) AS end_value,
       CAST(COALESCE(e.on_hand * e.price, 0) - COALESCE(b.on_hand * b.price, 0) AS DECIMAL(38,2))
         AS value_change,
       CASE WHEN b.inventory_id IS NOT NULL AND e.inventory_id IS NOT NULL THEN 'Present in both'
            WHEN b.inventory_id IS NOT NULL THEN 'Beginning only' ELSE 'Ending only' END AS status
FROM begin_inventory b FULL OUTER JOIN end_inventory e ON b.inventory_id = e.inventory_id""")

STORE_INVENTORY_SQL = with_loaded_tables("""
, a AS (SELECT store_number, CAST(SUM(bq) AS BIGINT) AS begin_quantity,
               CAST(SUM(eq) AS BIGINT) AS end_quantity,
               CAST(SUM(bv) AS DECIMAL(38,2)) AS begin_value, CAST(SUM(ev) AS DECIMAL(38,2)) AS end_value
        FROM (SELECT store_number, on_hand AS bq, 0 AS eq, on_hand * price AS bv, 0 AS ev
              FROM begin_inventory
              UNION ALL SELECT store_number, 0, on_hand, 0, on_hand * price FROM end_inventory)
        GROUP BY store_number)
SELECT store_number, begin_quantity, end_quantity, end_quantity - begin_quantity AS quantity_change,
       begin_value, end_value, CAST(end_value - begin_value AS DECIMAL(38,2)) AS value_change,
       100.0 * CAST(end_value AS DOUBLE)
         / NULLIF((SELECT CAST(SUM(end_value) AS DOUBLE) FROM a), 0) AS end_value_share
FROM a""")

_PRODUCT_STOCK = """
, a AS (SELECT brand, description, size, CAST(SUM(bq) AS BIGINT) AS begin_quantity,
               CAST(SUM(eq) AS BIGINT) AS end_quantity, CAST(SUM(bv) AS DECIMAL(38,2)) AS begin_value,
               CAST(SUM(ev) AS DECIMAL(38,2)) AS end_value
        FROM (SELECT brand, COALESCE(description, '') AS description, COALESCE(size, '') AS size,
                     on_hand AS bq, 0 AS eq, on_hand * price AS bv, 0 AS ev FROM begin_inventory
              UNION ALL
              SELECT brand, COALESCE(description, ''), COALESCE(size, ''), 0, on_hand, 0,
                     on_hand * price FROM end_inventory)
        GROUP BY brand, description, size),
p AS (SELECT brand, description, size, begin_quantity, end_quantity,
             end_quantity - begin_quantity AS quantity_change, begin_value, end_value,
             CAST(end_value - begin_value AS DECIMAL(38,2)) AS value_change,
             100.0 * CAST(end_value AS DOUBLE)
               / NULLIF((SELECT CAST(SUM(end_value) AS DOUBLE) FROM a), 0) AS end_value_share
      FROM a)
"""

PRODUCT_INVENTORY_SQL = with_loaded_tables(_PRODUCT_STOCK + "SELECT * FROM p")

INVENTORY_RISK_THRESHOLDS_SQL = with_loaded_tables(_PRODUCT_STOCK + """
SELECT quantile_cont(CAST(quantity_change AS DOUBLE), 0.01) AS quantity_change_p01,
       quantile_cont(CAST(quantity_change AS DOUBLE), 0.99) AS quantity_change_p99,
       quantile_cont(CAST(value_change AS DOUBLE), 0.01) AS value_change_p01,
       quantile_cont(CAST(value_change AS DOUBLE), 0.99) AS value_change_p99,
       quantile_cont(CAST(end_value AS DOUBLE), 0.99) AS end_value_p99
FROM p""")

_ITEMS = """
, items AS (
  SELECT COALESCE(e.inventory_id, b.inventory_id) AS inventory_id,
         CASE WHEN e.inventory_id IS NOT NULL THEN e.store_number ELSE b.store_number END AS store_number,
         CASE WHEN e.inventory_id IS NOT NULL THEN e.brand ELSE b.brand END AS brand,
         CASE WHEN e.inventory_id IS NOT NULL THEN e.description ELSE b.description END AS description,
         CASE WHEN e.inventory_id IS NOT NULL THEN e.size ELSE b.size END AS size,
         COALESCE(b.on_hand, 0) AS bq, COALESCE(e.on_hand, 0) AS eq,
         CAST(COALESCE(b.on_hand * b.price, 0) AS DECIMAL(38,2)) AS bv,
         CAST(COALESCE(e.on_hand * e.price, 0) AS DECIMAL(38,2)) AS ev
  FROM begin_inventory b FULL OUTER JOIN end_inventory e ON b.inventory_id = e.inventory_id),
keyed AS (
  SELECT 'store' AS level, COALESCE(CAST(store_number AS VARCHAR), '<NULL>') AS group_key, * FROM items
  UNION ALL
  SELECT 'product', COALESCE(CAST(brand AS VARCHAR), '<NULL>') || '|' || COALESCE(description, '<NULL>')
         || '|' || COALESCE(size, '<NULL>'), * FROM items)
"""

INVENTORY_QUANTITY_CHANGE_SQL = with_loaded_tables(_ITEMS + """
SELECT level, group_key, COUNT(*) AS items, CAST(SUM(bq) AS BIGINT) AS begin_quantity,
       CAST(SUM(eq) AS BIGINT) AS end_quantity, CAST(SUM(eq - bq) AS BIGINT) AS quantity_change,
       COUNT(*) FILTER (WHERE eq - bq > 0) AS increased_items,
       COUNT(*) FILTER (WHERE eq - bq < 0) AS decreased_items,
       COUNT(*) FILTER (WHERE eq - bq = 0) AS unchanged_items
FROM keyed GROUP BY level, group_key""")

INVENTORY_VALUE_ANALYSIS_SQL = with_loaded_tables(_ITEMS + """
, all_levels AS (SELECT * FROM keyed UNION ALL SELECT 'all', 'all', * FROM items)
SELECT level, group_key, COUNT(*) AS items, CAST(SUM(bv) AS DECIMAL(38,2)) AS begin_value,
       CAST(SUM(ev) AS DECIMAL(38,2)) AS end_value, CAST(SUM(ev - bv) AS DECIMAL(38,2)) AS value_change,
       COALESCE(100.0 * CAST(SUM(ev - bv) AS DOUBLE) / NULLIF(CAST(SUM(bv) AS DOUBLE), 0), 0)
         AS growth_percent,
       COUNT(*) FILTER (WHERE ev - bv > 0) AS value_increased_items,
       COUNT(*) FILTER (WHERE ev - bv < 0) AS value_decreased_items,
       COUNT(*) FILTER (WHERE ev - bv = 0) AS unchanged_items
FROM all_levels GROUP BY level, group_key""")

INVENTORY_RISK_SQL = "WITH p AS (" + PRODUCT_INVENTORY_SQL + "), t AS (" + \
    INVENTORY_RISK_THRESHOLDS_SQL + """),
f AS (SELECT p.brand, p.description, p.size, p.end_value,
             p.end_quantity = 0 AS zero_ending_inventory,
             COALESCE(p.quantity_change <= t.quantity_change_p01, false) AS large_quantity_decrease,
             COALESCE(p.quantity_change >= t.quantity_change_p99, false) AS large_quantity_increase,
             COALESCE(CAST(p.value_change AS DOUBLE) <= t.value_change_p01, false)
               AS large_value_decrease,
             COALESCE(CAST(p.value_change AS DOUBLE) >= t.value_change_p99, false)
               AS large_value_increase,
             COALESCE(CAST(p.end_value AS DOUBLE) >= t.end_value_p99, false)
               AS high_ending_inventory_value
      FROM p, t)
SELECT *, CAST(zero_ending_inventory::INT + large_quantity_decrease::INT + large_quantity_increase::INT
               + large_value_decrease::INT + large_value_increase::INT
               + high_ending_inventory_value::INT AS INTEGER) AS risk_count,
       zero_ending_inventory::INT + large_quantity_decrease::INT + large_quantity_increase::INT
         + large_value_decrease::INT + large_value_increase::INT
         + high_ending_inventory_value::INT >= 2 AS multiple_risk
FROM f"""

# Jobs over a folder of raw exports.

def _snapshots(spark, raw_dir):
    data = RetailData(spark, raw_dir)
    return data.begin_inventory, data.end_inventory


def inventory_begin_vs_end_from_raw(spark, raw_dir):
    return inventory_begin_vs_end(*_snapshots(spark, raw_dir))


def inventory_quantity_change_from_raw(spark, raw_dir):
    return inventory_quantity_change(inventory_begin_vs_end(*_snapshots(spark, raw_dir)))


def inventory_value_analysis_from_raw(spark, raw_dir):
    return inventory_value_analysis(inventory_begin_vs_end(*_snapshots(spark, raw_dir)))


def store_inventory_from_raw(spark, raw_dir):
    return store_inventory(*_snapshots(spark, raw_dir))


def product_inventory_from_raw(spark, raw_dir):
    return product_inventory(*_snapshots(spark, raw_dir))


def inventory_risk_thresholds_from_raw(spark, raw_dir):
    return inventory_risk_thresholds(product_inventory(*_snapshots(spark, raw_dir)))


def inventory_risk_from_raw(spark, raw_dir):
    products = materialize(product_inventory(*_snapshots(spark, raw_dir)))
    return inventory_risk(products, inventory_risk_thresholds(products))
