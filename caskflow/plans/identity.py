"""Product identity checks: how the fact tables' product spellings line up
with the product master under exact, loose and strict keys.

Matching is deterministic: keys are built from the distinct product spellings
(never per fact row), then compared by stacking the key sets and grouping
once, which counts matched and one-sided keys in a single shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskflow.functions import LOOSE, STRICT, money_sum, qty_sum, text_key, with_product_key
from caskflow.plans.data import RetailData
from caskflow.plans.sql_prelude import (loose_key_or_null_sql, loose_key_sql, loose_size_sql,
                                       strict_key_sql, with_loaded_tables)

PRODUCT = ["brand", "description", "size"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def product_spellings(tables: list[DataFrame]) -> DataFrame:
    """Distinct (brand, description, size) over the given tables."""
    return _union([t.select(*PRODUCT) for t in tables]).distinct()


def normalize_product_keys(tables: list[DataFrame]) -> DataFrame:
    spellings = product_spellings(tables)
    keyed = with_product_key(with_product_key(spellings, "loose_key", LOOSE), "strict_key", STRICT)
    return keyed.select(*PRODUCT, "loose_key", "strict_key")


def _exact_key(df: DataFrame, out: str = "key") -> DataFrame:
    return df.withColumn(out, text_key(*[F.col(c) for c in PRODUCT]))


def _loose_key(df: DataFrame, out: str = "key", size_out: str | None = None) -> DataFrame:
    """Loose key without placeholders (NULL when a part is NULL)."""
    return with_product_key(df, out, LOOSE, placeholders=False, size_out=size_out)


def key_match(master: DataFrame, sources: dict[str, DataFrame], key_of) -> DataFrame:
    """Per source: distinct keys of master and source, matched and one-sided.

    Every table contributes its distinct spellings tagged with the table name;
    keys are computed once on those spellings, grouped once by key into
    presence flags, and counted in one pass.  NULL keys are dropped."""
    names = list(sources)
    tagged = _union([master.select(F.lit("_master").alias("_src"), *PRODUCT)] +
                    [df.select(F.lit(name).alias("_src"), *PRODUCT) for name, df in sources.items()])
    keyed = key_of(tagged.distinct()).where(F.col("key").isNotNull())
    flags = keyed.groupBy("key").agg(
        F.max(F.col("_src") == "_master").alias("m"),
        *[F.max(F.col("_src") == name).alias(f"s{i}") for i, name in enumerate(names)])
    m = F.col("m")
    counts = flags.agg(F.count_if(m).alias("master_keys"),
                       *[e for i in range(len(names)) for e in (
                           F.count_if(F.col(f"s{i}")).alias(f"k{i}"),
                           F.count_if(F.col(f"s{i}") & m).alias(f"b{i}"))])
    rows = [F.struct(F.lit(name).alias("source"), F.col("master_keys"),
                     F.col(f"k{i}").alias("source_keys"), F.col(f"b{i}").alias("matched"),
                     (F.col(f"k{i}") - F.col(f"b{i}")).alias("source_only"),
                     (F.col("master_keys") - F.col(f"b{i}")).alias("master_only"))
            for i, name in enumerate(names)]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def exact_product_match(master: DataFrame, sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Trim-only keys with ``<NULL>`` for a missing part; case matters."""
    return key_match(master, {"sales": sales, "purchases": purchases}, _exact_key)


def normalized_product_match(master: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Loose keys without placeholders; NULL keys are dropped."""
    return key_match(master, sources, _loose_key)


def product_match_candidates(master: DataFrame, sources: dict[str, DataFrame],
                             n: int = 5) -> DataFrame:
    """Up to ``n`` master products with the same brand and loose size for each
    source key missing from the master.  The master is cut to its first ``n``
    rows per (brand, loose size) block before the join, so the join emits at
    most ``n`` rows per unmatched key."""
    master_rows = _loose_key(master.select(*PRODUCT).distinct(), size_out="_size")
    master_keys = master_rows.select("key").where(F.col("key").isNotNull()).distinct()
    block = Window.partitionBy("brand", "_size").orderBy(
        F.col("description").asc_nulls_last(), F.col("size").asc_nulls_last())
    candidates = (master_rows.withColumn("candidate_rank", F.row_number().over(block))
                  .where(F.col("candidate_rank") <= n)
                  .select(F.col("brand").alias("_brand"), "_size", "candidate_rank",
                          F.col("brand").alias("master_brand"),
                          F.col("description").alias("master_description"),
                          F.col("size").alias("master_size")))
    unmatched = _union([
        _loose_key(product_spellings([df]), "source_key", size_out="_size")
        .select(F.lit(name).alias("source"), "source_key", "brand", "_size")
        for name, df in sources.items()]).where(F.col("source_key").isNotNull()).distinct()
    unmatched = unmatched.join(master_keys, unmatched["source_key"] == master_keys["key"],
                               "left_anti")
    joined = unmatched.join(candidates, (unmatched["brand"] == candidates["_brand"])
                            & (unmatched["_size"] == candidates["_size"]))
    return joined.select("source", "source_key", F.col("candidate_rank").cast("int"),
                         "master_brand", "master_description", "master_size")


SOURCE_FLAGS = ["in_master", "in_sales", "in_purchases", "in_begin", "in_end"]


def product_universe(master: DataFrame, sales: DataFrame, purchases: DataFrame,
                     begin: DataFrame, end: DataFrame) -> DataFrame:
    """Every loose key of the master and the four fact tables, with flags
    telling which of them hold it; keys are computed once on the distinct
    tagged spellings."""
    tables = [master, sales, purchases, begin, end]
    tagged = _union([df.select(F.lit(i).alias("_src"), *PRODUCT) for i, df in enumerate(tables)])
    keyed = _loose_key(tagged.distinct(), "loose_key").where(F.col("loose_key").isNotNull())
    return keyed.groupBy("loose_key").agg(
        *[F.max(F.col("_src") == i).alias(flag) for i, flag in enumerate(SOURCE_FLAGS)])


def master_key_collisions(master: DataFrame) -> DataFrame:
    """Master rows whose loose key (NULL keys together) is shared by others."""
    keyed = _loose_key(master.select(*PRODUCT), "loose_key")
    sizes = keyed.groupBy("loose_key").agg(F.count(F.lit(1)).alias("group_rows")) \
        .where(F.col("group_rows") > 1).withColumnRenamed("loose_key", "_key")
    return keyed.join(sizes, keyed["loose_key"].eqNullSafe(sizes["_key"])) \
        .select(*PRODUCT, "loose_key", "group_rows")


def master_missing_keys(master: DataFrame) -> DataFrame:
    missing = {f"missing_{c}": F.col(c).isNull() for c in PRODUCT}
    any_missing = reduce(lambda a, b: a | b, missing.values())
    return master.where(any_missing).select(*PRODUCT, *[v.alias(k) for k, v in missing.items()])


def incomplete_source_products(sales: DataFrame, purchases: DataFrame, begin: DataFrame,
                               end: DataFrame) -> DataFrame:
    """Quantity and value on products with a missing brand, description or size."""
    def side(name, df, quantity, value):
        return df.select(F.lit(name).alias("source"), *PRODUCT, F.col(quantity).alias("_q"),
                         value.cast("decimal(38,2)").alias("_v"))
    stock = F.col("on_hand") * F.col("price")
    stacked = _union([side("sales", sales, "sales_quantity", F.col("sales_dollars")),
                      side("purchases", purchases, "quantity", F.col("dollars")),
                      side("begin_inventory", begin, "on_hand", stock),
                      side("end_inventory", end, "on_hand", stock)])
    incomplete = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in PRODUCT])
    return stacked.where(incomplete).groupBy("source", *PRODUCT).agg(
        F.count(F.lit(1)).alias("row_count"), qty_sum("_q").alias("quantity"),
        money_sum("_v").alias("value"))


# Reference SQL (DuckDB) for the product keys.
NORMALIZE_PRODUCT_KEYS_SQL = with_loaded_tables(f"""
, spellings AS (
  SELECT brand, description, size FROM sales UNION SELECT brand, description, size FROM purchases
  UNION SELECT brand, description, size FROM begin_inventory
  UNION SELECT brand, description, size FROM end_inventory
  UNION SELECT brand, description, size FROM price_list_clean)
SELECT brand, description, size, {loose_key_sql('brand', 'description', 'size')} AS loose_key,
       {strict_key_sql('brand', 'description', 'size')} AS strict_key
FROM spellings""")

EXACT_PRODUCT_MATCH_SQL = with_loaded_tables("""
, m AS (SELECT DISTINCT COALESCE(CAST(brand AS VARCHAR), '<NULL>') || '|' || COALESCE(description, '<NULL>')
                        || '|' || COALESCE(size, '<NULL>') AS k FROM price_list_clean),
s AS (SELECT 'sales' AS source, COALESCE(CAST(brand AS VARCHAR), '<NULL>') || '|'
             || COALESCE(description, '<NULL>') || '|' || COALESCE(size, '<NULL>') AS k FROM sales
      UNION SELECT 'purchases', COALESCE(CAST(brand AS VARCHAR), '<NULL>') || '|'
             || COALESCE(description, '<NULL>') || '|' || COALESCE(size, '<NULL>') FROM purchases)
SELECT src.source, (SELECT COUNT(*) FROM m) AS master_keys,
       (SELECT COUNT(*) FROM s WHERE s.source = src.source) AS source_keys,
       (SELECT COUNT(*) FROM s WHERE s.source = src.source AND k IN (SELECT k FROM m)) AS matched,
       (SELECT COUNT(*) FROM s WHERE s.source = src.source AND k NOT IN (SELECT k FROM m))
         AS source_only,
       (SELECT COUNT(*) FROM m WHERE k NOT IN (SELECT k FROM s WHERE s.source = src.source))
         AS master_only
FROM (VALUES ('sales'), ('purchases')) src(source)""")

MASTER_MISSING_KEYS_SQL = with_loaded_tables("""
SELECT DISTINCT brand, description, size, brand IS NULL AS missing_brand,
       description IS NULL AS missing_description, size IS NULL AS missing_size
FROM price_list_clean WHERE brand IS NULL OR description IS NULL OR size IS NULL""")

INCOMPLETE_SOURCE_PRODUCTS_SQL = with_loaded_tables("""
, t AS (SELECT 'sales' AS source, brand, description, size, sales_quantity AS q,
               CAST(sales_dollars AS DECIMAL(38,2)) AS v FROM sales
        UNION ALL SELECT 'purchases', brand, description, size, quantity, dollars FROM purchases
        UNION ALL SELECT 'begin_inventory', brand, description, size, on_hand, on_hand * price
                  FROM begin_inventory
        UNION ALL SELECT 'end_inventory', brand, description, size, on_hand, on_hand * price
                  FROM end_inventory)
SELECT source, brand, description, size, COUNT(*) AS row_count,
       CAST(COALESCE(SUM(q), 0) AS BIGINT) AS quantity, CAST(COALESCE(SUM(v), 0) AS DECIMAL(38,2)) AS value
FROM t WHERE brand IS NULL OR description IS NULL OR size IS NULL
GROUP BY source, brand, description, size""")

_LOOSE_SOURCES = f"""
, master AS (SELECT DISTINCT {loose_key_or_null_sql('brand', 'description', 'size')} AS k
             FROM price_list_clean),
src AS (
  SELECT DISTINCT 'sales' AS source, {loose_key_or_null_sql('brand', 'description', 'size')} AS k
  FROM sales
  UNION SELECT 'purchases', {loose_key_or_null_sql('brand', 'description', 'size')} FROM purchases
  UNION SELECT 'begin_inventory', {loose_key_or_null_sql('brand', 'description', 'size')}
        FROM begin_inventory
  UNION SELECT 'end_inventory', {loose_key_or_null_sql('brand', 'description', 'size')}
        FROM end_inventory)
"""

NORMALIZED_PRODUCT_MATCH_SQL = with_loaded_tables(_LOOSE_SOURCES + """
SELECT s.source, (SELECT COUNT(*) FROM master WHERE k IS NOT NULL) AS master_keys,
       COUNT(*) AS source_keys,
       COUNT(*) FILTER (WHERE k IN (SELECT k FROM master WHERE k IS NOT NULL)) AS matched,
       COUNT(*) FILTER (WHERE k NOT IN (SELECT k FROM master WHERE k IS NOT NULL)) AS source_only,
       (SELECT COUNT(*) FROM master m WHERE m.k IS NOT NULL AND m.k NOT IN
          (SELECT k FROM src s2 WHERE s2.source = s.source AND s2.k IS NOT NULL)) AS master_only
FROM src s WHERE k IS NOT NULL GROUP BY s.source""")

PRODUCT_UNIVERSE_SQL = with_loaded_tables(_LOOSE_SOURCES + """
, allk AS (SELECT 'master' AS source, k FROM master UNION ALL SELECT source, k FROM src)
SELECT k AS loose_key, bool_or(source = 'master') AS in_master, bool_or(source = 'sales') AS in_sales,
       bool_or(source = 'purchases') AS in_purchases, bool_or(source = 'begin_inventory') AS in_begin,
       bool_or(source = 'end_inventory') AS in_end
FROM allk WHERE k IS NOT NULL GROUP BY k""")

MASTER_KEY_COLLISIONS_SQL = with_loaded_tables(f"""
, m AS (SELECT DISTINCT brand, description, size FROM price_list_clean),
k AS (SELECT *, {loose_key_or_null_sql('brand', 'description', 'size')} AS loose_key FROM m),
g AS (SELECT loose_key, COUNT(*) AS group_rows FROM k GROUP BY loose_key HAVING COUNT(*) > 1)
SELECT k.brand, k.description, k.size, k.loose_key, g.group_rows
FROM k JOIN g ON k.loose_key IS NOT DISTINCT FROM g.loose_key""")

PRODUCT_MATCH_CANDIDATES_SQL = with_loaded_tables(f"""
, mk AS (SELECT brand, description, size,
                {loose_key_or_null_sql('brand', 'description', 'size')} AS k,
                {loose_size_sql('size')} AS sz
         FROM (SELECT DISTINCT brand, description, size FROM price_list_clean)),
cand AS (SELECT brand AS cb, sz,
                ROW_NUMBER() OVER (PARTITION BY brand, sz ORDER BY description ASC NULLS LAST,
                                   size ASC NULLS LAST) AS candidate_rank,
                brand AS master_brand, description AS master_description, size AS master_size
         FROM mk),
facts AS (SELECT 'sales' AS source, brand, description, size FROM sales
          UNION ALL SELECT 'purchases', brand, description, size FROM purchases
          UNION ALL SELECT 'begin_inventory', brand, description, size FROM begin_inventory
          UNION ALL SELECT 'end_inventory', brand, description, size FROM end_inventory),
src AS (SELECT DISTINCT source, {loose_key_or_null_sql('brand', 'description', 'size')} AS source_key,
               brand, {loose_size_sql('size')} AS sz FROM facts),
un AS (SELECT * FROM src WHERE source_key IS NOT NULL
         AND source_key NOT IN (SELECT k FROM mk WHERE k IS NOT NULL))
SELECT source, source_key, CAST(candidate_rank AS INTEGER) AS candidate_rank, master_brand,
       master_description, master_size
FROM un JOIN cand ON un.brand = cand.cb AND un.sz = cand.sz WHERE candidate_rank <= 5""")

# Jobs over a folder of raw exports.

def _fact_sources(data: RetailData) -> dict[str, DataFrame]:
    return {"sales": data.sales, "purchases": data.purchases,
            "begin_inventory": data.begin_inventory, "end_inventory": data.end_inventory}


def normalize_product_keys_from_raw(spark, raw_dir):
    data = RetailData(spark, raw_dir)
    return normalize_product_keys([data.sales, data.purchases, data.begin_inventory,
                                   data.end_inventory, data.price_list])


def exact_product_match_from_raw(spark, raw_dir):
    data = RetailData(spark, raw_dir)
    return exact_product_match(data.products, data.sales, data.purchases)


def normalized_product_match_from_raw(spark, raw_dir):
    data = RetailData(spark, raw_dir)
    return normalized_product_match(data.products, _fact_sources(data))


def product_match_candidates_from_raw(spark, raw_dir):
    data = RetailData(spark, raw_dir)
    return product_match_candidates(data.products, _fact_sources(data))


def product_universe_from_raw(spark, raw_dir):
    data = RetailData(spark, raw_dir)
    return product_universe(data.products, data.sales, data.purchases, data.begin_inventory,
                            data.end_inventory)


def master_key_collisions_from_raw(spark, raw_dir):
    return master_key_collisions(RetailData(spark, raw_dir).products)


def master_missing_keys_from_raw(spark, raw_dir):
    return master_missing_keys(RetailData(spark, raw_dir).products)


def incomplete_source_products_from_raw(spark, raw_dir):
    data = RetailData(spark, raw_dir)
    return incomplete_source_products(data.sales, data.purchases, data.begin_inventory,
                                      data.end_inventory)
