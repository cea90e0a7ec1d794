"""Data-quality audits and reconciliations.

Audits return rows such as (dataset, check, failing_rows, passed) instead of
raising, so a pipeline can store them, alert on them or stop; each audit is a
few aggregates over the table, never a row-by-row loop."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskflow.operators import Totals, materialize
from caskflow.functions import clean_text, money_sum, parse_date, qty_sum, text_key
from caskflow.plans.comparisons import (CLASSIFICATION_SALES_VS_PURCHASE_SQL,
                                       classification_sales_vs_purchase)
from caskflow.plans.loads import BUILD_VENDOR_MASTER_SQL
from caskflow.plans.data import RetailData
from caskflow.plans.sql_prelude import date_sql, with_loaded_tables
from caskflow.plans.marts import (STORE_INTELLIGENCE_SQL, VENDOR_INTELLIGENCE_SQL,
                                 store_intelligence, vendor_intelligence)
from caskflow.sources import (BEGIN_INVENTORY, END_INVENTORY, PURCHASES, RAW_TABLES, SALES,
                              VENDOR_INVOICES, missing_headers, rule_checks)

RAW_NAMES = ["pos_sales", "purchase_lines", "opening_stock", "closing_stock", "price_list",
             "vendor_invoice", "sales_upload"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def schema_contract(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Missing required headers and the row count of each raw file."""
    rows = []
    for name, raw in raw_tables.items():
        missing = missing_headers(raw, RAW_TABLES[name])
        listed = F.array(*[F.lit(m) for m in missing]).cast("array<string>")
        rows.append(raw.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dataset"), listed.alias("missing_columns"), "row_count",
            ((F.lit(not missing)) & (F.col("row_count") > 0)).alias("passed")))
    return _union(rows)


def required_field_audit(cleaned: dict[str, tuple[DataFrame, object]],
                         business_id: int = 1) -> DataFrame:
    """Rows breaking each required-field rule, per dataset, before filtering.
    ``cleaned`` maps a dataset name to (typed rows, layout)."""
    parts = []
    for dataset, (df, layout) in cleaned.items():
        checks = rule_checks(layout) + [("tenant", F.col("business_id") != F.lit(business_id))]
        counts = df.agg(*[F.count_if(pred).alias(f"c{i}") for i, (_, pred) in enumerate(checks)])
        pairs = [F.struct(F.lit(name).alias("check"), F.col(f"c{i}").alias("failing_rows"))
                 for i, (name, _) in enumerate(checks)]
        parts.append(counts.select(F.explode(F.array(*pairs)).alias("r")).select(
            F.lit(dataset).alias("dataset"), F.col("r.check").alias("check"),
            F.col("r.failing_rows").cast("long").alias("failing_rows"))
            .withColumn("passed", F.col("failing_rows") == 0))
    return _union(parts)


def unique_key_audit(keys: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Key values held by two or more rows; NULL equals NULL."""
    parts = []
    for dataset, (df, cols) in keys.items():
        grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")) \
            .where(F.col("occurrences") > 1)
        parts.append(grouped.select(F.lit(dataset).alias("dataset"),
                                    text_key(*[F.col(c) for c in cols]).alias("key_value"),
                                    "occurrences"))
    return _union(parts)


def _text_metric(value: Column, kind: str) -> Column:
    if kind == "date":
        return F.date_format(value, "yyyy-MM-dd")
    if kind == "money":
        return value.cast("decimal(38,2)").cast("string")
    return value.cast("long").cast("string")


def load_audit(tables: dict[str, DataFrame],
               expected: dict[tuple[str, str], str] | None = None) -> DataFrame:
    """Row counts, date spans, distinct POs and totals of the loaded tables,
    as text, compared with expected values when given (money within 0.01)."""
    def metrics(dataset: str) -> list[tuple[str, Column, str]]:
        if dataset == "sales":
            return [("rows", F.count(F.lit(1)), "long"), ("min_date", F.min("sales_date"), "date"),
                    ("max_date", F.max("sales_date"), "date"),
                    ("total_quantity", qty_sum("sales_quantity"), "long"),
                    ("total_dollars", money_sum("sales_dollars"), "money")]
        if dataset == "purchases":
            return [("rows", F.count(F.lit(1)), "long"), ("min_date", F.min("po_date"), "date"),
                    ("max_date", F.max("po_date"), "date"),
                    ("distinct_po", F.count_distinct("po_number"), "long"),
                    ("total_quantity", qty_sum("quantity"), "long"),
                    ("total_dollars", money_sum("dollars"), "money")]
        if dataset in ("begin_inventory", "end_inventory"):
            return [("rows", F.count(F.lit(1)), "long"),
                    ("total_on_hand", qty_sum("on_hand"), "long"),
                    ("total_value", money_sum(F.col("on_hand") * F.col("price")), "money")]
        return [("rows", F.count(F.lit(1)), "long"),
                ("distinct_po", F.count_distinct("po_number"), "long"),
                ("total_quantity", qty_sum("quantity"), "long"),
                ("total_dollars", money_sum("dollars"), "money"),
                ("total_freight", money_sum("freight"), "money")]

    expected = expected or {}
    parts = []
    for dataset, df in tables.items():
        spec = metrics(dataset)
        row = df.agg(*[e.alias(f"m{i}") for i, (_, e, _) in enumerate(spec)])
        pairs = []
        for i, (name, _, kind) in enumerate(spec):
            want = expected.get((dataset, name))
            actual = _text_metric(F.col(f"m{i}"), kind)
            if want is None:
                passed = F.lit(None).cast("boolean")
            elif kind == "money":
                passed = F.abs(F.col(f"m{i}").cast("decimal(38,2)")
                               - F.lit(want).cast("decimal(38,2)")) <= F.lit(0.01)
            else:
                passed = actual == F.lit(want)
            pairs.append(F.struct(F.lit(name).alias("metric"), actual.alias("actual"),
                                  F.lit(want).cast("string").alias("expected"),
                                  passed.alias("passed")))
        parts.append(row.select(F.explode(F.array(*pairs)).alias("r"))
                     .select(F.lit(dataset).alias("dataset"), "r.*"))
    return _union(parts)


def _fingerprint(df: DataFrame) -> DataFrame:
    """128 bits for each row, the same for equal rows.  Hashes skip NULLs, so they also
    take in which columns are NULL."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    return df.select(*[F.xxhash64(F.lit(seed), *[c.isNull() for c in columns], *columns).alias(f"h{seed}")
                       for seed in (1, 2)])


def table_profile(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and column: type, NULL count, rows and repeated rows.

    Different rows are counted by fingerprints of 16 bytes, so a task never holds
    whole rows.  Two of a billion different rows share one with a chance below 1e-20."""
    parts = []
    for name, raw in raw_tables.items():
        fields = raw.schema.fields
        distinct = _fingerprint(raw).distinct().agg(F.count(F.lit(1))).scalar()
        counts = raw.agg(F.count(F.lit(1)).alias("_rows"),
                         *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}")
                           for i, f in enumerate(fields)])
        cols = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("column_position"),
                         F.lit(f.dataType.simpleString()).alias("data_type"),
                         F.col(f"n{i}").cast("long").alias("null_count"))
                for i, f in enumerate(fields)]
        parts.append(counts.select(F.explode(F.array(*cols)).alias("c"), "_rows").select(
            F.lit(name).alias("table_name"), "c.*", F.col("_rows").alias("row_count"),
            (F.col("_rows") - distinct).alias("duplicate_rows")))
    return _union(parts)


# Raw date-text columns of each table.
DATE_COLUMNS = {
    "pos_sales": ["SalesDate"], "sales_upload": ["SalesDate"],
    "purchase_lines": ["PODate", "ReceivingDate", "InvoiceDate", "PayDate"],
    "vendor_invoice": ["InvoiceDate", "PODate", "PayDate"],
    "opening_stock": ["startDate"], "closing_stock": ["endDate"],
}


def date_profile(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Missing, unparseable and parsed counts and the parsed range of every raw
    date column; one aggregate per table covers all its date columns."""
    parts = []
    for name, raw in raw_tables.items():
        columns = DATE_COLUMNS.get(name, [])
        if not columns:
            continue
        aggs = []
        for i, column in enumerate(columns):
            text = clean_text(F.col(column))
            parsed = parse_date(F.col(column), raw.schema[column].dataType)
            missing = text.isNull() | (text == "")
            aggs += [F.count_if(missing).alias(f"m{i}"),
                     F.count_if(~missing & parsed.isNull()).alias(f"u{i}"),
                     F.count(parsed).alias(f"p{i}"), F.min(parsed).alias(f"lo{i}"),
                     F.max(parsed).alias(f"hi{i}")]
        rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").cast("long").alias("missing"),
                         F.col(f"u{i}").cast("long").alias("unparseable"),
                         F.col(f"p{i}").cast("long").alias("parsed"),
                         F.col(f"lo{i}").alias("min_date"), F.col(f"hi{i}").alias("max_date"))
                for i, c in enumerate(columns)]
        parts.append(raw.agg(*aggs).select(F.explode(F.array(*rows)).alias("r"))
                     .select(F.lit(name).alias("table_name"), "r.*"))
    return _union(parts)


def dependency_conflicts(relations: list[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Keys carrying several values of an attribute.  Each relation is
    (source, table, key column, value column); (key, value) pairs are made
    distinct first, so only the distinct values of a key meet in one group."""
    parts = []
    for source, df, key, value in relations:
        pairs = df.select(F.col(key).cast("long").alias("key_value"),
                          F.col(value).cast("string").alias("_v")) \
            .where(F.col("key_value").isNotNull() & F.col("_v").isNotNull()).distinct()
        grouped = pairs.groupBy("key_value").agg(F.count(F.lit(1)).alias("value_count"),
                                                 F.sort_array(F.collect_list("_v"))
                                                 .alias("attr_values"))
        parts.append(grouped.where(F.col("value_count") > 1).select(
            F.lit(source).alias("source"), F.lit(f"{key}->{value}").alias("relation"),
            "key_value", "value_count", "attr_values"))
    return _union(parts)


def key_overlap(comparisons: dict[str, tuple[DataFrame, DataFrame, str]]) -> DataFrame:
    """Distinct non-NULL keys on each side, shared and one-sided."""
    parts = []
    for name, (left, right, key) in comparisons.items():
        stacked = left.select(F.col(key).alias("k"), F.lit(True).alias("l"),
                              F.lit(False).alias("r")).unionByName(
            right.select(F.col(key).alias("k"), F.lit(False).alias("l"), F.lit(True).alias("r")))
        per_key = stacked.where(F.col("k").isNotNull()).groupBy("k") \
            .agg(F.max("l").alias("l"), F.max("r").alias("r"))
        l, r = F.col("l"), F.col("r")
        parts.append(per_key.agg(
            F.count_if(l).alias("left_keys"), F.count_if(r).alias("right_keys"),
            F.count_if(l & r).alias("shared_keys"), F.count_if(l & ~r).alias("left_only"),
            F.count_if(r & ~l).alias("right_only")).select(F.lit(name).alias("comparison"), "*"))
    return _union(parts)


def price_list_coverage(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    pairs = ["brand", "vendor_number"]
    bought = purchases.where(F.col("brand").isNotNull() & F.col("vendor_number").isNotNull()) \
        .groupBy(*pairs).agg(F.count(F.lit(1)).alias("purchase_lines"))
    listed = prices.select(*pairs).where(F.col("brand").isNotNull()
                                         & F.col("vendor_number").isNotNull()).distinct() \
        .withColumn("_listed", F.lit(True))
    return bought.join(listed, pairs, "left").select(
        *pairs, "purchase_lines", F.coalesce("_listed", F.lit(False)).alias("matched"))


def mart_cells(facts: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Facts summed to the finest grain of the reconciled marts (store, vendor and
    classification) in one read.  The marts and their expected totals all build on
    these few rows, so no fact table is read twice."""
    sums = [(qty_sum(c) if kind == "long" else money_sum(c)).alias(c) for c, kind in measures.items()]
    return materialize(facts.groupBy("store_number", "vendor_number", "vendor_name", "classification")
                       .agg(*sums))


def reconcile_totals(sales: DataFrame, purchases: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Mart sums against fact sums, and share columns against 100."""
    def facts(df: DataFrame) -> list:
        return [("sales_quantity", "sales_quantity", "long"),
                ("sales_revenue", "sales_dollars", "money")] if df is sales else \
            [("purchase_quantity", "quantity", "long"), ("purchase_spending", "dollars", "money")]
    parts = []
    for mart_name, mart in marts.items():
        classified = mart_name == "classification_sales_vs_purchase"
        share_cols = (("sales_share", "purchase_share") if classified else
                      ("sales_contribution_percent", "purchase_contribution_percent"))
        checks = []
        # One subquery per table fetches all its sums.
        found = Totals(mart, [c for fact in (sales, purchases) for c, _, _ in facts(fact)]
                       + list(share_cols))
        for fact in (sales, purchases):
            source = fact.where(F.col("classification").isNotNull()) if classified else fact
            wanted = Totals(source, [column for _, column, _ in facts(fact)])
            for check, column, kind in facts(fact):
                expected = wanted[column].cast("double")
                actual = found[check].cast("double")
                tol = 0.0 if kind == "long" else 0.01
                checks.append((check, expected, actual, tol))
        for check, column in zip(("sales_share", "purchase_share"), share_cols):
            checks.append((check, F.lit(100.0), found[column].cast("double"), 0.01))
        rows = [F.struct(F.lit(c).alias("check"), e.alias("expected"), a.alias("actual"),
                         (F.abs(F.coalesce(e, F.lit(0.0)) - F.coalesce(a, F.lit(0.0)))
                          <= F.lit(tol + 1e-9)).alias("passed"))
                for c, e, a, tol in checks]
        parts.append(mart.sparkSession.range(1).select(F.explode(F.array(*rows)).alias("r"))
                     .select(F.lit(mart_name).alias("mart"), "r.*"))
    return _union(parts)


def stock_flow_check(begin: DataFrame, end: DataFrame, purchases: DataFrame,
                     sales: DataFrame) -> DataFrame:
    """Opening + bought - sold against closing stock; a gap is a finding."""
    closing = end.agg(qty_sum("on_hand")).scalar()
    bought = purchases.agg(qty_sum("quantity")).scalar()
    sold = sales.agg(qty_sum("sales_quantity")).scalar()
    return begin.agg(qty_sum("on_hand").alias("opening_quantity")).select(
        "opening_quantity", bought.alias("purchase_quantity"), sold.alias("sales_quantity"),
        closing.alias("closing_quantity")).select(
        "*", (F.col("opening_quantity") + F.col("purchase_quantity") - F.col("sales_quantity"))
        .alias("expected_closing")).select(
        "*", (F.col("closing_quantity") - F.col("expected_closing")).alias("gap")).withColumn(
        "passed", F.col("gap") == 0)


def mart_invariants(mart: DataFrame) -> DataFrame:
    """Rule checks on the inventory mart: (check, failing_rows, passed)."""
    from caskflow.plans.rules import MULTIPLE_RISK, NO_RISK, RISK_LABELS
    in_begin, in_end = F.col("begin_inventory_present"), F.col("end_inventory_present")
    both = in_begin & in_end
    allowed = [MULTIPLE_RISK, NO_RISK, *RISK_LABELS.values()]
    rules = {
        "zero_ending_inventory needs closing stock": F.col("zero_ending_inventory") & ~in_end,
        "high_ending_inventory_value needs closing stock":
            F.col("high_ending_inventory_value") & ~in_end,
        "quantity flags need both counts":
            (F.col("large_quantity_decrease") | F.col("large_quantity_increase")) & ~both,
        "value flags need both counts":
            (F.col("large_value_decrease") | F.col("large_value_increase")) & ~both,
        "risk_category present and allowed":
            F.col("risk_category").isNull() | ~F.col("risk_category").isin(*allowed),
        "no negative stock":
            (F.col("begin_inventory_quantity") < 0) | (F.col("end_inventory_quantity") < 0),
        "inventory_present means either count": F.col("inventory_present") != (in_begin | in_end),
    }
    counts = mart.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(f"c{i}")
                        for i, p in enumerate(rules.values())],
                      (F.count(F.lit(1)) - F.count_distinct("product_key")).alias("dup"))
    rows = [F.struct(F.lit(name).alias("check"), F.col(f"c{i}").cast("long").alias("failing_rows"))
            for i, name in enumerate(rules)]
    rows.append(F.struct(F.lit("product_key unique").alias("check"),
                         F.col("dup").cast("long").alias("failing_rows")))
    return counts.select(F.explode(F.array(*rows)).alias("r")).select(
        "r.*", (F.col("r.failing_rows") == 0).alias("passed"))


# Reference SQL (DuckDB) for the checks.
STOCK_FLOW_CHECK_SQL = with_loaded_tables("""
, t AS (SELECT (SELECT CAST(COALESCE(SUM(on_hand), 0) AS BIGINT) FROM begin_inventory) AS o,
               (SELECT CAST(COALESCE(SUM(quantity), 0) AS BIGINT) FROM purchases) AS p,
               (SELECT CAST(COALESCE(SUM(sales_quantity), 0) AS BIGINT) FROM sales) AS s,
               (SELECT CAST(COALESCE(SUM(on_hand), 0) AS BIGINT) FROM end_inventory) AS c)
SELECT o AS opening_quantity, p AS purchase_quantity, s AS sales_quantity, c AS closing_quantity,
       o + p - s AS expected_closing, c - (o + p - s) AS gap, c - (o + p - s) = 0 AS passed
FROM t""")

PRICE_LIST_COVERAGE_SQL = with_loaded_tables("""
, b AS (SELECT brand, vendor_number, COUNT(*) AS purchase_lines FROM purchases
        WHERE brand IS NOT NULL AND vendor_number IS NOT NULL GROUP BY 1, 2),
l AS (SELECT DISTINCT brand, vendor_number FROM price_list_clean)
SELECT b.brand, b.vendor_number, b.purchase_lines, l.brand IS NOT NULL AS matched
FROM b LEFT JOIN l ON b.brand = l.brand AND b.vendor_number = l.vendor_number""")

def quarantine_reasons(cleaned: dict[str, tuple[DataFrame, object]]) -> DataFrame:
    """Rows a quarantine-mode load would set aside, per dataset and broken rule
    (a row breaking two rules counts under both), with the distinct rows."""
    from caskflow.sources import with_reasons
    parts = []
    for dataset, (df, layout) in cleaned.items():
        flagged = with_reasons(df, layout).where(F.size("reasons") > 0)
        parts.append(flagged.select(F.lit(dataset).alias("dataset"),
                                    F.explode("reasons").alias("reason"))
                     .groupBy("dataset", "reason").agg(F.count(F.lit(1)).alias("rows")))
    return _union(parts)


KEY_OVERLAP_SQL = with_loaded_tables("""
, k AS (
  SELECT 'inventory_id' AS comparison, inventory_id AS key, 1 AS side FROM begin_inventory
  UNION ALL SELECT 'inventory_id', inventory_id, 2 FROM end_inventory
  UNION ALL SELECT 'po_number', CAST(po_number AS VARCHAR), 1 FROM purchases
  UNION ALL SELECT 'po_number', CAST(po_number AS VARCHAR), 2 FROM vendor_invoices),
p AS (SELECT comparison, key, bool_or(side = 1) AS l, bool_or(side = 2) AS r
      FROM k WHERE key IS NOT NULL GROUP BY 1, 2)
SELECT comparison, COUNT(*) FILTER (WHERE l) AS left_keys, COUNT(*) FILTER (WHERE r) AS right_keys,
       COUNT(*) FILTER (WHERE l AND r) AS shared_keys, COUNT(*) FILTER (WHERE l AND NOT r) AS left_only,
       COUNT(*) FILTER (WHERE r AND NOT l) AS right_only
FROM p GROUP BY comparison""")

def _date_profile_sql() -> str:
    parts = []
    for table, columns in DATE_COLUMNS.items():
        for column in columns:
            parts.append(f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
       COUNT(*) FILTER (WHERE t IS NULL OR t = '') AS missing,
       COUNT(*) FILTER (WHERE NOT (t IS NULL OR t = '') AND d IS NULL) AS unparseable,
       COUNT(d) AS parsed, MIN(d) AS min_date, MAX(d) AS max_date
FROM (SELECT trim({column}) AS t, {date_sql(column)} AS d FROM {table})""")
    return with_loaded_tables("\nUNION ALL\n".join(parts))


DATE_PROFILE_SQL = _date_profile_sql()


def _required_field_audit_sql() -> str:
    typed = {"sales": ("sales_typed", SALES), "purchases": ("purchases_typed", PURCHASES),
             "begin_inventory": ("begin_typed", BEGIN_INVENTORY),
             "end_inventory": ("end_typed", END_INVENTORY),
             "vendor_invoices": ("invoice_typed", VENDOR_INVOICES)}
    parts = []
    for dataset, (table, layout) in typed.items():
        checks = [(f"null:{c}", f"{c} IS NULL") for c in layout.required]
        checks += [(f"blank:{c}", f"{c} IS NULL OR {c} = ''") for c in layout.nonblank]
        checks.append(("tenant", "business_id <> 1"))
        for name, condition in checks:
            parts.append(f"SELECT '{dataset}' AS dataset, '{name}' AS check, "
                         f"COUNT(*) FILTER (WHERE {condition}) AS failing_rows FROM {table}")
    union = "\nUNION ALL\n".join(parts)
    return with_loaded_tables(f", r AS ({union})\nSELECT *, failing_rows = 0 AS passed FROM r")


REQUIRED_FIELD_AUDIT_SQL = _required_field_audit_sql()

UNIQUE_KEY_AUDIT_SQL = with_loaded_tables("""
SELECT 'begin_inventory' AS dataset, COALESCE(inventory_id, '<NULL>') AS key_value,
       COUNT(*) AS occurrences FROM begin_typed GROUP BY inventory_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'end_inventory', COALESCE(inventory_id, '<NULL>'), COUNT(*) FROM end_typed
GROUP BY inventory_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'vendor_invoices', COALESCE(CAST(po_number AS VARCHAR), '<NULL>'), COUNT(*) FROM invoice_typed
GROUP BY po_number HAVING COUNT(*) > 1
UNION ALL
SELECT 'purchase_prices', COALESCE(CAST(brand AS VARCHAR), '<NULL>') || '|'
       || COALESCE(description, '<NULL>') || '|' || COALESCE(size, '<NULL>'), COUNT(*)
FROM price_list_clean GROUP BY brand, description, size HAVING COUNT(*) > 1""")


def _schema_contract_sql() -> str:
    parts = []
    for table, layout in RAW_TABLES.items():
        headers = ", ".join(f"'{h}'" for h in layout.headers)
        parts.append(f"""SELECT '{table}' AS dataset,
       COALESCE((SELECT list_sort(list(h)) FROM (SELECT unnest([{headers}]) AS h)
                 WHERE h NOT IN (SELECT column_name FROM information_schema.columns
                                 WHERE table_name = '{table}')), []::VARCHAR[]) AS missing_columns,
       (SELECT COUNT(*) FROM {table}) AS row_count""")
    union = "\nUNION ALL\n".join(parts)
    return (f"WITH r AS ({union})\n"
            "SELECT *, len(missing_columns) = 0 AND row_count > 0 AS passed FROM r")


SCHEMA_CONTRACT_SQL = _schema_contract_sql()

DEPENDENCY_CONFLICTS_SQL = with_loaded_tables("""
, pairs AS (
  SELECT DISTINCT 'inventory' AS source, 'store_number->city' AS relation, store_number AS key_value,
         city AS v FROM (SELECT store_number, city FROM begin_inventory
                         UNION ALL SELECT store_number, city FROM end_inventory)
  UNION SELECT 'sales', 'vendor_number->vendor_name', vendor_number, vendor_name FROM sales
  UNION SELECT 'purchases', 'vendor_number->vendor_name', vendor_number, vendor_name FROM purchases
  UNION SELECT 'vendor_invoices', 'vendor_number->vendor_name', vendor_number, vendor_name
        FROM vendor_invoices
  UNION SELECT 'price_list', 'vendor_number->vendor_name', vendor_number, vendor_name
        FROM price_list_clean
  UNION SELECT 'price_list', 'brand->description', brand, description FROM price_list_clean
  UNION SELECT 'price_list', 'brand->size', brand, size FROM price_list_clean
  UNION SELECT 'price_list', 'brand->vendor_number', brand, CAST(vendor_number AS VARCHAR)
        FROM price_list_clean)
SELECT source, relation, key_value, COUNT(*) AS value_count, list_sort(list(v)) AS attr_values
FROM pairs WHERE key_value IS NOT NULL AND v IS NOT NULL
GROUP BY source, relation, key_value HAVING COUNT(*) > 1""")

LOAD_AUDIT_SQL = with_loaded_tables("""
, m AS (
  SELECT 'sales' AS dataset, 'rows' AS metric, CAST(COUNT(*) AS VARCHAR) AS actual FROM sales
  UNION ALL SELECT 'sales', 'min_date', strftime(MIN(sales_date), '%Y-%m-%d') FROM sales
  UNION ALL SELECT 'sales', 'max_date', strftime(MAX(sales_date), '%Y-%m-%d') FROM sales
  UNION ALL SELECT 'sales', 'total_quantity', CAST(CAST(COALESCE(SUM(sales_quantity), 0) AS BIGINT)
            AS VARCHAR) FROM sales
  UNION ALL SELECT 'sales', 'total_dollars', CAST(CAST(COALESCE(SUM(sales_dollars), 0)
            AS DECIMAL(38,2)) AS VARCHAR) FROM sales
  UNION ALL SELECT 'purchases', 'rows', CAST(COUNT(*) AS VARCHAR) FROM purchases
  UNION ALL SELECT 'purchases', 'min_date', strftime(MIN(po_date), '%Y-%m-%d') FROM purchases
  UNION ALL SELECT 'purchases', 'max_date', strftime(MAX(po_date), '%Y-%m-%d') FROM purchases
  UNION ALL SELECT 'purchases', 'distinct_po', CAST(COUNT(DISTINCT po_number) AS VARCHAR)
            FROM purchases
  UNION ALL SELECT 'purchases', 'total_quantity', CAST(CAST(COALESCE(SUM(quantity), 0) AS BIGINT)
            AS VARCHAR) FROM purchases
  UNION ALL SELECT 'purchases', 'total_dollars', CAST(CAST(COALESCE(SUM(dollars), 0)
            AS DECIMAL(38,2)) AS VARCHAR) FROM purchases
  UNION ALL SELECT 'begin_inventory', 'rows', CAST(COUNT(*) AS VARCHAR) FROM begin_inventory
  UNION ALL SELECT 'begin_inventory', 'total_on_hand', CAST(CAST(COALESCE(SUM(on_hand), 0)
            AS BIGINT) AS VARCHAR) FROM begin_inventory
  UNION ALL SELECT 'begin_inventory', 'total_value', CAST(CAST(COALESCE(SUM(on_hand * price), 0)
            AS DECIMAL(38,2)) AS VARCHAR) FROM begin_inventory
  UNION ALL SELECT 'end_inventory', 'rows', CAST(COUNT(*) AS VARCHAR) FROM end_inventory
  UNION ALL SELECT 'end_inventory', 'total_on_hand', CAST(CAST(COALESCE(SUM(on_hand), 0)
            AS BIGINT) AS VARCHAR) FROM end_inventory
  UNION ALL SELECT 'end_inventory', 'total_value', CAST(CAST(COALESCE(SUM(on_hand * price), 0)
            AS DECIMAL(38,2)) AS VARCHAR) FROM end_inventory
  UNION ALL SELECT 'vendor_invoices', 'rows', CAST(COUNT(*) AS VARCHAR) FROM vendor_invoices
  UNION ALL SELECT 'vendor_invoices', 'distinct_po', CAST(COUNT(DISTINCT po_number) AS VARCHAR)
            FROM vendor_invoices
  UNION ALL SELECT 'vendor_invoices', 'total_quantity', CAST(CAST(COALESCE(SUM(quantity), 0)
            AS BIGINT) AS VARCHAR) FROM vendor_invoices
  UNION ALL SELECT 'vendor_invoices', 'total_dollars', CAST(CAST(COALESCE(SUM(dollars), 0)
            AS DECIMAL(38,2)) AS VARCHAR) FROM vendor_invoices
  UNION ALL SELECT 'vendor_invoices', 'total_freight', CAST(CAST(COALESCE(SUM(freight), 0)
            AS DECIMAL(38,2)) AS VARCHAR) FROM vendor_invoices)
SELECT dataset, metric, actual, CAST(NULL AS VARCHAR) AS expected, CAST(NULL AS BOOLEAN) AS passed
FROM m""")

RECONCILE_TOTALS_SQL = ("WITH v AS (" + VENDOR_INTELLIGENCE_SQL + "), s AS (" + STORE_INTELLIGENCE_SQL
                        + "), c AS (" + CLASSIFICATION_SALES_VS_PURCHASE_SQL + "), f AS ("
                        + with_loaded_tables("""
SELECT (SELECT CAST(SUM(sales_quantity) AS DOUBLE) FROM sales) AS sq,
       (SELECT CAST(SUM(sales_dollars) AS DOUBLE) FROM sales) AS sr,
       (SELECT CAST(SUM(quantity) AS DOUBLE) FROM purchases) AS pq,
       (SELECT CAST(SUM(dollars) AS DOUBLE) FROM purchases) AS ps,
       (SELECT CAST(SUM(sales_quantity) AS DOUBLE) FROM sales WHERE classification IS NOT NULL) AS csq,
       (SELECT CAST(SUM(sales_dollars) AS DOUBLE) FROM sales WHERE classification IS NOT NULL) AS csr,
       (SELECT CAST(SUM(quantity) AS DOUBLE) FROM purchases WHERE classification IS NOT NULL) AS cpq,
       (SELECT CAST(SUM(dollars) AS DOUBLE) FROM purchases WHERE classification IS NOT NULL) AS cps""")
                        + """),
r AS (
  SELECT 'vendor_intelligence' AS mart, 'sales_quantity' AS check, sq AS expected,
         (SELECT CAST(SUM(sales_quantity) AS DOUBLE) FROM v) AS actual, 0.0 AS tol FROM f
  UNION ALL SELECT 'vendor_intelligence', 'sales_revenue', sr,
         (SELECT CAST(SUM(sales_revenue) AS DOUBLE) FROM v), 0.01 FROM f
  UNION ALL SELECT 'vendor_intelligence', 'purchase_quantity', pq,
         (SELECT CAST(SUM(purchase_quantity) AS DOUBLE) FROM v), 0.0 FROM f
  UNION ALL SELECT 'vendor_intelligence', 'purchase_spending', ps,
         (SELECT CAST(SUM(purchase_spending) AS DOUBLE) FROM v), 0.01 FROM f
  UNION ALL SELECT 'vendor_intelligence', 'sales_share', 100.0,
         (SELECT SUM(sales_contribution_percent) FROM v), 0.01
  UNION ALL SELECT 'vendor_intelligence', 'purchase_share', 100.0,
         (SELECT SUM(purchase_contribution_percent) FROM v), 0.01
  UNION ALL SELECT 'store_intelligence', 'sales_quantity', sq,
         (SELECT CAST(SUM(sales_quantity) AS DOUBLE) FROM s), 0.0 FROM f
  UNION ALL SELECT 'store_intelligence', 'sales_revenue', sr,
         (SELECT CAST(SUM(sales_revenue) AS DOUBLE) FROM s), 0.01 FROM f
  UNION ALL SELECT 'store_intelligence', 'purchase_quantity', pq,
         (SELECT CAST(SUM(purchase_quantity) AS DOUBLE) FROM s), 0.0 FROM f
  UNION ALL SELECT 'store_intelligence', 'purchase_spending', ps,
         (SELECT CAST(SUM(purchase_spending) AS DOUBLE) FROM s), 0.01 FROM f
  UNION ALL SELECT 'store_intelligence', 'sales_share', 100.0,
         (SELECT SUM(sales_contribution_percent) FROM s), 0.01
  UNION ALL SELECT 'store_intelligence', 'purchase_share', 100.0,
         (SELECT SUM(purchase_contribution_percent) FROM s), 0.01
  UNION ALL SELECT 'classification_sales_vs_purchase', 'sales_quantity', csq,
         (SELECT CAST(SUM(sales_quantity) AS DOUBLE) FROM c), 0.0 FROM f
  UNION ALL SELECT 'classification_sales_vs_purchase', 'sales_revenue', csr,
         (SELECT CAST(SUM(sales_revenue) AS DOUBLE) FROM c), 0.01 FROM f
  UNION ALL SELECT 'classification_sales_vs_purchase', 'purchase_quantity', cpq,
         (SELECT CAST(SUM(purchase_quantity) AS DOUBLE) FROM c), 0.0 FROM f
  UNION ALL SELECT 'classification_sales_vs_purchase', 'purchase_spending', cps,
         (SELECT CAST(SUM(purchase_spending) AS DOUBLE) FROM c), 0.01 FROM f
  UNION ALL SELECT 'classification_sales_vs_purchase', 'sales_share', 100.0,
         (SELECT SUM(sales_share) FROM c), 0.01
  UNION ALL SELECT 'classification_sales_vs_purchase', 'purchase_share', 100.0,
         (SELECT SUM(purchase_share) FROM c), 0.01)
SELECT mart, "check", expected, actual,
       abs(COALESCE(expected, 0) - COALESCE(actual, 0)) <= tol + 1e-9 AS passed
FROM r""")

VENDOR_NAME_CONFLICTS_SQL = ("SELECT vendor_number, COUNT(*) AS name_count, "
                             "list_sort(list(vendor_name)) AS names FROM ("
                             + BUILD_VENDOR_MASTER_SQL + ") GROUP BY vendor_number "
                             "HAVING COUNT(*) > 1")

INVOICE_NULL_REPORT_SQL = with_loaded_tables("\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count "
    f"FROM vendor_invoices"
    for c in ["vendor_number", "vendor_name", "invoice_date", "po_date", "pay_date", "quantity",
              "dollars", "freight", "approval"]))

QUARANTINE_REASONS_SQL = ("SELECT dataset, \"check\" AS reason, failing_rows AS rows FROM ("
                          + REQUIRED_FIELD_AUDIT_SQL + ") WHERE \"check\" <> 'tenant' "
                          "AND failing_rows > 0")

# Jobs over a folder of raw exports.

def _raw(spark, raw_dir) -> dict[str, DataFrame]:
    data = RetailData(spark, raw_dir)
    return {name: data.raw(name) for name in RAW_NAMES}


def schema_contract_from_raw(spark, raw_dir):
    return schema_contract(_raw(spark, raw_dir))


def _cleaned_facts(d: RetailData) -> dict:
    return {
        "sales": (d.cleaned("pos_sales", SALES), SALES),
        "purchases": (d.cleaned("purchase_lines", PURCHASES), PURCHASES),
        "begin_inventory": (d.cleaned("opening_stock", BEGIN_INVENTORY), BEGIN_INVENTORY),
        "end_inventory": (d.cleaned("closing_stock", END_INVENTORY), END_INVENTORY),
        "vendor_invoices": (d.cleaned("vendor_invoice", VENDOR_INVOICES), VENDOR_INVOICES),
    }


def required_field_audit_from_raw(spark, raw_dir, business_id: int = 1):
    return required_field_audit(_cleaned_facts(RetailData(spark, raw_dir, business_id)),
                                business_id)


def quarantine_reasons_from_raw(spark, raw_dir):
    return quarantine_reasons(_cleaned_facts(RetailData(spark, raw_dir)))


def invoice_null_report_from_raw(spark, raw_dir):
    from caskflow.plans.loads import invoice_null_report
    d = RetailData(spark, raw_dir)
    return invoice_null_report(d.vendor_invoices)


def vendor_name_conflicts_from_raw(spark, raw_dir):
    from caskflow.plans.masters import vendor_name_conflicts
    return vendor_name_conflicts(RetailData(spark, raw_dir).vendors)


def unique_key_audit_from_raw(spark, raw_dir):
    d = RetailData(spark, raw_dir)
    return unique_key_audit({
        "begin_inventory": (d.cleaned("opening_stock", BEGIN_INVENTORY), ["inventory_id"]),
        "end_inventory": (d.cleaned("closing_stock", END_INVENTORY), ["inventory_id"]),
        "vendor_invoices": (d.cleaned("vendor_invoice", VENDOR_INVOICES), ["po_number"]),
        "purchase_prices": (d.price_list, ["brand", "description", "size"]),
    })


def load_audit_from_raw(spark, raw_dir):
    d = RetailData(spark, raw_dir)
    return load_audit({"sales": d.sales, "purchases": d.purchases,
                       "begin_inventory": d.begin_inventory, "end_inventory": d.end_inventory,
                       "vendor_invoices": d.vendor_invoices})


def table_profile_from_raw(spark, raw_dir):
    return table_profile(_raw(spark, raw_dir))


def date_profile_from_raw(spark, raw_dir):
    return date_profile(_raw(spark, raw_dir))


def dependency_conflicts_from_raw(spark, raw_dir):
    d = RetailData(spark, raw_dir)
    stock = d.begin_inventory.select("store_number", "city").unionByName(
        d.end_inventory.select("store_number", "city"))
    return dependency_conflicts([
        ("inventory", stock, "store_number", "city"),
        ("sales", d.sales, "vendor_number", "vendor_name"),
        ("purchases", d.purchases, "vendor_number", "vendor_name"),
        ("vendor_invoices", d.vendor_invoices, "vendor_number", "vendor_name"),
        ("price_list", d.price_list, "vendor_number", "vendor_name"),
        ("price_list", d.price_list, "brand", "description"),
        ("price_list", d.price_list, "brand", "size"),
        ("price_list", d.price_list, "brand", "vendor_number"),
    ])


def key_overlap_from_raw(spark, raw_dir):
    d = RetailData(spark, raw_dir)
    return key_overlap({
        "inventory_id": (d.begin_inventory, d.end_inventory, "inventory_id"),
        "po_number": (d.purchases, d.vendor_invoices, "po_number"),
    })


def price_list_coverage_from_raw(spark, raw_dir):
    d = RetailData(spark, raw_dir)
    return price_list_coverage(d.purchases, d.price_list)


def reconcile_totals_from_raw(spark, raw_dir):
    d = RetailData(spark, raw_dir)
    sales = mart_cells(d.sales, {"sales_quantity": "long", "sales_dollars": "money"})
    purchases = mart_cells(d.purchases, {"quantity": "long", "dollars": "money"})
    return reconcile_totals(sales, purchases, {
        "vendor_intelligence": vendor_intelligence(sales, purchases),
        "store_intelligence": store_intelligence(sales, purchases),
        "classification_sales_vs_purchase": classification_sales_vs_purchase(sales, purchases),
    })


def stock_flow_check_from_raw(spark, raw_dir):
    d = RetailData(spark, raw_dir)
    return stock_flow_check(d.begin_inventory, d.end_inventory, d.purchases, d.sales)


def mart_invariants_from_raw(spark, raw_dir):
    from caskflow.plans.rules import inventory_intelligence_from_raw
    return mart_invariants(inventory_intelligence_from_raw(spark, raw_dir))
