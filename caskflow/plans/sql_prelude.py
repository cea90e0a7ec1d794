"""The loaded tables written as DuckDB SQL, so that queries can be checked
against an independent SQL statement of the same rules.

Each reference statement starts with :data:`LOADED_TABLES_SQL`, which types,
trims and filters the raw tables (registered as views under their own names)
exactly as the load jobs do in quarantine mode."""

from __future__ import annotations


def _date(column: str) -> str:
    text = f"trim({column})"
    return (f"CASE WHEN regexp_full_match({text}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({text}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
            f"THEN CAST(try_strptime({text}, '%m/%d/%Y') AS DATE) END")


def date_sql(column: str) -> str:
    """DuckDB form of the strict date parsing of one raw text column."""
    return _date(column)


def _money(column: str) -> str:
    return f"TRY_CAST({column} AS DECIMAL(18,2))"


def _stock_typed(table: str, date_column: str) -> str:
    return f"""SELECT 1::BIGINT AS business_id, trim(InventoryId) AS inventory_id, Store AS store_number,
           trim(City) AS city, Brand AS brand, trim(Description) AS description,
           trim(Size) AS size, onHand AS on_hand, {_money('Price')} AS price,
           {_date(date_column)} AS snapshot_date
    FROM {table}"""


def _stock(typed: str) -> str:
    return f"""SELECT * FROM {typed}
  WHERE inventory_id IS NOT NULL AND inventory_id <> '' AND store_number IS NOT NULL
    AND brand IS NOT NULL AND description IS NOT NULL AND on_hand IS NOT NULL
    AND price IS NOT NULL AND snapshot_date IS NOT NULL"""


LOADED_TABLES_SQL = f"""
WITH sales_typed AS (
    SELECT 1::BIGINT AS business_id, trim(InventoryId) AS inventory_id, Store AS store_number,
           Brand AS brand, trim(Description) AS description, trim(Size) AS size,
           SalesQuantity AS sales_quantity, {_money('SalesDollars')} AS sales_dollars,
           {_money('SalesPrice')} AS sales_price, {_date('SalesDate')} AS sales_date,
           trim(Volume) AS volume, trim(Classification) AS classification,
           {_money('ExciseTax')} AS excise_tax, VendorNo AS vendor_number,
           trim(VendorName) AS vendor_name
    FROM pos_sales
),
sales AS (
  SELECT * FROM sales_typed
  WHERE inventory_id IS NOT NULL AND inventory_id <> '' AND store_number IS NOT NULL
    AND brand IS NOT NULL AND sales_quantity IS NOT NULL AND sales_dollars IS NOT NULL
    AND sales_price IS NOT NULL AND sales_date IS NOT NULL AND vendor_number IS NOT NULL
),
purchases_typed AS (
    SELECT 1::BIGINT AS business_id, trim(InventoryId) AS inventory_id, Store AS store_number,
           Brand AS brand, trim(Description) AS description, trim(Size) AS size,
           VendorNumber AS vendor_number, trim(VendorName) AS vendor_name,
           PONumber AS po_number, {_date('PODate')} AS po_date,
           {_date('ReceivingDate')} AS receiving_date, {_date('InvoiceDate')} AS invoice_date,
           {_date('PayDate')} AS pay_date, {_money('PurchasePrice')} AS purchase_price,
           Quantity AS quantity, {_money('Dollars')} AS dollars,
           trim(Classification) AS classification
    FROM purchase_lines
),
purchases AS (
  SELECT * FROM purchases_typed
  WHERE inventory_id IS NOT NULL AND inventory_id <> '' AND store_number IS NOT NULL
    AND brand IS NOT NULL AND vendor_number IS NOT NULL AND vendor_name IS NOT NULL
    AND po_number IS NOT NULL AND po_date IS NOT NULL AND receiving_date IS NOT NULL
    AND invoice_date IS NOT NULL AND pay_date IS NOT NULL AND purchase_price IS NOT NULL
    AND quantity IS NOT NULL AND dollars IS NOT NULL AND classification IS NOT NULL
),
uploads AS (
  SELECT * FROM (
    SELECT 1::BIGINT AS business_id, trim(InventoryId) AS inventory_id, Store AS store_number,
           Brand AS brand, trim(Description) AS description, trim(Size) AS size,
           SalesQuantity AS sales_quantity, {_money('SalesDollars')} AS sales_dollars,
           {_money('SalesPrice')} AS sales_price, {_date('SalesDate')} AS sales_date,
           trim(Volume) AS volume, trim(Classification) AS classification,
           {_money('ExciseTax')} AS excise_tax, VendorNo AS vendor_number,
           trim(VendorName) AS vendor_name
    FROM sales_upload)
  WHERE inventory_id IS NOT NULL AND inventory_id <> '' AND store_number IS NOT NULL
    AND brand IS NOT NULL AND sales_quantity IS NOT NULL AND sales_dollars IS NOT NULL
    AND sales_price IS NOT NULL AND sales_date IS NOT NULL AND vendor_number IS NOT NULL
),
begin_typed AS ({_stock_typed('opening_stock', 'startDate')}),
end_typed AS ({_stock_typed('closing_stock', 'endDate')}),
begin_inventory AS ({_stock('begin_typed')}),
end_inventory AS ({_stock('end_typed')}),
invoice_typed AS (
  SELECT 1::BIGINT AS business_id, VendorNumber AS vendor_number,
         trim(VendorName) AS vendor_name, {_date('InvoiceDate')} AS invoice_date,
         PONumber AS po_number, {_date('PODate')} AS po_date, {_date('PayDate')} AS pay_date,
         Quantity AS quantity, {_money('Dollars')} AS dollars, {_money('Freight')} AS freight,
         trim(Approval) AS approval
  FROM vendor_invoice
),
invoice_rows AS (SELECT DISTINCT * FROM invoice_typed),
vendor_invoices AS (
  SELECT * FROM invoice_rows WHERE po_number IN (
    SELECT po_number FROM invoice_rows WHERE po_number IS NOT NULL
    GROUP BY po_number HAVING COUNT(*) = 1)
),
price_list_clean AS (
  SELECT Brand AS brand, trim(Description) AS description, {_money('Price')} AS price,
         trim(Size) AS size, trim(Volume) AS volume, trim(Classification) AS classification,
         {_money('PurchasePrice')} AS purchase_price, VendorNumber AS vendor_number,
         trim(VendorName) AS vendor_name
  FROM price_list
)
"""


def with_loaded_tables(select: str) -> str:
    return LOADED_TABLES_SQL + select


def _missing(expr: str, placeholder: str) -> str:
    return f"CASE WHEN ({expr}) IS NULL OR ({expr}) = '' THEN '{placeholder}' ELSE ({expr}) END"


def strict_key_sql(brand: str, description: str, size: str) -> str:
    """DuckDB form of the strict product key."""
    desc = f"regexp_replace(upper(trim({description})), '\\s+', ' ', 'g')"
    text = f"regexp_replace(lower(trim({size})), '\\s+', '', 'g')"
    litres = f"regexp_extract({text}, '^(\\d+(?:\\.\\d+)?)l$', 1)"
    millis = f"regexp_extract({text}, '^(\\d+(?:\\.\\d+)?)ml$', 1)"
    norm = (f"CASE WHEN {litres} <> '' THEN CAST(CAST(round_even(CAST({litres} AS DOUBLE) * 1000, 0)"
            f" AS BIGINT) AS VARCHAR) || 'ml' WHEN {millis} <> '' THEN "
            f"printf('%.6g', CAST({millis} AS DOUBLE)) || 'ml' ELSE {text} END")
    return (f"COALESCE(CAST({brand} AS VARCHAR), '__MISSING_BRAND__') || '|' || "
            f"{_missing(desc, '__MISSING_DESCRIPTION__')} || '|' || "
            f"{_missing(norm, '__MISSING_SIZE__')}")


def loose_key_sql(brand: str, description: str, size: str) -> str:
    """DuckDB form of the loose product key."""
    desc = f"trim(regexp_replace(lower({description}), '[^a-z0-9]+', ' ', 'g'))"
    text = f"lower(trim({size}))"
    number = "([+-]?(?:\\d+\\.?\\d*|\\.\\d+)(?:e[+-]?\\d+)?)"
    litres = f"TRY_CAST(NULLIF(regexp_extract({text}, '^{number}\\s*l$', 1), '') AS DOUBLE)"
    millis = f"TRY_CAST(NULLIF(regexp_extract({text}, '^{number}\\s*ml$', 1), '') AS DOUBLE)"
    norm = (f"CASE WHEN {text} IN ('liter', 'liters', 'litre', 'litres') THEN '1000ml' "
            f"WHEN {litres} IS NOT NULL THEN "
            f"CAST(CAST(round_even({litres} * 1000, 0) AS BIGINT) AS VARCHAR) || 'ml' "
            f"WHEN {millis} IS NOT NULL THEN "
            f"CAST(CAST(round_even({millis}, 0) AS BIGINT) AS VARCHAR) || 'ml' ELSE {text} END")
    return (f"COALESCE(CAST({brand} AS VARCHAR), '__MISSING_BRAND__') || '|' || "
            f"{_missing(desc, '__MISSING_DESCRIPTION__')} || '|' || "
            f"{_missing(norm, '__MISSING_SIZE__')}")


# Per strict key: sums, snapshot presence and stock totals over the product
# master and the four fact tables.
STRICT_FACTS_SQL = f"""
, stacked AS (
  SELECT brand, description, size, NULL::BIGINT AS sq, NULL::DECIMAL(18,2) AS sr,
         NULL::BIGINT AS pq, NULL::BIGINT AS bq, NULL::DECIMAL(38,2) AS bv, NULL::BIGINT AS eq,
         NULL::DECIMAL(38,2) AS ev, false AS inb, false AS ine
  FROM (SELECT DISTINCT brand, description, size FROM price_list_clean)
  UNION ALL SELECT brand, description, size, sales_quantity, sales_dollars, NULL, NULL, NULL,
         NULL, NULL, false, false FROM sales
  UNION ALL SELECT brand, description, size, NULL, NULL, quantity, NULL, NULL, NULL, NULL,
         false, false FROM purchases
  UNION ALL SELECT brand, description, size, NULL, NULL, NULL, on_hand, on_hand * price, NULL,
         NULL, true, false FROM begin_inventory
  UNION ALL SELECT brand, description, size, NULL, NULL, NULL, NULL, NULL, on_hand,
         on_hand * price, false, true FROM end_inventory),
keyed AS (SELECT {strict_key_sql('brand', 'description', 'size')} AS strict_key, * FROM stacked),
facts AS (
  SELECT strict_key, CAST(COALESCE(SUM(sq), 0) AS BIGINT) AS sales_quantity,
         CAST(COALESCE(SUM(sr), 0) AS DECIMAL(38,2)) AS sales_revenue,
         CAST(COALESCE(SUM(pq), 0) AS BIGINT) AS purchase_quantity,
         CAST(COALESCE(SUM(bq), 0) AS BIGINT) AS bq, CAST(COALESCE(SUM(bv), 0) AS DECIMAL(38,2)) AS bv,
         CAST(COALESCE(SUM(eq), 0) AS BIGINT) AS eq, CAST(COALESCE(SUM(ev), 0) AS DECIMAL(38,2)) AS ev,
         bool_or(inb) AS in_begin, bool_or(ine) AS in_end
  FROM keyed GROUP BY strict_key),
risk AS (
  SELECT strict_key, sales_quantity, sales_revenue, purchase_quantity, in_begin, in_end,
         CASE WHEN in_end THEN eq END AS end_quantity, CASE WHEN in_end THEN ev END AS end_value,
         CASE WHEN in_begin AND in_end THEN eq - bq END AS quantity_change,
         CAST(CASE WHEN in_begin AND in_end THEN ev - bv END AS DECIMAL(38,2)) AS value_change
  FROM facts),
flagged AS (
  SELECT *, COALESCE(in_end AND end_quantity = 0, false) AS zero_ending_inventory,
         COALESCE(quantity_change <= -1174, false) AS large_quantity_decrease,
         COALESCE(quantity_change >= 1876, false) AS large_quantity_increase,
         COALESCE(value_change <= -17226.41, false) AS large_value_decrease,
         COALESCE(value_change >= 29500.03, false) AS large_value_increase,
         COALESCE(in_end AND end_value >= 76636.53, false) AS high_ending_inventory_value
  FROM risk),
counted AS (
  SELECT *, CAST(zero_ending_inventory::INT + large_quantity_decrease::INT
           + large_quantity_increase::INT + large_value_decrease::INT
           + large_value_increase::INT + high_ending_inventory_value::INT AS INTEGER) AS risk_count
  FROM flagged)
"""


def loose_size_sql(size: str) -> str:
    """DuckDB form of the loose size normalisation."""
    text = f"lower(trim({size}))"
    number = "([+-]?(?:\\d+\\.?\\d*|\\.\\d+)(?:e[+-]?\\d+)?)"
    litres = f"TRY_CAST(NULLIF(regexp_extract({text}, '^{number}\\s*l$', 1), '') AS DOUBLE)"
    millis = f"TRY_CAST(NULLIF(regexp_extract({text}, '^{number}\\s*ml$', 1), '') AS DOUBLE)"
    return (f"(CASE WHEN {text} IN ('liter', 'liters', 'litre', 'litres') THEN '1000ml' "
            f"WHEN {litres} IS NOT NULL THEN "
            f"CAST(CAST(round_even({litres} * 1000, 0) AS BIGINT) AS VARCHAR) || 'ml' "
            f"WHEN {millis} IS NOT NULL THEN "
            f"CAST(CAST(round_even({millis}, 0) AS BIGINT) AS VARCHAR) || 'ml' ELSE {text} END)")


def loose_key_or_null_sql(brand: str, description: str, size: str) -> str:
    """DuckDB form of the loose key without placeholders (NULL when a part is)."""
    desc = f"trim(regexp_replace(lower({description}), '[^a-z0-9]+', ' ', 'g'))"
    text = f"lower(trim({size}))"
    number = "([+-]?(?:\\d+\\.?\\d*|\\.\\d+)(?:e[+-]?\\d+)?)"
    litres = f"TRY_CAST(NULLIF(regexp_extract({text}, '^{number}\\s*l$', 1), '') AS DOUBLE)"
    millis = f"TRY_CAST(NULLIF(regexp_extract({text}, '^{number}\\s*ml$', 1), '') AS DOUBLE)"
    norm = (f"CASE WHEN {text} IN ('liter', 'liters', 'litre', 'litres') THEN '1000ml' "
            f"WHEN {litres} IS NOT NULL THEN "
            f"CAST(CAST(round_even({litres} * 1000, 0) AS BIGINT) AS VARCHAR) || 'ml' "
            f"WHEN {millis} IS NOT NULL THEN "
            f"CAST(CAST(round_even({millis}, 0) AS BIGINT) AS VARCHAR) || 'ml' ELSE {text} END")
    return f"(CAST({brand} AS VARCHAR) || '|' || {desc} || '|' || ({norm}))"
