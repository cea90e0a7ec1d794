"""Load jobs: raw export -> typed, validated rows -> the tenant's stored table.

Every job reads its file by header name, types and trims it, checks the
required fields, and then either fails without touching the stored table
(``strict``) or sets the failing rows aside with their reasons
(``quarantine``) and replaces the tenant's rows with the rest.  The cleaned
rows are staged once as Parquet in the shared checkpoint folder, so the raw
file is read a single time and a lost executor does not force a re-read.  The new
rows are audited as written, and only then do readers see them."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.functions import money_sum
from caskflow.plans.data import RetailData
from caskflow.plans.sql_prelude import with_loaded_tables
from caskflow.plans.masters import (product_master, repeated_product_rows, store_master,
                                    vendor_master, vendor_name_conflicts)
from caskflow.operators import materialize
from caskflow.operators.aggregate import drop_intermediate
from caskflow.sources import (BEGIN_INVENTORY, END_INVENTORY, PRICE_LIST, PURCHASES, REASONS,
                              SALES, VENDOR_INVOICES, SchemaError, TableStore, clean,
                              invalid_rows, missing_headers, scan_raw, valid_rows,
                              with_reasons)
from caskflow.sources.layouts import Layout

STRICT = "strict"
QUARANTINE = "quarantine"


class LoadError(RuntimeError):
    """A load was refused; the stored table keeps its previous rows."""


@dataclass
class LoadResult:
    table: DataFrame
    quarantine: DataFrame
    valid_rows: int
    invalid_rows: int


def _require_headers(raw: DataFrame, layout: Layout) -> None:
    missing = missing_headers(raw, layout)
    if missing:
        raise SchemaError(f"{layout.dataset}: missing headers {missing}")


def _stage(spark: SparkSession, cleaned: DataFrame) -> tuple[DataFrame, int, int]:
    staged = materialize(cleaned)
    counts = staged.agg(F.count_if(F.size(REASONS) == 0).alias("ok"),
                        F.count_if(F.size(REASONS) > 0).alias("bad")).first()
    return staged, int(counts["ok"]), int(counts["bad"])


def _figures(rows: DataFrame) -> tuple:
    """What a load is audited by: rows, totals, date spans and distinct orders."""
    checks = [F.count(F.lit(1)).alias("rows")]
    for field in rows.schema.fields:
        if field.dataType.typeName() == "date":
            checks += [F.min(field.name).alias(f"first_{field.name}"),
                       F.max(field.name).alias(f"last_{field.name}")]
        elif field.dataType.typeName() == "decimal" or "quantity" in field.name or field.name == "on_hand":
            checks.append(F.sum(field.name).alias(f"total_{field.name}"))
        elif field.name == "po_number":
            checks.append(F.count_distinct(field.name).alias("orders"))
    return rows.agg(*checks).first()


def _write_checked(store: TableStore, table: str, columns: list[str], good: DataFrame,
                   rejected: DataFrame, n_good: int, n_bad: int, business_id: int,
                   retire_uploads: bool = False) -> LoadResult:
    """Replace the tenant's loaded rows after the new ones, as written, agree with
    ``good`` in every figure; else the stored rows stay.  Uploaded batches stay
    too, unless they are retired."""
    expected = _figures(good.drop("business_id"))

    def audit(written: DataFrame) -> None:
        found = _figures(written.select(*[c for c in good.columns if c != "business_id"]))
        if found != expected:
            raise LoadError(f"{table}: stored {found}, expected {expected}; old rows kept")

    store.replace_tenant(rejected, f"{table}_quarantine", business_id)
    store.replace_tenant(good, table, business_id, audit, retire_uploads)
    return LoadResult(store.read_loaded(table, business_id).select(*columns),
                      store.read_loaded(f"{table}_quarantine", business_id), n_good, n_bad)


def _load(spark: SparkSession, raw: DataFrame, layout: Layout, store: TableStore, table: str,
          business_id: int, mode: str, extra=None, retire_uploads: bool = False) -> LoadResult:
    _require_headers(raw, layout)
    cleaned = with_reasons(clean(raw, layout, business_id, extra), layout)
    staged, n_good, n_bad = _stage(spark, cleaned)
    try:
        if mode == STRICT and n_bad:
            raise LoadError(f"{table}: {n_bad} rows break required-field rules; nothing written")
        columns = [c for c in staged.columns if c != REASONS]
        return _write_checked(store, table, columns, valid_rows(staged, layout),
                              invalid_rows(staged), n_good, n_bad, business_id, retire_uploads)
    finally:
        drop_intermediate(staged)


def load_sales(spark: SparkSession, raw: DataFrame, store: TableStore, business_id: int = 1,
               mode: str = STRICT, retire_uploads: bool = False) -> LoadResult:
    """Replace the rows of the tenant's last bulk load.  Uploaded sales stay beside
    them, unless the new export already holds them (``retire_uploads``)."""
    if not raw.take(1):
        raise SchemaError("sales: the file has no rows")
    return _load(spark, raw, SALES, store, "sales", business_id, mode, retire_uploads=retire_uploads)


def load_purchases(spark: SparkSession, raw: DataFrame, store: TableStore, business_id: int = 1,
                   mode: str = STRICT) -> LoadResult:
    if not raw.take(1):
        raise SchemaError("purchases: the file has no rows")
    return _load(spark, raw, PURCHASES, store, "purchases", business_id, mode)


def _repeated_ids(staged: DataFrame) -> DataFrame:
    good = staged.where(F.size(REASONS) == 0)
    return good.groupBy("inventory_id").count().where(F.col("count") > 1)


def load_inventory_snapshots(spark: SparkSession, opening: DataFrame, closing: DataFrame,
                             store: TableStore, business_id: int = 1,
                             mode: str = STRICT) -> tuple[LoadResult, LoadResult]:
    """Load both stock counts.  An inventory id repeated within one snapshot fails
    that snapshot in either mode, and the other one is still loaded.  In strict
    mode an invalid row in either keeps both from being written."""
    staged, failures, results = [], [], []
    try:
        for raw, layout, snapshot in ((opening, BEGIN_INVENTORY, "begin"),
                                      (closing, END_INVENTORY, "end")):
            _require_headers(raw, layout)
            cleaned = with_reasons(clean(raw, layout, business_id, {"snapshot": F.lit(snapshot)}),
                                   layout)
            staged.append((layout, *_stage(spark, cleaned)))
        if mode == STRICT and any(n_bad for _, _, _, n_bad in staged):
            raise LoadError("inventory: rows break required-field rules; nothing written")
        for layout, frame, n_good, n_bad in staged:
            if _repeated_ids(frame).take(1):
                failures.append(layout.dataset)
                continue
            columns = [c for c in frame.columns if c != REASONS]
            results.append(_write_checked(store, layout.dataset, columns, valid_rows(frame, layout),
                                          invalid_rows(frame), n_good, n_bad, business_id))
    finally:
        for _, frame, _, _ in staged:
            drop_intermediate(frame)
    if failures:
        raise LoadError(f"inventory_id repeats in {failures}; their old rows are kept")
    return results[0], results[1]


def accepted_invoices(cleaned: DataFrame) -> DataFrame:
    """One invoice per PO number: equal rows count once; a PO number on several
    different rows, or a NULL one, is left out (see :func:`rejected_invoices`)."""
    rows = cleaned.drop(REASONS) if REASONS in cleaned.columns else cleaned
    whole = F.struct(*rows.columns)
    grouped = (rows.where(F.col("po_number").isNotNull()).groupBy("po_number")
               .agg(F.min(whole).alias("_lo"), F.max(whole).alias("_hi")))
    return grouped.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select("_lo.*")


def rejected_invoices(cleaned: DataFrame) -> DataFrame:
    """Invoices set aside: a NULL PO number, or one PO number on different rows."""
    rows = cleaned.drop(REASONS) if REASONS in cleaned.columns else cleaned
    whole = F.struct(*rows.columns)
    conflicts = (rows.where(F.col("po_number").isNotNull()).groupBy("po_number")
                 .agg(F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
                 .where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select("po_number"))
    clashing = (cleaned.join(conflicts, "po_number", "left_semi")
                .withColumn(REASONS, F.array(F.lit("conflict:po_number"))))
    missing = cleaned.where(F.col("po_number").isNull()) \
        .withColumn(REASONS, F.array(F.lit("null:po_number")))
    return missing.unionByName(clashing)


def invoice_null_report(invoices: DataFrame) -> DataFrame:
    """NULL count of every column except the PO number."""
    cols = [c for c in invoices.columns if c not in ("po_number", "business_id", REASONS)]
    counts = invoices.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "null_count")


def load_vendor_invoices(spark: SparkSession, raw: DataFrame, store: TableStore,
                         business_id: int = 1, mode: str = STRICT) -> LoadResult:
    _require_headers(raw, VENDOR_INVOICES)
    staged = materialize(clean(raw, VENDOR_INVOICES, business_id))
    try:
        rejected = rejected_invoices(staged)
        n_bad = rejected.count()
        if mode == STRICT and n_bad:
            raise LoadError(f"vendor_invoices: {n_bad} rows with a NULL or conflicting PO number")
        good = accepted_invoices(staged)
        columns = [c for c in staged.columns if c != REASONS]
        result = _write_checked(store, "vendor_invoices", columns, good, rejected, good.count(),
                                n_bad, business_id)
    finally:
        drop_intermediate(staged)
    store.replace_tenant(invoice_null_report(result.table), "vendor_invoices_null_report", business_id)
    return result


def load_price_list(spark: SparkSession, raw: DataFrame, store: TableStore) -> DataFrame:
    """Clean the price list (no row is rejected) and replace the stored file."""
    _require_headers(raw, PRICE_LIST)
    store.replace(clean(raw, PRICE_LIST), "purchase_prices")
    return store.read("purchase_prices").select(*PRICE_LIST.columns)


def replace_load(spark: SparkSession, raw: DataFrame, dataset: str, store: TableStore,
                 business_id: int = 1, mode: str = STRICT) -> LoadResult:
    """Load one dataset (``sales``, ``purchases`` or ``vendor_invoices``): audit
    first, then replace only this tenant's rows."""
    loaders = {"sales": load_sales, "purchases": load_purchases,
               "vendor_invoices": load_vendor_invoices}
    return loaders[dataset](spark, raw, store, business_id, mode)


UPLOADS = {"sales": SALES, "purchases": PURCHASES, "vendor_invoices": VENDOR_INVOICES,
           "begin_inventory": BEGIN_INVENTORY, "end_inventory": END_INVENTORY,
           "purchase_prices": PRICE_LIST}


def stage_batch(spark: SparkSession, raw: DataFrame, dataset: str, store: TableStore,
                business_id: int = 1, batch: str = "upload") -> DataFrame:
    """Accept an uploaded file of a known dataset with every header and at least one
    row, and stage its cleaned rows (with reasons) for the tenant.

    Staging again under the same ``batch`` replaces that batch only."""
    layout = UPLOADS.get(dataset)
    if layout is None:
        raise SchemaError(f"unknown dataset {dataset!r}; expected one of {sorted(UPLOADS)}")
    _require_headers(raw, layout)
    if not raw.take(1):
        raise SchemaError(f"{dataset}: the file has no rows")
    staged = with_reasons(clean(raw, layout, business_id), layout)
    store.append_tenant(staged, f"staging/{dataset}", business_id, f"{batch}/")
    return store.read_appended(f"staging/{dataset}", business_id, f"{batch}/")


def promote_batch(store: TableStore, dataset: str, business_id: int, batch: str = "upload") -> None:
    """Move a staged batch of sales or purchase lines into the tenant's table, and
    its invalid rows into the quarantine table.

    A batch counts once, also when a stop makes the step run again.  Only these two
    datasets grow by uploads; the others are replaced by their load jobs."""
    if dataset not in ("sales", "purchases"):
        raise SchemaError(f"{dataset} does not grow by uploads; run its load job")
    staged = store.read_appended(f"staging/{dataset}", business_id, f"{batch}/")
    if staged is None:
        raise LoadError(f"{dataset}: no staged batch {batch!r} of business {business_id}")
    name = f"staged-{batch}"
    store.append_tenant(invalid_rows(staged), f"{dataset}_quarantine", business_id, name)
    store.append_tenant(valid_rows(staged, UPLOADS[dataset]), dataset, business_id, name)
    store.retire_batch(f"staging/{dataset}", business_id, f"{batch}/")


def scan_sales(store: TableStore, business_id: int = 1, start: date | str | None = None,
               end: date | str | None = None) -> DataFrame:
    """The tenant's stored sales, optionally within an inclusive date range.
    The tenant filter prunes folders and the date filter is pushed to Parquet."""
    df = store.read("sales", business_id=business_id).select("business_id", *SALES.columns)
    if start is not None:
        df = df.where(F.col("sales_date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("sales_date") <= F.lit(end).cast("date"))
    return df


def append_sales(spark: SparkSession, raw: DataFrame, store: TableStore, business_id: int = 1,
                 dry_run: bool = False) -> DataFrame:
    """Alias of :func:`upload_sales`: append an uploaded sales file."""
    return upload_sales(spark, raw, store, business_id, dry_run)


def upload_sales(spark: SparkSession, raw: DataFrame, store: TableStore, business_id: int = 1,
                 dry_run: bool = False) -> DataFrame:
    """Check an uploaded sales file and append it to the tenant's sales.

    A file without every header or without rows is refused.  Any row breaking
    a required-field rule rejects the whole file.  Otherwise every row is
    appended (uploading the same file twice doubles it) and the count increase
    is verified; a dry run checks the same and writes nothing."""
    _require_headers(raw, SALES)
    if not raw.take(1):
        raise SchemaError("sales upload: the file has no rows")
    staged, n_good, n_bad = _stage(spark, with_reasons(clean(raw, SALES, business_id), SALES))
    try:
        return _append_staged(store, staged, n_good, n_bad, business_id, dry_run)
    finally:
        drop_intermediate(staged)


def _append_staged(store: TableStore, staged: DataFrame, n_good: int, n_bad: int, business_id: int,
                   dry_run: bool) -> DataFrame:
    uploaded = n_good + n_bad
    before = store.read("sales", business_id=business_id).count() if store.exists("sales") else 0
    if n_bad:
        status, inserted = "rejected", 0
    elif dry_run:
        status, inserted = "dry_run", uploaded
    else:
        store.append_tenant(valid_rows(staged, SALES), "sales", business_id)
        status, inserted = "appended", uploaded
    after = store.read("sales", business_id=business_id).count() if store.exists("sales") else 0
    expected = before + (inserted if status == "appended" else 0)
    if after != expected:
        raise LoadError(f"sales upload: count rose by {after - before}, expected {inserted}")
    return store.spark.createDataFrame([(status, uploaded, inserted, after)],
                                       "status string, uploaded_rows long, inserted_rows long, "
                                       "total_rows long")


def sales_months(sales: DataFrame, suffix: str) -> DataFrame:
    """Lines and revenue per calendar month."""
    return sales.groupBy(F.date_format("sales_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias(f"lines_{suffix}"), money_sum("sales_dollars").alias(f"revenue_{suffix}"))


def restate_sales(spark: SparkSession, store: TableStore, first: DataFrame, corrected: DataFrame,
                  upload_folder: str, business_id: int = 1) -> DataFrame:
    """Replace a loaded export by its corrected version and show what changed per month.

    Files in ``upload_folder`` are taken in after the first load and looked for again
    at the end.  Their lines stay through the reload and count once."""
    from caskflow.streaming.uploads import start_sales_upload_stream
    load_sales(spark, first, store, business_id, QUARANTINE)
    start_sales_upload_stream(spark, upload_folder, store, business_id).awaitTermination()
    before = materialize(sales_months(scan_sales(store, business_id), "before"))
    load_sales(spark, corrected, store, business_id, QUARANTINE)
    start_sales_upload_stream(spark, upload_folder, store, business_id).awaitTermination()
    after = sales_months(scan_sales(store, business_id), "after")
    return before.join(after, "month", "full").fillna(0).select(
        "month", "lines_before", "revenue_before", "lines_after", "revenue_after")


# Reference SQL (DuckDB) for the invoice load and the masters.
LOAD_VENDOR_INVOICES_SQL = with_loaded_tables("SELECT * FROM vendor_invoices")

BUILD_PRODUCT_MASTER_SQL = with_loaded_tables("""
SELECT 1::BIGINT AS business_id, brand, description, size,
       first(volume ORDER BY volume ASC NULLS LAST, classification ASC NULLS LAST) AS volume,
       first(classification ORDER BY volume ASC NULLS LAST, classification ASC NULLS LAST)
         AS classification
FROM price_list_clean GROUP BY brand, description, size""")

BUILD_STORE_MASTER_SQL = with_loaded_tables("""
, c AS (SELECT store_number, CASE WHEN trim(city) IN ('', 'nan', 'None') THEN NULL
                                  ELSE trim(city) END AS city
        FROM (SELECT store_number, city FROM begin_inventory
              UNION ALL SELECT store_number, city FROM end_inventory)
        WHERE store_number IS NOT NULL)
SELECT 1::BIGINT AS business_id, store_number, MIN(city) AS city FROM c GROUP BY store_number""")

BUILD_VENDOR_MASTER_SQL = with_loaded_tables("""
SELECT DISTINCT 1::BIGINT AS business_id, vendor_number, vendor_name FROM (
  SELECT vendor_number, vendor_name FROM purchases
  UNION ALL SELECT vendor_number, vendor_name FROM vendor_invoices
  UNION ALL SELECT vendor_number, vendor_name FROM price_list_clean)
WHERE vendor_number IS NOT NULL AND vendor_name IS NOT NULL""")

LOAD_SALES_SQL = with_loaded_tables("SELECT * FROM sales")

# The upload job reloads the tenant's sales first, so its one row follows from
# the two files: a file with any invalid row is rejected, else it is appended.
UPLOAD_SALES_BATCH_SQL = with_loaded_tables("""
, c AS (SELECT (SELECT COUNT(*) FROM sales_upload) AS uploaded,
               (SELECT COUNT(*) FROM sales_upload) - (SELECT COUNT(*) FROM uploads) AS bad,
               (SELECT COUNT(*) FROM sales) AS loaded)
SELECT CASE WHEN bad > 0 THEN 'rejected' ELSE 'appended' END AS status, uploaded AS uploaded_rows,
       CASE WHEN bad > 0 THEN 0 ELSE uploaded END AS inserted_rows,
       loaded + CASE WHEN bad > 0 THEN 0 ELSE uploaded END AS total_rows
FROM c""")

LOAD_PURCHASES_SQL = with_loaded_tables("SELECT * FROM purchases")

LOAD_INVENTORY_SNAPSHOTS_SQL = with_loaded_tables("""
SELECT business_id, 'begin' AS snapshot, inventory_id, store_number, city, brand, description, size,
       on_hand, price, snapshot_date FROM begin_inventory
UNION ALL
SELECT business_id, 'end', inventory_id, store_number, city, brand, description, size, on_hand,
       price, snapshot_date FROM end_inventory""")

LOAD_PRICE_LIST_SQL = with_loaded_tables("SELECT * FROM price_list_clean")

SCAN_SALES_RANGE_SQL = with_loaded_tables("SELECT * FROM sales")

# Jobs over a folder of raw exports. They store into the shared table store.

def load_sales_from_raw(spark: SparkSession, raw_dir: str, business_id: int = 1) -> DataFrame:
    data = RetailData(spark, raw_dir, business_id)
    return load_sales(spark, data.raw("pos_sales"), TableStore.for_source(spark, raw_dir),
                      business_id, QUARANTINE).table


def load_purchases_from_raw(spark: SparkSession, raw_dir: str, business_id: int = 1) -> DataFrame:
    data = RetailData(spark, raw_dir, business_id)
    return load_purchases(spark, data.raw("purchase_lines"), TableStore.for_source(spark, raw_dir),
                          business_id, QUARANTINE).table


def load_inventory_snapshots_from_raw(spark: SparkSession, raw_dir: str,
                                      business_id: int = 1) -> DataFrame:
    data = RetailData(spark, raw_dir, business_id)
    begin, end = load_inventory_snapshots(spark, data.raw("opening_stock"),
                                          data.raw("closing_stock"),
                                          TableStore.for_source(spark, raw_dir), business_id,
                                          QUARANTINE)
    return begin.table.unionByName(end.table)


def load_vendor_invoices_from_raw(spark: SparkSession, raw_dir: str,
                                  business_id: int = 1) -> DataFrame:
    data = RetailData(spark, raw_dir, business_id)
    return load_vendor_invoices(spark, data.raw("vendor_invoice"),
                                TableStore.for_source(spark, raw_dir), business_id,
                                QUARANTINE).table


def load_price_list_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    data = RetailData(spark, raw_dir)
    return load_price_list(spark, data.raw("price_list"), TableStore.for_source(spark, raw_dir))


def _store_master(spark: SparkSession, raw_dir: str, table: str, master: DataFrame,
                  business_id: int) -> DataFrame:
    store = TableStore.for_source(spark, raw_dir)
    store.replace_tenant(master, table, business_id)
    return store.read(table, business_id=business_id).select(*master.columns)


def build_vendor_master_from_raw(spark: SparkSession, raw_dir: str,
                                 business_id: int = 1) -> DataFrame:
    data = RetailData(spark, raw_dir, business_id)
    master = vendor_master(data.purchases, data.vendor_invoices, data.price_list, business_id)
    vendors = _store_master(spark, raw_dir, "vendors", master, business_id)
    _store_master(spark, raw_dir, "vendor_name_conflicts", vendor_name_conflicts(vendors), business_id)
    return vendors


def build_store_master_from_raw(spark: SparkSession, raw_dir: str,
                                business_id: int = 1) -> DataFrame:
    data = RetailData(spark, raw_dir, business_id)
    master = store_master(data.begin_inventory, data.end_inventory, business_id)
    return _store_master(spark, raw_dir, "stores", master, business_id)


def build_product_master_from_raw(spark: SparkSession, raw_dir: str,
                                  business_id: int = 1) -> DataFrame:
    data = RetailData(spark, raw_dir, business_id)
    master = product_master(data.price_list, business_id)
    _store_master(spark, raw_dir, "repeated_product_rows", repeated_product_rows(data.price_list),
                  business_id)
    return _store_master(spark, raw_dir, "products", master, business_id)


def scan_sales_range_from_raw(spark: SparkSession, raw_dir: str, business_id: int = 1,
                              start: str | None = None, end: str | None = None) -> DataFrame:
    store = TableStore.for_source(spark, raw_dir, "scan")
    data = RetailData(spark, raw_dir, business_id)
    load_sales(spark, data.raw("pos_sales"), store, business_id, QUARANTINE)
    return scan_sales(store, business_id, start, end)


def upload_sales_batch_from_raw(spark: SparkSession, raw_dir: str, business_id: int = 1,
                                dry_run: bool = False) -> DataFrame:
    """Load the folder's sales as the only ones, then upload its sales file."""
    store = TableStore.for_source(spark, raw_dir, "upload")
    data = RetailData(spark, raw_dir, business_id)
    load_sales(spark, data.raw("pos_sales"), store, business_id, QUARANTINE, retire_uploads=True)
    return upload_sales(spark, data.raw("sales_upload"), store, business_id, dry_run)
