"""Continuous ingest of uploaded sales files.

A file stream over the upload folder is cleaned with the same rules as the bulk
sales load.  Each micro-batch appends its valid rows to the tenant's sales table and
its invalid rows, with reasons, to the quarantine table, under the batch's own name.
Spark replays an unfinished batch with the same id and the same files, so a stop and
restart at any point neither loses nor repeats a row.  Each tenant has a checkpoint
of its own, in the shared folder, that records which files were consumed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.plans.sql_prelude import with_loaded_tables
from caskflow.sources import SALES, TableStore, clean, invalid_rows, with_reasons
from caskflow.sources.raw import valid_rows

# Raw layout of an uploaded sales file, as the stream must read it.
UPLOAD_SCHEMA = ("InventoryId string, Store bigint, Brand bigint, Description string, "
                 "Size string, SalesQuantity bigint, SalesDollars double, SalesPrice double, "
                 "SalesDate string, Volume string, Classification string, ExciseTax double, "
                 "VendorNo bigint, VendorName string")


# Small batches are merged after this many, so that readers open few files.
COMPACT_EVERY = 100


def export_files(raw_dir: str, name: str) -> str:
    """Where a stream finds one export of a folder, be it a file or a folder of files.
    As a pattern, it may name a file."""
    return f"{raw_dir.rstrip('/')}/{{{name}}}.parquet"


def start_sales_upload_stream(spark: SparkSession, folder: str, store: TableStore,
                              business_id: int = 1, fmt: str = "parquet",
                              file_glob: str | None = None, available_now: bool = True,
                              max_files_per_trigger: int = 100):
    """Start the stream over the files of ``folder`` (optionally only those
    whose names match ``file_glob``); returns the running query."""
    def append(rows: DataFrame, batch_id: int) -> None:
        tables = {"sales": valid_rows(rows, SALES), "streamed_sales_quarantine": invalid_rows(rows)}
        for table, part in tables.items():
            store.append_tenant(part, table, business_id, f"stream-{batch_id}")
            if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
                store.compact(table, business_id, "stream-")
                store.expire(table, business_id)

    return stream_sales_files(
        spark, folder, append, store.path(f"_checkpoints/sales_uploads/business_id={business_id}"),
        business_id, fmt, file_glob, available_now, max_files_per_trigger)


def stream_sales_files(spark: SparkSession, folder: str, take: Callable[[DataFrame, int], None],
                       checkpoint: str, business_id: int = 1, fmt: str = "parquet",
                       file_glob: str | None = None, available_now: bool = True,
                       max_files_per_trigger: int = 100):
    """Start a stream that hands ``take`` the cleaned rows, with reasons, and the id
    of each batch of sales files."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if fmt == "csv":
        # Only the names come from the stream; each file is read by its own header.
        stream = reader.format("binaryFile").schema(
            "path string, modificationTime timestamp, length long, content binary").load(folder).select("path")
    else:
        stream = reader.format(fmt).schema(UPLOAD_SCHEMA).load(folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if fmt == "csv":
            batch = _csv_rows(spark, [row.path for row in batch.collect()])
        take(with_reasons(clean(batch, SALES, business_id), SALES), batch_id)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="30 seconds")
    return writer.start()


def _csv_rows(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Rows of headered CSV files in the upload layout, whatever the column order."""
    rows = spark.createDataFrame([], UPLOAD_SCHEMA)
    for path in paths:
        file = spark.read.option("header", True).csv(path)
        rows = rows.unionByName(file.select(*[
            F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})").alias(f.name)
            for f in rows.schema.fields]))
    return rows


def streamed_sales(store: TableStore, business_id: int = 1) -> DataFrame:
    """The rows that the stream appended, in the columns of the bulk sales load."""
    rows = store.read_appended("sales", business_id, "stream-")
    return store.spark.createDataFrame([], _empty_schema()) if rows is None else \
        rows.select("business_id", *SALES.columns)


def streamed_quarantine(store: TableStore, business_id: int = 1) -> DataFrame:
    """The invalid rows that the stream set aside, with their reasons."""
    return store.read("streamed_sales_quarantine", business_id=business_id)


def _empty_schema() -> str:
    types = {"text": "string", "long": "bigint", "money": "decimal(18,2)", "date": "date"}
    return ", ".join(["business_id bigint"] + [f"{f.name} {types[f.kind]}" for f in SALES.fields])


# Reference SQL (DuckDB): the valid rows of the uploaded file, as the stream
# appends them.
STREAM_SALES_UPLOADS_SQL = with_loaded_tables("SELECT * FROM uploads")


def stream_sales_uploads_from_raw(spark: SparkSession, raw_dir: str,
                                  business_id: int = 1) -> DataFrame:
    """Run the upload stream over the folder's sales upload file until it has
    consumed everything, then return the streamed sales rows."""
    store = TableStore.for_source(spark, raw_dir)
    query = start_sales_upload_stream(spark, export_files(raw_dir, "sales_upload"), store, business_id)
    query.awaitTermination()
    return streamed_sales(store, business_id)
