"""Load jobs: quarantine, tenant replacement, upload append and dry run,
and the upload stream's exactly-once restart."""

import pytest
from pyspark.sql import functions as F


def _raw(spark, data_root, name, folder="sf0.001"):
    return spark.read.parquet(f"{data_root}/{folder}/{name}.parquet")


def _numbers(rows):
    return sorted(r.x for r in rows.collect())


def test_streams_read_exports_stored_as_folders_of_files(spark, data_root, tmp_path):
    from caskflow.sources import SALES, clean, is_valid
    from caskflow.streaming.daily_sales import stream_store_daily_sales_from_raw
    from caskflow.streaming.uploads import stream_sales_uploads_from_raw
    raw = {name: _raw(spark, data_root, name, "sf0.01") for name in ("pos_sales", "sales_upload")}
    for name, rows in raw.items():
        rows.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    valid = {name: clean(rows, SALES).where(is_valid(SALES)).count() for name, rows in raw.items()}
    daily = stream_store_daily_sales_from_raw(spark, str(tmp_path))
    assert daily.agg(F.sum("line_count")).first()[0] == valid["pos_sales"]
    assert stream_sales_uploads_from_raw(spark, str(tmp_path)).count() == valid["sales_upload"]
