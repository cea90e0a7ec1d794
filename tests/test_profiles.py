"""Profiles of raw tables, dates, and exports that are cleaned once."""

import datetime

from pyspark.sql import functions as F

from caskflow.functions import parse_date
from caskflow.plans.quality import table_profile


def test_repeated_rows_are_counted_without_grouping_whole_rows(spark):
    rows = [("a", None, 0.0), (None, "a", 0.0), ("a", None, -0.0), ("", "a", 0.0), (None, "a", 0.0), ("a", "", None)]
    profile = table_profile({"t": spark.createDataFrame(rows, "`x y` string, b string, c double")})
    assert {(r.column_name, r.null_count, r.row_count, r.duplicate_rows) for r in profile.collect()} == {
        ("x y", 2, 6, 2), ("b", 2, 6, 2), ("c", 1, 6, 2)}
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [x y" not in plan and "Aggregate [h1" in plan


def test_dates_of_both_layouts(spark):
    day = datetime.date(2024, 2, 29)
    texts = {"2024-02-29": day, " 2024-02-29\t": day, "2/29/2024": day, "02/29/2024": day, "2024-02-30": None,
             "2024-2-29": None, "2023-02-29": None, "2024-02-29 1": None, "2024-02-29\n": day,
             "2024/02/29": None, "N/A": None, "": None, None: None, "29-02-2024": None, "2024-2-2 1": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_date(F.col("t")).alias("day"))
    assert {r.t: r.day for r in rows.collect()} == texts
