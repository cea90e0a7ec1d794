"""Distributed kernels against brute force on small made-up columns."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from caskflow.operators import exact_quantiles, exact_quantiles_by, number_rows, rank_by


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_quantiles_match_numpy(spark, seed):
    rng = random.Random(seed)
    # heavy repeats, one hot value, negative values and NULLs
    values = [rng.choice([0.0, 1.5, 2.0, -3.0]) for _ in range(300)] + \
             [rng.uniform(-50, 500) for _ in range(700)] + [7.0] * 500 + [None] * 20
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p99": 0.99, "p100": 1.0}
    got = exact_quantiles(df, "x", probs).first().asDict()
    clean = np.array([v for v in values if v is not None])
    for name, q in probs.items():
        assert got[name] == pytest.approx(float(np.quantile(clean, q)), rel=1e-12, abs=1e-12)


def test_exact_quantiles_empty_and_single(spark):
    empty = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(empty, "x", {"m": 0.5}).first()["m"] is None
    one = spark.createDataFrame([(4.0,)], "x double")
    assert exact_quantiles(one, "x", {"m": 0.5}).first()["m"] == 4.0


@pytest.mark.parametrize("dense", [True, False])
def test_rank_by_matches_pandas(spark, dense):
    rng = random.Random(3)
    values = [rng.choice([10, 20, 20, 30, 0, 0, 0]) * 1.0 for _ in range(200)] + \
             [rng.uniform(0, 100) for _ in range(300)]
    pdf = pd.DataFrame({"id": range(len(values)), "v": values})
    df = spark.createDataFrame(pdf)
    got = rank_by(df, "v", "r", dense=dense).toPandas().set_index("id").sort_index()
    want = pdf["v"].rank(method="dense" if dense else "min", ascending=False).astype(int)
    assert list(got["r"]) == list(want)


def test_rank_by_ascending(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 1.0), (3, 5.0)], "id long, v double")
    got = {r["id"]: r["r"] for r in rank_by(df, "v", "r", dense=False, descending=False).collect()}
    assert got == {2: 1, 1: 2, 3: 2}


@pytest.fixture()
def many_partitions(spark):
    """A cluster-like number of shuffle partitions."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "4000")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_ranks_and_quantiles_with_thousands_of_partitions(spark, many_partitions):
    df = spark.range(40000).select("id", (F.col("id") % 20000).cast("double").alias("v"))
    for dense, step in ((True, 1), (False, 2)):
        ranked = rank_by(df, "v", "r", dense)
        assert len(ranked._jdf.queryExecution().analyzed().toString()) < 20000
        assert ranked.where(F.col("r") != (19999 - F.col("v")) * step + 1).count() == 0
    assert exact_quantiles(df, "v", {"m": 0.5}).first()["m"] == 9999.5


def test_row_numbers_follow_the_order(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([None, 1.0, 2.0, 3.5])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v double").repartition(7)
    got = number_rows(df, [F.desc_nulls_last("v"), F.asc("id")], "n").collect()
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [(r.id, r.n) for r in sorted(got, key=lambda r: r.n)] == \
        [(i, n) for n, (i, _) in enumerate(want, 1)]


def test_quantiles_of_many_groups(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["a", "b", None, "c"]), rng.choice([None, float("nan"), rng.gauss(0, 5), 1.0]))
            for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    got = {r.g: (r.q1, r.q9) for r in exact_quantiles_by(df, "g", "x", {"q1": 0.1, "q9": 0.9}).collect()}
    for group in ("a", "b", None, "c"):
        values = [x for g, x in rows if g == group and x is not None and x == x]
        assert got[group] == pytest.approx(tuple(np.quantile(values, [0.1, 0.9])))


def test_concentration_kernel_agrees_with_sales_concentration(spark, data_root):
    from caskflow.functions import money_sum
    from caskflow.operators import concentration, summarise
    from caskflow.plans import sales
    from caskflow.plans.data import RetailData
    data = RetailData(spark, f"{data_root}/odd")
    grouped = summarise(data.sales, ["store_number"],
                        {"sales_revenue": money_sum("sales_dollars")})
    kernel = {r["top_n"]: r for r in concentration(grouped, "sales_revenue", [5, 10, 20],
                                                   ["store_number"]).collect()}
    report = {r["top_n"]: r for r in sales.sales_concentration(data.sales)
              .where("dimension = 'store'").collect()}
    assert set(kernel) == set(report)
    for n, row in kernel.items():
        assert row["top_revenue"] == report[n]["top_revenue"]
        assert row["groups"] == report[n]["groups"]
        assert row["share_percent"] == pytest.approx(report[n]["share_percent"])


def test_intermediates_are_written_once_and_dropped(spark):
    from caskflow.operators import drop_intermediates, materialize
    df = spark.range(10).withColumn("x", F.col("id") * 2)
    saved = materialize(df)
    assert saved.count() == 10
    assert drop_intermediates(spark) >= 1
    assert drop_intermediates(spark) == 0
