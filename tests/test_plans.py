"""Plan checks: work stays in Spark's own operators, grand totals reuse the
aggregation's shuffle, and per-group top-k lists are cut before the shuffle."""

import pytest

from caskflow.plans import comparisons, marts, rules, sales
from caskflow.plans.data import RetailData

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


@pytest.fixture(scope="module")
def data(spark, data_root):
    return RetailData(spark, f"{data_root}/sf0.001")


def test_no_python_in_the_plans(data):
    frames = [sales.sales_distribution(data.sales), sales.product_sales_contribution(data.sales),
              comparisons.vendor_segmentation(data.sales, data.purchases),
              marts.product_intelligence(data.products, data.sales, data.purchases,
                                         data.begin_inventory, data.end_inventory),
              rules.inventory_intelligence(rules.strict_product_facts(
                  data.products, data.sales, data.purchases, data.begin_inventory,
                  data.end_inventory))]
    for df in frames:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(node in plan for node in PYTHON_NODES)


def test_totals_reuse_the_aligned_shuffle(data):
    df = comparisons.store_purchase_vs_sales(data.sales, data.purchases)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan


def test_concentration_cuts_each_dimension_before_the_shuffle(data):
    df = sales.sales_concentration(data.sales)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()
