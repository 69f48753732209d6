"""Plan shape: no Python evaluation, no Cartesian products, pushed-down scans,
and the stockout chain on a single exchange of the inventory rows."""

import pytest

from shelfwise.plans.models import StarModels, models_at

MODELS = ("inventory_optimization", "stockout_trends", "supplier_performance", "warehouse_efficiency",
          "regional_sales_demand", "regional_sales_demand_compat", "sales_demand_metrics",
          "quality_report", "approx_active_stores")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def models(spark, data_dir):
    return models_at(spark, f"{data_dir}/sf0.001")


@pytest.mark.parametrize("name", MODELS)
def test_no_python_or_cartesian_operators(models, name):
    plan = plan_text(getattr(models, name))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_scans_read_only_needed_columns(models):
    plan = plan_text(models.stage_inventory)
    assert "_row_id" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_stockout_events_shuffle_inventory_once(spark, data_dir):
    events = StarModels(spark, models_at(spark, f"{data_dir}/sf0.001").raw).stockout_events
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = events._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    pair_exchanges = [line for line in plan.splitlines()
                      if "Exchange hashpartitioning(product_id" in line and "warehouse_id" in line]
    assert len(pair_exchanges) == 1
    assert "SortMergeJoin" not in plan
    # Products and warehouses reach the fact rows by broadcast.
    assert plan.count("BroadcastHashJoin") >= 2


@pytest.mark.parametrize("name", ("supplier_performance", "warehouse_efficiency", "regional_sales_demand",
                                  "regional_sales_demand_compat", "stockout_trends", "sales_demand_metrics"))
def test_no_window_runs_in_a_single_partition(spark, data_dir, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(getattr(models_at(spark, f"{data_dir}/sf0.001"), name))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only the ranks' counts per bucket of keys (some thousands of rows at any size) meet in one task.
            assert "keys=[_bucket" in lines[i + 1], line


def test_relationships_scan_each_fact_once(models):
    scans = [line for line in plan_text(models.check_relationships).splitlines() if "FileScan" in line]
    assert sum("transaction_timestamp" in line for line in scans) == 1
    assert sum("expected_delivery_date" in line for line in scans) == 1
