"""Independent SQL statements of the models, used to test the DataFrame code.

Each model has a ``sql/<model>.sql`` file: one SELECT over the raw tables or
over upstream models by name. :func:`model_statement` wraps a model and all models
before it in one ``WITH`` chain, in dependency order, so the statement runs on
any SQL engine that has the raw tables as views. Money and rates use integer
arithmetic in cents and hundredths, so the rounding is exact without relying on
the engine's decimal division.
"""

from __future__ import annotations

from importlib import resources

# Every model with a SQL statement, each after the models it reads.
MODEL_ORDER = (
    "stage_products", "stage_suppliers", "stage_warehouses", "stage_stores", "stage_inventory",
    "stage_shipments", "stage_sales",
    "dim_suppliers", "dim_stores", "dim_products", "dim_warehouses", "dim_date",
    "enrich_inventory", "enrich_shipments", "enrich_sales",
    "fact_inventory", "delivery_metrics", "fact_shipments", "fact_sales",
    "stockout_events", "stockout_events_compat", "stockout_trends", "inventory_optimization",
    "stockout_trends_compat", "inventory_optimization_compat", "supplier_stockout_exposure",
    "supplier_performance", "supplier_performance_compat", "carrier_delivery_performance",
    "warehouse_daily_metrics", "warehouse_efficiency",
    "sales_demand_metrics", "sales_demand_metrics_compat", "regional_sales_demand",
    "regional_sales_demand_compat",
    "plan_replenishment", "trace_multiplied_facts",
    "check_not_null", "check_unique", "check_accepted_values", "check_relationships",
)


def model_sql(name: str) -> str:
    return resources.files("shelfwise.operators").joinpath("sql", f"{name}.sql").read_text().strip()


def model_statement(name: str, latest_loads: bool = False) -> str:
    """One statement computing ``name`` from the raw tables, or from the latest load of each key in them."""
    upstream = MODEL_ORDER[: MODEL_ORDER.index(name) + 1]
    ctes = ",\n".join([*([model_sql("latest_loads")] if latest_loads else []), *(f"{m} AS (\n{model_sql(m)}\n)" for m in upstream)])
    return f"WITH {ctes}\nSELECT * FROM {name}"
