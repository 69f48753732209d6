"""Data-quality checks. Each returns its violations; an empty result is a pass.

Several assertions on one model share a single aggregation pass, and each check
returns counts rather than the violating rows, so a report over every model
brings only a few hundred numbers to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.delivery import DELIVERY_STATUSES

REGIONS = ("West", "South", "Midwest", "East")


def _text(c: Column) -> Column:
    """Violating values as text; dates print as YYYY-MM-DD."""
    return c.cast("string")


def check_not_null(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: how many rows hold NULL there (0 means pass)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return (counts.unpivot([], list(columns), "column_name", "failures")
            .select(F.lit(model).alias("model"), "column_name", "failures"))


def check_unique(df: DataFrame, model: str, column: str) -> DataFrame:
    """Non-NULL key values seen in more than one row, with their row counts."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    _text(F.col(column)).alias("key_value"), "occurrences"))


def check_accepted_values(df: DataFrame, model: str, column: str, values: Sequence) -> DataFrame:
    """Non-NULL values outside ``values`` (exact match), with their row counts."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(list(values)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    _text(c).alias("value"), "occurrences"))


def check_relationships(child: DataFrame, model: str,
                        parents: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Non-NULL child keys with no parent row, with the child rows holding each.

    ``parents`` lists (child column, parent, parent column). The child is read
    once: its keys are counted per column, and only distinct keys meet the parents'."""
    keys = F.array(*[F.struct(F.lit(c).alias("column_name"), _text(F.col(c)).alias("value")) for c, _, _ in parents])
    counts = (child.select(F.inline(keys)).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("occurrences")))
    known = _union([parent.select(F.lit(c).alias("column_name"), _text(F.col(key)).alias("value"))
                    for c, parent, key in parents])
    return (counts.join(known, ["column_name", "value"], "left_anti")
            .select(F.lit(model).alias("model"), "column_name", "value", "occurrences"))


@dataclass(frozen=True)
class ModelTests:
    """The assertions declared on one model."""
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    accepted_values: Mapping[str, tuple] = field(default_factory=dict)
    relationships: tuple[tuple[str, str, str], ...] = ()  # (column, parent model, parent column)

    def count(self) -> int:
        return (len(self.not_null) + len(self.unique) + len(self.accepted_values)
                + len(self.relationships))


TIERS_RISK = ("High", "Medium", "Low")
TIERS_PERFORMANCE = ("Excellent", "Good", "Needs Improvement", "Poor")
TRENDS = ("Growing", "Stable", "Declining", "Insufficient Data")

# The declared assertions of the 27 models: 142 not-null, 18 unique,
# 16 accepted-values and 9 relationship tests.
DECLARED_TESTS: dict[str, ModelTests] = {
    "stage_products": ModelTests(
        not_null=("product_id", "product_name", "product_brand", "product_category", "unit_price",
                  "supplier_id"), unique=("product_id",)),
    "stage_suppliers": ModelTests(
        not_null=("supplier_id", "supplier_name", "supplier_category", "supplier_country"),
        unique=("supplier_id",)),
    "stage_warehouses": ModelTests(
        not_null=("warehouse_id", "warehouse_city", "warehouse_state"), unique=("warehouse_id",)),
    "stage_stores": ModelTests(
        not_null=("store_id", "store_name", "store_city", "store_state", "store_region",
                  "store_open_date"), unique=("store_id",),
        accepted_values={"store_region": REGIONS}),
    "stage_inventory": ModelTests(
        not_null=("product_id", "warehouse_id", "snapshot_date", "quantity_available",
                  "reorder_threshold")),
    "stage_shipments": ModelTests(
        not_null=("shipment_id", "warehouse_id", "store_id", "product_id", "quantity_shipped",
                  "shipment_date", "expected_delivery_date", "carrier"), unique=("shipment_id",)),
    "stage_sales": ModelTests(
        not_null=("transaction_id", "store_id", "product_id", "quantity_sold", "unit_price",
                  "sale_amount", "transaction_date", "transaction_timestamp"),
        unique=("transaction_id",)),
    "enrich_inventory": ModelTests(
        not_null=("product_id", "warehouse_id", "snapshot_date", "quantity_available",
                  "reorder_threshold", "warehouse_region")),
    "enrich_shipments": ModelTests(
        not_null=("shipment_id", "supplier_id", "warehouse_region", "store_region"),
        unique=("shipment_id",)),
    "enrich_sales": ModelTests(
        not_null=("transaction_id", "store_region", "sale_amount"), unique=("transaction_id",),
        accepted_values={"store_region": REGIONS}),
    "stockout_events": ModelTests(
        not_null=("product_id", "warehouse_id", "stockout_start_date", "stockout_end_date",
                  "stockout_duration_days", "warehouse_region")),
    "delivery_metrics": ModelTests(
        not_null=("shipment_id", "delivery_status", "supplier_id"), unique=("shipment_id",),
        accepted_values={"delivery_status": DELIVERY_STATUSES}),
    "warehouse_daily_metrics": ModelTests(
        not_null=("warehouse_id", "snapshot_date", "warehouse_region", "total_products_tracked")),
    "sales_demand_metrics": ModelTests(
        not_null=("store_region", "product_id", "first_day_of_month", "total_revenue",
                  "total_quantity_sold"), accepted_values={"store_region": REGIONS}),
    "dim_products": ModelTests(
        not_null=("product_id", "product_name", "product_category", "supplier_id", "supplier_name"),
        unique=("product_id",), relationships=(("supplier_id", "stage_suppliers", "supplier_id"),)),
    "dim_warehouses": ModelTests(
        not_null=("warehouse_id", "warehouse_city", "warehouse_state", "warehouse_region"),
        unique=("warehouse_id",), accepted_values={"warehouse_region": REGIONS}),
    "dim_stores": ModelTests(
        not_null=("store_id", "store_name", "store_region"), unique=("store_id",),
        accepted_values={"store_region": REGIONS}),
    "dim_suppliers": ModelTests(
        not_null=("supplier_id", "supplier_name", "supplier_country"), unique=("supplier_id",)),
    "dim_date": ModelTests(
        not_null=("date_day", "year", "month_number", "quarter_number", "is_weekend"),
        unique=("date_day",), accepted_values={"quarter_number": (1, 2, 3, 4)}),
    "fact_inventory": ModelTests(
        not_null=("product_id", "warehouse_id", "snapshot_date", "quantity_available",
                  "reorder_threshold", "is_stockout", "warehouse_region"),
        relationships=(("product_id", "dim_products", "product_id"),
                       ("warehouse_id", "dim_warehouses", "warehouse_id"))),
    "fact_shipments": ModelTests(
        not_null=("shipment_id", "product_id", "warehouse_id", "store_id", "supplier_id",
                  "delivery_status", "warehouse_region", "store_region"),
        unique=("shipment_id",), accepted_values={"delivery_status": DELIVERY_STATUSES},
        relationships=(("product_id", "dim_products", "product_id"),
                       ("warehouse_id", "dim_warehouses", "warehouse_id"),
                       ("store_id", "dim_stores", "store_id"))),
    "fact_sales": ModelTests(
        not_null=("transaction_id", "store_id", "product_id", "quantity_sold", "sale_amount",
                  "transaction_date", "store_region"),
        unique=("transaction_id",), accepted_values={"store_region": REGIONS},
        relationships=(("store_id", "dim_stores", "store_id"),
                       ("product_id", "dim_products", "product_id"),
                       ("transaction_date", "dim_date", "date_day"))),
    "stockout_trends": ModelTests(
        not_null=("product_id", "warehouse_id", "product_name", "warehouse_region",
                  "stockout_start_date", "stockout_duration_days", "stockout_month"),
        accepted_values={"warehouse_region": REGIONS}),
    "inventory_optimization": ModelTests(
        not_null=("product_id", "warehouse_id", "stockout_risk_tier", "optimization_recommendation",
                  "warehouse_region"), accepted_values={"stockout_risk_tier": TIERS_RISK}),
    "supplier_performance": ModelTests(
        not_null=("supplier_id", "supplier_name", "on_time_delivery_rate_pct", "performance_tier",
                  "performance_rank"), unique=("supplier_id",),
        accepted_values={"performance_tier": TIERS_PERFORMANCE}),
    "warehouse_efficiency": ModelTests(
        not_null=("warehouse_id", "warehouse_region", "avg_stockout_rate_pct",
                  "avg_on_time_delivery_rate_pct", "efficiency_tier", "efficiency_rank"),
        unique=("warehouse_id",),
        accepted_values={"warehouse_region": REGIONS, "efficiency_tier": TIERS_PERFORMANCE}),
    "regional_sales_demand": ModelTests(
        not_null=("store_region", "product_id", "first_day_of_month", "total_revenue",
                  "total_quantity_sold", "demand_trend"),
        accepted_values={"store_region": REGIONS, "demand_trend": TRENDS}),
}

STAGED_NOT_NULL_MODELS = ("stage_products", "stage_suppliers", "stage_warehouses", "stage_stores",
                          "stage_inventory", "stage_shipments", "stage_sales")
ACCEPTED_VALUE_CHECKS = (("stage_stores", "store_region", REGIONS),
                         ("dim_warehouses", "warehouse_region", REGIONS),
                         ("fact_shipments", "delivery_status", DELIVERY_STATUSES))
RELATIONSHIP_MODELS = ("dim_products", "fact_inventory", "fact_shipments", "fact_sales")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _model_report(df: DataFrame, model: str, tests: ModelTests) -> DataFrame:
    """Not-null and accepted-values failures of one model in one aggregation.

    Not-null failures count NULL rows; accepted-values failures count the
    distinct values outside the list, as each would be one failing row."""
    aggs = []
    for c in tests.not_null:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"not_null:{c}"))
    for c, values in tests.accepted_values.items():
        bad = F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(values)), F.col(c))
        aggs.append(F.count_distinct(bad).alias(f"accepted_values:{c}"))
    names = ([f"not_null:{c}" for c in tests.not_null]
             + [f"accepted_values:{c}" for c in tests.accepted_values])
    long = df.agg(*aggs).unpivot([], names, "_test", "failures")
    parts = F.split(F.col("_test"), ":", 2)
    return long.select(F.lit(model).alias("model"), parts[1].alias("column_name"),
                       parts[0].alias("check"), F.col("failures").cast("bigint").alias("failures"))


def quality_report(models: Mapping[str, DataFrame],
                   tests: Mapping[str, ModelTests] = DECLARED_TESTS) -> DataFrame:
    """Every declared assertion as ``(model, column_name, check, failures)``.

    ``failures`` counts what the assertion would return: NULL rows, repeated key
    values, distinct unaccepted values, or child rows without a parent.
    """
    frames = []
    for model, t in tests.items():
        df = models[model]
        if t.not_null or t.accepted_values:
            frames.append(_model_report(df, model, t))
        for c in t.unique:
            repeated = check_unique(df, model, c).agg(F.count(F.lit(1)).alias("failures"))
            frames.append(_labelled(repeated, model, c, "unique"))
        if t.relationships:
            orphans = check_relationships(df, model, [(c, models[parent], key) for c, parent, key in t.relationships])
            columns = [c for c, _, _ in t.relationships]
            totals = orphans.agg(*[F.coalesce(F.sum(F.when(F.col("column_name") == c, F.col("occurrences"))), F.lit(0)).alias(c)
                                   for c in columns])
            frames.append(totals.unpivot([], columns, "column_name", "failures")
                          .select(F.lit(model).alias("model"), "column_name", F.lit("relationships").alias("check"), "failures"))
    return _union(frames).withColumn("failures", F.col("failures").cast("bigint"))


def _labelled(failures: DataFrame, model: str, column: str, check: str) -> DataFrame:
    return failures.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                           F.lit(check).alias("check"), "failures")
