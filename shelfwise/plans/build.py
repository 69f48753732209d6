"""Full build from raw tables to published layers, marts and the quality report.

Each layer is written once and read back by the next, so no model is computed
twice and each job's lineage stays short; a rerun over the same raw tables
republishes identical layers. Staging models are published as session views.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.stockouts import RISK_TIERS
from shelfwise.plans.models import StarModels
from shelfwise.sinks.publish import materialize
from shelfwise.sources.raw import RawTables
from shelfwise.workspace import Lake

STAGING = ("stage_products", "stage_suppliers", "stage_warehouses", "stage_stores",
           "stage_inventory", "stage_shipments", "stage_sales")
# Published tables per layer, each after the models it reads.
LAYERS = (
    ("dimensions", ("dim_suppliers", "dim_stores", "dim_products", "dim_warehouses", "dim_date")),
    ("intermediate", ("enrich_inventory", "enrich_shipments", "enrich_sales")),
    ("facts", ("fact_inventory", "fact_sales")),
    ("intermediate", ("delivery_metrics", "stockout_events", "warehouse_daily_metrics_exact",
                      "sales_demand_metrics_exact")),
    ("facts", ("fact_shipments",)),
    ("intermediate", ("warehouse_daily_metrics", "sales_demand_metrics")),
    ("marts", ("stockout_trends", "inventory_optimization", "supplier_performance",
               "warehouse_efficiency", "regional_sales_demand")),
)
CHECKS = ("check_not_null", "check_unique", "check_accepted_values", "check_relationships")


@dataclass
class BuildResult:
    lake: Lake
    models: StarModels
    quality_report: DataFrame
    inventory_optimization: DataFrame


def publish(models: StarModels, name: str, path: str) -> DataFrame:
    """Write one model and make downstream models read the written table."""
    published = materialize(getattr(models, name), name, "table", path)
    models.__dict__[name] = published
    return published


def build_star(spark: SparkSession, raw, lake: Lake) -> BuildResult:
    models = StarModels(spark, raw)
    for name in STAGING:
        materialize(getattr(models, name), name, "view")
    for layer, names in LAYERS:
        for name in names:
            publish(models, name, lake.path(layer, name))
    report = models.quality_report
    report.write.mode("overwrite").parquet(lake.path("quality", "quality_report"))
    for check in CHECKS:
        getattr(models, check).write.mode("overwrite").parquet(lake.path("quality", check))
    mart = spark.read.parquet(lake.path("marts", "inventory_optimization"))
    return BuildResult(lake, models, spark.read.parquet(lake.path("quality", "quality_report")),
                       _reorder(mart))


def _reorder(mart: DataFrame) -> DataFrame:
    """The optimization mart in its published order: High, Medium, Low, then by events."""
    tier = F.array_position(F.array(*[F.lit(t) for t in RISK_TIERS]), F.col("stockout_risk_tier"))
    return mart.orderBy(tier, F.col("total_stockout_events").desc())


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Build every layer from the raw tables under ``root`` into a fresh lake and
    return the inventory optimization mart."""
    lake = Lake.fresh(spark, "star-build")
    return build_star(spark, RawTables(spark, root), lake).inventory_optimization


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All 185 declared assertions over a fresh build, as one failures report."""
    lake = Lake.fresh(spark, "star-build")
    return build_star(spark, RawTables(spark, root), lake).quality_report
