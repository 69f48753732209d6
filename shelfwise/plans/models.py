"""The model graph over one set of raw tables, and one job per model.

``StarModels`` builds each model lazily from the raw tables and memoises the
DataFrame (the plan, not the data), so a job that needs several models shares
one definition of each upstream model. Each ``(spark, root)`` function below
returns one model over the raw tables stored under ``root``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import (deliveries, demand, dimensions, enrich, facts, multiplied_facts, quality, replenishment, staging,
                                 stockouts, turnover, warehouses)
from shelfwise.operators.broadcast import broadcast_if_bounded
from shelfwise.sources.raw import RawTables


class StarModels:
    """Staging, dimensions, enriched facts, facts, intermediate models and marts.

    ``raw`` may be any object exposing the raw tables as attributes (for example
    :class:`RawTables`), so the same graph runs over landed files, written
    layers or test rows.
    """

    def __init__(self, spark: SparkSession, raw):
        self.spark = spark
        self.raw = raw

    # staging
    @cached_property
    def stage_products(self) -> DataFrame:
        return staging.stage_products(self.raw.products)

    @cached_property
    def stage_suppliers(self) -> DataFrame:
        return staging.stage_suppliers(self.raw.suppliers)

    @cached_property
    def stage_warehouses(self) -> DataFrame:
        return staging.stage_warehouses(self.raw.warehouses)

    @cached_property
    def stage_stores(self) -> DataFrame:
        return staging.stage_stores(self.raw.stores)

    @cached_property
    def stage_inventory(self) -> DataFrame:
        return staging.stage_inventory(self.raw.inventory_snapshots)

    @cached_property
    def stage_shipments(self) -> DataFrame:
        return staging.stage_shipments(self.raw.shipments_landed)

    @cached_property
    def stage_sales(self) -> DataFrame:
        return staging.stage_sales(self.raw.sales_transactions)

    # dimensions
    @cached_property
    def dim_suppliers(self) -> DataFrame:
        return dimensions.dim_suppliers(self.stage_suppliers)

    @cached_property
    def dim_stores(self) -> DataFrame:
        return dimensions.dim_stores(self.stage_stores)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dimensions.dim_products(self.stage_products, self.stage_suppliers)

    @cached_property
    def dim_warehouses(self) -> DataFrame:
        return dimensions.dim_warehouses(self.stage_warehouses, self.stage_stores)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark)

    # dimensions as join sides: broadcast when their size is within the bound
    @cached_property
    def _join_sides(self) -> dict[str, DataFrame]:
        return broadcast_if_bounded({"products": self.dim_products, "warehouses": self.dim_warehouses,
                                     "stores": self.dim_stores})

    @cached_property
    def _products_side(self) -> DataFrame:
        return self._join_sides["products"]

    @cached_property
    def _warehouses_side(self) -> DataFrame:
        return self._join_sides["warehouses"]

    @cached_property
    def _stores_side(self) -> DataFrame:
        return self._join_sides["stores"]

    @cached_property
    def _calendar_side(self) -> DataFrame:
        # One row per calendar day: 4,383 rows.
        return F.broadcast(self.dim_date)

    # enriched facts and facts
    @cached_property
    def enrich_inventory(self) -> DataFrame:
        return enrich.enrich_inventory(self.stage_inventory, self._products_side, self._warehouses_side)

    @cached_property
    def enrich_shipments(self) -> DataFrame:
        return enrich.enrich_shipments(self.stage_shipments, self._products_side, self._warehouses_side,
                                       self._stores_side)

    @cached_property
    def enrich_sales(self) -> DataFrame:
        return enrich.enrich_sales(self.stage_sales, self._products_side, self._stores_side,
                                   self._calendar_side)

    @cached_property
    def fact_inventory(self) -> DataFrame:
        return facts.fact_inventory(self.enrich_inventory)

    @cached_property
    def delivery_metrics(self) -> DataFrame:
        return deliveries.delivery_metrics(self.enrich_shipments)

    @cached_property
    def fact_shipments(self) -> DataFrame:
        return facts.fact_shipments(self.delivery_metrics)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return facts.fact_sales(self.enrich_sales)

    # intermediate models
    @cached_property
    def stockout_events(self) -> DataFrame:
        return stockouts.stockout_events(self.enrich_inventory)

    @cached_property
    def stockout_events_compat(self) -> DataFrame:
        return stockouts.stockout_events(self.enrich_inventory, text_comparison=True)

    @cached_property
    def warehouse_daily_metrics_exact(self) -> DataFrame:
        return warehouses.warehouse_daily_metrics_exact(self.enrich_inventory, self.delivery_metrics)

    @cached_property
    def warehouse_daily_metrics(self) -> DataFrame:
        return warehouses.publish_rates(self.warehouse_daily_metrics_exact,
                                        warehouses.DAILY_RATE_COLUMNS)

    @cached_property
    def sales_demand_metrics_exact(self) -> DataFrame:
        return demand.sales_demand_metrics_exact(self.enrich_sales)

    @cached_property
    def sales_demand_metrics(self) -> DataFrame:
        return demand.publish_demand(self.sales_demand_metrics_exact)

    @cached_property
    def sales_demand_metrics_compat(self) -> DataFrame:
        return demand.sales_demand_metrics(self.enrich_sales, source_compatible=True)

    # marts
    @cached_property
    def stockout_trends(self) -> DataFrame:
        return stockouts.stockout_trends(self.stockout_events)

    @cached_property
    def inventory_optimization(self) -> DataFrame:
        return stockouts.inventory_optimization(self.stockout_events)

    @cached_property
    def stockout_trends_compat(self) -> DataFrame:
        return stockouts.stockout_trends(self.stockout_events_compat)

    @cached_property
    def inventory_optimization_compat(self) -> DataFrame:
        return stockouts.inventory_optimization(self.stockout_events_compat)

    @cached_property
    def supplier_performance(self) -> DataFrame:
        return deliveries.supplier_performance(self.delivery_metrics)

    @cached_property
    def supplier_performance_compat(self) -> DataFrame:
        return deliveries.supplier_performance(self.delivery_metrics, source_compatible=True)

    @cached_property
    def warehouse_efficiency(self) -> DataFrame:
        return warehouses.warehouse_efficiency(self.warehouse_daily_metrics_exact)

    @cached_property
    def warehouse_efficiency_compat(self) -> DataFrame:
        daily = warehouses.warehouse_daily_metrics_exact(self.enrich_inventory, self.delivery_metrics, source_compatible=True)
        return warehouses.warehouse_efficiency(daily, source_compatible=True)

    @cached_property
    def regional_sales_demand(self) -> DataFrame:
        return demand.regional_sales_demand(self.sales_demand_metrics_exact)

    @cached_property
    def regional_sales_demand_compat(self) -> DataFrame:
        return demand.regional_sales_demand(self.sales_demand_metrics_exact, source_compatible=True)

    # further analytics
    @cached_property
    def carrier_delivery_performance(self) -> DataFrame:
        return deliveries.carrier_delivery_performance(self.delivery_metrics)

    @cached_property
    def supplier_stockout_exposure(self) -> DataFrame:
        return stockouts.supplier_stockout_exposure(self.stockout_events)

    @cached_property
    def regional_stock_turnover(self) -> DataFrame:
        return turnover.regional_stock_turnover(self.raw.inventory_snapshots, self.stage_sales, self.dim_warehouses,
                                                self.dim_stores)

    @cached_property
    def plan_replenishment(self) -> DataFrame:
        return replenishment.plan_replenishment(self.raw.inventory_snapshots, self.stage_shipments)

    @cached_property
    def trace_multiplied_facts(self) -> DataFrame:
        return multiplied_facts.trace_multiplied_facts(
            {"inventory": self.stage_inventory, "shipments": self.stage_shipments, "sales": self.stage_sales},
            {"products": self.dim_products, "warehouses": self.dim_warehouses, "stores": self.dim_stores})

    @cached_property
    def approx_active_stores(self) -> DataFrame:
        return demand.approx_active_stores(self.enrich_sales)

    @cached_property
    def approx_delivery_delay_quantiles(self) -> DataFrame:
        return deliveries.delivery_delay_quantiles(self.delivery_metrics)

    # data-quality checks
    def model(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def check_not_null(self) -> DataFrame:
        return quality._union([
            quality.check_not_null(self.model(m), m, quality.DECLARED_TESTS[m].not_null)
            for m in quality.STAGED_NOT_NULL_MODELS])

    @cached_property
    def check_unique(self) -> DataFrame:
        return quality._union([
            quality.check_unique(self.model(m), m, c)
            for m in quality.STAGED_NOT_NULL_MODELS for c in quality.DECLARED_TESTS[m].unique])

    @cached_property
    def check_accepted_values(self) -> DataFrame:
        return quality._union([
            quality.check_accepted_values(self.model(m), m, c, values)
            for m, c, values in quality.ACCEPTED_VALUE_CHECKS])

    @cached_property
    def check_relationships(self) -> DataFrame:
        return quality._union([
            quality.check_relationships(self.model(m), m, [
                (c, self.model(parent), key) for c, parent, key in quality.DECLARED_TESTS[m].relationships])
            for m in quality.RELATIONSHIP_MODELS])

    @cached_property
    def quality_report(self) -> DataFrame:
        return quality.quality_report({m: self.model(m) for m in quality.DECLARED_TESTS})


def models_at(spark: SparkSession, root: str) -> StarModels:
    """The model graph over the raw tables stored under ``root``."""
    return StarModels(spark, RawTables(spark, root))


def stage_products(spark: SparkSession, root: str) -> DataFrame:
    """Staged product catalogue: distinct raw rows, price as money."""
    return models_at(spark, root).stage_products


def stage_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Staged suppliers: distinct raw rows, renamed."""
    return models_at(spark, root).stage_suppliers


def stage_warehouses(spark: SparkSession, root: str) -> DataFrame:
    """Staged warehouses: distinct raw rows, renamed."""
    return models_at(spark, root).stage_warehouses


def stage_stores(spark: SparkSession, root: str) -> DataFrame:
    """Staged store sheet with the day-first opening date read leniently."""
    return models_at(spark, root).stage_stores


def stage_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Staged daily stock snapshots with a date and numeric quantities."""
    return models_at(spark, root).stage_inventory


def stage_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Staged landed shipments with dates and a numeric quantity."""
    return models_at(spark, root).stage_shipments


def stage_sales(spark: SparkSession, root: str) -> DataFrame:
    """Staged sales with decimal money and the transaction date."""
    return models_at(spark, root).stage_sales


def dim_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Supplier dimension."""
    return models_at(spark, root).dim_suppliers


def dim_stores(spark: SparkSession, root: str) -> DataFrame:
    """Store dimension."""
    return models_at(spark, root).dim_stores


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension with supplier attributes; orphans kept."""
    return models_at(spark, root).dim_products


def dim_warehouses(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse dimension with the region of stores in its city and state."""
    return models_at(spark, root).dim_warehouses


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension, 2015-01-01 through 2026-12-31."""
    return models_at(spark, root).dim_date


def enrich_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Stock snapshots with product, supplier and warehouse attributes."""
    return models_at(spark, root).enrich_inventory


def enrich_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Shipments with product, supplier, warehouse and store attributes."""
    return models_at(spark, root).enrich_shipments


def enrich_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales with product, supplier, store and calendar attributes."""
    return models_at(spark, root).enrich_sales


def fact_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Inventory fact with the stockout flag."""
    return models_at(spark, root).fact_inventory


def fact_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Shipment fact with delivery status, on-time flag and delay."""
    return models_at(spark, root).fact_shipments


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact with supplier, store region and calendar keys."""
    return models_at(spark, root).fact_sales


def stockout_events(spark: SparkSession, root: str) -> DataFrame:
    """Runs of low-stock snapshots per product and warehouse."""
    return models_at(spark, root).stockout_events


def stockout_events_compat(spark: SparkSession, root: str) -> DataFrame:
    """Stockout events with quantities compared as text, as the source system does."""
    return models_at(spark, root).stockout_events_compat


def delivery_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Every shipment classified On Time, Late or Pending with its delay."""
    return models_at(spark, root).delivery_metrics


def warehouse_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily stock health and shipping per warehouse."""
    return models_at(spark, root).warehouse_daily_metrics


def sales_demand_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales and growth per region and product."""
    return models_at(spark, root).sales_demand_metrics


def sales_demand_metrics_compat(spark: SparkSession, root: str) -> DataFrame:
    """Monthly demand with the source system's previous-quarter value."""
    return models_at(spark, root).sales_demand_metrics_compat


def stockout_trends(spark: SparkSession, root: str) -> DataFrame:
    """Stockout events with monthly counts and a running event count."""
    return models_at(spark, root).stockout_trends


def inventory_optimization(spark: SparkSession, root: str) -> DataFrame:
    """Risk tier and replenishment advice per product and warehouse."""
    return models_at(spark, root).inventory_optimization


def stockout_trends_compat(spark: SparkSession, root: str) -> DataFrame:
    """Stockout trends over events found by the source system's text comparison."""
    return models_at(spark, root).stockout_trends_compat


def inventory_optimization_compat(spark: SparkSession, root: str) -> DataFrame:
    """Risk tiers over events found by the source system's text comparison."""
    return models_at(spark, root).inventory_optimization_compat


def supplier_performance(spark: SparkSession, root: str) -> DataFrame:
    """Delivery scorecard, rank and tier per supplier."""
    return models_at(spark, root).supplier_performance


def supplier_performance_compat(spark: SparkSession, root: str) -> DataFrame:
    """Supplier scorecard with the source system's delay sign and NULL-first rank."""
    return models_at(spark, root).supplier_performance_compat


def warehouse_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Efficiency scorecard, rank and tier per warehouse."""
    return models_at(spark, root).warehouse_efficiency


def regional_sales_demand(spark: SparkSession, root: str) -> DataFrame:
    """Regional demand with revenue ranks, running totals and trend."""
    return models_at(spark, root).regional_sales_demand


def regional_sales_demand_compat(spark: SparkSession, root: str) -> DataFrame:
    """Regional demand with the source system's month rank of region-product rows."""
    return models_at(spark, root).regional_sales_demand_compat


def carrier_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """On-time scorecard per carrier."""
    return models_at(spark, root).carrier_delivery_performance


def supplier_stockout_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Stockout events, days and affected pairs per supplier."""
    return models_at(spark, root).supplier_stockout_exposure


def approx_active_stores(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct stores per region, product and month."""
    return models_at(spark, root).approx_active_stores


def approx_delivery_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile delay per supplier."""
    return models_at(spark, root).approx_delivery_delay_quantiles


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the staged columns declared not null."""
    return models_at(spark, root).check_not_null


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated key values of the staged tables' unique keys."""
    return models_at(spark, root).check_unique


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the accepted region and status lists."""
    return models_at(spark, root).check_accepted_values


def warehouse_efficiency_compat(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse scorecard as the source system codes it, to reconcile the two."""
    return models_at(spark, root).warehouse_efficiency_compat


def regional_stock_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Stock held against units sold per region, product and month."""
    return models_at(spark, root).regional_stock_turnover


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Child keys without a parent across the star schema."""
    return models_at(spark, root).check_relationships


def plan_replenishment(spark: SparkSession, root: str) -> DataFrame:
    """Current stock per product and warehouse, how long it lasts, and the units to order now."""
    return models_at(spark, root).plan_replenishment


def trace_multiplied_facts(spark: SparkSession, root: str) -> DataFrame:
    """Dimension entries with several rows, and how far they inflate facts."""
    return models_at(spark, root).trace_multiplied_facts
