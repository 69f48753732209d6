"""Monthly sales demand per region and product, and the regional demand mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.calendar import quarter_index
from shelfwise.functions.numeric import (as_decimal_count, exact_mean, growth_pct, to_double)
from shelfwise.operators.ranking import OrderKey, spread_rank

DEMAND_KEYS = (
    "store_region", "product_id", "product_name", "product_brand", "product_category",
    "supplier_id", "supplier_name", "year", "month_number", "month_name", "quarter_number",
    "quarter_name", "first_day_of_month", "first_day_of_quarter",
)
SERIES = ("store_region", "product_id")
# Rows of one series and month differ only in these attributes; they order ties.
SERIES_TIE_BREAK = ("product_name", "product_brand", "product_category", "supplier_id", "supplier_name")
MONEY_COLUMNS = ("total_revenue", "avg_transaction_value", "avg_discount_pct", "prev_month_revenue",
                 "prev_quarter_revenue", "mom_revenue_growth_pct", "mom_quantity_growth_pct")
DEMAND_TRENDS = ("Growing", "Stable", "Declining", "Insufficient Data")


def _tie_break():
    return [F.col(c).asc_nulls_first() for c in SERIES_TIE_BREAK]


def _monthly(enriched_sales: DataFrame) -> DataFrame:
    amount = F.col("sale_amount")
    return (enriched_sales.groupBy(*DEMAND_KEYS)
            .agg(F.count("transaction_id").alias("total_transactions"),
                 F.sum("quantity_sold").alias("total_quantity_sold"),
                 F.round(F.sum(amount), 2).alias("total_revenue"),
                 exact_mean(amount).alias("avg_transaction_value"),
                 exact_mean(F.col("discount_pct"), percent=True).alias("avg_discount_pct"),
                 F.count_distinct("store_id").alias("active_stores")))


def sales_demand_metrics_exact(enriched_sales: DataFrame, source_compatible: bool = False) -> DataFrame:
    """Monthly totals per region and product with month-over-month growth.

    "Previous month" is the previous month with sales in the same region and
    product. The previous quarter's revenue is the summed revenue of the
    preceding calendar quarter; ``source_compatible`` instead takes the
    previous month row inside the same quarter, as the source system does.
    Money stays decimal; :func:`publish_demand` casts it for output.
    """
    month = F.col("first_day_of_month")
    series = Window.partitionBy(*SERIES).orderBy(month.asc_nulls_last(), *_tie_break())
    monthly = _monthly(enriched_sales)
    monthly = monthly.withColumns({
        "prev_month_revenue": F.lag("total_revenue").over(series),
        "prev_month_quantity": F.lag("total_quantity_sold").over(series),
    })
    if source_compatible:
        in_quarter = (Window.partitionBy(*SERIES, "year", "quarter_number")
                      .orderBy(F.col("month_number").asc_nulls_last(), *_tie_break()))
        prev_quarter = F.lag("total_revenue").over(in_quarter)
    else:
        qi = quarter_index(F.col("year"), F.col("quarter_number"))
        by_quarter = Window.partitionBy(*SERIES).orderBy(qi).rangeBetween(-1, -1)
        prev_quarter = F.when(qi.isNotNull(), F.sum("total_revenue").over(by_quarter))
    return monthly.withColumns({
        "prev_quarter_revenue": prev_quarter,
        "mom_revenue_growth_pct": growth_pct(F.col("total_revenue"), F.col("prev_month_revenue")),
        "mom_quantity_growth_pct": growth_pct(as_decimal_count(F.col("total_quantity_sold")),
                                              as_decimal_count(F.col("prev_month_quantity"))),
    })


def publish_demand(df: DataFrame) -> DataFrame:
    return df.withColumns({c: to_double(F.col(c)) for c in MONEY_COLUMNS if c in df.columns})


def sales_demand_metrics(enriched_sales: DataFrame, source_compatible: bool = False) -> DataFrame:
    return publish_demand(sales_demand_metrics_exact(enriched_sales, source_compatible))


def demand_trend(growth):
    return (F.when(growth.isNull(), F.lit("Insufficient Data"))
            .when(growth >= 10, F.lit("Growing"))
            .when(growth >= -10, F.lit("Stable"))
            .otherwise(F.lit("Declining")))


def regional_sales_demand(demand_exact: DataFrame, source_compatible: bool = False,
                          ordered: bool = True) -> DataFrame:
    """Monthly regional demand with revenue ranks, running totals and a trend label.

    Products are ranked within their region and month, and regions within the
    month by their summed revenue; both ranks spread large months over many
    tasks. ``source_compatible`` ranks each region-product row within the
    month instead, as the source system does.
    """
    month = F.col("first_day_of_month")
    rows = demand_exact.drop("prev_quarter_revenue")
    revenue_desc = [OrderKey("total_revenue", descending=True, nulls_last=True)]
    rows = spread_rank(rows, ["store_region", "first_day_of_month"], revenue_desc,
                       "product_revenue_rank_in_region")
    if source_compatible:
        rows = spread_rank(rows, ["first_day_of_month"], revenue_desc, "region_revenue_rank_in_month")
    else:
        # Region totals per month: at most regions x months rows.
        totals = (demand_exact.groupBy("store_region", "first_day_of_month")
                  .agg(F.sum("total_revenue").alias("_region_revenue")))
        by_month = Window.partitionBy("first_day_of_month").orderBy(
            F.col("_region_revenue").desc_nulls_last())
        ranks = totals.select(F.col("store_region").alias("_r"), F.col("first_day_of_month").alias("_m"),
                              F.rank().over(by_month).alias("region_revenue_rank_in_month"))
        rows = (rows.join(F.broadcast(ranks),
                          rows["store_region"].eqNullSafe(ranks["_r"]) & month.eqNullSafe(ranks["_m"]))
                .drop("_r", "_m"))
    running = (Window.partitionBy(*SERIES).orderBy(month.asc_nulls_last(), *_tie_break())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumns({
        "cumulative_revenue": F.sum("total_revenue").over(running),
        "cumulative_quantity_sold": F.sum("total_quantity_sold").over(running),
        "demand_trend": demand_trend(F.col("mom_revenue_growth_pct")),
    })
    result = publish_demand(rows).withColumn("cumulative_revenue", to_double(F.col("cumulative_revenue")))
    result = result.select(*DEMAND_KEYS, "total_transactions", "total_quantity_sold", "total_revenue",
                           "avg_transaction_value", "avg_discount_pct", "active_stores",
                           "prev_month_revenue", "prev_month_quantity", "mom_revenue_growth_pct",
                           "mom_quantity_growth_pct", "product_revenue_rank_in_region",
                           "region_revenue_rank_in_month", "cumulative_revenue",
                           "cumulative_quantity_sold", "demand_trend")
    if not ordered:
        return result
    return result.orderBy("store_region", month.desc(), "product_revenue_rank_in_region")


def approx_active_stores(enriched_sales: DataFrame, log2_buckets: int = 12) -> DataFrame:
    """Approximate distinct stores per region, product and month.

    Each group keeps a HyperLogLog sketch merged across tasks instead of the
    exact set of stores. A sketch holds a few bytes per store while those are few
    and never more than its buckets; with 4096 of them the standard error is 1.6%."""
    return (enriched_sales.groupBy("store_region", "product_id", "first_day_of_month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("store_id", F.lit(log2_buckets))).alias("approx_active_stores")))
