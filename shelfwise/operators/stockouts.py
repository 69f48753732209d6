"""Stockout events and the marts built on them.

A stockout event is a maximal run of low-stock snapshots of one product in one
warehouse (gaps and islands): ordered by date, every non-low snapshot starts a
new run, a missing day does not end one, and a NULL quantity does (it is not
low). Runs are numbered by a running count of non-low rows, so the whole
computation is one window and one aggregate over the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.calendar import month_start
from shelfwise.functions.numeric import as_decimal_count, exact_mean, to_double
from shelfwise.functions.stock import is_low_stock, is_low_stock_as_text
from shelfwise.operators.enrich import INVENTORY_ATTRIBUTES

PAIR = ("product_id", "warehouse_id")
EVENT_COLUMNS = (
    "product_id", "warehouse_id", *INVENTORY_ATTRIBUTES, "stockout_start_date",
    "stockout_end_date", "stockout_duration_days", "min_quantity_during_stockout",
    "reorder_threshold",
)
PAIR_ATTRIBUTES = tuple(a for a in INVENTORY_ATTRIBUTES if a != "supplier_id")

HIGH, MEDIUM, LOW = "High", "Medium", "Low"
RISK_TIERS = (HIGH, MEDIUM, LOW)
ADVICE = {HIGH: "Urgent", MEDIUM: "Monitor", LOW: "Stable: No immediate action required"}


def stockout_events(enriched_inventory: DataFrame, text_comparison: bool = False) -> DataFrame:
    """One row per stockout run and per distinct combination of its attributes.

    ``text_comparison`` reproduces the source system, which compared the two
    quantities as text and took their minimum and maximum in text order.
    """
    q, t = F.col("quantity_available"), F.col("reorder_threshold")
    low = is_low_stock_as_text(q, t) if text_comparison else is_low_stock(q, t)
    # Versions of one snapshot day are ordered by quantity, highest first, so
    # the order of a low and a non-low version of the same day is fixed.
    history = (Window.partitionBy(*PAIR)
               .orderBy(F.col("snapshot_date").asc_nulls_last(), q.desc_nulls_first(),
                        t.asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = (enriched_inventory
            .withColumn("_low", low)
            .withColumn("_run", F.sum(F.when(F.col("_low"), 0).otherwise(1)).over(history))
            .where(F.col("_low")))
    if text_comparison:
        lowest = F.min(q.cast("string")).cast("bigint")
        highest_threshold = F.max(t.cast("string")).cast("bigint")
    else:
        lowest, highest_threshold = F.min(q), F.max(t)
    start, end = F.col("stockout_start_date"), F.col("stockout_end_date")
    return (runs.groupBy(*PAIR, *INVENTORY_ATTRIBUTES, "_run")
            .agg(F.min("snapshot_date").alias("stockout_start_date"),
                 F.max("snapshot_date").alias("stockout_end_date"),
                 lowest.alias("min_quantity_during_stockout"),
                 highest_threshold.alias("reorder_threshold"))
            .withColumn("stockout_duration_days", (F.datediff(end, start) + 1).cast("int"))
            .select(*EVENT_COLUMNS))


def stockout_trends(events: DataFrame) -> DataFrame:
    """Each event with its start month, the pair's events and days in that month,
    and the event's position in the pair's history (ties in start date are open)."""
    start = F.col("stockout_start_date")
    in_month = Window.partitionBy(*PAIR, "stockout_month")
    # Events starting the same day are ordered by their remaining columns.
    tie_break = [F.col(c).asc_nulls_first() for c in (*PAIR_ATTRIBUTES, "min_quantity_during_stockout",
                                                       "reorder_threshold")]
    history = Window.partitionBy(*PAIR).orderBy(start.asc_nulls_last(),
                                                F.col("stockout_end_date").asc_nulls_last(), *tie_break)
    return (events.drop("supplier_id")
            .withColumn("stockout_month", month_start(start))
            .withColumn("stockout_year", F.year(start))
            .withColumn("stockout_month_number", F.month(start))
            .withColumn("stockouts_in_month", F.count(F.lit(1)).over(in_month))
            .withColumn("total_stockout_days_in_month",
                        F.sum("stockout_duration_days").over(in_month).cast("bigint"))
            .withColumn("cumulative_stockout_events", F.row_number().over(history).cast("bigint")))


def risk_tier(events: Column, mean_days: Column) -> Column:
    """High when events >= 5 or the rounded mean > 7; Medium for 2-4 events or a
    mean of 3-7; otherwise Low."""
    return (F.when((events >= 5) | (mean_days > 7), F.lit(HIGH))
            .when(events.between(2, 4) | mean_days.between(3, 7), F.lit(MEDIUM))
            .otherwise(F.lit(LOW)))


def inventory_optimization(events: DataFrame, ordered: bool = True) -> DataFrame:
    """Risk tier and advice per product and warehouse that ever stocked out."""
    duration = F.col("stockout_duration_days")
    summary = (events.groupBy(*PAIR, *PAIR_ATTRIBUTES)
               .agg(F.count(F.lit(1)).alias("total_stockout_events"),
                    F.sum(duration).cast("bigint").alias("total_days_stocked_out"),
                    exact_mean(as_decimal_count(duration)).alias("_mean_days"),
                    F.max(duration).alias("longest_stockout_days"),
                    F.min("stockout_start_date").alias("first_stockout_date"),
                    F.max("stockout_end_date").alias("most_recent_stockout_date"),
                    F.count_distinct(month_start(F.col("stockout_start_date")))
                    .alias("months_with_stockout")))
    tier = risk_tier(F.col("total_stockout_events"), F.col("_mean_days"))
    advice = F.create_map(*[F.lit(x) for kv in ADVICE.items() for x in kv])
    result = (summary.withColumn("stockout_risk_tier", tier)
              .withColumn("optimization_recommendation", advice[F.col("stockout_risk_tier")])
              .withColumn("avg_stockout_duration_days", to_double(F.col("_mean_days")))
              .select(*PAIR, *PAIR_ATTRIBUTES, "total_stockout_events", "total_days_stocked_out",
                      "avg_stockout_duration_days", "longest_stockout_days", "first_stockout_date",
                      "most_recent_stockout_date", "months_with_stockout", "stockout_risk_tier",
                      "optimization_recommendation"))
    if not ordered:
        return result
    tier_order = F.array_position(F.array(*[F.lit(x) for x in RISK_TIERS]), F.col("stockout_risk_tier"))
    return result.orderBy(tier_order, F.col("total_stockout_events").desc())


def supplier_stockout_exposure(events: DataFrame) -> DataFrame:
    """Events, days stocked out and affected products and pairs per supplier."""
    return (events.groupBy("supplier_id", "supplier_name")
            .agg(F.count(F.lit(1)).alias("total_stockout_events"),
                 F.sum("stockout_duration_days").cast("bigint").alias("total_days_stocked_out"),
                 F.count_distinct(F.struct(*PAIR)).alias("pairs_affected"),
                 F.count_distinct("product_id").alias("products_affected"),
                 F.max("stockout_end_date").alias("latest_stockout_end")))


def drop_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    p = pairs.select(*[F.col(c).alias(f"_p_{c}") for c in PAIR])
    on = [rows[c].eqNullSafe(p[f"_p_{c}"]) for c in PAIR]
    return rows.join(p, on, "left_anti")


def recompute_bounds(previous_events: DataFrame, increment: DataFrame) -> DataFrame:
    """Per pair touched by ``increment``: the date from which its history must be
    recomputed (``_from``), or NULL for the whole history.

    Events are separated by non-low rows, so an event that starts before the
    last previous event starting on or before the earliest new date cannot
    change. Without such an event, every earlier row was non-low and the
    recomputation starts at the earliest new date. Two events may share a day, on
    which one ends and the next starts; a recomputation never starts on such a
    day, but with the first of these events. Undated rows sort last and
    are always recomputed; a pair whose new rows are all undated is recomputed
    whole."""
    new = (increment.select(*PAIR, F.col("snapshot_date").cast("date").alias("_d"))
           .groupBy(*PAIR).agg(F.min("_d").alias("_first_new")))
    starts = previous_events.select(*[F.col(c).alias(f"_e_{c}") for c in PAIR],
                                    F.col("stockout_start_date").alias("_start"), F.col("stockout_end_date").alias("_end"))
    earlier = (Window.partitionBy(*[f"_e_{c}" for c in PAIR]).orderBy(F.unix_date("_start"))
               .rangeBetween(Window.unboundedPreceding, -1))
    starts = (starts.where(F.col("_start").isNotNull()).withColumn("_reached", F.max("_end").over(earlier))
              .where(F.col("_reached").isNull() | (F.col("_reached") < F.col("_start"))))
    on = [new[c].eqNullSafe(starts[f"_e_{c}"]) for c in PAIR] + [starts["_start"] <= new["_first_new"]]
    last_start = (new.join(starts, on, "left").groupBy(*PAIR, "_first_new")
                  .agg(F.max("_start").alias("_last_start")))
    return last_start.select(*PAIR, F.coalesce("_last_start", "_first_new").alias("_from"))


def rows_from_bounds(rows: DataFrame, bounds: DataFrame) -> DataFrame:
    """Raw snapshot rows of the bounded pairs at or after their ``_from`` date, undated rows included."""
    b = bounds.select(*[F.col(c).alias(f"_b_{c}") for c in PAIR], "_from")
    on = [rows[c].eqNullSafe(b[f"_b_{c}"]) for c in PAIR]
    day = F.col("snapshot_date").cast("date")
    return (rows.join(b, on).where(F.col("_from").isNull() | day.isNull() | (day >= F.col("_from")))
            .select(*rows.columns))


def events_before_bounds(previous_events: DataFrame, bounds: DataFrame) -> DataFrame:
    """Previous events of the bounded pairs that start before their ``_from`` date."""
    b = bounds.select(*[F.col(c).alias(f"_b_{c}") for c in PAIR], "_from")
    on = [previous_events[c].eqNullSafe(b[f"_b_{c}"]) for c in PAIR]
    return (previous_events.join(b, on).where(F.col("stockout_start_date") < F.col("_from"))
            .select(*previous_events.columns))
