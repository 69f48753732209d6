"""Worked examples of the model definitions on small rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import deliveries, demand, stockouts, turnover, warehouses

D = dt.date


def _inventory(spark, rows):
    schema = ("product_id string, warehouse_id string, snapshot_date date, quantity_available bigint, "
              "reorder_threshold bigint, product_name string, product_brand string, product_category string, "
              "supplier_id string, supplier_name string, warehouse_city string, warehouse_state string, "
              "warehouse_region string")
    attrs = ("Widget", "Acme", "Tools", "SUP-1", "Supplier One", "Springfield", "Oregon", "West")
    return spark.createDataFrame([(p, w, d, q, t, *attrs) for p, w, d, q, t in rows], schema)


STOCK_SERIES = [
    (D(2026, 1, 29), 50), (D(2026, 1, 30), 10), (D(2026, 2, 1), 9), (D(2026, 2, 2), 100),
    (D(2026, 2, 3), 0), (D(2026, 2, 4), None), (D(2026, 2, 5), 3),
]


@pytest.fixture
def stock(spark):
    return _inventory(spark, [("P1", "WH-1", d, q, 10) for d, q in STOCK_SERIES])


def test_stockout_runs(stock):
    events = stockouts.stockout_events(stock).orderBy("stockout_start_date").collect()
    assert [(e.stockout_start_date, e.stockout_end_date, e.stockout_duration_days,
             e.min_quantity_during_stockout) for e in events] == [
        (D(2026, 1, 30), D(2026, 2, 1), 3, 9), (D(2026, 2, 3), D(2026, 2, 3), 1, 0),
        (D(2026, 2, 5), D(2026, 2, 5), 1, 3)]


def test_stockout_runs_compared_as_text(stock):
    events = stockouts.stockout_events(stock, text_comparison=True).orderBy("stockout_start_date").collect()
    assert [(e.stockout_start_date, e.stockout_duration_days) for e in events] == [
        (D(2026, 1, 30), 1), (D(2026, 2, 3), 1)]


def test_stockout_trends(stock):
    trends = stockouts.stockout_trends(stockouts.stockout_events(stock)).orderBy("stockout_start_date").collect()
    assert [t.stockouts_in_month for t in trends] == [1, 2, 2]
    assert [t.total_stockout_days_in_month for t in trends] == [3, 2, 2]
    assert [t.cumulative_stockout_events for t in trends] == [1, 2, 3]
    assert "supplier_id" not in trends[0].asDict()


def test_inventory_optimization(stock):
    (row,) = stockouts.inventory_optimization(stockouts.stockout_events(stock)).collect()
    assert (row.total_stockout_events, row.total_days_stocked_out, row.avg_stockout_duration_days,
            row.months_with_stockout, row.stockout_risk_tier, row.optimization_recommendation) == (
        3, 5, 1.67, 2, "Medium", "Monitor")
    assert row.most_recent_stockout_date == D(2026, 2, 5)


def test_missing_day_does_not_end_a_run_but_null_quantity_does(spark):
    rows = [("P1", "WH-1", D(2026, 3, 1), 1, 10), ("P1", "WH-1", D(2026, 3, 5), 1, 10),
            ("P1", "WH-1", D(2026, 3, 6), None, 10), ("P1", "WH-1", D(2026, 3, 7), 1, 10)]
    events = stockouts.stockout_events(_inventory(spark, rows)).orderBy("stockout_start_date").collect()
    assert [(e.stockout_start_date, e.stockout_duration_days) for e in events] == [
        (D(2026, 3, 1), 5), (D(2026, 3, 7), 1)]


def _shipments(spark, rows):
    schema = ("shipment_id string, supplier_id string, supplier_name string, supplier_country string, "
              "carrier string, warehouse_id string, quantity_shipped bigint, shipment_date date, "
              "expected_delivery_date date, actual_delivery_date date")
    return deliveries.delivery_metrics(spark.createDataFrame(rows, schema))


@pytest.fixture
def shipped(spark):
    expected = D(2026, 3, 10)
    actuals = [D(2026, 3, 8), D(2026, 3, 10), D(2026, 3, 13), D(2026, 3, 15), None]
    rows = [(f"S{i}", "SUP-1", "One", "X", "C", "WH-1", 1, D(2026, 3, 1), expected, a)
            for i, a in enumerate(actuals)]
    rows.append(("S9", "SUP-2", "Two", "X", "C", "WH-1", 1, D(2026, 3, 1), expected, None))
    return _shipments(spark, rows)


def test_delivery_classification(shipped):
    got = {r.shipment_id: (r.delivery_status, r.is_on_time, r.delay_in_days) for r in shipped.collect()}
    assert [got[f"S{i}"] for i in range(5)] == [
        ("On Time", True, -2), ("On Time", True, 0), ("Late", False, 3), ("Late", False, 5),
        ("Pending", None, None)]


def test_supplier_scorecard(shipped):
    rows = {r.supplier_id: r for r in deliveries.supplier_performance(shipped).collect()}
    one, two = rows["SUP-1"], rows["SUP-2"]
    assert (one.on_time_delivery_rate_pct, one.performance_tier, one.avg_delay_days,
            one.longest_delay_days, one.performance_rank) == (50.0, "Poor", 4.0, 5, 1)
    assert (two.on_time_delivery_rate_pct, two.performance_tier, two.performance_rank) == (None, "Poor", 2)


def test_supplier_scorecard_as_coded(shipped):
    rows = {r.supplier_id: r for r in deliveries.supplier_performance(shipped, source_compatible=True).collect()}
    assert (rows["SUP-1"].avg_delay_days, rows["SUP-1"].longest_delay_days) == (2.0, 2)
    assert (rows["SUP-1"].performance_rank, rows["SUP-2"].performance_rank) == (2, 1)


def test_late_without_expected_date(spark):
    row = _shipments(spark, [("S1", "SUP-1", "One", "X", "C", "WH-1", 1, D(2026, 3, 1), None,
                              D(2026, 3, 2))]).collect()[0]
    assert (row.delivery_status, row.is_on_time, row.delay_in_days) == ("Late", False, None)


def test_warehouse_rates_are_means_of_daily_rates(spark):
    stock = _inventory(spark, [("P1", "WH-1", D(2026, 3, d), 50, 10) for d in (1, 2, 3)])
    ship = [("S1", "S", "S", "X", "C", "WH-1", 1, D(2026, 3, 1), D(2026, 3, 5), D(2026, 3, 5)),
            ("S2", "S", "S", "X", "C", "WH-1", 1, D(2026, 3, 2), D(2026, 3, 5), D(2026, 3, 5)),
            ("S3", "S", "S", "X", "C", "WH-1", 1, D(2026, 3, 2), D(2026, 3, 5), D(2026, 3, 7)),
            ("S4", "S", "S", "X", "C", "WH-1", 1, D(2026, 3, 2), D(2026, 3, 5), D(2026, 3, 6)),
            ("S5", "S", "S", "X", "C", "WH-1", 1, D(2026, 3, 4), D(2026, 3, 5), D(2026, 3, 5)),
            ("S6", "S", "S", "X", "C", "WH-1", 1, D(2026, 3, 4), D(2026, 3, 5), D(2026, 3, 5))]
    daily = warehouses.warehouse_daily_metrics_exact(stock, _shipments(spark, ship))
    rates = {r.snapshot_date.day: r.daily_on_time_rate_pct for r in daily.collect()}
    assert rates == {1: Decimal("100.00"), 2: Decimal("33.33"), 3: None}
    (card,) = warehouses.warehouse_efficiency(daily).collect()
    assert (card.avg_on_time_delivery_rate_pct, card.total_shipments_processed,
            card.avg_daily_shipments, card.total_days_observed) == (66.67, 4, 2.0, 3)


def test_warehouse_scorecard_as_coded(spark):
    rows = [("P1", "WH-1", D(2026, 3, 1), 9, 10), ("P2", "WH-1", D(2026, 3, 1), 100, 20), ("P3", "WH-1", D(2026, 3, 1), None, 20),
            ("P1", "WH-2", D(2026, 3, 1), 100, 20), ("P2", "WH-2", D(2026, 3, 1), 30, 20), ("P3", "WH-2", D(2026, 3, 1), 30, 20)]
    ship = [("S1", "S", "S", "X", "C", "WH-1", 1, D(2026, 3, 1), D(2026, 3, 5), D(2026, 3, 2)),
            ("S2", "S", "S", "X", "C", "WH-1", 1, D(2026, 3, 1), D(2026, 3, 5), D(2026, 3, 9))]
    daily = warehouses.warehouse_daily_metrics_exact(_inventory(spark, rows), _shipments(spark, ship), source_compatible=True)
    cards = {c.warehouse_id: c for c in warehouses.warehouse_efficiency(daily, source_compatible=True).collect()}
    one, two = cards["WH-1"], cards["WH-2"]
    # As text only '100' is at or before '20'; the early delivery is the one counted as delayed.
    assert (one.max_products_stocked_out_in_a_day, one.avg_stockout_rate_pct, one.avg_delay_days) == (1, 33.33, 3.0)
    assert (one.avg_on_time_delivery_rate_pct, two.avg_on_time_delivery_rate_pct) == (50.0, None)
    assert (two.efficiency_rank, one.efficiency_rank) == (1, 2)


def test_regional_stock_turnover(spark):
    early, late = dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 3)
    snapshots = spark.createDataFrame(
        [("P1", "WH-1", "2026-03-01", "10.0", early), ("P1", "WH-1", "2026-03-01", "9", late), ("P1", "WH-1", "2026-03-01", "12", late),
         ("P1", "WH-1", "2026-03-02", "20", early), ("P1", "WH-2", "2026-03-09", "4", early), ("P1", "WH-9", "2026-03-09", "5", early),
         ("P2", "WH-1", "2026-03-01", "0", early), (None, "WH-1", "2026-03-01", "7", early), ("P1", "WH-1", "2026-03-03", None, early)],
        "product_id string, warehouse_id string, snapshot_date string, quantity_available string, _source_file_modified timestamp")
    sales = spark.createDataFrame(
        [("P1", "ST-1", 30, D(2026, 3, 5)), ("P1", "ST-1", None, D(2026, 3, 6)), ("P1", "ST-1", 5, D(2026, 4, 1)),
         ("P1", None, 2, D(2026, 3, 1)), ("P2", "ST-1", 3, D(2026, 3, 1)), (None, "ST-1", 3, D(2026, 3, 1))],
        "product_id string, store_id string, quantity_sold bigint, transaction_date date")
    places = spark.createDataFrame([("WH-1", "West"), ("WH-1", "West"), ("WH-2", "West")], "warehouse_id string, warehouse_region string")
    stores = spark.createDataFrame([("ST-1", "West"), ("ST-1", "West")], "store_id string, store_region string")
    result = turnover.regional_stock_turnover(snapshots, sales, places, stores)
    assert {(r.region, r.product_id, r.month.month): (r.average_stock, r.units_sold, r.stock_turnover) for r in result.collect()} == {
        ("West", "P1", 3): (20.0, 30, 1.5), ("West", "P1", 4): (None, 5, None), ("West", "P2", 3): (0.0, 3, None),
        (None, "P1", 3): (5.0, 2, 0.4)}


def _sales(spark, rows):
    schema = ("transaction_id string, store_id string, product_id string, quantity_sold bigint, "
              "unit_price decimal(10,2), discount_pct decimal(5,4), sale_amount decimal(10,2), "
              "transaction_timestamp timestamp_ntz, transaction_date date, product_name string, "
              "product_brand string, product_category string, supplier_id string, supplier_name string, "
              "store_name string, store_city string, store_state string, store_region string, year int, "
              "month_number int, month_name string, quarter_number int, quarter_name string, "
              "first_day_of_month date, first_day_of_quarter date")
    out = []
    for i, (region, product, day, amount) in enumerate(rows):
        q = (day.month - 1) // 3 + 1
        out.append((f"T{i}", "ST-1", product, 1, Decimal(amount), Decimal("0"), Decimal(amount),
                    dt.datetime(day.year, day.month, day.day), day, "Name", "Brand", "Cat", "SUP-1",
                    "Sup", "Store", "City", "State", region, day.year, day.month, day.strftime("%b"), q,
                    f"Q{q}", day.replace(day=1), D(day.year, 3 * (q - 1) + 1, 1)))
    return spark.createDataFrame(out, schema)


@pytest.fixture
def monthly(spark):
    revenue = [(1, "100"), (2, "110"), (4, "99"), (5, "0"), (6, "50")]
    return _sales(spark, [("West", "P1", D(2026, m, 3), a) for m, a in revenue])


def test_month_over_month_growth_and_trend(monthly):
    exact = demand.sales_demand_metrics_exact(monthly)
    rows = demand.regional_sales_demand(exact).orderBy("first_day_of_month").collect()
    assert [r.mom_revenue_growth_pct for r in rows] == [None, 10.0, -10.0, -100.0, None]
    assert [r.demand_trend for r in rows] == [
        "Insufficient Data", "Growing", "Stable", "Declining", "Insufficient Data"]
    assert [r.cumulative_revenue for r in rows] == [100.0, 210.0, 309.0, 309.0, 359.0]


def test_previous_quarter_revenue(monthly):
    rows = demand.sales_demand_metrics(monthly).orderBy("first_day_of_month").collect()
    assert [r.prev_quarter_revenue for r in rows] == [None, None, 210.0, 210.0, 210.0]
    coded = demand.sales_demand_metrics(monthly, source_compatible=True).orderBy("first_day_of_month").collect()
    assert [r.prev_quarter_revenue for r in coded] == [None, 100.0, None, 99.0, 0.0]


def test_region_rank_in_month(spark):
    sales = _sales(spark, [("West", "P1", D(2026, 1, 3), "60"), ("West", "P2", D(2026, 1, 3), "60"),
                           ("East", "P3", D(2026, 1, 3), "100")])
    exact = demand.sales_demand_metrics_exact(sales)
    ranks = {r.product_id: r.region_revenue_rank_in_month for r in demand.regional_sales_demand(exact).collect()}
    assert ranks == {"P1": 1, "P2": 1, "P3": 2}
    coded = demand.regional_sales_demand(exact, source_compatible=True).collect()
    assert {r.product_id: r.region_revenue_rank_in_month for r in coded} == {"P1": 2, "P2": 2, "P3": 1}


def _tier(spark, fn, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(fn(*[F.col(c) for c in df.columns])).collect()]


def test_risk_tier_boundaries(spark):
    cases = [(1, "2"), (1, "3"), (1, "7"), (2, "1"), (4, "7"), (1, "8"), (5, "1")]
    got = _tier(spark, stockouts.risk_tier, [(e, Decimal(m)) for e, m in cases],
                "events bigint, mean decimal(10,2)")
    assert got == ["Low", "Medium", "Medium", "Medium", "Medium", "High", "High"]


def test_performance_tier_boundaries(spark):
    rates = ["90", "89.99", "75", "74.99", "60", "59.99", None]
    got = _tier(spark, deliveries.performance_tier, [(Decimal(r) if r else None,) for r in rates],
                "rate decimal(10,2)")
    assert got == ["Excellent", "Good", "Good", "Needs Improvement", "Needs Improvement", "Poor", "Poor"]


def test_efficiency_tier_boundaries(spark):
    cases = [("5", "90"), ("5.01", "90"), ("15", "75"), ("30", "0"), ("99", "60"), ("1", None),
             ("30.01", "59.99"), ("31", None)]
    rows = [(Decimal(s), Decimal(o) if o else None) for s, o in cases]
    got = _tier(spark, warehouses.efficiency_tier, rows, "s decimal(10,2), o decimal(10,2)")
    assert got == ["Excellent", "Good", "Good", "Needs Improvement", "Needs Improvement",
                   "Needs Improvement", "Poor", "Poor"]
