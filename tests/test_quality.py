"""Checks pass on clean rows and count injected faults. The faulty rows are made up for the tests."""

import datetime as dt

from shelfwise.operators import quality
from shelfwise.operators.staging import stage_stores

from .helpers import rows_of


def test_not_null_counts_every_column(spark):
    df = spark.createDataFrame([("a", None), (None, None)], "x string, y string")
    assert rows_of(quality.check_not_null(df, "m", ["x", "y"])) == [("m", "x", 1), ("m", "y", 2)]


def test_unique_reports_repeated_non_null_keys(spark):
    df = spark.createDataFrame([("ST-1", "A"), ("ST-1", "B"), (None, "C"), (None, "D"), ("ST-2", "E")],
                               "store_id string, store_name string")
    assert rows_of(quality.check_unique(df, "stage_stores", "store_id")) == [
        ("stage_stores", "store_id", "ST-1", 2)]


def test_accepted_values_are_exact(spark):
    raw = spark.createDataFrame(
        [("ST-1", "A", "C", "S", "North", "31/02/2020"), ("ST-2", "B", "C", "S", "west", "5/3/2020"),
         ("ST-3", "C", "C", "S", "", "05/03/2020"), ("ST-4", "D", "C", "S", "West", "")],
        "store_id string, store_name string, city string, state string, region string, store_open_date string")
    stores = stage_stores(raw)
    assert rows_of(quality.check_accepted_values(stores, "stage_stores", "store_region", quality.REGIONS)) == [
        ("stage_stores", "store_region", "", 1), ("stage_stores", "store_region", "North", 1),
        ("stage_stores", "store_region", "west", 1)]
    assert rows_of(quality.check_not_null(stores, "stage_stores", ["store_open_date"])) == [
        ("stage_stores", "store_open_date", 2)]


def test_relationships_report_orphans_as_text(spark):
    child = spark.createDataFrame([("P1", dt.date(2026, 1, 1)), ("P9", dt.date(2027, 1, 1)), (None, None)],
                                  "product_id string, transaction_date date")
    dates = spark.createDataFrame([(dt.date(2026, 1, 1),)], "date_day date")
    products = spark.createDataFrame([("P1",)], "product_id string")
    parents = [("transaction_date", dates, "date_day"), ("product_id", products, "product_id")]
    assert rows_of(quality.check_relationships(child, "fact_sales", parents)) == [
        ("fact_sales", "product_id", "P9", 1), ("fact_sales", "transaction_date", "2027-01-01", 1)]


def test_report_counts_orphans_of_each_column(spark):
    child = spark.createDataFrame([("P9", "ST-1"), ("P9", "ST-1"), (None, "ST-1")], "product_id string, store_id string")
    models = {"sales": child, "products": spark.createDataFrame([("P1",)], "product_id string"),
              "stores": spark.createDataFrame([("ST-1",)], "store_id string")}
    tests = {"sales": quality.ModelTests(relationships=(("product_id", "products", "product_id"), ("store_id", "stores", "store_id")))}
    assert rows_of(quality.quality_report(models, tests)) == [
        ("sales", "product_id", "relationships", 2), ("sales", "store_id", "relationships", 0)]


def test_report_has_every_declared_assertion(spark, data_dir):
    from shelfwise.plans.models import models_at
    report = models_at(spark, f"{data_dir}/sf0.001").quality_report
    rows = report.collect()
    assert len(rows) == 185
    assert {r.check for r in rows} == {"not_null", "unique", "accepted_values", "relationships"}
    assert all(r.failures >= 0 for r in rows)
