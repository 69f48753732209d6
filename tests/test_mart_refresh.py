"""Marts rebuilt from merged loads, against SQL over the latest load of each key."""

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfwise.operators.load_tags import utc_day
from shelfwise.plans.mart_refresh import SOURCES, merge_new_loads
from shelfwise.sources.raw import RawTables, RawView
from shelfwise.workspace import Lake


def loads(raw, run, runs):
    """The raw tables with only those loads whose day falls to one of several runs."""
    tables = {}
    for name, source in SOURCES.items():
        day = F.unix_date(utc_day(F.col(source.loaded_at)))
        tables[name] = getattr(raw, name).where(F.floor(day / 40) % runs == run)
    return RawView(raw, **tables)


def test_new_rows_are_read_once_for_enriched_tables_and_facts(spark, data_dir, tmp_path):
    raw = RawTables(spark, f"{data_dir}/odd")
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(_):
        read.add(1)
        return True

    sales = raw.sales_transactions.limit(40).localCheckpoint()
    new = RawView(raw, inventory_snapshots=raw.inventory_snapshots.limit(10), shipments_landed=raw.shipments_landed.limit(10),
                  sales_transactions=sales.where(counted.asNondeterministic()("transaction_id")))
    for runs in (1, 2):
        merge_new_loads(spark, new, Lake(str(tmp_path)))
        assert read.value == runs * sales.count()
