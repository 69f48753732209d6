"""Dimension entries that multiply fact rows: a fact row appears once for each row that its id has in a dimension."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNITS = {"inventory": "quantity_available", "shipments": "quantity_shipped", "sales": "quantity_sold"}
PAIRS = {"products": ("product_id", ("inventory", "shipments", "sales")), "warehouses": ("warehouse_id", ("inventory", "shipments")),
         "stores": ("store_id", ("shipments", "sales"))}
"""Each dimension's id, and the facts that refer to it."""


def repeated_entries(dimension: DataFrame, key: str) -> DataFrame:
    """Ids with several rows, how many they have, and the columns in which these differ, NULL from any value."""
    columns = sorted(c for c in dimension.columns if c != key)
    differs = [F.when((F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))), F.lit(c)) for c in columns]
    return (dimension.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("dimension_id"))
            .agg(F.count(F.lit(1)).alias("dimension_rows"), F.array_compact(F.array(*differs)).alias("differing_columns"))
            .where("dimension_rows > 1"))


def trace_multiplied_facts(facts: dict[str, DataFrame], dimensions: dict[str, DataFrame]) -> DataFrame:
    """One row per fact, dimension and id that multiplies staged rows of the fact: why it has several rows, and the rows
    and units that it adds. Facts are reduced to one row an id before they meet the dimension."""
    found = []
    for name, (key, fact_names) in PAIRS.items():
        repeated = repeated_entries(dimensions[name], key)
        for fact in fact_names:
            held = facts[fact].groupBy(F.col(key).alias("dimension_id")).agg(F.count(F.lit(1)).alias("fact_rows"), F.coalesce(F.sum(UNITS[fact]), F.lit(0)).alias("units"))
            more = F.col("dimension_rows") - 1
            found.append(held.join(repeated, "dimension_id").select(
                F.lit(fact).alias("fact_name"), F.lit(name).alias("dimension"), "dimension_id", "dimension_rows", "differing_columns", "fact_rows",
                (F.col("fact_rows") * more).alias("added_rows"), (F.col("units") * more).alias("added_units")))
    return reduce(DataFrame.unionByName, found)
