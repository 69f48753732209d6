"""Exact ``rank()`` over groups too large for one task.

``rank() OVER (PARTITION BY g ORDER BY k)`` sends every row of a group ``g`` to
one task, and so does any window in which most rows tie. Here rows are first
counted for each distinct ``(g, k)``, so ties collapse before they are shuffled.
A rank is one more than the rows with smaller keys, which are summed in two steps:

* keys are dealt to buckets by the size of their first column, 64 buckets for each
  doubling, so that buckets keep the order of the keys;
* a running sum over a group's buckets, of which there are at most some thousands,
  gives the rows before a bucket, and one within each bucket the rest.

The ranks are joined back to the rows by their keys. The result equals ``rank()``:
ties share a rank and the next rank skips.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_A_DOUBLING = 64


@dataclass(frozen=True)
class OrderKey:
    """One ordering column: ``descending`` and ``nulls_last`` as in SQL."""
    column: str
    descending: bool = False
    nulls_last: bool = False

    def sort_order(self, column: str | None = None) -> Column:
        c = F.col(column or self.column)
        if self.descending:
            return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()


def size_bucket(value: Column) -> Column:
    """A bucket number that never falls when a numeric value rises; NULL for NULL, and NaN last as in any order."""
    size = value.cast("double")
    return F.when(F.isnan(size), size).otherwise(F.signum(size) * F.floor(F.log2(1 + F.abs(size)) * BUCKETS_A_DOUBLING))


def spread_rank(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[OrderKey], name: str) -> DataFrame:
    """``rank()`` over ``partition_by`` ordered by ``order_by``, whose first column is numeric, spread over many tasks."""
    keys = [*partition_by, *(k.column for k in order_by)]
    renamed = {k: f"_rk_{k}" for k in keys}
    groups = [renamed[c] for c in partition_by]
    counts = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).withColumnsRenamed(renamed)
              .withColumn("_bucket", size_bucket(F.col(renamed[order_by[0].column]))))
    earlier = (Window.unboundedPreceding, -1)
    of_group = Window.partitionBy(*groups).orderBy(order_by[0].sort_order("_bucket")).rowsBetween(*earlier)
    buckets = (counts.groupBy(*groups, "_bucket").agg(F.sum("_rows").alias("_filled"))
               .select(*(F.col(c).alias(f"_of{c}") for c in (*groups, "_bucket")), F.coalesce(F.sum("_filled").over(of_group), F.lit(0)).alias("_before")))
    of_bucket = Window.partitionBy(*groups, "_bucket").orderBy(*(k.sort_order(renamed[k.column]) for k in order_by)).rowsBetween(*earlier)
    within = counts.withColumn("_within", F.coalesce(F.sum("_rows").over(of_bucket), F.lit(0)))
    ranks = within.join(buckets, [F.col(c).eqNullSafe(F.col(f"_of{c}")) for c in (*groups, "_bucket")])
    ranks = ranks.select(*renamed.values(), (F.col("_before") + F.col("_within") + 1).cast("int").alias("_rank"))
    ranked = df.join(ranks, [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys])
    return ranked.withColumn(name, F.col("_rank")).drop("_rank", *renamed.values())
