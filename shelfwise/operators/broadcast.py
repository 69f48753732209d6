"""Broadcasting dimensions only behind a check of their size.

The planner estimates the size of a joined dimension as the product of its
inputs' sizes, so a small dimension built by a join is rarely broadcast and the
large fact side is shuffled once per dimension instead. Here dimensions are
measured first, all in one job with partial sums per task: one at or under
the bound is broadcast and the fact rows stay where they are; one above it is
left to the planner, which sort-merges (adaptive execution splits skewed keys).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What every executor may hold of one dimension, as text.
MAX_BROADCAST_BYTES = 64 << 20


def dimension_sizes(dims: Mapping[str, DataFrame]) -> dict[str, int]:
    """Bytes of the dimensions, written as JSON, in one job."""
    sizes = [df.agg(F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0)).alias("bytes"))
             .select(F.lit(name).alias("name"), "bytes") for name, df in dims.items()]
    return {r.name: r.bytes for r in reduce(DataFrame.unionByName, sizes).collect()}


def broadcast_if_bounded(dims: Mapping[str, DataFrame],
                         max_bytes: int = MAX_BROADCAST_BYTES) -> dict[str, DataFrame]:
    """Each dimension, marked for broadcast when it holds at most ``max_bytes``.

    Nothing is kept between jobs: the joins compute these small tables again,
    and so always see current rows."""
    sizes = dimension_sizes(dims)
    return {name: F.broadcast(df) if sizes[name] <= max_bytes else df for name, df in dims.items()}
