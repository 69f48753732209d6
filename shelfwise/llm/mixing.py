"""Mix sources to target weights under a token budget.

Sources form a tree, such as domain, language, source. The budget goes down the
tree by weight. A node can't use more than its documents hold in the allowed number
of epochs; what it leaves is dealt to its siblings, again by weight, and only what
all of them leave goes back to the level above. Each leaf then takes whole epochs
of its documents and, of one more epoch in seeded order, the longest beginning
that fits. That beginning is one hash value a leaf, so texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import written

WORDS = r"\S+"
_BUCKETS = 4096
"""Parts of a leaf's seeded order whose tokens are summed before one part is sorted."""


def _key(path: Sequence[str]) -> Column:
    return F.concat_ws("/", *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in path))


def share_budget(leaves: DataFrame, levels: Sequence[str], budget: Column, weights: Mapping[str, float]) -> DataFrame:
    """Leaves (levels, capacity) with the tokens ``share`` of the budget that each gets."""
    table = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else None
    shares = None
    for depth in range(1, len(levels) + 1):
        path, above = list(levels[:depth]), list(levels[:depth - 1])
        weight = F.coalesce(table[_key(path)], F.lit(1.0)) if weights else F.lit(1.0)
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn("weight", weight)
        if shares is None:
            nodes = nodes.withColumn("given", budget)
        else:
            same = [F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in above]
            nodes = (nodes.alias("n").join(shares.withColumnRenamed("share", "given").alias("s"), same)
                     .select(*(F.col(f"n.{c}") for c in (*path, "capacity", "weight")), "given"))
        # Nodes that fill up first come first; node i fills up if its capacity is below
        # its part of what those before it leave.
        order = Window.partitionBy(*(above or [F.lit(0)])).orderBy(F.col("capacity") / F.col("weight"), *path)
        before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
        level = (F.col("given") - F.coalesce(F.sum("capacity").over(before), F.lit(0))) / F.sum("weight").over(after)
        whole = Window.partitionBy(*(above or [F.lit(0)]))
        nodes = (nodes.where("weight > 0").withColumn("level", level)
                 .withColumn("full", F.col("capacity") <= F.col("level") * F.col("weight"))
                 .withColumn("level", F.min(F.when(~F.col("full"), F.struct(F.col("capacity") / F.col("weight"), "level"))).over(whole)["level"]))
        shares = nodes.select(*path, F.when(F.col("full"), F.col("capacity").cast("double")).otherwise(F.col("level") * F.col("weight")).alias("share"))
    return shares


def mix_sources(docs: DataFrame, levels: Sequence[str], weights: Mapping[str, float], budget_share: float = 1.0, max_epochs: int = 4,
                seed: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The chosen documents, with ``epochs``: how often each is to be read.

    ``levels`` are the columns of the tree from its root. ``weights`` gives nodes by
    their path, such as ``"web/en"``, a weight among their siblings; others weigh 1,
    and a weight of 0 leaves a node out. The budget is ``budget_share`` of the words
    of all documents. ``n_words`` is added too; both replace input columns.

    Null levels are nodes of their own, with an empty name in a path. A null text has
    no words and follows its place in the order. Rows that repeat an id come and go
    together, as do rows without an id that repeat a text.
    """
    docs = docs.drop("epochs", "n_words")
    order = lambda epoch: F.xxhash64(F.lit(seed), epoch, F.coalesce(F.col(doc_id).cast("string"), F.col(text)))
    n_words = F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")
    # All decisions are made on this table, which has no texts.
    slim = written(docs.select(*levels, n_words.alias("n_words"), *(order(F.lit(e)).alias(f"order_{e}") for e in range(max_epochs))), "mixing")
    leaves = slim.groupBy(*levels).agg(F.sum("n_words").alias("held")).withColumn("capacity", F.col("held") * max_epochs)
    total = slim.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
    shares = share_budget(leaves, levels, F.lit(float(total * budget_share)), weights)
    same = lambda a, b: [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in levels]
    plan = (leaves.alias("l").join(shares.alias("s"), same("l", "s"))
            .select(*(F.col(f"l.{c}") for c in levels), "held", "share")
            .withColumn("whole", F.when(F.col("held") > 0, F.floor(F.col("share") / F.col("held") + 1e-9)).otherwise(1).cast("int"))
            .withColumn("rest", F.greatest(F.col("share") - F.col("whole") * F.col("held"), F.lit(0.0))))
    plan = written(plan, "mixing")
    place = F.get(F.array(*(f"order_{e}" for e in range(max_epochs))), F.col("whole"))
    placed = (slim.alias("d").join(plan.alias("p"), same("d", "p")).where(F.col("whole") < max_epochs)
              .select(*(F.col(f"p.{c}") for c in levels), "rest", "n_words", place.alias("place"))
              .withColumn("part", F.shiftright("place", 64 - _BUCKETS.bit_length() + 1)))
    # The part of the order in which a leaf's budget ends, and what is left of it there.
    parts = (placed.groupBy(*levels, "rest", "part").agg(F.sum("n_words").alias("n"))
             .withColumn("end", F.sum("n").over(Window.partitionBy(*levels).orderBy("part")))
             .where("end > rest").groupBy(*levels, "rest").agg(F.min(F.struct("part", F.expr("rest - (end - n)").alias("left"))).alias("at")))
    last = (placed.alias("d").join(parts.alias("p"), [*same("d", "p"), F.col("d.part") == F.col("p.at.part")])
            .select(*(F.col(f"d.{c}") for c in levels), "place", "n_words", F.col("at.left").alias("left"))
            .withColumn("end", F.sum("n_words").over(Window.partitionBy(*levels).orderBy("place")))
            .where("end > left").groupBy(*levels).agg(F.min("place").alias("stop")))
    limits = written(plan.alias("p").join(last.alias("s"), same("p", "s"), "left").select(*(F.col(f"p.{c}") for c in levels), "whole", "stop"), "mixing")
    epoch = F.array(*(order(F.lit(e)) for e in range(max_epochs)))
    # No stop: the rest of the budget is nothing beyond whole epochs, or takes all.
    whole = F.col("l.whole")  # documents may have columns of these names
    epochs = whole + F.when((whole < max_epochs) & (F.get(epoch, whole) < F.col("l.stop")), 1).otherwise(0)
    return (docs.alias("d").join(limits.alias("l"), same("d", "l")).withColumn("epochs", epochs.cast("int")).where("epochs > 0")
            .select("d.*", n_words.alias("n_words"), "epochs"))
