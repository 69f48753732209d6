"""Find texts that were seen before, by an index of text digests that outlives a session.

The index is a table bucketed and sorted by digest, so that it is never shuffled.
A load of documents goes through it in three steps:

1. Copies within the load are reduced to one row a digest, before any shuffle.
2. A sort-merge anti-join with the index finds the digests that are new; they are
   appended with the id of the document that stays.
3. Every document learns from the index which one stays for its text.

Two texts are equal if only white space tells them apart. A missing text counts as empty.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import written

WHITE_SPACE = " \t\n\x0b\f\r"

LARGE_GROUPS = 1000
"""A group of copies is large if it holds more than this part of a load: there are never more such groups than this."""


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its white space, in lower-case hexadecimal digits."""
    bare = reduce(lambda rest, space: F.replace(rest, F.lit(space), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))
    return F.sha2(bare, 256)


def open_index(spark: SparkSession, path: str, buckets: int = 64, id_type: str = "bigint") -> str:
    """Name of the session's table over the index at ``path``, which begins empty.

    Another session opens the same index by the same path and number of buckets; at least as
    many buckets as shuffle partitions spare the index every shuffle."""
    name = f"text_digests_{hashlib.md5(path.encode()).hexdigest()[:16]}"
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest string, keep_id {id_type}) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'")
    return name


def deduplicate(docs: DataFrame, index: str) -> DataFrame:
    """Which of the documents (``doc_id``, ``text``) stay, given the texts in ``index``, which learns the new ones.

    Returns for each row: doc_id, keep_id (the document that stays for this text, of this load or an earlier
    one), group_size (rows of this load with the text), kept, text_sha256. Of equal new texts the one with the most
    characters stays, then the smallest id, a missing id last; of repeated rows one stays. A load that
    was stopped may be run again: it finds its own documents in the index and keeps them.
    """
    spark = docs.sparkSession
    rows = written(docs.select("doc_id", text_digest(F.col("text")).alias("digest"), F.length(F.coalesce("text", F.lit(""))).alias("length"),
                               F.monotonically_increasing_id().alias("row")), "text-digests")
    first = F.min(F.struct((-F.col("length")).alias("order"), F.isnull("doc_id").alias("unnamed"), "doc_id", "row"))
    groups = written(rows.groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size")), "text-groups")
    new = groups.hint("merge").join(spark.table(index), "digest", "left_anti")
    new.select("digest", F.col("first.doc_id").alias("keep_id")).write.insertInto(index)
    known = (groups.join(spark.table(index).hint("merge"), "digest")
             .select("digest", "keep_id", "group_size", F.when(F.col("first.doc_id").eqNullSafe(F.col("keep_id")), F.col("first.row")).alias("kept_row")))
    return _tell_rows(rows, known).select("doc_id", "keep_id", "group_size", F.coalesce(F.col("row") == F.col("kept_row"), F.lit(False)).alias("kept"),
                                          F.col("digest").alias("text_sha256"))


def _tell_rows(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Joins rows with what is known of their digests. Rows of large groups stay where they are, so none gathers in one task."""
    known = written(known, "known-digests")
    large = F.col("group_size") > rows.count() / LARGE_GROUPS
    hot = F.broadcast(known.where(large))  # fewer than LARGE_GROUPS rows
    others = rows.join(hot.select("digest"), "digest", "left_anti").join(known.where(~large), "digest")
    return rows.join(hot, "digest").unionByName(others)
