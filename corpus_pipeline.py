"""From collected documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns documents
in the same columns; the last returns the pieces of packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.near_copies import near_copies
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.quality import judge_quality
from shelfwise.llm.queries import LANGUAGE_WEIGHTS, default_tokenizer, read_table, with_domain
from shelfwise.llm.repeats import document_key, remove_repeats
from shelfwise.llm.tables import written

MIXTURE_SHARE = 0.9
"""Size of the mixture against the documents that reach it."""


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return judge_quality(docs).where("kept").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near copies, once if its row is repeated.

    Documents without an id are known by their text."""
    first = near_copies(docs).select(F.col("class_id").alias("_key")).distinct()
    kept = docs.withColumn("_key", document_key("doc_id", "text")).join(first, "_key", "left_semi")
    return kept.dropDuplicates(["_key", "text"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with no word left go."""
    cut = remove_repeats(docs.select(*docs.columns)).where("n_words > n_removed")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of a mixture in which languages and sources have their weights, each read once at most."""
    mixed = mix_sources(with_domain(docs), ("domain", "lang", "source"), LANGUAGE_WEIGHTS, budget_share=MIXTURE_SHARE, max_epochs=1)
    return mixed.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in full sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
