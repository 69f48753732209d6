"""Corpus jobs over the tables of one folder: each reads whole tables and applies one operator."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import class_model
from shelfwise.llm.centroids import cluster_vectors
from shelfwise.llm.class_model import score_texts
from shelfwise.llm.exact_copies import deduplicate, open_index
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.near_copies import near_copies
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.pages import extract_pages
from shelfwise.llm.quality import judge_quality
from shelfwise.llm.repeats import remove_repeats
from shelfwise.llm.token_trees import recount_edited
from shelfwise.llm.toxicity import confirmed_texts, score_toxicity, train
from shelfwise.workspace import new_run_dir

LANGUAGE_WEIGHTS = {"src/en": 0.55, "src/de": 0.15, "src/fr": 0.15, "src/es": 0.15}
"""Wanted shares of the languages within the collected sources; sources of a language weigh alike."""

PERSONAL = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+|\+?\d[\d ()-]{7,}\d")
"""E-mail addresses and long numbers, such as those of telephones and cards."""


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def with_domain(docs: DataFrame) -> DataFrame:
    """Adds ``domain``, the family of a source: the letters that its name begins with."""
    return docs.withColumn("domain", F.regexp_extract("source", "^[a-z]+", 0))


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """Each document's class of near copies and its number of links."""
    return near_copies(read_table(spark, root, "documents"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How often each document is read in a mixture as large as the corpus, with
    languages at their target weights and no more than four epochs of any source."""
    docs = with_domain(read_table(spark, root, "documents"))
    mixed = mix_sources(docs, ("domain", "lang", "source"), LANGUAGE_WEIGHTS)
    return mixed.select("doc_id", "domain", "lang", "source", "n_words", "epochs")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of each document, and whether it is kept."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = judge_quality(read_table(spark, root, "documents").select("doc_id", "text"), measures=names)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", *names, failed.alias("base_failed"), "kept")


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document before and after passages of 20 words seen earlier are cut, with a digest of what is left."""
    cut = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"\s+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of up to 2048 tokens."""
    packed = pack_documents(read_table(spark, root, "documents"), default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
                         "context_size", "step_group")


def personal_data_edits(text: str) -> list[dict]:
    """Edits that put a mark in place of personal data."""
    return [{"start": m.start(), "length": m.end() - m.start(), "replacement": "<masked>"} for m in PERSONAL.finditer(text)]


def tokens_after_masking(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document before and after personal data is masked, and the characters encoded again for it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    edited = recount_edited(docs, default_tokenizer(), personal_data_edits)
    return edited.select("doc_id", "n_tokens_before", F.col("n_edits").cast("int").alias("n_edits"), "n_tokens", "n_encoded")


def _fold(divisor: int):
    """A document's fold by its id; one without an id is in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(0))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels; the rest is held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    seen = docs.where(_fold(3) != 1)
    labels = read_table(spark, root, "labels").where(_fold(3) != 1).where("toxic is not null")
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    classifiers = train(confirmed_texts(seen, labels.where("toxic = 1")), seen, prior)
    scored = score_toxicity(docs, classifiers)
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def class_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable each document is to a class-based model of six sevenths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_texts(docs, class_model.train(docs.where(_fold(7) != 2)))
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of the embeddings, with a digest of each one's centroid."""
    clustered = cluster_vectors(read_table(spark, root, "embeddings"))
    centroid = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return clustered.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroid.alias("centroid_sha256"))


def exact_copy_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents stay when the whole corpus is loaded into an empty index of text digests."""
    index = open_index(spark, f"{new_run_dir(spark, 'digest-index')}/index")
    return deduplicate(read_table(spark, root, "documents"), index)
