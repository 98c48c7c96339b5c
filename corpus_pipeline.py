"""Corpus preparation: from raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept. ``run`` writes every stage's
result to the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm import chunk_bpe, decontamination, language_id, line_templates, simhash_links
from voltcast.llm.tables import read_text_table
from voltcast.session import new_run_path


# A document is in a language if at least this share of its text is.
MIN_LANGUAGE_SHARE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, and those in which none of the learned languages prevails."""
    labelled = language_id.identify(docs, language_id.fit(docs))
    return labelled.where((F.col("lang_pred") != language_id.UNKNOWN)
                          & (F.col("score") >= MIN_LANGUAGE_SHARE)).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that recur across documents out of the texts."""
    return (line_templates.drop_recurring_lines(docs)
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    groups = simhash_links.near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontamination.find_contaminated(docs, read_text_table(spark, data_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each remaining document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return chunk_bpe.tokenize(docs.select("doc_id", "source", "lang", "text"), path).select(
        "doc_id", "source", "lang", "n_tokens", "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_boilerplate),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``data_dir``."""
    docs = read_text_table(spark, data_dir, "documents")
    root = new_run_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
