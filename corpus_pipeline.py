"""From raw documents to packed training sequences, one stage at a time.

Each stage takes all documents that the one before it kept and returns those it keeps, with the columns of the documents
table. The last stage returns packed sequences. Stages are written as Parquet in shared storage and read again, so a lost
executor costs at most one stage's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm import contamination, lines, near_duplicates, packing, toxicity
from voltline.plans.common import materialize, new_run, table_path

TOXIC = 0.3  # score from which a document is dropped


def without(docs: DataFrame, dropped: DataFrame, spark: SparkSession, stage: str) -> DataFrame:
    """The documents whose doc_id is not among the dropped ones. A null id is never dropped.

    The ids are written first, so that their size is known when the join is planned.
    """
    return docs.join(materialize(dropped.select("doc_id").distinct(), f"{new_run(spark, stage)}/dropped"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model learned from the labelled ones finds toxic."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return toxicity.score_toxicity(docs, model).filter(F.col("toxicity") < TOXIC).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a line that several documents hold only in the first of them; no document is dropped."""
    kept = lines.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates.group_near_duplicates(docs, new_run(spark, "near-duplicates"))
    return without(docs, groups.filter("doc_id != component_id"), spark, "near-duplicates")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = contamination.find_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return without(docs, found, spark, "contamination")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of related documents, as pieces of documents with their ids."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"], new_run(spark, "packing"))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    folder = new_run(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{i}")
    return docs
