"""The jobs of this package over a folder of Parquet tables: each reads whole tables and returns its full result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm import contamination, language_model, lines, near_duplicates, packing, pages, passages, toxicity, urls, vectors
from voltline.llm.exact_duplicates import group_exact_duplicates
from voltline.llm.vector_codes import compress
from voltline.plans.common import new_run, table_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def fold(folds: int) -> Column:
    """The fold of a document: the checksum of its id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, by inner product of the quantized components."""
    rows = table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), vectors.quantize(F.col("embedding")).alias("vector"))
    found = vectors.top_k(rows, rows.filter(F.col("id") % 100 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page address with its host, path, deciding rule and verdict."""
    return urls.judge_urls(table(spark, tables_dir, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract_main_text(table(spark, tables_dir, "pages"))


TOXIC = 0.3  # score from which a document counts as toxic


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels outside one fold of four."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels")
    model = toxicity.learn_toxicity(documents, labels.filter(fold(4) != 2))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps when lines that several documents hold stay only in the first of them."""
    kept = lines.drop_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into training sequences beside related ones, with a checksum of each piece's ids."""
    pieces = packing.pack(table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"], new_run(spark, "packed_documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and how much of it they cover."""
    return contamination.find_contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document under an n-gram model learned from all but one fold of seven."""
    scored = language_model.score_texts(table(spark, tables_dir, "documents"), fold(7) != 2, new_run(spark, "language_model_scores"))
    return scored.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.group_near_duplicates(table(spark, tables_dir, "documents"), new_run(spark, "near_duplicate_groups"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps when all strings of 200 bytes that occur more than once are cut."""
    cut = passages.remove_repeated_passages(table(spark, tables_dir, "documents"), new_run(spark, "repeated_passages"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every vector, its error, the error of all vectors with its label, and a checksum of the codebooks."""
    rows = table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    codes, codebooks = compress(rows, new_run(spark, "vector_codes"))
    errors = codes.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(errors, codes["label"].eqNullSafe(errors["same_label"])).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    groups = group_exact_duplicates(
        spark, table_path(tables_dir, "documents"), f"{new_run(spark, 'exact_duplicates')}/state")
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
