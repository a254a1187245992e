"""The operators applied to the landed tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm import decontaminate, fuzzy_lines, language_id, mixing, packing, simhash
from vidpulse.llm import token_counts, token_files, topk_search, toxicity, url_filter
from vidpulse.sources.tables import table_path

PAGE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"),
              ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
              ("net", "/fr/", "block")]
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document gives to a mix of all sources at weights 1, 2, 3 repeating."""
    return mixing.mixed_sizes(_table(spark, tables_dir, "documents"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by its address and its other addresses."""
    rules = url_filter.rule_table(spark, PAGE_RULES)
    return url_filter.judge_pages(_table(spark, tables_dir, "pages"), rules)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest doc_id of its near-duplicates."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids lie in the written token files."""
    return token_files.tokenized_index(_table(spark, tables_dir, "documents"),
                                       tokenizer_path(WORD_VOCABULARY))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of the documents."""
    return language_id.predict_languages(_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's size in bytes and tokens."""
    return token_counts.token_counts(_table(spark, tables_dir, "documents"),
                                     tokenizer_path(PIECE_VOCABULARY))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the lines that an earlier one already has."""
    return fuzzy_lines.drop_repeated_lines(_table(spark, tables_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item and its changes."""
    return decontaminate.find_leaks(_table(spark, tables_dir, "documents"),
                                    _table(spark, tables_dir, "benchmark")).drop("text_key")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best other vectors for every hundredth vector."""
    vectors = topk_search.scaled_vectors(_table(spark, tables_dir, "embeddings"))
    return topk_search.nearest(vectors.where("vec_id % 100 = 0"), vectors)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, learned from two thirds of the labels."""
    return toxicity.score_toxicity(_table(spark, tables_dir, "documents"),
                                   _table(spark, tables_dir, "labels"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 4096 tokens."""
    return packing.packed_documents(_table(spark, tables_dir, "documents"),
                                    tokenizer_path(WORD_VOCABULARY))
