"""Readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: `vec_id` and `embedding`."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")
