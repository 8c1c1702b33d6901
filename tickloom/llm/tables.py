"""Readers for the input tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.tables import table_path
from tickloom.workspace import Folder


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of ``<data_dir>/<table>.parquet``. The jobs require the following columns:

    * ``documents``: ``doc_id``, ``text``, and ``lang`` if known
    * ``pages``: ``page_id``, ``url``
    * ``labels``: ``doc_id``, ``quality`` (0 or 1)
    * ``benchmark``: ``item_id``, ``text``
    * ``embeddings``: ``vec_id``, ``embedding``, ``label``
    """
    return spark.read.parquet(table_path(data_dir, table))


def table_exists(spark: SparkSession, data_dir: str, table: str = "documents") -> bool:
    location = Folder(spark, table_path(data_dir, table))
    return location.exists() or location.is_file()
