"""Convert raw documents to token ids: language filtering, line dedup, near dedup, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns, regardless of name. The first stage drops documents with null or empty text, and
drops every document if none has a ``lang`` label to train on. The third stage deduplicates repeated rows that have an
id. Nulls in other columns pass through, long texts are not truncated, and empty input produces empty output. See the
operators' docstrings for tie-breaking rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.language_id import identify_languages, learn_profiles
from tickloom.llm.line_dedup import remove_repeated_lines
from tickloom.llm.near_duplicates import drop_near_duplicates
from tickloom.llm.pieces import encode_texts, find_model
from tickloom.llm.staging import stored
from tickloom.llm.tables import table_exists, read_corpus_table

MIN_LANGUAGE_SCORE = 0.4


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, plus a ``row`` struct of all columns so operator output cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or no clearly dominant language among those in the labelled documents."""
    scored_df = identify_languages(_pack_rows(docs), learn_profiles(docs))
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping first occurrences. Drop documents this empties and update ``n_chars`` if present."""
    packed_df = _pack_rows(docs).withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    deduped_df = remove_repeated_lines(packed_df).filter(
        (F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    result_df = deduped_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
    return (
        result_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else result_df
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Documents are compared on both their current text and their text in the ``documents`` table, before line dedup.
    """
    return drop_near_duplicates(
        docs,
        originals=(
            read_corpus_table(spark, sf_dir) if table_exists(spark, sf_dir) else None
        ),
    )


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited copy of an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Replace ``text`` with SentencePiece token ids, and flag in ``round_trip`` whether they decode to the original.

    Existing ``token_ids``, ``n_tokens`` and ``round_trip`` columns are overwritten. Null text yields null token ids.
    """
    return encode_texts(docs, model_path, verify=True).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("sentencepiece", encode),
]


@stored
def run(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output as Parquet for the next stage.

    Only the final output is kept on disk. Fails fast if the SentencePiece model is missing.
    """
    model_path = find_model(model_path)
    *filter_stages, (_, encode_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in filter_stages:
        docs = stored(stage)(spark, docs, sf_dir)
    return encode_stage(spark, docs, sf_dir, model_path)
