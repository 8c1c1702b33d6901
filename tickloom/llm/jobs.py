"""Jobs that run the corpus operators on a directory of the tables defined in ``tables``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    decontamination,
    language_id,
    line_dedup,
    lm_scoring,
    pieces,
    quality,
    sharding,
    url_filter,
)
from tickloom.llm.archives import ConversionSettings, convert_arc_files
from tickloom.llm.decision_list import RuleLearningSettings
from tickloom.llm.frames import in_fold, with_group_aggregates
from tickloom.llm.hard_negatives import NegativeMiningSettings, mine_hard_negatives
from tickloom.llm.minhash import SimilaritySettings
from tickloom.llm.near_duplicates import find_near_duplicate_groups
from tickloom.llm.personal_data import (
    BASE_KINDS,
    KINDS,
    find_personal_data,
    redact_personal_data,
)
from tickloom.llm.tables import read_corpus_table
from tickloom.llm.vector_codes import (
    QuantizationConfig,
    encode_vectors,
    train_codebooks,
)
from tickloom.workspace import resolve_output_root, stage

# Curated allow/block list for the URL job: (verdict, host, path prefix).
URL_LIST = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    mining: url_filter.RuleMiningConfig = url_filter.RuleMiningConfig(),
    labelled_table: str | None = None,
) -> DataFrame:
    """Allow or block each page using the curated list, falling back to mined rules.

    Rules are mined from ``labelled_table`` (``url``, ``verdict``) if given, otherwise from the URLs the list matches.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    entries = F.array(*(F.struct(*map(F.lit, entry)) for entry in URL_LIST))
    curated_rules = spark.range(1).select(
        F.inline(entries).alias("verdict", "host", "path")
    )
    if labelled_table:
        labelled_urls = read_corpus_table(spark, data_dir, labelled_table)
    else:
        labelled_urls = url_filter.match_listed_rules(pages, curated_rules)
    verdicts = url_filter.filter_urls(
        pages, curated_rules, url_filter.mine_rules(labelled_urls, mining)
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def piece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    encoded = pieces.encode_texts(
        read_corpus_table(spark, data_dir), model_path, verify=True
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def language_model_scores(
    spark: SparkSession,
    data_dir: str,
    model: lm_scoring.RecurrentModelSettings = lm_scoring.RecurrentModelSettings(),
) -> DataFrame:
    """Return each document's log probability under language models trained on six sevenths of the corpus."""
    return lm_scoring.score_documents(
        read_corpus_table(spark, data_dir), in_fold(7, 2), model
    )


def balanced_shards(
    spark: SparkSession,
    data_dir: str,
    layout: sharding.ShardingConfig = sharding.ShardingConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Write the documents to shards of nearly equal byte size and return a manifest of their contents."""
    path = f"{resolve_output_root(spark, output_dir)}/shards"
    return sharding.write_shards(
        read_corpus_table(spark, data_dir), path, layout
    ).select(
        "doc_id",
        sharding.row_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(
    spark: SparkSession,
    data_dir: str,
    size: line_dedup.MinRunSize = line_dedup.MinRunSize(),
) -> DataFrame:
    """Remove duplicate runs of lines from each document and report where each run occurred earlier."""
    deduplicated = line_dedup.remove_repeated_lines(
        read_corpus_table(spark, data_dir), size
    )
    return deduplicated.select(
        "doc_id", "text", "removed_lines", "removed_runs", "copies"
    )


def language_mixtures(
    spark: SparkSession,
    data_dir: str,
    mixture: language_id.MixtureSettings = language_id.MixtureSettings(),
) -> DataFrame:
    """Identify each document's languages, training on four fifths of the corpus; the rest is marked ``held_out``."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", in_fold(5, 0))
    predictions = language_id.identify_languages(
        docs, language_id.learn_profiles(docs.filter("NOT held_out"), mixture)
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "languages")


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    covering: RuleLearningSettings = RuleLearningSettings(),
) -> DataFrame:
    """Return each document's text statistics, whether it passes the quality filter, and the matching learned rule."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    statistics = stage(quality.add_text_statistics(docs).drop("text"))
    rules = quality.learn_quality_rules(
        statistics, read_corpus_table(spark, data_dir, "labels"), covering
    )
    return quality.apply_quality_rules(statistics, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    similarity: SimilaritySettings = SimilaritySettings(
        percent=85, bands=40, band_rows=7
    ),
) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the representative to keep."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir), similarity)


def converted_archives(
    spark: SparkSession,
    data_dir: str,
    conversion: ConversionSettings = ConversionSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Convert a directory of ARC files to WARC and return the conversion result for each file."""
    return convert_arc_files(
        spark, data_dir, f"{resolve_output_root(spark, output_dir)}/warc", conversion
    )


def benchmark_leaks(
    spark: SparkSession,
    data_dir: str,
    matching: decontamination.MatchingSettings = decontamination.MatchingSettings(),
) -> DataFrame:
    """Flag benchmark contamination and list the benchmark items found in each document."""
    docs, benchmark_items = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark_items, matching).select(
        "doc_id", "contaminated", "leaks"
    )


def vector_codes(
    spark: SparkSession,
    data_dir: str,
    compression: QuantizationConfig = QuantizationConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Return each embedding's quantization code, error and label's total error. Save codebooks if ``output_dir`` is set."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    codebooks = train_codebooks(vectors, compression)
    if output_dir:
        codebooks.save(spark, f"{resolve_output_root(spark, output_dir)}/codebooks")
    # Wrap the label in a struct so that null labels form their own group.
    codes = stage(
        encode_vectors(vectors, codebooks).selectExpr(
            "vec_id", "code", "error", "struct(label) AS group"
        )
    )
    return with_group_aggregates(
        codes, ["group"], "vec_id", label_error=(F.sum, "error")
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.fingerprint()).alias("codebooks_sha256"),
    )


def hard_negatives(
    spark: SparkSession,
    data_dir: str,
    mining: NegativeMiningSettings = NegativeMiningSettings(),
    anchor_every: int = 100,
) -> DataFrame:
    """Mine training triplets from all embeddings, using those whose id is a multiple of ``anchor_every`` as anchors."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(vectors, F.col("vec_id") % anchor_every == 0, mining)


def personal_data_spans(
    spark: SparkSession, data_dir: str, kinds: tuple[str, ...] = KINDS
) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the kinds detected by format (``BASE_KINDS``)."""
    docs_with_spans = find_personal_data(read_corpus_table(spark, data_dir), kinds)

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return docs_with_spans.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def redacted_documents(
    spark: SparkSession, data_dir: str, kinds: tuple[str, ...] = KINDS
) -> DataFrame:
    """Return each document with its PII replaced by placeholders."""
    return redact_personal_data(read_corpus_table(spark, data_dir), kinds).select(
        "doc_id", "text", "spans"
    )
