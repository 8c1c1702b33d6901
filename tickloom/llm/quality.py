"""Classify document quality from text statistics, using two fixed rules and a decision list learned from labels."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.decision_list import (
    RuleLearningSettings,
    DecisionList,
    learn_decision_list,
)
from tickloom.llm.tasks import sanitize_text, add_computed_columns
from tickloom.llm.words import TokenizedTexts, to_byte_buffer, segment_sums, encode_rows
from tickloom.workspace import scratch_scope, stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

_CHARACTER_COUNTS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_COUNTS,
)
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}
FEATURES = (*RATIOS, "n_words")


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add exact ``COUNT_COLUMNS`` and ``RATIOS`` computed over each full text. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by a trigram that repeats within the text.
    All are 0 for null or empty text. Rows are processed independently, so ids may be null or duplicated.
    """
    counts_df = add_computed_columns(
        docs,
        sanitize_text(),
        _compute_counts,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
    )
    return counts_df.withColumns(
        {
            name: F.coalesce(F.try_divide(*cols), F.lit(0.0))
            for name, cols in RATIOS.items()
        }
    )


def learn_quality_rules(
    stats_df: DataFrame,
    labels_df: DataFrame,
    settings: RuleLearningSettings = RuleLearningSettings(),
) -> DecisionList:
    """Learn a decision list from ``add_text_statistics`` output and labels (``doc_id``, ``quality`` 0 or 1).

    Labels with a null field are ignored, and conflicting labels resolve to the lowest quality. With no labels,
    every document is classified as good.
    """
    targets_df = (
        labels_df.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
    )
    with scratch_scope():
        training_df = stage(
            stats_df.select("doc_id", *FEATURES).join(targets_df, "doc_id")
        )
        return learn_decision_list(training_df, FEATURES, "good", settings)


def apply_quality_rules(stats_df: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, the first matching learned ``rule``, and ``kept`` to ``add_text_statistics`` output.

    Regardless of the learned rules, a text fails the base checks if it has fewer than ``MIN_WORDS`` words (including
    null and empty text) or more than ``MAX_REPEAT_PERCENT`` percent of its words are in repeated trigrams.
    Duplicate rows are preserved, and empty input returns no rows.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    result_columns = {
        "base_failed": base_failed,
        "rule": rules.deciding_rule(),
        "kept": ~base_failed & rules.verdict(),
    }
    return stats_df.withColumns(result_columns)


def _compute_counts(texts: pa.Array) -> list[np.ndarray]:
    words = TokenizedTexts.of(texts)
    lines = TokenizedTexts.from_lists(pc.split_pattern(texts.fill_null(""), "\n"))
    has_word = (
        np.asarray(pc.binary_length(pc.ascii_trim_whitespace(lines.vocabulary))) > 0
    )
    n_lines = lines.totals(has_word)
    counts = {
        "n_words": words.lengths,
        "word_chars": words.totals(pc.utf8_length(words.vocabulary)),
        "n_distinct_words": _deduplicate_words(words).lengths,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - _deduplicate_words(lines).totals(has_word),
    }
    data, offsets = to_byte_buffer(words.vocabulary)
    for name, characters in _CHARACTER_COUNTS.items():
        byte_mask = np.isin(np.arange(256), list(characters.encode()))
        counts[name] = words.totals(segment_sums(byte_mask.take(data), offsets))
    return [counts[name] for name in COUNT_COLUMNS]


def _deduplicate_words(words: TokenizedTexts) -> TokenizedTexts:
    """Remove duplicate words within each text."""
    vocab_size = max(len(words.vocabulary), 1)
    keys = np.sort(words.owners() * vocab_size + words.codes)
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return TokenizedTexts(
        words.vocabulary,
        keys % vocab_size,
        np.searchsorted(keys, np.arange(len(words.offsets)) * vocab_size),
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    ngram_keys = encode_rows(
        [
            words.owners()[starts],
            *(words.codes[starts + i] for i in range(REPEAT_WINDOW)),
        ]
    )
    order = np.argsort(ngram_keys)
    duplicate_indices = np.flatnonzero(np.diff(ngram_keys[order]) == 0)
    duplicate_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[duplicate_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(is_repeated, words.offsets)
