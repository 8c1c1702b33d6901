"""Language identification for multilingual documents (after Lui, Lau and Baldwin, 2014).

A text is modelled as a sequence of short phrases, each in a single language. Byte n-grams give each phrase a
likelihood under each language, expectation-maximisation (EM) estimates the mixture weights, and a language is
reported only if it improves the log likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.tasks import (
    CHUNK_BYTES,
    iter_chunk_slices,
    share,
    sanitize_text,
    add_computed_columns,
)
from tickloom.llm.words import (
    TokenizedTexts,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    hash_rows,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
_NOT_LETTERS = r"\PL+"
# In scripts without spaces a whole paragraph is one word. Words over the first size in bytes are cut to the second.
_LONGEST_WORD, _USUAL_WORD = 24, 6
# Interpolation weight of the pooled n-gram distribution in each language's distribution.
_SMOOTHING = 0.01
# Cap, in nats, on one phrase's evidence against a language, since names and quotations occur in any language.
_MAX_EVIDENCE = 12.0


@dataclass(frozen=True)
class MixtureSettings:
    """N-grams have 1 to ``max_order`` (at most 7) bytes and are hashed into ``2 ** bucket_bits`` buckets.

    Each additional language costs ``penalty`` nats plus half the logarithm of the phrase count. EM iterates
    until none of a text's mixture weights changes by more than ``tolerance``.
    """

    max_order: int = 4
    bucket_bits: int = 17
    phrase_words: int = 4
    tolerance: float = 1e-3
    penalty: float = 12.0


@dataclass(frozen=True)
class LanguageProfiles:
    """Log probabilities by language and hash bucket, with a mask of the buckets seen in training."""

    languages: list[str]
    log_probabilities: np.ndarray
    seen: np.ndarray
    settings: MixtureSettings


def learn_profiles(
    labelled_docs: DataFrame, settings: MixtureSettings = MixtureSettings()
) -> LanguageProfiles:
    """Train language profiles from the n-gram counts of all rows that have a ``lang`` and a ``text``.

    The result has a fixed size per language. Raises ValueError if there are more than ``MAX_LANGUAGES`` labels.
    Languages whose texts contain no letters are omitted.
    """
    texts = labelled_docs.select("lang", sanitize_text()).filter("lang IS NOT NULL")
    labels = sorted(
        row.lang for row in texts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} distinct values of lang")
    shape = (len(labels), 1 << settings.bucket_bits)

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for label in batch["lang"].unique():
                lang_texts = batch["text"].filter(pc.equal(batch["lang"], label))
                for chunk in iter_chunk_slices(lang_texts):
                    counts[labels.index(label.as_py())] += _count_ngram_buckets(
                        lang_texts[chunk], settings
                    )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    cell_counts = (
        texts.mapInArrow(count_partition_ngrams, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    observed_langs = np.flatnonzero(counts.any(axis=1))
    lang_probs = counts[observed_langs] / counts[observed_langs].sum(
        axis=1, keepdims=True
    )
    pooled_probs = lang_probs.sum(axis=0) / max(len(observed_langs), 1)
    smoothed_probs = np.where(
        pooled_probs > 0, (1 - _SMOOTHING) * lang_probs + _SMOOTHING * pooled_probs, 1
    )
    return LanguageProfiles(
        [labels[i] for i in observed_langs],
        np.log(smoothed_probs).astype(np.float32),
        pooled_probs > 0,
        settings,
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``languages`` (the selected languages by descending share), ``lang_pred`` (the top one) and ``score``.

    The score, from 0 to 1, is the product of the top language's share, its posterior against the unselected
    languages, and the fraction of the text's n-grams seen in training. It is low for evenly mixed texts, short
    ambiguous texts and unknown scripts.

    Only ``text`` is read, without truncation. A text that is null or has no letters gets ``und``, score 0 and no
    languages, as do all texts if the profiles are empty. Ties are broken alphabetically. Rows are independent, so
    ids may be null or duplicated, and empty input returns no rows.
    """
    shared_profiles = share(docs.sparkSession, profiles)
    max_chunk_bytes = CHUNK_BYTES // (1 + len(profiles.languages) // 8)
    return add_computed_columns(
        docs,
        sanitize_text(),
        lambda texts: _identify_batch(texts, shared_profiles.value),
        _RESULT_SCHEMA,
        max_chunk_bytes,
    )


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(texts).folded(_NOT_LETTERS).cut(_LONGEST_WORD, _USUAL_WORD)


def _ngram_buckets(
    words: TokenizedTexts, settings: MixtureSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the n-gram hash buckets of the space-padded vocabulary words and the per-word offsets."""
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(" ", words.vocabulary.cast(pa.string()), " ", "")
    )
    packed = np.ones(len(data), np.uint64)
    for order in range(1, settings.max_order + 1):
        next_bytes = data[order - 1 :]
        packed = packed[: len(next_bytes)] << np.uint64(8) | next_bytes
        lengths = np.maximum(np.diff(offsets) - order + 1, 0)
        hashes = hash_rows([packed[concat_ranges(offsets[:-1], lengths)]])
        yield (hashes >> np.uint64(64 - settings.bucket_bits)).view(
            np.int64
        ), lengths_to_offsets(lengths)


def _count_ngram_buckets(texts: pa.Array, settings: MixtureSettings) -> np.ndarray:
    words = _words(texts)
    word_counts = words.counts()
    return sum(
        np.bincount(
            buckets, np.repeat(word_counts, np.diff(offsets)), 1 << settings.bucket_bits
        ).astype(np.int64)
        for buckets, offsets in _ngram_buckets(words, settings)
    )


def _identify_batch(
    texts: pa.Array, profiles: LanguageProfiles
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    words = _words(texts)
    labels = np.array([*profiles.languages, UNDETERMINED], object)
    weights = np.zeros((len(texts), len(profiles.languages)))
    top_lang = np.full(len(texts), -1)
    score = np.zeros(len(texts))
    nonempty_rows = np.flatnonzero(words.lengths)
    if len(nonempty_rows) and profiles.languages:
        phrases, coverage = _score_phrases(
            TokenizedTexts(words.vocabulary, words.codes, np.unique(words.offsets)),
            profiles,
        )
        selected_weights = select_languages(phrases, profiles.settings).astype(
            np.float64
        )
        selected_weights /= selected_weights.sum(axis=0)
        top_index = selected_weights.argmax(axis=0), np.arange(len(nonempty_rows))
        monolingual_loglik = phrases.log_likelihoods_alone()
        odds_against = np.where(
            selected_weights > 0,
            0,
            np.exp(np.minimum(monolingual_loglik - monolingual_loglik[top_index], 0)),
        ).sum(axis=0)
        weights[nonempty_rows], top_lang[nonempty_rows] = (
            selected_weights.T,
            top_index[0],
        )
        score[nonempty_rows] = (
            selected_weights[top_index] * coverage / (1 + odds_against)
        )

    rows, columns = np.nonzero(weights)
    order = np.lexsort((-weights[rows, columns], rows))
    entries = [
        pa.array(labels[columns[order]], pa.string()),
        pa.array(weights[rows, columns][order]),
    ]
    languages = to_list_array(
        pa.StructArray.from_arrays(entries, ["lang", "share"]),
        lengths_to_offsets((weights > 0).sum(axis=1)),
    )
    return labels[top_lang], score, languages


@dataclass(frozen=True)
class PhraseLikelihoods:
    """Likelihoods indexed by (language, phrase) and phrase counts per text. Weights are indexed by (language, text)."""

    likelihoods: np.ndarray
    lengths: np.ndarray

    def of_texts(self, text_mask: np.ndarray) -> PhraseLikelihoods:
        return PhraseLikelihoods(
            self.likelihoods.compress(np.repeat(text_mask, self.lengths), axis=1),
            self.lengths[text_mask],
        )

    def sums(self, per_phrase: np.ndarray) -> np.ndarray:
        return segment_sums(per_phrase, lengths_to_offsets(self.lengths))

    def log_likelihoods_alone(self) -> np.ndarray:
        return self.sums(np.log(self.likelihoods))

    def fit(
        self, allowed_langs: np.ndarray, tolerance: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit each text's mixture over its allowed languages by EM; return the weights and the log likelihood."""
        weights = allowed_langs / allowed_langs.sum(axis=0)
        active_phrases = self
        text_indices = np.arange(len(self.lengths))
        unconverged = allowed_langs.sum(axis=0) > 1
        while unconverged.any():
            active_phrases = active_phrases.of_texts(unconverged)
            text_indices = text_indices[unconverged]
            joint = active_phrases._joint(weights[:, text_indices])
            new_weights = (
                active_phrases.sums(joint / joint.sum(axis=0)) / active_phrases.lengths
            )
            unconverged = (
                np.abs(new_weights - weights[:, text_indices]).max(axis=0) > tolerance
            )
            weights[:, text_indices] = new_weights
        return weights, self.sums(np.log(self._joint(weights).sum(axis=0)))

    def _joint(self, weights: np.ndarray) -> np.ndarray:
        # Flush negligible weights to zero, since arithmetic on subnormal numbers is very slow.
        pruned_weights = np.where(weights > 1e-12, weights, 0).astype(np.float32)
        return self.likelihoods * np.repeat(pruned_weights, self.lengths, axis=1)


def _score_phrases(
    words: TokenizedTexts, profiles: LanguageProfiles
) -> tuple[PhraseLikelihoods, np.ndarray]:
    """Return phrase likelihoods and each text's fraction of n-grams seen in training. Every text must have words."""
    settings = profiles.settings
    word_log_probs = seen_counts = ngram_counts = 0
    for buckets, offsets in _ngram_buckets(words, settings):
        word_log_probs += segment_sums(
            profiles.log_probabilities.take(buckets, axis=1), offsets
        )
        seen_counts += segment_sums(profiles.seen[buckets], offsets)
        ngram_counts += np.diff(offsets)

    phrase_counts = -(-words.lengths // settings.phrase_words)
    starts = np.repeat(
        words.offsets[:-1], phrase_counts
    ) + settings.phrase_words * concat_ranges(
        np.zeros_like(phrase_counts), phrase_counts
    )
    # All n-gram orders cover the same bytes, so their evidence is averaged.
    evidence = (
        np.add.reduceat(word_log_probs.take(words.codes, axis=1), starts, axis=1)
        / settings.max_order
    )
    likelihoods = np.exp(np.maximum(evidence - evidence.max(axis=0), -_MAX_EVIDENCE))
    return PhraseLikelihoods(likelihoods, phrase_counts), words.totals(
        seen_counts
    ) / words.totals(ngram_counts)


def select_languages(
    phrases: PhraseLikelihoods, settings: MixtureSettings
) -> np.ndarray:
    """Return each text's mixture weights over languages chosen by greedy forward selection on penalised likelihood.

    Languages are tried in descending order of their weight in the full mixture, refitting for each candidate.
    A text stops early once even the best language for every phrase could not gain more than the penalty.
    """
    n_languages = len(phrases.likelihoods)
    full_weights, _ = phrases.fit(
        np.ones((n_languages, len(phrases.lengths)), bool), settings.tolerance
    )
    ranking = np.argsort(-full_weights, axis=0, kind="stable")
    languages = np.arange(n_languages)[:, None]

    weights, loglik = phrases.fit(languages == ranking[0], settings.tolerance)
    upper_bound = phrases.sums(np.log(phrases.likelihoods.max(axis=0)))
    penalty = settings.penalty + np.log(phrases.lengths) / 2
    for candidate in ranking[1:]:
        can_improve = upper_bound - loglik > penalty
        if not can_improve.any():
            break
        allowed_langs = ((weights > 0) | (languages == candidate))[:, can_improve]
        trial_weights, trial_loglik = phrases.of_texts(can_improve).fit(
            allowed_langs, settings.tolerance
        )
        improved = trial_loglik - loglik[can_improve] > penalty[can_improve]
        improved_indices = np.flatnonzero(can_improve)[improved]
        weights[:, improved_indices], loglik[improved_indices] = (
            trial_weights[:, improved],
            trial_loglik[improved],
        )
    return weights
