"""Score whole documents with a recurrent language model trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words followed by an end token. The most frequent words get their own
token IDs. The rest are grouped: words with similar frequency and suffix share a token, and the rarest words share one
with out-of-vocabulary words. A word's probability within its group is estimated from exact counts. The model is
therefore a proper distribution over all texts, comparable with the add-one unigram baseline reported alongside it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.gru import END, Gru, OptimiserSettings
from tickloom.llm.staging import stored
from tickloom.llm.tasks import (
    iter_chunk_slices,
    share,
    sanitize_text,
    add_computed_columns,
)
from tickloom.llm.words import (
    TokenizedTexts,
    from_byte_buffer,
    to_byte_buffer,
    to_list_array,
)
from tickloom.workspace import stage

RAREST_TOKEN = END + 1
_FIRST_WORD_TOKEN = RAREST_TOKEN + 1
_MAX_VOCAB_WORD_LENGTH = 48
_SCORED_BYTES = 16 << 20
_FIXED_POINT_SCALE = 1 << 24


@dataclass(frozen=True)
class RecurrentModelSettings:
    """Settings for a network with ``hidden`` units and a softmax factored into ``classes`` classes.

    The top ``words`` words get their own tokens. The rest of the vocabulary is binned into ``frequency_levels``
    frequency levels with ``endings`` suffix groups each.

    Training makes one pass over the data, split into ``phases`` phases. Each phase trains one model replica per
    ``replica_tokens`` tokens and averages the replicas. The vocabulary holds at most ``listed_words`` words, whose
    counts are broadcast; counts for all other words are looked up with a join.
    """

    words: int = 4096
    frequency_levels: int = 4
    endings: int = 128
    classes: int = 64
    hidden: int = 16
    phases: int = 4
    replica_tokens: int = 1 << 20
    optimiser: OptimiserSettings = OptimiserSettings()
    listed_words: int = 1 << 18
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.words > self.listed_words
            or min(self.frequency_levels, self.endings) < 1
        ):
            raise ValueError(
                "words must not exceed listed_words, and frequency_levels and endings must be positive"
            )

    @property
    def token_type(self) -> np.dtype:
        """The smallest signed integer dtype that fits every token ID."""
        return np.min_scalar_type(
            -(_FIRST_WORD_TOKEN + self.words + self.frequency_levels * self.endings)
        )


@dataclass(frozen=True)
class Unigrams:
    """The vocabulary of most frequent training words, their counts, and totals over the training set."""

    listed: pa.Array
    counts: np.ndarray
    texts: int
    words: int
    distinct_words: int

    @property
    def tokens(self) -> int:
        return self.words + self.texts

    @property
    def smoothed_tokens(self) -> int:
        """The token count after add-one smoothing over distinct words, the end token and the unknown token."""
        return self.tokens + self.distinct_words + bool(self.texts) + 1

    def network_tokens(self, settings: RecurrentModelSettings) -> np.ndarray:
        """Return the token ID of each vocabulary word.

        Tail words seen only once share the out-of-vocabulary token, so the network learns where unseen words occur.
        """
        num_top_words = min(settings.words, len(self.counts))
        token_ids = np.full(len(self.counts), RAREST_TOKEN)
        token_ids[:num_top_words] = _FIRST_WORD_TOKEN + np.arange(num_top_words)
        tail_ranks = num_top_words + np.flatnonzero(self.counts[num_top_words:] > 1)
        levels = _equal_frequency_bins(
            self.counts[tail_ranks], settings.frequency_levels
        )
        for level in np.unique(levels):
            level_ranks = tail_ranks[levels == level]
            by_suffix = level_ranks[
                pc.sort_indices(
                    pc.utf8_reverse(self.listed.take(level_ranks))
                ).to_numpy()
            ]
            token_ids[by_suffix] = (
                token_ids.max()
                + 1
                + _equal_frequency_bins(self.counts[by_suffix], settings.endings)
            )
        return token_ids

    def network_counts(self, token_ids: np.ndarray) -> np.ndarray:
        """Return add-one smoothed counts for the end token, the rare-word token and the remaining ``token_ids``."""
        vocab_counts = np.bincount(token_ids, self.counts + 1)[_FIRST_WORD_TOKEN:]
        return np.concatenate(
            [
                [
                    self.texts + 1,
                    self.words + self.distinct_words + 1 - vocab_counts.sum(),
                ],
                vocab_counts,
            ]
        )


def _equal_frequency_bins(counts: np.ndarray, num_bins: int) -> np.ndarray:
    """Split counts into at most ``num_bins`` contiguous bins with roughly equal sums and return dense bin indices."""
    return np.unique(
        (counts.cumsum() - counts) * num_bins // max(counts.sum(), 1),
        return_inverse=True,
    )[1]


@stored
def score_documents(
    docs: DataFrame,
    held_out: Column,
    settings: RecurrentModelSettings = RecurrentModelSettings(),
) -> DataFrame:
    """Train on all rows for which ``held_out`` is not true, and score every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the
    text's log10 probability under the unigram model (``base_score``) and the recurrent model (``score``). The result
    is independent of cluster size and input partitioning.

    Null or empty texts consist of the end token only, and long texts are not truncated. IDs may be null. Duplicate
    rows are each counted and returned, but are deduplicated for network training. Word frequency ties are broken
    lexicographically. If there are no training rows, the untrained model is used. Empty input returns no rows, and
    other columns are not read.
    """
    texts = docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), sanitize_text()
    )
    word_counts = stage(_count_tokens(texts.filter("NOT held_out")))
    unigrams = _build_unigrams(word_counts, settings.listed_words)
    token_ids = unigrams.network_tokens(settings)
    encoded = _encode(texts, unigrams, token_ids, settings.token_type)
    encoded = stage(encoded.withColumn("row", F.monotonically_increasing_id()))

    model = Gru.from_unigrams(
        unigrams.network_counts(token_ids),
        settings.classes,
        settings.hidden,
        settings.seed,
    )
    broadcast_model = share(
        docs.sparkSession,
        train(model, encoded.filter("NOT held_out"), unigrams.tokens, settings),
    )

    def compute_log10_likelihoods(documents: pa.Array) -> list[np.ndarray]:
        data, offsets = to_byte_buffer(documents)
        lengths = np.diff(offsets) // settings.token_type.itemsize
        return [
            broadcast_model.value.log_likelihoods(
                data.view(settings.token_type), lengths
            )
            / math.log(10)
        ]

    scored = add_computed_columns(
        encoded,
        F.col("tokens"),
        compute_log10_likelihoods,
        "network_score double",
        _SCORED_BYTES,
    )
    rare_weight = F.coalesce("rare_weight", F.lit(0.0))
    return scored.join(
        _aggregate_rare_words(encoded, word_counts), "row", "left"
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_listed") + F.coalesce("n_rare_known", F.lit(0))).alias("n_known"),
        F.lit(unigrams.tokens).cast("long").alias("train_tokens"),
        (
            F.col("weight")
            + rare_weight
            - F.col("n_tokens") * math.log10(unigrams.smoothed_tokens)
        ).alias("base_score"),
        (F.col("network_score") + F.col("within_groups") + rare_weight).alias("score"),
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(pc.ascii_lower(texts))


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return each ``word`` with its count ``n``. The empty string represents the end token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partial_counts = [pa.table({"word": [""], "n": [batch.num_rows]})]
            for chunk in iter_chunk_slices(batch["text"]):
                tokenized = _tokenize(batch["text"][chunk])
                partial_counts.append(
                    pa.table(
                        {
                            "word": tokenized.vocabulary.cast(pa.string()),
                            "n": tokenized.counts(),
                        }
                    )
                )
            totals = (
                pa.concat_tables(partial_counts)
                .group_by("word", use_threads=False)
                .aggregate([("n", "sum")])
            )
            yield from totals.rename_columns(["word", "n"]).to_batches()

    return (
        texts.select("text")
        .mapInArrow(count_partition, "word string, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _build_unigrams(word_counts: DataFrame, max_vocab_size: int) -> Unigrams:
    totals = word_counts.selectExpr(
        "sum(if(word = '', n, 0))", "sum(if(word = '', 0, n))", "count_if(word != '')"
    ).first()
    eligible_words = word_counts.filter(
        F.octet_length("word").between(1, _MAX_VOCAB_WORD_LENGTH)
    )
    # Derive a cutoff from the few distinct counts: a top-k over words would collect k rows from every partition.
    histogram = (
        eligible_words.groupBy("n")
        .count()
        .orderBy(F.desc("n"))
        .limit(max_vocab_size)
        .toArrow()
    )
    included_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= max_vocab_size
    ]
    vocab = eligible_words.filter(
        F.col("n") >= int(included_counts.min(initial=np.iinfo(np.int64).max))
    ).toArrow()
    vocab = vocab.sort_by([("n", "descending"), ("word", "ascending")])
    return Unigrams(
        vocab["word"].combine_chunks(),
        vocab["n"].to_numpy(),
        *(total or 0 for total in totals),
    )


def _encode(
    texts: DataFrame, unigrams: Unigrams, token_ids: np.ndarray, token_type: np.dtype
) -> DataFrame:
    """Replace each text with its token IDs, its out-of-vocabulary words, token counts and two partial scores.

    ``weight`` sums log10(count + 1), and ``within_groups`` sums the log10 probability of each word given its token.
    Both treat out-of-vocabulary words as unseen.
    """
    # Out-of-vocabulary words have rank -1, so they index the last entry of each lookup array.
    token_by_rank = np.append(token_ids, RAREST_TOKEN)
    weight_by_rank = np.log10(np.append(unigrams.counts, 0) + 1)
    log_prob_by_rank = (
        weight_by_rank - np.log10(unigrams.network_counts(token_ids))[token_by_rank]
    )
    rank_lookups = token_by_rank.astype(token_type), weight_by_rank, log_prob_by_rank
    broadcast_vocab = share(texts.sparkSession, (unigrams.listed, *rank_lookups))
    num_train_texts = unigrams.texts

    def encode_chunk(chunk: pa.Array) -> list:
        tokenized, (vocab, *lookups) = _tokenize(chunk), broadcast_vocab.value
        ranks = pc.index_in(tokenized.vocabulary, vocab).fill_null(-1).to_numpy()
        word_tokens, weights, log_probs = (lookup[ranks] for lookup in lookups)
        stream = np.insert(word_tokens[tokenized.codes], tokenized.offsets[1:], END)
        rare_positions = np.flatnonzero((ranks < 0)[tokenized.codes])
        rare_offsets = np.searchsorted(rare_positions, tokenized.offsets)
        return [
            from_byte_buffer(
                stream,
                (tokenized.offsets + np.arange(len(tokenized.offsets)))
                * stream.itemsize,
            ),
            to_list_array(
                tokenized.vocabulary.take(tokenized.codes[rare_positions]), rare_offsets
            ),
            tokenized.lengths + 1,
            tokenized.lengths - np.diff(rare_offsets) + bool(num_train_texts),
            tokenized.totals(weights) + math.log10(num_train_texts + 1),
            tokenized.totals(log_probs),
        ]

    schema = """tokens binary, rare_words array<string>, n_tokens bigint, n_listed bigint, weight double,
        within_groups double"""
    return add_computed_columns(texts, F.col("text"), encode_chunk, schema).drop("text")


def _aggregate_rare_words(encoded: DataFrame, word_counts: DataFrame) -> DataFrame:
    return (
        encoded.select("row", F.explode("rare_words").alias("word"))
        .join(word_counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare_known"),
            F.sum(F.log10(F.col("n") + 1)).alias("rare_weight"),
        )
    )


def train(
    model: Gru, encoded: DataFrame, num_tokens: int, settings: RecurrentModelSettings
) -> Gru:
    """Train on all ``num_tokens`` tokens using iterative parameter mixing (McDonald, Hall and Mann, 2010).

    A document's hash determines its phase, replica and training order, so task retries are deterministic.
    """
    num_replicas = max(
        1, math.ceil(num_tokens / (settings.phases * settings.replica_tokens))
    )
    hashed_docs = encoded.select(
        F.shiftrightunsigned(F.xxhash64("doc_id", "tokens"), 1).alias("draw"), "tokens"
    )
    for phase in range(settings.phases):
        sharded_docs = (
            hashed_docs.filter(F.col("draw") % settings.phases == phase)
            .distinct()
            .withColumn(
                "replica", F.expr(f"int(draw DIV {settings.phases} % {num_replicas})")
            )
            .repartitionById(num_replicas, F.col("replica"))
        )
        model = _train_and_average_replicas(model, sharded_docs, settings)
    return model


def _train_and_average_replicas(
    model: Gru, sharded_docs: DataFrame, settings: RecurrentModelSettings
) -> Gru:
    """Train the replicas and return their token-weighted average. Fixed-point sums make it order-independent."""
    broadcast_model = share(sharded_docs.sparkSession, model)

    def train_replica(documents: pa.Table) -> pa.Table:
        stream = to_byte_buffer(documents.sort_by("draw")["tokens"].combine_chunks())[
            0
        ].view(settings.token_type)
        replica = replace(
            broadcast_model.value, vector=broadcast_model.value.vector.copy()
        )
        replica.train(stream, settings.optimiser)
        delta = (replica.vector - broadcast_model.value.vector) * (
            len(stream) / settings.replica_tokens * _FIXED_POINT_SCALE
        )
        columns = [
            np.arange(len(delta)),
            np.rint(delta).astype(np.int64),
            np.full(len(delta), len(stream)),
        ]
        return pa.table(columns, ["weight", "change", "tokens"])

    mean_deltas = (
        sharded_docs.groupBy("replica")
        .applyInArrow(train_replica, "weight bigint, change bigint, tokens bigint")
        .groupBy("weight")
        .agg(
            (
                F.sum("change")
                / F.sum("tokens")
                * (settings.replica_tokens / _FIXED_POINT_SCALE)
            ).alias("change")
        )
        .toArrow()
    )
    broadcast_model.unpersist()
    vector = model.vector.copy()
    vector[mean_deltas["weight"].to_numpy()] += mean_deltas["change"].to_numpy()
    return replace(model, vector=vector)
