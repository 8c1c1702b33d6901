import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, words_of
from tests.support import records
from tickloom.llm.frames import in_fold
from tickloom.llm.gru import END, Gru
from tickloom.llm.jobs import language_model_scores
from tickloom.llm.lm_scoring import (
    RAREST_TOKEN,
    RecurrentModelSettings,
    Unigrams,
    score_documents,
)
from tickloom.workspace import Folder, get_shared_folder

SMALL_MODEL = RecurrentModelSettings(
    words=12, classes=4, hidden=8, phases=2, replica_tokens=3000, listed_words=20
)
ORDER = ("doc_id", "n_tokens", "base_score")


@pytest.fixture
def network():
    model = Gru.from_unigrams(np.arange(11, 0, -1), classes=3, hidden=4, seed=0)
    return replace(
        model, vector=np.random.default_rng(1).normal(0, 0.6, len(model.vector))
    )


def reference_log_probability(model, tokens):
    """Compute the log probability with the standard GRU equations, building the full distribution at each step."""
    weights = model.weights()
    state = np.zeros(model.hidden)
    previous = END
    total = 0
    for token in tokens:
        input_proj = np.split(
            weights.input @ weights.embedding[previous] + weights.gate_bias[:, 0], 3
        )
        hidden_proj = np.split(weights.recurrent @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        classes = np.exp(weights.classes @ state + weights.class_bias)
        members = np.split(
            np.exp(weights.tokens @ state + weights.token_bias),
            model.class_starts[1:-1],
        )
        probs = np.concatenate(
            [c / classes.sum() * m / m.sum() for c, m in zip(classes, members)]
        )
        assert probs.sum() == approx(1)
        total = total + math.log(probs[token])
        previous = token
    return total


def test_state_is_carried_across_scoring_windows(network, monkeypatch):
    monkeypatch.setattr("tickloom.llm.gru._SCORED_AT_ONCE", 7)
    rng = np.random.default_rng(2)
    texts = [[*rng.integers(1, 11, size), END] for size in (5, 0, 90, 5, 17)]
    actual = network.log_likelihoods(
        np.concatenate(texts), np.array(list(map(len, texts)))
    )
    assert actual == approx(
        [reference_log_probability(network, text) for text in texts]
    )


def test_backpropagation_matches_finite_differences(network):
    rng = np.random.default_rng(3)
    inputs = rng.integers(0, 11, (6, 3))
    targets = rng.integers(-1, 11, (6, 3))
    state = rng.normal(size=(4, 3))
    inputs[3, 1], targets[5, 2] = END, -1

    def loss(delta):
        return replace(network, vector=network.vector + delta).gradient(
            inputs, targets, state
        )[0]

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(network.vector))
    ]
    assert network.gradient(inputs, targets, state)[1] == approx(
        numerical_gradient, abs=1e-7
    )


@pytest.fixture(scope="module")
def rows():
    """Documents that repeat a fixed word sequence; 3002 is a shuffled copy of 3001."""
    rng = random.Random(0)
    cycle = "One two three four five six seven eight".split() * 5
    texts = [
        (n, " ".join([*cycle[: rng.randrange(8, 40)], f"rare{rng.randrange(60)}"]))
        for n in range(500)
    ]
    eval_rows = [
        (3001, " ".join(cycle)),
        (3002, " ".join(rng.sample(cycle, 40))),
        (3003, "one Two " * 20_000),
    ]
    return [*texts, *eval_rows, (5, "y" * 500), (6, "y" * 500), *EDGE_CASE_DOCUMENTS]


def held_out(doc_id):
    return doc_id in (3001, 3002, 3003) or (
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
    )


def scores(df):
    return records(
        score_documents(
            df, in_fold(7, 2) | F.col("doc_id").between(3001, 3003), SMALL_MODEL
        ),
        *ORDER,
    )


@pytest.fixture(scope="module")
def scored(spark, rows):
    return scores(documents(spark, rows, ["held_out", "tokens", "row", "score"]))


def test_counts_and_base_scores_are_exact(rows, scored):
    counts = Counter(
        word
        for doc_id, text in rows
        if not held_out(doc_id)
        for word in [*words_of(text, True), ""]
    )
    expected_rows = []
    for doc_id, text in rows:
        freqs = [counts[word] for word in [*words_of(text, True), ""]]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in freqs
        )
        expected_rows.append(
            (
                doc_id,
                len(freqs),
                base_score,
                held_out(doc_id),
                sum(map(bool, freqs)),
                counts.total(),
            )
        )
    expected_rows.sort(
        key=lambda row: (-math.inf if row[0] is None else row[0], *row[1:])
    )
    for row, expected in zip(scored, expected_rows, strict=True):
        assert tuple(
            row[name] for name in (*ORDER, "held_out", "n_known", "train_tokens")
        ) == approx(expected)
        assert -math.inf < row["score"] < 0


def test_model_learns_word_order(scored):
    ordered, shuffled = (
        next(row for row in scored if row["doc_id"] == doc_id)
        for doc_id in (3001, 3002)
    )
    assert ordered["score"] > ordered["base_score"] / 3
    assert shuffled["score"] < shuffled["base_score"]


def test_scores_do_not_depend_on_partitioning(spark, rows, scored):
    repartitioned = scores(documents(spark, rows[::-1]).repartition(3))
    assert [row["score"] for row in repartitioned] == approx(
        [row["score"] for row in scored], rel=1e-5
    )


def test_untrained_network_matches_unigram_model(spark, rows):
    settings = replace(
        SMALL_MODEL,
        phases=1,
        optimiser=replace(SMALL_MODEL.optimiser, learning_rate=0.0),
    )
    for row in records(
        score_documents(
            documents(spark, rows[:60] + EDGE_CASE_DOCUMENTS), in_fold(7, 2), settings
        )
    ):
        assert row["score"] == approx(row["base_score"], rel=1e-5)


def test_words_with_same_frequency_bucket_and_suffix_share_a_token():
    counts = {
        "the": 50,
        "asked": 6,
        "asking": 6,
        "eating": 3,
        "ended": 3,
        "going": 3,
        "owed": 3,
        "once": 1,
    }
    unigrams = Unigrams(
        pa.array(list(counts)),
        np.array(list(counts.values())),
        4,
        sum(counts.values()) + 2,
        10,
    )
    tokens = unigrams.network_tokens(
        RecurrentModelSettings(words=1, frequency_levels=2, endings=2)
    )
    assert tokens.tolist() == [2, 3, 4, 6, 5, 6, 5, RAREST_TOKEN]
    assert unigrams.network_counts(tokens).tolist() == [5, 7, 51, 7, 7, 8, 8]
    assert unigrams.network_counts(tokens).sum() == unigrams.smoothed_tokens


def test_context_predicts_out_of_vocabulary_words_and_intermediate_data_is_deleted(
    spark,
):
    rng = random.Random(4)

    def generate_text(*patterns):
        return " ".join(
            rng.choice(patterns).format(rng.randrange(40)) for _ in range(20)
        )

    rows = [(n, generate_text("is w{}ing", "has w{}ed")) for n in range(301)] + [
        (301, generate_text("has w{}ing", "is w{}ed"))
    ]
    settings = replace(
        SMALL_MODEL, words=2, frequency_levels=1, endings=4, listed_words=100
    )
    folder = Folder(spark, get_shared_folder(spark))
    before = set(folder.names())
    scored_df = score_documents(
        documents(spark, rows), F.col("doc_id") >= 300, settings
    )
    matching, swapped = records(scored_df.filter("held_out"), "doc_id")
    assert (
        matching["score"] > matching["base_score"] + 5
        and matching["score"] > swapped["score"] + 10
    )
    assert len(set(folder.names()) - before) == 1


def test_network_supports_token_ids_beyond_16_bits():
    counts = np.arange(70_000, 0, -1)
    tokens = np.array(
        [69_999, 5, 40_000, END], RecurrentModelSettings(words=69_000).token_type
    )
    actual = Gru.from_unigrams(counts, classes=256, hidden=2, seed=0).log_likelihoods(
        tokens, np.array([4])
    )
    assert actual == approx([np.log(counts[tokens] / counts.sum()).sum()], rel=1e-5)


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = records(
        score_documents(
            documents(spark, [(1, "a b")]), F.lit(True), replace(SMALL_MODEL, phases=1)
        )
    )
    assert (
        row["n_tokens"],
        row["n_known"],
        row["train_tokens"],
        row["base_score"],
    ) == (3, 0, 0, 0)
    assert row["score"] == approx(3 * math.log10(0.5))
    assert score_documents(
        documents(spark, []), F.lit(False), replace(SMALL_MODEL, phases=1)
    ).isEmpty()


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    held_out_rows = records(
        language_model_scores(spark, str(data_root / "sf0.01")).filter("held_out")
    )
    assert len(held_out_rows) == sum(map(held_out, range(1000)))
    assert sum(row["score"] for row in held_out_rows) > 0.98 * sum(
        row["base_score"] for row in held_out_rows
    )
