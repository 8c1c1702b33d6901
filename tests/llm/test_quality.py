import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    preserves_extra_columns,
    words_of,
)
from tests.support import append_input_file, frame, records
from tickloom.llm.decision_list import (
    Condition,
    RuleLearningSettings,
    DecisionList,
    _grow_rule,
    run_sequential_covering,
    learn_decision_list,
)
from tickloom.llm.jobs import quality_verdicts
from tickloom.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    add_text_statistics,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_text_stats(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeats = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_distinct_words": len(set(words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeats,
        "base_failed": len(words) < 50 or 100 * n_repeats > 50 * len(words),
    }


def test_text_statistics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "A", "é#", "<😀>", " ", " ", " ", "\n", "\n", "\r\n", "\t"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(400)))) for n in range(150)
    ]
    distinct = [f"w{i}" for i in range(200_000)]
    boundary_cases = [
        distinct[:49],
        distinct[:50],
        distinct[:30] + ["r"] * 30,
        distinct[:30] + ["r"] * 31,
    ]
    rows += [
        (500, " ".join(words)) for words in (*boundary_cases, distinct + distinct[:7])
    ] + EDGE_CASE_DOCUMENTS
    actual = records(
        apply_quality_rules(
            add_text_statistics(documents(spark, rows, ["n_words", "kept"])),
            DecisionList(),
        )
    )
    assert len(actual) == len(rows) and preserves_extra_columns(actual)
    for row in actual:
        expected = reference_text_stats(row["text"])
        assert {name: row[name] for name in expected} == expected
        assert row["kept"] != row["base_failed"]


def make_noisy_examples(seed, count):
    """Return features, true labels and labels with 5% noise. A row is bad if x > 0.8 or (y <= 0.3 and z > 0.6)."""
    rng = np.random.default_rng(seed)
    examples = {name: rng.random(count) for name in ("x", "y", "z", "noise")}
    is_good = ~((examples["x"] > 0.8) | (examples["y"] <= 0.3) & (examples["z"] > 0.6))
    return examples, is_good, is_good ^ (rng.random(count) < 0.05)


def test_sequential_covering_recovers_true_rules_and_prunes_noise():
    examples, _, labels = make_noisy_examples(0, 6000)
    model = run_sequential_covering(examples, labels, RuleLearningSettings())
    rule_conditions = [
        {(cond.feature, cond.comparison) for cond in rule.conditions}
        for rule in model.rules
    ]
    assert rule_conditions[:2] == [{("x", ">")}, {("y", "<="), ("z", ">")}]
    assert model.default and len(rule_conditions) <= 4


def test_first_condition_maximizes_gain_and_breaks_ties_by_feature_order():
    examples, _, is_good = make_noisy_examples(3, 300)
    examples = {
        name: values.round(1)
        for name, values in (examples | {"twin": examples["x"]}).items()
    }

    def compute_gain(condition):
        covered = condition.holds(examples[condition.feature])
        true_positives = (covered & ~is_good).sum()
        return (
            true_positives * np.log2(true_positives / covered.sum() / (~is_good).mean())
            if true_positives
            else 0
        )

    candidates = [
        Condition(name, op, pct / 100)
        for name in examples
        for op in ("<=", ">")
        for pct in range(5, 100, 10)
    ]
    assert str(_grow_rule(examples, ~is_good)[0]) == str(
        max(candidates, key=compute_gain)
    )


def test_generated_expression_is_accurate_on_held_out_rows(spark):
    def make_labeled_df(examples, labels):
        rows = [
            dict(zip([*examples, "good"], values))
            for values in zip(*examples.values(), labels.tolist())
        ]
        return frame(
            spark,
            "x double, y double, z double, noise double, good boolean",
            [*rows, {"good": True}],
        )

    examples, _, labels = make_noisy_examples(1, 9000)
    rules = learn_decision_list(
        make_labeled_df(examples, labels),
        list(examples),
        "good",
        RuleLearningSettings(max_examples=5000),
    )
    held_out = records(
        make_labeled_df(*make_noisy_examples(2, 2000)[:2]).withColumn(
            "verdict", rules.verdict()
        )
    )
    assert np.mean([row["verdict"] == row["good"] for row in held_out]) > 0.98


def test_handles_conflicting_or_null_labels_and_empty_input(spark):
    stats_df = add_text_statistics(documents(spark, [(1, "a"), (2, "a"), (None, "b")]))
    conflicting = [
        {"doc_id": 1, "quality": 1},
        {"doc_id": 1, "quality": 0},
        {"doc_id": 2},
        {"quality": 1},
    ]
    assert learn_quality_rules(
        stats_df, frame(spark, LABELS_SCHEMA, conflicting)
    ) == DecisionList((), False)
    empty_df = add_text_statistics(documents(spark, []))
    assert learn_quality_rules(
        empty_df, frame(spark, LABELS_SCHEMA, [])
    ) == DecisionList((), True)
    assert apply_quality_rules(empty_df, DecisionList()).isEmpty()


def test_job_predictions_match_held_out_labels(spark, data_root, tmp_path):
    labels = pq.read_table(data_root / "sf0.1" / "labels.parquet")
    append_input_file(tmp_path, "labels", labels[:2000])
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    rows_by_id = {
        row["doc_id"]: row for row in records(quality_verdicts(spark, str(tmp_path)))
    }
    held_out = [
        (rows_by_id[label["doc_id"]], label["quality"])
        for label in labels[2000:].to_pylist()
    ]
    assert (
        np.mean(
            [
                row["kept"] == bool(quality)
                for row, quality in held_out
                if not row["base_failed"]
            ]
        )
        > 0.99
    )
    assert not any(
        row["kept"] for row in rows_by_id.values() if row["base_failed"] or row["rule"]
    )
