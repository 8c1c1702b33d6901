import random
import zlib
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, preserves_extra_columns
from tests.support import frame, records
from tickloom.llm.jobs import language_mixtures
from tickloom.llm.language_id import (
    MixtureSettings,
    PhraseLikelihoods,
    identify_languages,
    learn_profiles,
    select_languages,
)

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {
    "aa": "ka ki ku na ni to",
    "bb": "sch ung ei ber zu to",
    "cc": "ço ão lh em ná to",
}


def generate_text(lang, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        {"lang": lang, "text": generate_text(lang, 100, seed)}
        for lang in SYLLABLES
        for seed in range(1, 9)
    ]
    edge_case_rows = [
        {"lang": None, "text": generate_text("aa", 9)},
        {"lang": "aa", "text": None},
        {"lang": "digits", "text": "1 2"},
    ]
    return learn_profiles(frame(spark, LABELLED_SCHEMA, rows + edge_case_rows))


@pytest.fixture(scope="module")
def identified(spark, profiles):
    texts = [
        generate_text("bb", 40, seed=1).upper(),
        f"{generate_text('aa', 120)} {generate_text('cc', 280)}",
        " ".join(generate_text(lang, 200) for lang in SYLLABLES),
        f"{generate_text('aa', 400)} {generate_text('bb', 2)}",
        f"{generate_text('aa', 400)} " * 100 + f"{generate_text('bb', 400)} " * 900,
        "to",
        "совсем другое письмо",
        "12 + 34 = 46 !!! ²",
    ]
    rows = records(
        identify_languages(
            documents(spark, [*enumerate(texts), *EDGE_CASE_DOCUMENTS], ["score"]),
            profiles,
        )
    )
    assert len(rows) == len(texts) + len(
        EDGE_CASE_DOCUMENTS
    ) and preserves_extra_columns(rows)
    assert all(0 <= row["score"] <= 1 for row in rows)
    return {row["doc_id"]: row for row in rows}


def get_language_shares(row):
    return {entry["lang"]: entry["share"] for entry in row["languages"]}


def test_estimates_language_shares_from_full_text(identified):
    assert (get_language_shares(identified[0]), identified[0]["score"]) == (
        {"bb": 1},
        approx(1),
    )
    assert get_language_shares(identified[1]) == approx(
        {"cc": 0.7, "aa": 0.3}, abs=0.01
    )
    assert list(get_language_shares(identified[1])) == [
        identified[1]["lang_pred"],
        "aa",
    ]
    assert get_language_shares(identified[2]) == approx(
        dict.fromkeys(SYLLABLES, 1 / 3), abs=0.01
    )
    assert get_language_shares(identified[4]) == approx(
        {"bb": 0.9, "aa": 0.1}, abs=0.01
    )


def test_penalty_excludes_language_with_only_two_words(identified):
    assert get_language_shares(identified[3]) == {"aa": 1}


def test_ambiguous_texts_score_low_and_texts_without_letters_are_undetermined(
    identified, profiles
):
    assert profiles.languages == list(SYLLABLES)
    assert all(
        identified[doc_id]["score"] < 0.6
        and identified[doc_id]["lang_pred"] in SYLLABLES
        for doc_id in (5, 6)
    )
    for doc_id in (7, 9001, 9002, 9003):
        assert [
            identified[doc_id][name] for name in ("lang_pred", "score", "languages")
        ] == ["und", 0, []]


def test_em_proportions_match_grid_search():
    likelihoods = np.random.default_rng(0).random((2, 300)) ** 3
    grid = np.linspace(0, 1, 1001)
    best_share = max(
        grid,
        key=lambda share: np.log(
            share * likelihoods[0] + (1 - share) * likelihoods[1]
        ).sum(),
    )
    fitted_shares, _ = PhraseLikelihoods(likelihoods, np.array([300])).fit(
        np.ones((2, 1), bool), 1e-5
    )
    assert fitted_shares[0, 0] == approx(best_share, abs=0.002)


def test_language_selection_matches_exhaustive_subset_search():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 60, 300)
    true_langs = np.concatenate(
        [rng.choice(4, length, p=rng.dirichlet([0.3] * 4)) for length in lengths]
    )
    likelihoods = PhraseLikelihoods(
        np.exp(
            -rng.uniform(4, 12, (4, len(true_langs)))
            * (np.arange(4)[:, None] != true_langs)
        ),
        lengths,
    )
    subsets = np.array(list(product([False, True], repeat=4))[1:])
    penalised_scores = [
        likelihoods.fit(np.repeat(subset[:, None], 300, axis=1), 1e-5)[1]
        - subset.sum() * (12 + np.log(lengths) / 2)
        for subset in subsets
    ]
    best_subsets = subsets[np.argmax(penalised_scores, axis=0)]
    assert (
        (select_languages(likelihoods, MixtureSettings()).T > 0) == best_subsets
    ).all(axis=1).mean() > 0.97
    assert set(best_subsets.sum(axis=1)) == {1, 2, 3, 4}


def test_script_without_spaces_is_weighted_by_length(spark):
    def generate_chinese_text(n_chars, seed):
        return "".join(
            random.Random(seed).choices(
                "的一是不了人我在有他这中大来上国个到说们", k=n_chars
            )
        )

    rows = [
        {"lang": "aa", "text": generate_text("aa", 500)},
        {"lang": "zh", "text": generate_chinese_text(3000, 0)},
    ]
    texts = [
        f"{generate_chinese_text(2000, 1)} {generate_text('aa', 8)}",
        f"{generate_chinese_text(200, 2)} {generate_text('aa', 300)}",
    ]
    result_df = identify_languages(
        documents(spark, enumerate(texts)),
        learn_profiles(frame(spark, LABELLED_SCHEMA, rows)),
    )
    with_footer, with_quotation = records(result_df, "doc_id")
    assert with_footer["lang_pred"] == "zh" and with_footer["score"] > 0.95
    assert get_language_shares(with_quotation) == approx(
        {"aa": 0.75, "zh": 0.25}, abs=0.02
    )


def test_breaks_ties_alphabetically_and_handles_empty_inputs(spark):
    identical_profiles = learn_profiles(
        frame(
            spark,
            LABELLED_SCHEMA,
            [{"lang": lang, "text": "same words"} for lang in "yx"],
        )
    )
    assert identify_languages(
        documents(spark, [(1, "same")]), identical_profiles
    ).select("lang_pred", "score").first() == ("x", 0.5)
    assert identify_languages(documents(spark, []), identical_profiles).isEmpty()
    empty_profiles = learn_profiles(frame(spark, LABELLED_SCHEMA, []))
    assert (
        identify_languages(documents(spark, [(1, "words")]), empty_profiles)
        .first()
        .lang_pred
        == "und"
    )


def test_job_accuracy_on_held_out_documents(spark, data_root):
    docs = (
        pq.read_table(data_root / "sf0.01" / "documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    predictions = records(language_mixtures(spark, str(data_root / "sf0.01")), "doc_id")
    assert [row["held_out"] for row in predictions] == [
        zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0 for row in docs
    ]
    assert (
        np.mean(
            [
                row["lang_pred"] == doc["lang"]
                for row, doc in zip(predictions, docs)
                if row["held_out"]
            ]
        )
        > 0.97
    )
