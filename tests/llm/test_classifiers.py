"""Test the quality, toxicity and language classifiers on held-out texts.

All insults and low-quality texts are synthetic.
"""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    table,
    split_words,
)
from wellstead.llm import pu_quality
from wellstead.llm.language_codes import (
    LanguageModel,
    build_codewords,
    train_language_model,
)
from wellstead.llm.pu_quality import Risk, extract_surface_features, train_quality_model
from wellstead.llm.toxicity import (
    IDENTITY_TERMS,
    generate_counterfactuals,
    train_toxicity_model,
)
from wellstead.runtime import checkpoint_as_table

INSULTS = ("grumbleworm", "snivelpot", "dungwit")
SYLLABLES = {
    "aa": "ka lo mi ren tu",
    "bb": "sch ung ei ber ka",
    "cc": "eau qué oi lo ment",
    "dd": "да не ко при ст",
    "ee": "th ing wh ly tu",
}


def collect_scores(scores_df) -> list[float]:
    return [row.score for row in scores_df.collect()]


def test_quality_model_and_prior_are_learned_from_positive_labels_only(spark):
    rng = Random(1)
    corruptions = (
        " | ".join,
        lambda words: "!! ".join(words).upper(),
        lambda words: " ".join(word for word in words[:9] for _ in range(8)),
    )
    positives = [generate_text(rng, rng.randint(40, 300)) for _ in range(630)]
    negatives = [
        corrupt(generate_text(rng, 80).split()) for corrupt in corruptions * 90
    ]
    trusted_df = table(
        spark, [(n,) for n in (*range(250), 0, None, 10**6)], doc_id=pa.int64()
    )
    model, scores_df = train_quality_model(
        create_documents_df(spark, list(enumerate(positives + negatives))),
        trusted_df,
        700,
    )
    assert model.prior == pytest.approx(0.7, abs=0.02)
    is_correct = [
        (row.score >= 0.7) == (row.doc_id < 630) for row in scores_df.collect()
    ]
    assert len(is_correct) == 900 and np.mean(is_correct) > 0.98

    edge_case_scores = collect_scores(
        model.score(create_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert (
        len(edge_case_scores) == len(EDGE_CASE_ROWS)
        and edge_case_scores[6] == edge_case_scores[7]
    )
    assert all(
        0 <= score <= bool(split_words(text))
        for score, (_, text) in zip(edge_case_scores, EDGE_CASE_ROWS)
    )


def test_risk_is_minimised_over_full_corpus_despite_biased_sample(spark):
    rng = Random(4)
    positives = [generate_text(rng, rng.randint(40, 200)) for _ in range(300)]
    negatives = [
        sep.join(generate_text(rng, 80).split()) for sep in [" | "] * 50 + [" 42 "] * 50
    ]
    corpus_df = checkpoint_as_table(
        extract_surface_features(
            create_documents_df(spark, list(enumerate(positives + negatives)))
        )
    )
    features = np.array([row.features for row in corpus_df.orderBy("doc_id").collect()])

    # This sample excludes the second type of low-quality text.
    biased_risk = Risk(features[:150], features[150:350], corpus_df)
    full_risk = Risk(features[:150], features, corpus_df)
    initial_weights = biased_risk.minimise_on_sample(0.75)
    best_weights = full_risk.minimise_on_sample(0.75)
    final_risk = biased_risk.of(biased_risk.minimise(initial_weights, 0.75), 0.75)
    assert final_risk < biased_risk.of(initial_weights, 0.75) - 0.01
    assert final_risk == pytest.approx(full_risk.of(best_weights, 0.75), abs=0.002)


def test_unsampled_negatives_do_not_inflate_prior(spark, monkeypatch):
    rng = Random(4)
    positives = [generate_text(rng, rng.randint(40, 200)) for _ in range(600)]
    negatives = [
        sep.join(generate_text(rng, 80).split()) for sep in [" | "] * 100 + ["\n"] * 100
    ]
    docs = create_documents_df(spark, list(enumerate(positives + negatives)))

    # Exclude the second type of synthetic low-quality text from the samples.
    monkeypatch.setattr(
        pu_quality, "bounded_sample", lambda df, *_: df.filter("doc_id < 700")
    )
    model, scores_df = train_quality_model(docs, docs.filter("doc_id < 300"))
    assert model.prior == pytest.approx(0.75, abs=0.02)
    assert (
        np.mean(
            [(row.score >= 0.7) == (row.doc_id < 600) for row in scores_df.collect()]
        )
        > 0.98
    )


def test_quality_model_handles_empty_trusted_set_or_corpus(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    assert set(collect_scores(train_quality_model(docs, docs.limit(0)).scores)) == {
        0.0,
        0.5,
    }
    assert train_quality_model(docs.limit(0), docs).scores.collect() == []


def test_counterfactuals_swap_whole_words_within_identity_category():
    assert generate_counterfactuals("a manual for humans", IDENTITY_TERMS) == []
    counterfactuals = generate_counterfactuals(
        "Deaf, as they say.", [("deaf", "blind", "young")]
    )
    assert set(counterfactuals) == {"blind, as they say.", "young, as they say."}


def test_counterfactual_pairing_removes_identity_bias_and_still_flags_insults(spark):
    rng = Random(2)

    def build_sentence(*words: str) -> str:
        return " ".join([generate_text(rng, 6), *words, generate_text(rng, 6)])

    # One identity term appears only in toxic sentences, alongside insults too rare to learn.
    toxic = [build_sentence(rng.choice(INSULTS)) for _ in range(105)]
    toxic += [build_sentence("gay", f"{n}xyz") for n in range(15)]
    non_toxic = [build_sentence(*["straight"] * (n % 2)) for n in range(400)]
    docs = create_documents_df(
        spark, [*enumerate(toxic + non_toxic), *EDGE_CASE_ROWS[:-1]]
    )
    labels = [(n, int(n < 120)) for n in range(520)] + [
        (0, 0),
        (901, 1),
        (904, None),
        (None, 1),
    ]
    labels = table(spark, labels, doc_id=pa.int64(), toxic=pa.int32())
    mentions = [build_sentence("gay") for _ in range(20)]
    insults = [build_sentence(f"“{insult.upper()}”") for insult in INSULTS]
    toxic_suffix_text = f"{generate_text(rng, 3000)} {' '.join(INSULTS * 5)}"
    held_out_df = create_documents_df(
        spark, [*enumerate([*mentions, *insults, toxic_suffix_text]), *EDGE_CASE_ROWS]
    )

    baseline_scores, paired_scores = (
        collect_scores(
            train_toxicity_model(docs, labels, penalty, max_examples=450).score(
                held_out_df
            )
        )
        for penalty in (0.0, 5.0)
    )
    assert min(baseline_scores[:20]) > 0.5 and max(paired_scores[:20]) < 0.1
    assert min(paired_scores[20:24]) > 0.9
    assert (
        len(paired_scores) == 24 + len(EDGE_CASE_ROWS)
        and 0 <= min(paired_scores[24:]) <= max(paired_scores[24:]) < 0.5
    )


def test_toxicity_model_without_training_data_flags_nothing(spark):
    model = train_toxicity_model(
        create_documents_df(spark, []),
        table(spark, [], doc_id=pa.int64(), toxic="int32"),
    )
    (score,) = set(
        collect_scores(model.score(create_documents_df(spark, EDGE_CASE_ROWS)))
    )
    assert (
        0 <= score < 0.5 and model.score(create_documents_df(spark, [])).collect() == []
    )


@pytest.mark.parametrize("n_languages", [2, 3, 4, 6, 7, 20])
def test_codewords_meet_min_hamming_distance_and_correct_bit_errors(n_languages):
    codewords = build_codewords(n_languages)
    min_distance = min((a != b).sum() for a, b in combinations(codewords, 2))
    assert (
        2 * min_distance >= codewords.shape[1]
        and (abs(codewords.sum(axis=0)) < n_languages).all()
    )
    margins = 4.0 * codewords
    margins[:, : (min_distance - 1) // 2] *= -1
    model = LanguageModel(
        ("",) * n_languages, np.empty(0), np.ones_like(codewords) / codewords.shape[1]
    )
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(n_languages))


def test_language_model_identifies_languages_and_flags_mixed_texts(spark):
    rng = Random(3)

    def generate_labelled_rows(rows_per_language: int) -> list[tuple]:
        language_syllables = list(SYLLABLES.items()) * rows_per_language
        return [
            (1, generate_text(rng, rng.randint(8, 80), syllables), lang)
            for lang, syllables in language_syllables
        ]

    train_df = create_documents_df(
        spark, [*generate_labelled_rows(60), *EDGE_CASE_ROWS, (2, "123", "zz")]
    )
    model = train_language_model(train_df, max_examples=200)
    assert model.languages == tuple(SYLLABLES)
    foreign_prefix_text = f"{generate_text(rng, 300, SYLLABLES['aa'])} {generate_text(rng, 30_000, SYLLABLES['dd'])}"
    held_out_rows = [*generate_labelled_rows(20), (1, foreign_prefix_text, "dd")]
    mixed_text = " ".join(generate_text(rng, 50, SYLLABLES[lang]) for lang in SYLLABLES)
    predictions = model.predict(
        create_documents_df(spark, [*held_out_rows, (2, mixed_text), *EDGE_CASE_ROWS])
    ).collect()
    assert [row.lang_pred for row in predictions[:101]] == [
        language for *_, language in held_out_rows
    ]
    assert [row.ambiguous for row in predictions[:102]] == [False] * 101 + [True]
    for row, (doc_id, text) in zip(predictions[102:], EDGE_CASE_ROWS, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert row.doc_id == doc_id and (row.lang_pred != "und") == has_letter == (
            row.score > 0
        )


@pytest.mark.parametrize(
    "rows, outcome", [([], ("und", 0)), ([(1, "ka", "aa")], ("aa", 1))]
)
def test_language_model_handles_zero_or_one_training_language(spark, rows, outcome):
    model = train_language_model(create_documents_df(spark, rows))
    assert (
        model.predict(create_documents_df(spark, [(1, LONG_TEXT)])).first()[1:3]
        == outcome
    )
    assert model.predict(create_documents_df(spark, [])).collect() == []
