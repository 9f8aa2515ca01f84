"""Tests for language identification, evaluated on held-out texts."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pytest

from cartlens.llm import language_id
from cartlens.llm.language_id import (
    TrainingConfig,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpora import (
    SYLLABLES,
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)


def generate_labelled_rows(
    count: int, seed: int, wrong_share: float = 0.0
) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for doc_id, language in enumerate(rng.choices(list(SYLLABLES), (6, 2, 1), k=count)):
        label = rng.choice(list(SYLLABLES)) if rng.random() < wrong_share else language
        rows.append((doc_id, generate_text(rng, rng.randint(3, 60), language), label))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "xx"),
        (1, "", "xx"),
        (2, "123", "xx"),
        (3, "no label", None),
    ]
    return train_language_model(
        create_documents_df(spark, generate_labelled_rows(400, seed=1) + invalid_rows)
    )


def test_held_out_accuracy(spark, model):
    rows = generate_labelled_rows(300, seed=2)
    mislabelled_rows = [(doc_id, text, "xx") for doc_id, text, _language in rows]
    predictions = identify_languages(
        create_documents_df(spark, mislabelled_rows), model
    ).collect()
    assert model.languages == tuple(SYLLABLES)
    assert (
        np.mean([row.lang_pred == rows[row.doc_id][2] for row in predictions]) >= 0.99
    )
    assert all(1 / 3 <= row.score <= 1 for row in predictions)


def test_identifies_and_filters_edge_case_rows(spark, model):
    rows = [row for row in make_edge_case_rows() if row[0] != 8]
    docs_df = create_documents_df(spark, rows)
    expected = [
        (doc_id, "ka" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text in rows
    ]
    predictions = identify_languages(docs_df, model).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(expected)
    assert {row.score for row in predictions if row.lang_pred == "und"} == {0.0}

    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id, language in expected if language == "ka"
    )
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    path = str(tmp_path / "languages.npz")
    with pytest.raises(FileNotFoundError):
        language_id.load_language_model(spark, path)
    language_id.save_language_model(spark, model, path)
    loaded_model = language_id.load_language_model(spark, path)
    assert all(
        loaded_model.predict(text) == model.predict(text)
        for _doc_id, text, _language in generate_labelled_rows(50, seed=5)
    )


def test_rejects_text_in_unseen_script(spark, model):
    assert (
        filter_by_language_score(
            create_documents_df(spark, [(1, "これは日本語の文章です")]), model
        ).collect()
        == []
    )


def test_model_without_labels_predicts_und_and_rejects_only_texts_without_letters(
    spark,
):
    docs_df = create_documents_df(spark, [(1, "kato"), (2, "42")])
    empty_model = train_language_model(docs_df)
    assert to_multiset(identify_languages(docs_df, empty_model)) == to_multiset(
        [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert to_multiset(
        filter_by_language_score(docs_df, empty_model).select("doc_id")
    ) == to_multiset([(1,)])


def test_temperature_scaling_calibrates_scores_on_noisy_labels(spark):
    noisy_model = train_language_model(
        create_documents_df(
            spark, generate_labelled_rows(4_500, seed=3, wrong_share=0.3)
        ),
        TrainingConfig(epochs=8),
    )
    rows = generate_labelled_rows(1_500, seed=4, wrong_share=0.3)

    def compute_calibration_error(model) -> float:
        predictions = [(*model.predict(text), label) for _doc_id, text, label in rows]
        return abs(
            np.mean(
                [score - (language == label) for language, score, label in predictions]
            )
        )

    assert (
        compute_calibration_error(noisy_model)
        < 0.04
        < compute_calibration_error(
            replace(noisy_model, temperature=noisy_model.temperature / 2)
        )
    )


def test_stronger_l1_penalty_increases_sparsity(spark, model):
    sparse_model = train_language_model(
        create_documents_df(spark, generate_labelled_rows(400, seed=1)),
        TrainingConfig(l1=0.5),
    )
    assert np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    assert (
        np.mean(
            [
                sparse_model.predict(text)[0] == label
                for _doc_id, text, label in generate_labelled_rows(200, seed=5)
            ]
        )
        >= 0.97
    )


def test_prepared_examples_retain_all_rows_and_rare_languages(spark):
    rows = generate_labelled_rows(3_000, seed=6)
    counts = {
        language: sum(row[2] == language for row in rows) for language in SYLLABLES
    }
    examples_df = language_id._prepare_examples(
        create_documents_df(spark, rows), counts, shards=2, tasks=2
    )
    assert to_multiset(examples_df.select("text", "label")) == to_multiset(
        (text, list(counts).index(lang)) for _doc_id, text, lang in rows
    )
    assert min(to_multiset(examples_df.select("shard", "label")).values()) > 70


def test_rare_language_is_replicated_to_all_shards_without_leaking_held_out_texts(
    spark,
):
    counts = {"ka": 2_000, "ul": 40}
    rows = [
        (None, f"{lang} {i}", lang)
        for lang, count in counts.items()
        for i in range(count)
    ]
    examples = language_id._prepare_examples(
        create_documents_df(spark, rows * 2), counts, shards=10, tasks=3
    ).collect()
    training_texts, held_out_texts = (
        to_multiset((row.text,) for row in examples if row.is_unseen == is_held_out)
        for is_held_out in (False, True)
    )
    assert to_multiset(training_texts.keys()) + held_out_texts == to_multiset(
        (text,) for _doc_id, text, _lang in rows
    )
    assert {
        (text[:2], num_shards) for (text,), num_shards in training_texts.items()
    } == {("ka", 1), ("ul", 10)}


def test_model_is_independent_of_ids_row_order_and_partitioning(spark):
    rows = generate_labelled_rows(20_000, seed=7)
    sorted_rows = [
        (None, text, lang)
        for _doc_id, text, lang in sorted(rows, key=lambda row: row[2])
    ]
    first_model = train_language_model(create_documents_df(spark, rows).repartition(5))
    second_model = train_language_model(create_documents_df(spark, sorted_rows))
    assert first_model.temperature == second_model.temperature
    np.testing.assert_allclose(
        first_model.weights[first_model.rows],
        second_model.weights[second_model.rows],
        atol=1e-6,
    )
