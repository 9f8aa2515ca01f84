"""Tests for the trie n-gram model against a dictionary-based reference with the same smoothing."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from cartlens.llm.ngram_model import load_ngram_model, score_texts, train_ngram_model
from cartlens.llm.ngram_trie import LOG10_RANGE
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    words,
)

END_TOKEN = None


class ReferenceNgramModel:
    def __init__(
        self, texts: list[str | None], order: int, discount: float = 0.75
    ) -> None:
        self.order, self.discount = order, discount
        self.counts = Counter(
            ngram for text in texts for ngrams in self._grams(text) for ngram in ngrams
        )
        self.totals, self.followers = Counter(), Counter(
            ngram[:-1] for ngram in self.counts
        )
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count

    def _grams(self, text: str | None) -> list[list[tuple]]:
        """Return the n-grams ending at each token, shortest first."""
        tokens = (END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN)
        ends = range(2, len(tokens) + 1)
        return [
            [tokens[end - size : end] for size in range(1, min(self.order, end) + 1)]
            for end in ends
        ]

    def chance(self, ngrams: list[tuple]) -> float:
        probability = (self.counts[ngrams[0]] + 1) / (
            self.totals[()] + self.followers[()] + 1
        )
        for ngram in ngrams[1:]:
            if context_count := self.totals[ngram[:-1]]:
                backoff_mass = self.discount * self.followers[ngram[:-1]]
                probability = (
                    max(self.counts[ngram] - self.discount, 0)
                    + backoff_mass * probability
                ) / context_count
        return probability

    def scores(self, text: str | None) -> tuple[int, int, float, float]:
        token_ngrams = self._grams(text)
        unigram_score, full_score = (
            sum(math.log10(self.chance(ngrams[:size])) for ngrams in token_ngrams)
            for size in (1, self.order)
        )
        return (
            len(token_ngrams),
            sum(self.counts[ngrams[0]] > 0 for ngrams in token_ngrams),
            unigram_score,
            full_score,
        )


def assert_scores_match(
    rows: list, texts: dict, reference_model: ReferenceNgramModel, bits: int
) -> None:
    """Check scores against the reference, allowing half a quantisation step per token for each order above 1."""
    assert len(rows) == len(texts)
    for row in rows:
        num_tokens, num_known, unigram_score, full_score = reference_model.scores(
            texts[row.doc_id]
        )
        assert (row.n_tokens, row.n_known, row.base_score) == (
            num_tokens,
            num_known,
            pytest.approx(unigram_score),
        )
        assert row.score == pytest.approx(
            full_score,
            abs=num_tokens
            * (reference_model.order - 1)
            * LOG10_RANGE
            / (2**bits - 2)
            / 2,
        )


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(2, None), (3, 12_000), (5, 60_000)]
)
def test_scores_match_reference_for_edge_case_and_unseen_texts(
    spark, tmp_path, order, block_bytes
):
    training_rows = make_edge_case_rows(20_000)
    train_ngram_model(
        create_documents_df(spark, training_rows),
        str(tmp_path),
        order,
        bits=16,
        block_bytes=block_bytes,
    )
    model = load_ngram_model(spark, str(tmp_path))
    reference_model = ReferenceNgramModel(
        [text for _doc_id, text in training_rows], order
    )
    assert (model.tokens, model.words) == (
        reference_model.totals[()],
        reference_model.followers[()],
    )

    rng = random.Random(1)
    unseen_texts = [
        generate_text(rng, size, language)
        for size in (1, 2, 3, 300)
        for language in ("ka", "ul")
    ]
    texts = dict(
        enumerate(
            [
                *(text for _doc_id, text in training_rows),
                *unseen_texts,
                training_rows[4][1].upper() + " ka",
            ]
        )
    )
    scores_df = score_texts(
        create_documents_df(spark, list(texts.items())), model, block_bytes=100
    )
    assert_scores_match(scores_df.collect(), texts, reference_model, 16)
    assert score_texts(create_documents_df(spark, training_rows), model).count() == len(
        training_rows
    )


def test_smoothed_probabilities_sum_to_one():
    reference_model = ReferenceNgramModel(["a b c a b d", "b c", ""], order=3)
    for context in [(b"a", b"b"), (END_TOKEN, b"b"), (b"d", b"a"), (b"x", b"y")]:
        tokens = (b"a", b"b", b"c", b"d", END_TOKEN, b"unknown")
        probabilities = [
            reference_model.chance([(token,), (context[1], token), (*context, token)])
            for token in tokens
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_model_is_compact_and_shuffling_held_out_words_increases_perplexity(
    spark, tmp_path
):
    rng = random.Random(4)
    phrases = [words(rng, 5) for _ in range(1_500)]
    word_lists = [sum(rng.choices(phrases, k=20), []) for _ in range(401)]
    training_texts = [" ".join(word_list) for word_list in word_lists[1:]]
    model = train_ngram_model(
        create_documents_df(spark, list(enumerate(training_texts))), str(tmp_path)
    )

    held_out_rows = [
        (1, " ".join(word_lists[0])),
        (2, " ".join(rng.sample(word_lists[0], 100))),
    ]
    original, shuffled = (
        score_texts(create_documents_df(spark, held_out_rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert 10 * original.perplexity < shuffled.perplexity
    assert sum(file.stat().st_size for file in tmp_path.glob("trie-*")) < 4.5 * len(
        ReferenceNgramModel(training_texts, 3).counts
    )


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    model = train_ngram_model(create_documents_df(spark, []), str(tmp_path))
    assert score_texts(create_documents_df(spark, []), model).collect() == []
    assert tuple(
        score_texts(create_documents_df(spark, [(1, "a b")]), model).first()
    ) == (1, 3, 0, 0.0, 0.0, 1.0)
    with pytest.raises(FileExistsError):
        train_ngram_model(create_documents_df(spark, []), str(tmp_path))
