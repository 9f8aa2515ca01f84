"""Tests that decontamination detects verbatim and paraphrased benchmark items without flagging clean documents."""

from __future__ import annotations

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlens.llm.decontamination import (
    LeakSearchConfig,
    contamination_report,
    drop_contaminated,
    find_leaks,
    weighted_lcs,
    longest_common_substring,
)
from cartlens.llm.latent_index import BenchmarkBlock, latent_bases
from cartlens.llm.words import whitespace_words, normalized_words
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    words,
)


def benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(
        [(*item, None)[:3] for item in items],
        "item_id long, text string, answer string",
    )


def embed_in_random_text(rng: random.Random, passage: list[str]) -> str:
    return " ".join(
        [*words(rng, rng.randint(0, 150)), *passage, *words(rng, rng.randint(0, 150))]
    )


def perturb_words(rng: random.Random, item: list[str], fraction: float) -> list[str]:
    """Replace a fraction of the words with zero, one or two random words each."""
    positions = set(rng.sample(range(len(item)), int(fraction * len(item))))
    return [
        new_word
        for i, word in enumerate(item)
        for new_word in (words(rng, i % 3) if i in positions else [word])
    ]


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 4), max_size=9).map(tuple)] * 2)
def test_weighted_lcs_matches_recursive_reference(item, region):
    weights = np.array([0, 1, 2.5, 4, 9])

    @cache
    def reference_lcs(a: tuple, b: tuple) -> float:
        if not (a and b):
            return 0
        return max(
            reference_lcs(a[1:], b),
            reference_lcs(a, b[1:]),
            reference_lcs(a[1:], b[1:]) + weights[a[0]] * (a[0] == b[0]),
        )

    assert weighted_lcs(
        np.array(item, int), np.array(region, int), weights
    ) == reference_lcs(item, region)


@settings(deadline=None)
@given(*[st.text("abc", max_size=12)] * 2)
def test_longest_common_substring_matches_brute_force(item, region):
    substrings = [
        item[start:stop] for stop in range(len(item) + 1) for start in range(stop + 1)
    ]
    arrays = [np.array(list(text.encode()), int) for text in (item, region)]
    assert longest_common_substring(*arrays) == max(
        len(substring) for substring in substrings if substring in region
    )


def test_normalized_words_splits_on_punctuation_and_around_han_characters():
    actual = normalized_words(pa.array(["“Tōkyō”—東京タワーは、333m？😀", "", "¿山"]))
    expected = whitespace_words(pa.array(["tōkyō 東 京 タワーは 333m 😀", "", "山"]))
    assert [part.tolist() for part in actual] == [part.tolist() for part in expected]


def test_randomised_basis_captures_as_much_energy_as_exact_svd(spark):
    rng = random.Random(1)
    topics = [words(rng, 25) for _ in range(8)]
    texts = [
        " ".join(rng.choices(topics[i % 8], k=24) + words(rng, 4)) for i in range(200)
    ]
    block = BenchmarkBlock(
        pa.record_batch({"item_id": range(200), "text": texts, "answer": [""] * 200})
    )
    matrix = np.array(
        [
            np.bincount(terms, minlength=block.size)
            for terms in block.terms.reshape(200, -1)
        ],
        float,
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)

    docs = spark.createDataFrame(
        [(text, 0) for text in texts], "text string, block long"
    ).repartition(3)
    basis = latent_bases(docs, {0: block}, {0: np.ones(block.size)}, rank=8, passes=2)[
        0
    ]
    np.testing.assert_allclose(basis.T @ basis, np.eye(8), atol=1e-6)
    assert np.sum((matrix @ basis) ** 2) > 0.999 * np.sum(
        np.linalg.svdvals(matrix)[:8] ** 2
    )


def test_cosine_similarities_match_exact_svd_of_full_corpus(spark):
    rng = random.Random(10)
    item = [f"word{i}" for i in range(12)]
    texts = [item + 4 * [word] for word in item]
    texts += [
        rng.choices([*item, "other"], range(1, 14), k=rng.randint(1, 4))
        for _ in range(2_000)
    ]
    counts = np.array([[text.count(word) for word in item] for text in [item, *texts]])
    matrix = counts * (
        1 + np.log((1 + len(texts)) / (1 + np.count_nonzero(counts[1:], axis=0)))
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-12)
    # The single-passage item has weight 1, and the whole corpus has a total weight of 0.5.
    matrix[1:] *= np.sqrt(0.5 / len(texts))
    latent = (
        matrix[: 1 + len(item)] @ np.linalg.svd(matrix, full_matrices=False).Vh[:4].T
    )
    latent /= np.linalg.norm(latent, axis=1, keepdims=True)

    docs = create_documents_df(spark, list(enumerate(map(" ".join, texts))))
    leaks = sorted(
        find_leaks(
            docs, benchmark(spark, [(1, " ".join(item))]), LeakSearchConfig(rank=4)
        ).collect()
    )
    assert [leak.doc_id for leak in leaks] == list(range(len(item)))
    np.testing.assert_allclose(
        [leak.cosine for leak in leaks], latent[1:] @ latent[0], atol=1e-5
    )


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(block_words=3_500, blocks_per_pass=2)],
)
def test_detects_copies_and_paraphrases_without_false_positives(spark, search):
    rng = random.Random(2)
    items = [words(rng, rng.randint(10, 60)) for _ in range(250)]
    copies = [
        (i, embed_in_random_text(rng, [f"{word.upper()}," for word in item]))
        for i, item in enumerate(items)
    ]
    paraphrases = [
        (1_000 + i, embed_in_random_text(rng, perturb_words(rng, item, 0.2)))
        for i, item in enumerate(items)
    ]
    reordered = [
        (2_000 + i, embed_in_random_text(rng, item[::-1]))
        for i, item in enumerate(items)
        if len(item) > 20
    ]
    clean = [(3_000 + i, generate_text(rng, 300)) for i in range(500)]

    docs = create_documents_df(spark, copies + paraphrases + reordered + clean)
    leaks = find_leaks(
        docs, benchmark(spark, list(enumerate(map(" ".join, items)))), search
    ).collect()
    assert all(
        leak.doc_id < 2_000 and leak.doc_id % 1_000 == leak.item_id for leak in leaks
    )
    assert [leak.overlap for leak in leaks if leak.doc_id < 1_000] == [1.0] * len(items)
    assert sum(leak.doc_id >= 1_000 for leak in leaks) >= 0.95 * len(items)


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    rng = random.Random(3)
    question = [f"word{i}" for i in range(30)]
    answer = ["forty", "two"]
    paraphrase = [word if i % 5 < 3 else "other" for i, word in enumerate(question)]
    rows = [
        (1, embed_in_random_text(rng, paraphrase + answer)),
        (2, embed_in_random_text(rng, paraphrase)),
        (3, embed_in_random_text(rng, answer)),
    ]
    docs = create_documents_df(
        spark, rows + [(doc_id, generate_text(rng, 400)) for doc_id in range(4, 200)]
    )
    (leak,) = find_leaks(
        docs, benchmark(spark, [(9, " ".join(question), "Forty-two")])
    ).collect()
    assert (leak.doc_id, leak.item_id, leak.has_answer) == (1, 9, True)


def test_detects_long_item_from_long_excerpt(spark):
    rng = random.Random(4)
    item = words(rng, 2_000)
    docs = create_documents_df(
        spark,
        [(1, embed_in_random_text(rng, item[700:900])), (2, generate_text(rng, 3_000))],
    )
    assert [
        leak.doc_id
        for leak in find_leaks(docs, benchmark(spark, [(1, " ".join(item))])).collect()
    ] == [1]


def test_flags_long_quotations_but_not_short_ones(spark):
    rng = random.Random(6)
    length = LeakSearchConfig().quotation_words
    items = [words(rng, 60) for _ in range(150)]
    long_quotes = [
        (i, embed_in_random_text(rng, item[i % (60 - length) :][:length]))
        for i, item in enumerate(items)
    ]
    short_quotes = [
        (1_000 + i, embed_in_random_text(rng, item[i % 30 :][:10]))
        for i, item in enumerate(items)
    ]
    benchmark_df = benchmark(spark, list(enumerate(map(" ".join, items))))
    leaks = find_leaks(
        create_documents_df(spark, long_quotes + short_quotes), benchmark_df
    ).collect()
    assert all(leak.doc_id == leak.item_id for leak in leaks)
    assert len(leaks) == len(items)


def test_detects_quotation_of_common_words_at_any_offset(spark):
    rng = random.Random(8)
    length = LeakSearchConfig().quotation_words
    common_words = [f"common{i}" for i in range(40)]
    quotes = [rng.sample(common_words, length) for _ in range(45)]
    rare_words = [[f"rare{i}x{position}" for position in range(44)] for i in range(45)]
    items = [
        (i, " ".join(rare_words[i][:i] + quote + rare_words[i][i:]))
        for i, quote in enumerate(quotes)
    ]
    rows = [(i, embed_in_random_text(rng, quote)) for i, quote in enumerate(quotes)]
    rows += [
        (100 + i, " ".join(part))
        for i, quote in enumerate(quotes)
        for part in (quote[:-1], quote[-1:])
    ]
    rows += [(200 + i, " ".join(rng.choices(common_words, k=300))) for i in range(100)]
    leaks = find_leaks(create_documents_df(spark, rows), benchmark(spark, items))
    assert to_multiset(leaks.select("doc_id", "item_id")) == to_multiset(
        (i, i) for i in range(45)
    )


def test_detects_items_in_unsegmented_han_text(spark):
    rng = random.Random(7)

    def make_han_text(count: int) -> str:
        return "".join(chr(0x4E00 + rng.randrange(2_000)) for _ in range(count))

    items = [make_han_text(30) for _ in range(20)]
    leaked = [
        (i, f"{make_han_text(90)}{item[:12]}，{item[13:]}{make_han_text(90)}")
        for i, item in enumerate(items)
    ]
    docs = create_documents_df(
        spark, leaked + [(100 + i, make_han_text(300)) for i in range(100)]
    )
    leaks = find_leaks(docs, benchmark(spark, list(enumerate(items))))
    assert to_multiset(leaks.select("doc_id", "item_id")) == to_multiset(
        (i, i) for i in range(20)
    )


def test_detects_short_and_unsegmented_items(spark):
    # The questions, answers and documents are synthetic.
    rng = random.Random(9)
    question = "Why is the sky blue at noon?"
    thai = "เมืองหลวงของประเทศไทยคือเมืองอะไร"
    answer = " ".join(f"reason{i}" for i in range(25))
    items = [
        (1, question, answer),
        (2, "12 + 30", "42"),
        (3, thai),
        (4, "Who keeps bees?"),
        (5, "?!"),
        (6, "", "42"),
    ]
    leaked = [
        (1, embed_in_random_text(rng, [question, "Answer:", answer])),
        (2, embed_in_random_text(rng, ["12+30, so the answer is 42."])),
        (3, f"คำถามวันนี้{thai[:9]} {thai[9:]}ครับ"),
        (4, f"{generate_text(rng, 40)}. WHO keeps bees? {generate_text(rng, 40)}"),
    ]
    near_misses = [
        question,
        answer,
        "12 + 30 = 43",
        "112 + 30 = 42",
        thai[:-4],
        "a neighbour who keeps bees sells honey",
    ]
    clean = [
        (10 + i, embed_in_random_text(rng, [text]))
        for i, text in enumerate(near_misses)
    ]
    leaks = find_leaks(
        create_documents_df(spark, [*leaked, *clean, (9, None)]),
        benchmark(spark, items),
    )
    assert to_multiset(leaks.select("doc_id", "item_id", "overlap")) == to_multiset(
        (doc_id, doc_id, 1.0) for doc_id, _text in leaked
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    rows = make_edge_case_rows()
    duplicate_row_text = rows[7][1]
    null_id_text = rows[10][1]
    suffix = " ".join(rows[-1][1].split()[-20:])
    items = benchmark(
        spark,
        [
            (1, duplicate_row_text),
            (1, duplicate_row_text),
            (None, null_id_text),
            (2, suffix),
            (3, None),
            (4, "12 + 30"),
        ],
    )
    item_ids_by_text = {duplicate_row_text: (1,), null_id_text: (), rows[-1][1]: (2,)}
    docs = create_documents_df(spark, rows)

    report = contamination_report(docs, find_leaks(docs, items)).collect()
    expected = [
        (doc_id, text in item_ids_by_text, item_ids_by_text.get(text, ()))
        for doc_id, text in rows
    ]
    assert to_multiset(
        (row.doc_id, row.contaminated, tuple(row.item_ids)) for row in report
    ) == to_multiset(expected)

    clean_docs = drop_contaminated(docs, items.drop("answer"))
    assert clean_docs.columns == docs.columns
    assert to_multiset(clean_docs.select("doc_id", "text")) == to_multiset(
        row for row in rows if row[1] not in item_ids_by_text
    )


def test_handles_empty_tables(spark):
    text = generate_text(random.Random(5), 20)
    assert (
        find_leaks(
            create_documents_df(spark, []), benchmark(spark, [(1, text)])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, text)]), benchmark(spark, [])
        ).count()
        == 1
    )
