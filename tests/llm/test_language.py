"""Test character models against reference Kneser-Ney, and language ID on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tallyhaul.llm import kneser_ney
from tallyhaul.llm.kneser_ney import CharacterModel, iter_ngrams
from tallyhaul.llm.language import (
    LanguageIdentifier,
    TrainingConfig,
    drop_rejected,
    identify_languages,
    train_identifier,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, table
from tests.support import to_multiset

SYLLABLES = {
    "aa": "ka lo mi nu ta re so".split(),
    "bb": "kal om in ut ar es ö".split(),
    "unknown": "zy wug pf qua ish dro".split(),
}


def generate_text(language, seed, num_words=None):
    rng = random.Random(seed)
    count = num_words or rng.randrange(5, 120)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(count)
    )


def make_labelled_df(spark, rows):
    return table(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (language, generate_text(language, seed))
        for language in ("aa", "bb")
        for seed in range(300)
    ]
    edge_case_rows = [
        (None, "unlabelled"),
        ("aa", None),
        ("aa", ""),
        ("aa", generate_text("bb", 0)),
    ]
    return train_identifier(
        make_labelled_df(spark, [*rows, *edge_case_rows, *rows[:1] * 300])
    )


def reference_kneser_ney_probability(counts, ngram):
    """Compute the interpolated Kneser-Ney probability recursively from string n-gram counts."""
    if not ngram:
        return 1 / 0x110000
    lower_order_prob = reference_kneser_ney_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_cross_entropy_matches_interpolated_kneser_ney(monkeypatch):
    def extract_trigrams(text):
        return [f"\0\0{text} "[i : i + 3] for i in range(len(text) + 1)]

    training_text = generate_text("aa", 1, 40)
    held_out_text = "kalomi zy kaka"
    (ngrams,) = iter_ngrams([training_text], 3)
    model = CharacterModel.estimate(ngrams.distinct, np.bincount(ngrams.kind))
    counts = Counter(extract_trigrams(training_text))
    bits = [
        -math.log2(reference_kneser_ney_probability(counts, ngram))
        for ngram in extract_trigrams(held_out_text)
    ]

    monkeypatch.setattr(kneser_ney, "_GRAMS_AT_ONCE", 4)
    texts = [held_out_text, "", "1", " KALOMI, zy 42 kaka!"]
    entropies, lengths = LanguageIdentifier(3, {"aa": model}).cross_entropies(texts)
    assert entropies[0] == pytest.approx([np.mean(bits), 0, 0, np.mean(bits)])
    assert lengths.tolist() == [15, 0, 0, 15]


@pytest.mark.parametrize("language", ["aa", "bb"])
def test_identifies_and_accepts_held_out_texts_in_known_language(identifier, language):
    predictions = identifier.identify(
        [generate_text(language, seed) for seed in range(1000, 1500)]
    )
    assert np.mean(predictions["lang_pred"] == language) >= 0.99
    assert predictions["rejected"].mean() <= 0.01


def test_rejects_unknown_language_or_script(identifier):
    predictions = identifier.identify(
        [*[generate_text("unknown", seed) for seed in range(50)], "привет мир"]
    )
    assert predictions["rejected"].all()
    assert set(predictions["lang_pred"]) <= {"aa", "bb"}


def test_scores_long_text_without_truncation(identifier):
    first = f"{generate_text('aa', 1, 50)} "
    second = f"{generate_text('bb', 1, 50)} "
    texts = [first * 4000, second * 4000, first * 4000 + second * 4000]
    entropies, lengths = identifier.cross_entropies(texts)
    assert lengths.tolist() == [len(text) for text in texts]
    first_bits, second_bits, combined_bits = (entropies * lengths).T
    assert combined_bits == pytest.approx(first_bits + second_bits, rel=1e-4)


def test_preserves_edge_case_rows_and_marks_text_without_letters_undetermined(
    documents, identifier
):
    predictions = identify_languages(
        documents([*EDGE_CASE_DOCUMENTS, (6, "4 + ² ́")]), identifier
    ).collect()
    assert to_multiset((row.doc_id,) for row in predictions) == to_multiset(
        row[:1] for row in [*EDGE_CASE_DOCUMENTS, (6,)]
    )
    undetermined = [tuple(row) for row in predictions if row.lang_pred == "und"]
    assert sorted(undetermined) == [
        (doc_id, "und", 0.0, True) for doc_id in (1, 2, 3, 6)
    ]
    assert all(0 <= row.score <= 1 for row in predictions)


def test_drop_rejected_leaves_accepted_rows_unchanged(documents, identifier):
    valid_rows = [
        (None, generate_text("aa", 901)),
        (1, generate_text("bb", 902)),
        (1, generate_text("bb", 902)),
    ]
    accepted_df = drop_rejected(
        documents([*valid_rows, (2, None), (3, generate_text("unknown", 1))]),
        identifier,
    )
    assert to_multiset(accepted_df) == to_multiset(documents(valid_rows))
    assert drop_rejected(documents([]), identifier).isEmpty()


def test_training_respects_limits_and_samples_every_language(spark, written):
    training_df = make_labelled_df(
        spark,
        [*[("aa", generate_text("aa", seed)) for seed in range(500)], ("bb", "kalom")],
    )
    trained = train_identifier(
        training_df, TrainingConfig(texts_per_language=50, max_ngrams=60)
    )
    sample_counts = to_multiset(written[0].select("lang"))
    assert 25 < sample_counts["aa",] <= 50 and sample_counts["bb",] == 1
    assert [len(model.levels[-1][0].hashes) for model in trained.models.values()] == [
        30,
        6,
    ]
    with pytest.raises(ValueError, match="more than 1 different labels"):
        train_identifier(training_df, TrainingConfig(max_languages=1))


def test_empty_training_set_predicts_undetermined_without_rejecting(spark, documents):
    result_df = identify_languages(
        documents([(1, "text")]), train_identifier(make_labelled_df(spark, []))
    )
    assert to_multiset(result_df) == to_multiset([(1, "und", 0.0, False)])
