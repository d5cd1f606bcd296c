"""Tests for the attention language model, using reference calculations and held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stationwatch import scratch
from stationwatch.llm import language_model
from stationwatch.llm.attention import Architecture, AttentionNetwork
from stationwatch.llm.subwords import Vocabulary, unpack_token_ids
from stationwatch.llm.unigram import compute_unigram_scores
from tests.llm.corpus import generate_text, table
from tests.support import collect_sorted_rows

TINY_ARCHITECTURE = Architecture(context=5, overlap=2, width=4, classes=3, embedded=4)


@pytest.fixture
def batch() -> tuple[np.ndarray, ...]:
    rng = np.random.default_rng(3)
    parameters = rng.normal(size=len(TINY_ARCHITECTURE.initial_parameters(0)))
    return parameters, rng.integers(7, size=(6, 5)), rng.integers(3, size=(6, 3))


def test_gradient_matches_finite_differences(batch):
    parameters, inputs, classes = batch
    mask = np.arange(classes.size).reshape(classes.shape) % 4 > 0

    def compute_loss(weights: np.ndarray) -> float:
        return -np.log2(
            AttentionNetwork(TINY_ARCHITECTURE, weights).probabilities(inputs, classes)
        )[mask].sum()

    steps = 1e-6 * np.eye(len(parameters))
    expected = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in steps
    ]
    assert AttentionNetwork(TINY_ARCHITECTURE, parameters).gradient(
        inputs, classes, mask
    ) == pytest.approx(expected, abs=1e-5)


def test_probabilities_sum_to_one_and_attention_is_causal(batch):
    parameters, inputs, classes = batch
    network = AttentionNetwork(TINY_ARCHITECTURE, parameters)
    assert sum(
        network.probabilities(inputs, np.full_like(classes, n)) for n in range(3)
    ) == pytest.approx(1)
    perturbed = inputs.copy()
    perturbed[:, 3] = (inputs[:, 3] + 1) % 7
    unchanged = network.probabilities(inputs, classes) == network.probabilities(
        perturbed, classes
    )
    assert unchanged.all(axis=0).tolist() == [True, False, False]


def test_windows_predict_each_token_and_eos_once_without_crossing_documents():
    docs = [
        list(range(10 * n, 10 * n + length)) for n, length in enumerate([7, 0, 3, 2, 6])
    ]
    ids = np.array(sum(docs, []))
    lengths = np.array([len(doc) for doc in docs])
    eos_id = 99
    seen = [[] for _ in docs]
    for windows in TINY_ARCHITECTURE.windows(ids, lengths, eos_id, at_once=4):
        for doc_index, inputs, targets, mask in zip(*windows):
            assert inputs[:3].tolist() == ([eos_id] * 3 + seen[doc_index])[-3:]
            seen[doc_index] += targets[mask].tolist()
    assert seen == [[*doc, eos_id] for doc in docs]


def test_subwords_decode_to_lowercased_words(spark):
    vocabulary = Vocabulary.read()
    tokens_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
    texts = [
        "The  QUICK\nÉlan <|endoftext|>",
        "\u00a0 \u00a0 \U0001f600,",
        "",
        None,
        "x" * 50_000,
    ]
    for doc_id, packed_ids in collect_sorted_rows(
        vocabulary.encode(table(spark, enumerate(texts))), "doc_id", "ids"
    ):
        ids, _ = unpack_token_ids(pa.array([packed_ids]), vocabulary.end)
        words = (texts[doc_id] or "").encode().lower().split()
        assert b"".join(tokens_by_rank[rank] for rank in ids) == b"".join(
            b" " + word for word in words
        )


def test_learns_multiword_dependency_and_generalizes_to_held_out_texts(spark):
    rng = random.Random(10)
    food_by_animal = {"cat": "milk", "dog": "bone", "bird": "seed", "horse": "hay"}

    def build_text(choose_food) -> str:
        animals = rng.choices(list(food_by_animal), k=150)
        return " ".join(
            f"{animal} will get {choose_food(animal)}" for animal in animals
        )

    patterned = [build_text(food_by_animal.get) for _ in range(4520)]
    randomized = [
        build_text(lambda _: rng.choice(list(food_by_animal.values())))
        for _ in range(20)
    ]
    vocabulary = Vocabulary.read()
    encoded_df = scratch.materialize(
        vocabulary.encode(table(spark, enumerate(patterned + randomized)).coalesce(2))
    )
    model = language_model.train(encoded_df.filter("doc_id < 4500"), vocabulary.end)
    scores = [
        row[1]
        for row in collect_sorted_rows(
            language_model.score(encoded_df, model), "doc_id", "score"
        )
    ]
    # Only the animals are random. Without attention, the food would be unpredictable too.
    assert (
        150 * math.log10(1 / 4)
        > np.mean(scores[4500:4520])
        > 1.3 * 150 * math.log10(1 / 4)
    )
    assert max(scores[4520:]) < 2 * min(scores[4500:4520])
    assert np.bincount(model.classes, 10**model.log_shares) == pytest.approx(1)


@pytest.mark.parametrize("learned", ["true", "false"])
def test_scores_edge_case_texts_with_or_without_training_data(spark, learned):
    rows = [
        (None, "a b"),
        (1, None),
        (2, " "),
        (3, "a b"),
        (3, "a b"),
        (4, "word " * 100_000),
    ]
    vocabulary = Vocabulary.read()
    encoded_df = scratch.materialize(vocabulary.encode(table(spark, rows).coalesce(2)))
    scored_df = language_model.score(
        encoded_df, language_model.train(encoded_df.filter(learned), vocabulary.end)
    )
    _, lengths, scores = zip(
        *collect_sorted_rows(scored_df, "doc_id", "n_subwords", "score")
    )
    assert lengths == (3, 1, 1, 3, 3, 100_001)
    assert all(-math.inf < score < 0 for score in scores)
    assert [scores[1], scores[3], scores[4]] == pytest.approx(
        [scores[2], scores[0], scores[0]]
    )


def test_unigram_scores_match_reference_counts(spark, any_size):
    rng = random.Random(11)
    texts = [generate_text(rng, rng.randrange(80)) for _ in range(50)] + [
        None,
        "W1\tÉ é",
        "w1 " * 50_000,
    ]
    tokenized_docs = [[*(text or "").encode().lower().split(), None] for text in texts]
    counts = Counter(token for tokens in tokenized_docs[::2] for token in tokens)
    smoothed_total = counts.total() + len(counts) + 1

    docs_df = table(spark, enumerate(texts))
    scores_df = compute_unigram_scores(docs_df, docs_df.filter("doc_id % 2 = 0"))
    for row, tokens in zip(
        collect_sorted_rows(scores_df, *scores_df.columns), tokenized_docs, strict=True
    ):
        assert row[1:4] == (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        assert row[4] == pytest.approx(
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
        )
