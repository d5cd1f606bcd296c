"""Tests for near-duplicate detection, checked against a brute-force comparison of all pairs."""

import itertools
import random
from fractions import Fraction
from functools import partial

import pytest

from stationwatch.llm import prefix_filter
from stationwatch.llm.hamming import HammingIndex
from stationwatch.llm.near_dedup import SimilarityConfig, find_near_duplicates
from stationwatch.llm.tables import Workspace
from tests.llm.corpus import edited, generate_text, table
from tests.support import collect_sorted_rows


def get_shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def is_near_duplicate(left: set, right: set) -> bool:
    return bool(left) and 4 * len(left & right) >= 3 * len(left | right)


def test_connected_components_match_brute_force(spark, any_size):
    rng = random.Random(12)
    template = generate_text(rng, 150)
    boilerplate = generate_text(rng, 40)
    texts = [edited(rng, template, rng.randrange(9)) for _ in range(150)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(30))}" for _ in range(60)
    ]
    texts += itertools.accumulate(
        [3] * 25, partial(edited, rng), initial=generate_text(rng, 120)
    )
    for original in (generate_text(rng, 100) for _ in range(15)):
        texts += [edited(rng, original, rng.randrange(4)) for _ in range(5)]
    # The last two texts are exactly at the Jaccard similarity threshold.
    texts += [
        None,
        "",
        " ",
        "A b",
        "a\tB",
        "b a",
        "É",
        "é",
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
    ]
    texts += [long_text := generate_text(rng, 40_000), edited(rng, long_text, 500)]
    rng.shuffle(texts)

    shingle_sets, component_ids = [get_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for a, b in itertools.combinations(range(len(texts)), 2):
        if component_ids[a] != component_ids[b] and len(shingle_sets[a]) < 2 * len(
            shingle_sets[b]
        ) < 4 * len(shingle_sets[a]):
            if is_near_duplicate(shingle_sets[a], shingle_sets[b]):
                low, high = sorted((component_ids[a], component_ids[b]))
                component_ids = [
                    low if label == high else label for label in component_ids
                ]
    expected = [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]

    result_df = find_near_duplicates(
        table(spark, [*enumerate(texts), (0, texts[0]), (None, template)])
    )
    assert collect_sorted_rows(result_df, *result_df.columns) == [
        expected[0],
        *expected,
    ]


@pytest.mark.parametrize(
    "index", [HammingIndex(4, 3, 1), HammingIndex(2, 6, 2), HammingIndex(6, 2, 0)]
)
def test_hamming_index_finds_exactly_the_pairs_within_radius(spark, index):
    rng = random.Random(13)
    signatures = [rng.choices(range(4), k=index.length) for _ in range(150)]
    signatures_df = spark.createDataFrame(
        list(enumerate(signatures)), "id long, signature array<int>"
    )
    members_df = (
        index.neighbourhoods(signatures_df)
        .join(signatures_df, "id")
        .selectExpr("*", "id AS label")
    )
    assert collect_sorted_rows(index.pairs_across(members_df), "a", "b") == [
        (a, b)
        for a, b in itertools.combinations(range(len(signatures)), 2)
        if sum(map(int.__ne__, signatures[a], signatures[b])) <= index.radius
    ]


def test_prefix_filter_keeps_all_similar_pairs_and_prunes_most_others(spark):
    rng = random.Random(14)
    template = generate_text(rng, 100)
    variants = [edited(rng, template, rng.randrange(1, 9)) for _ in range(200)]
    shingle_sets = [get_shingles(text[: rng.randrange(300, 500)]) for text in variants]
    shingle_ids = {shingle: n for n, shingle in enumerate(set().union(*shingle_sets))}
    rows = [
        (n, n // 2, [shingle_ids[shingle] for shingle in shingles])
        for n, shingles in enumerate(shingle_sets)
    ]
    with Workspace(spark, "test") as workspace:
        sets_df = workspace.table(
            spark.createDataFrame(rows, "id long, label long, elements array<long>")
        )
        candidates = set(
            collect_sorted_rows(
                prefix_filter.pairs_across(sets_df, Fraction(3, 4), workspace), "a", "b"
            )
        )
    cross_pairs = [
        (a, b)
        for a, b in itertools.combinations(range(len(shingle_sets)), 2)
        if a // 2 != b // 2
    ]
    matches = {
        (a, b)
        for a, b in cross_pairs
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    }
    assert (
        matches
        and matches <= candidates <= set(cross_pairs)
        and len(candidates) < len(cross_pairs) / 8
    )


def test_rejects_threshold_too_low_for_index_radius():
    assert SimilarityConfig().miss_probability < 3e-5
    with pytest.raises(ValueError, match="radius is too small"):
        SimilarityConfig(threshold=Fraction(1, 2))
