"""Tests for spaced-seed decontamination, checked against a brute-force comparison of all windows."""

import itertools
import random

import pytest

from stationwatch.llm.decontamination import (
    SpacedSeeds,
    compute_contamination,
    find_overlaps,
)
from tests.llm.corpus import ITEMS_SCHEMA, edited, generate_text, table
from tests.support import get_physical_plan, collect_sorted_rows

WINDOW = [f"t{n}" for n in range(13)]


def test_overlaps_match_brute_force(spark, any_size):
    rng = random.Random(2)
    items = [generate_text(rng, rng.randrange(13, 40)) for _ in range(6)]
    items.append(f"{items[0]} and more")
    passages = [edited(rng, rng.choice(items), rng.randrange(7)) for _ in range(60)]
    texts = [
        f"{generate_text(rng, n % 9)} {text} {generate_text(rng, n % 4)}"
        for n, text in enumerate(passages)
    ]

    def get_windows(text: str) -> list[list[str]]:
        return [
            text.split()[start : start + 13] for start in range(len(text.split()) - 12)
        ]

    item_windows = [
        (window, item_id)
        for item_id, item in enumerate(items)
        for window in get_windows(item)
    ]
    best_matches = [
        (
            doc_id,
            start,
            *min(
                (sum(map(str.__ne__, window, other)), item_id)
                for other, item_id in item_windows
            ),
        )
        for doc_id, text in enumerate(texts)
        for start, window in enumerate(get_windows(text))
    ]
    overlaps_df = find_overlaps(
        table(spark, enumerate(texts)), table(spark, enumerate(items), ITEMS_SCHEMA)
    )
    expected = [row for row in best_matches if row[2] <= 2]
    assert (
        collect_sorted_rows(overlaps_df, "doc_id", "start", "substitutions", "item_id")
        == expected
    )
    assert not any(
        name in get_physical_plan(overlaps_df)
        for name in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_detects_overlaps_with_two_substitutions_but_not_three(spark):
    edits = [
        positions
        for count in (2, 3)
        for positions in itertools.combinations(range(13), count)
    ]
    texts = [
        " ".join("x" if n in positions else word for n, word in enumerate(WINDOW))
        for positions in edits
    ]
    result_df = compute_contamination(
        table(spark, enumerate(texts)),
        table(spark, [(7, " ".join(WINDOW))], ITEMS_SCHEMA),
    )
    assert collect_sorted_rows(result_df, "doc_id", "contaminated") == [
        (n, len(edit) == 2) for n, edit in enumerate(edits)
    ]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask finds"):
        SpacedSeeds(masks=("1111111",))


def test_handles_edge_case_documents_and_benchmark_items(spark):
    short_item = "a short item of just eight plain words"
    items = [
        (1, " ".join(WINDOW)),
        (1, " ".join(WINDOW)),
        (2, short_item),
        (3, "too few"),
        (4, None),
        (5, ""),
    ]
    docs = [
        (1, None),
        (2, ""),
        (3, "too few"),
        (4, short_item.replace("plain", "other")),
        (5, f"Is {short_item}?"),
    ]
    docs += [(6, "filler " * 100_000 + ",\n".join(WINDOW).upper())] * 2 + [
        (None, short_item)
    ]
    result_df = compute_contamination(
        table(spark, docs), table(spark, items, ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(result_df, "doc_id", "overlaps", "item_id") == [
        (None, 1, 2),
        *[(n, 0, None) for n in range(1, 5)],
        (5, 1, 2),
        *[(6, 1, 1)] * 2,
    ]
    assert (
        compute_contamination(table(spark, docs), table(spark, [], ITEMS_SCHEMA))
        .filter("contaminated")
        .isEmpty()
    )
