"""Tests for license detection on synthetic documents."""

import itertools
import random
from collections import Counter

import pytest

from stationwatch.llm.license_templates import TEMPLATES, LicenseTemplate
from stationwatch.llm.licenses import scan_licenses
from tests.llm.corpus import edited, generate_text, table
from tests.support import collect_sorted_rows


def find_best_matches(spark, texts, **scan_options) -> list[tuple]:
    scanned_df = scan_licenses(table(spark, enumerate(texts)), **scan_options)
    return [
        tuple(matches[0][:2]) if matches else None
        for _, matches in collect_sorted_rows(scanned_df, "doc_id", "matches")
    ]


def test_detects_every_template_embedded_in_other_text(spark):
    rng = random.Random(3)
    texts = [
        f"{generate_text(rng, 50)}. {template.text}\n{generate_text(rng, 50)}"
        for template in TEMPLATES
    ]
    assert find_best_matches(spark, texts) == [
        (template.license, 1.0) for template in TEMPLATES
    ]


def test_pruned_search_matches_brute_force(spark):
    rng = random.Random(4)
    templates = [
        LicenseTemplate(f"L{size}", generate_text(rng, size, vocabulary=30))
        for size in (4, 9, 20, 60)
    ]

    def count_bigrams(words: list[str]) -> Counter:
        return Counter(itertools.pairwise(words))

    def compute_max_dice(lines: list[str]) -> float:
        spans = itertools.combinations(range(len(lines) + 1), 2)
        passage_bigrams = [
            count_bigrams(" ".join(lines[start:end]).split()) for start, end in spans
        ]
        template_bigrams = [
            count_bigrams(template.text.split()) for template in templates
        ]
        return max(
            2 * (a & b).total() / (a.total() + b.total())
            for a in passage_bigrams
            for b in template_bigrams
        )

    documents = []
    for _ in range(150):
        license_text = edited(rng, rng.choice(templates).text, rng.randrange(4))
        words = f"{generate_text(rng, 12, 30)} {license_text} {generate_text(rng, 12, 30)}".split()
        documents.append(
            [" ".join(line) for line in itertools.batched(words, rng.randrange(3, 9))]
        )
    matches = find_best_matches(
        spark, map("\n".join, documents), templates=templates, threshold=0.7
    )
    expected = [dice if dice >= 0.7 else 0 for dice in map(compute_max_dice, documents)]
    assert [match[1] if match else 0 for match in matches] == pytest.approx(expected)
    assert 20 < expected.count(0) < 130


def test_ignores_spelling_variants_and_punctuation_but_not_license_name(spark):
    texts = [
        "RELEASED under the *MIT* licence!",
        "Licensed under the Other License.",
        "He had all rights.",
    ]
    assert find_best_matches(spark, texts) == [("MIT", 1.0), None, None]


def test_handles_edge_case_documents(spark):
    two_licenses = (
        "All rights reserved.\n" * 5000
        + "word " * 200_000
        + "\nLicensed under CC BY-NC 4.0."
    )
    rows = [
        (None, "All rights reserved"),
        (1, None),
        (2, ""),
        (3, "... \n"),
        (4, two_licenses),
        (4, two_licenses),
    ]
    matches_df = scan_licenses(table(spark, rows)).selectExpr(
        "doc_id", "matches.license", "matches.start"
    )
    assert collect_sorted_rows(matches_df, "doc_id", "license", "start") == [
        (None, ["LicenseRef-All-Rights-Reserved"], [0]),
        *[(n, [], []) for n in (1, 2, 3)],
        *[(4, ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"], [215_000, 0])] * 2,
    ]
