"""Tests for source mixing: per-source targets, scheduling and block packing."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from stationwatch.llm import mixing
from tests.llm.corpus import generate_text, table
from tests.support import get_physical_plan, create_df, collect_sorted_rows

SOURCED_DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


@pytest.mark.parametrize(
    "volume, targets",
    [
        (1.0, [140 / 3, 20, 20, 160 / 3 - 30, 0]),
        (1.5, [80, 20, 20, 45, 0]),
        (9.0, [80, 20, 20, 80, 0]),
    ],
)
def test_redistributes_shortfall_from_capped_sources(spark, volume, targets):
    word_counts = {None: 40, "a": 10, "b": 10, "c": 40, "unweighted": 10}
    docs_df = table(
        spark,
        [
            (n, "w " * size, source)
            for n, (source, size) in enumerate(word_counts.items())
        ],
        SOURCED_DOCS_SCHEMA,
    )
    weights_df = create_df(
        spark,
        [(None, 2), ("a", 5), ("a", 0.1), ("b", 1), ("c", 1), ("gone", 9)],
        WEIGHTS_SCHEMA,
    )
    result_df = mixing.compute_source_targets(
        mixing.compute_document_sizes(docs_df), weights_df, volume, max_repeats=2
    )
    assert [
        target for _, target in collect_sorted_rows(result_df, "source", "target")
    ] == pytest.approx(targets)


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = ["B", "a", "é", "\uffff", "\U0001f600", None]
    sizes_df = mixing.compute_document_sizes(
        table(
            spark,
            [(n, None, name) for n, name in enumerate(sources)],
            SOURCED_DOCS_SCHEMA,
        )
    )
    weights_df = mixing.assign_cyclic_weights(sizes_df, (3, 1, 2, 7))
    assert dict(weights_df.collect()) == dict(zip(sources, (3, 1, 2, 7, 3, 1)))


def test_mix_evenly_interleaves_blocks_from_shuffled_sources(spark, any_size):
    rng = random.Random(16)
    sources = rng.choices(
        ["hot", "a", "b", "c", "d", "e", None], [9, 1, 1, 1, 1, 1, 1], k=1200
    )
    rows = [
        (n, generate_text(rng, rng.randrange(30)), source)
        for n, source in enumerate(sources)
    ]
    rows += [(1200, generate_text(rng, 3000), "a"), (1201, None, "silent")]
    docs_df = table(spark, [*rows, rows[0], (None, "no id", "a")], SOURCED_DOCS_SCHEMA)
    sizes_df = mixing.compute_document_sizes(docs_df)
    targets_df = mixing.compute_source_targets(
        sizes_df, mixing.assign_cyclic_weights(sizes_df, (3, 1, 2)), 1.5, 2
    )
    schedule_df = mixing.build_mix_schedule(sizes_df, targets_df, block_words=4)
    assert not any(
        name in get_physical_plan(schedule_df)
        for name in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )

    blocks = defaultdict(list)
    sampled_words = defaultdict(list)
    for segment in (
        mixing.with_text(schedule_df, docs_df).orderBy("slot", "position").collect()
    ):
        assert segment.position == len(blocks[segment.slot, segment.source])
        blocks[segment.slot, segment.source] += segment.text.split()
        sampled_words[segment.doc_id] += segment.text.split()
    assert all(
        sampled_words[n] == (2 * (text or "").split())[: len(sampled_words[n])]
        for n, text, _ in rows
    )
    for source, target in collect_sorted_rows(targets_df, "source", "target"):
        lengths = [
            len(words)
            for (_, block_source), words in blocks.items()
            if block_source == source
        ]
        assert sum(lengths) == int(target + 1e-6) and set(lengths[:-1]) <= {4}

    source_order = [source for _, source in blocks]
    for source, total in Counter(source_order).items():
        running_counts = itertools.accumulate(
            block_source == source for block_source in source_order
        )
        assert all(
            abs(count - n * total / len(source_order)) < 12
            for n, count in enumerate(running_counts, 1)
        )

    rerun_df = mixing.build_mix_schedule(
        mixing.compute_document_sizes(docs_df.repartition(3)), targets_df, block_words=4
    )
    report_df = mixing.count_sampled_words(sizes_df, targets_df, rerun_df)
    assert collect_sorted_rows(report_df, "doc_id", "taken") == [
        (n, len(sampled_words[n])) for n, _, _ in rows
    ]
