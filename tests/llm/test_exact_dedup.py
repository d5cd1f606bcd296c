"""Tests for Grace hash deduplication, checked against in-memory grouping."""

import hashlib
import random
from collections import defaultdict

import pytest

from stationwatch.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import table
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "settings",
    [{}, {"table_bytes": 3000}, {"table_bytes": 8000, "fingerprint": len}],
    ids=["in memory", "spilling", "colliding hashes"],
)
def test_groups_documents_by_normalized_content(spark, settings):
    rng = random.Random(15)
    texts = ["".join(rng.choices("aé \n", k=rng.randrange(7))) for _ in range(400)]
    texts += [None, "a\u00a0a", "x" * 100_000, "x " * 100_000, "x" * 99_999 + "y"]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id)
        )
    expected = [
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(content).hexdigest(),
        )
        for content, group in groups.items()
        for _, doc_id in group
    ]
    result_df = find_exact_duplicates(table(spark, enumerate(texts)), **settings)
    assert collect_sorted_rows(result_df, *result_df.columns) == sorted(expected)


def test_keeps_one_duplicate_row_and_ranks_null_ids_last_in_ties(spark):
    docs_df = table(
        spark, [(None, "a"), (2, "a"), (2, "a"), (3, "a"), (3, "b"), (4, "c")]
    )
    assert collect_sorted_rows(
        find_exact_duplicates(docs_df), "doc_id", "keep_id", "kept"
    ) == [
        (None, 2, False),
        (2, 2, False),
        (2, 2, True),
        (3, 2, False),
        (3, 3, True),
        (4, 4, True),
    ]
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert (
        deduplicated_df.columns == docs_df.columns
        and deduplicated_df.exceptAll(docs_df).isEmpty()
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (2, "a"),
        (3, "b"),
        (4, "c"),
    ]
