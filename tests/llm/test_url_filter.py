"""Tests for sweep-based URL filtering, checked against brute-force matching of every rule and URL."""

import random

from pyspark.sql import functions as F

from stationwatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_url_rules,
    create_rule_table,
    match_prefixes,
)
from tests.llm.corpus import table
from tests.support import configured, get_physical_plan, create_df, collect_sorted_rows

URLS_SCHEMA = "page_id BIGINT, url STRING"


def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(1)

    def generate_host_and_path(max_labels: int) -> tuple[str, str]:
        labels = rng.choices(["a", "ab", "a-b", "é", ""], k=rng.randint(1, max_labels))
        path_segments = rng.choices(
            ["/", "/a", "/ab", "/\U0001f600"], k=rng.randrange(4)
        )
        return ".".join(labels), "".join(path_segments)

    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), *generate_host_and_path(3)) for _ in range(300)
    ]
    urls = [generate_host_and_path(4) for _ in range(1500)]

    def match_brute_force(host: str, path: str) -> tuple:
        matches = [
            (len(rule.host + rule.path), rule.verdict, rule.host + rule.path)
            for rule in rules
            if rule.host
            and f".{host}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        return max(matches, default=(0, "unlisted", None))[1:]

    pages_df = table(
        spark,
        [(n, f"http://{host}{path}?q=/a") for n, (host, path) in enumerate(urls)],
        URLS_SCHEMA,
    )
    verdicts_df = apply_url_rules(
        pages_df,
        create_df(spark, rules, "verdict STRING, host STRING, path STRING"),
        "unlisted",
    )
    expected = [(n, *match_brute_force(*url)) for n, url in enumerate(urls)]
    assert collect_sorted_rows(verdicts_df, "page_id", "verdict", "rule") == expected
    assert not any(
        name in get_physical_plan(verdicts_df)
        for name in ("Python", "Arrow", "Broadcast", "Cartesian")
    )


def test_handles_edge_case_urls_and_rules(spark):
    long_path = "/x" * 100_000
    urls = [
        (1, None),
        (2, "plain"),
        (3, f"a://B.ORG{long_path}#f"),
        (None, "a://org/"),
        *[(5, "a://c")] * 2,
    ]
    rules = [
        Rule(BLOCK, "ORG", None),
        Rule(ALLOW, "org", ""),
        Rule(None, "c", ""),
        Rule(BLOCK, None, ""),
    ]
    verdicts_df = apply_url_rules(
        table(spark, urls, URLS_SCHEMA), create_rule_table(spark, rules)
    )
    assert collect_sorted_rows(verdicts_df, *verdicts_df.columns) == [
        (None, "org", "/", "org", BLOCK),
        (1, "", "", None, ALLOW),
        (2, "", "", None, ALLOW),
        (3, "b.org", long_path, "org", BLOCK),
        *[(5, "c", "", None, ALLOW)] * 2,
    ]


def test_applies_default_verdict_without_rules(spark):
    verdicts_df = apply_url_rules(
        table(spark, [(1, "a://b/")], URLS_SCHEMA), create_rule_table(spark, []), BLOCK
    )
    assert collect_sorted_rows(verdicts_df, "rule", "verdict") == [(None, BLOCK)]


def test_skewed_host_is_spread_across_partitions(spark):
    keys_df = spark.range(8000).withColumn("key", F.lit("com.hot."))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        matched_df = match_prefixes(
            keys_df,
            create_df(spark, [("com.", 1), ("com.hot.", 2)], "key STRING, entry INT"),
        )
        partition_counts = (
            matched_df.groupBy(F.spark_partition_id(), "stack").count().collect()
        )
    assert all(
        row.stack == [1, 2] and row["count"] < 8000 / 3 for row in partition_counts
    )
