"""URL allow and block rules, applied with a sort-merge range join.

Hosts are keyed by their reversed labels, e.g. ``com.example.www.``, so a domain's key is a prefix of
all its subdomains' keys. In sort order each prefix covers an interval, and any two such intervals are
either nested or disjoint. A sweep-line pass over rules and URLs in key order pushes each rule at its
interval's start and pops it at the end, so at every URL the stack holds exactly the matching rules.

A rule has both a host prefix and a path prefix, so there are two passes. The first matches each URL to
rule domains, and the second matches rule paths within those domains. Neither broadcasts the rules, so
the rule table can be as large as the crawl.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationwatch import scratch
from stationwatch.llm.words import lower_ascii, null_to_empty
from stationwatch.session import get_shuffle_partition_count

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# These bytes never occur in UTF-8, so both sort after any suffix appended to a key.
_POINT_MARK, _CLOSE_MARK = b"\xfe", b"\xff"
_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 20
_BOUND_BYTES = 256


class Rule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def create_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Convert a short list of rules to the DataFrame expected by `apply_url_rules`."""
    rows = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(typed_rows))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Apply the rules to each row of `pages`, returning page_id, host, path, rule, verdict.

    `rules` has columns verdict, host and path. The matching rule with the longest text (host followed
    by path) takes precedence; ties prefer block, then the lexicographically greater text. If no rule
    matches, `rule` is null and the verdict is `default`.

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes the query and fragment.
    Both are empty if the URL is null or lacks ``://``. URLs are never truncated. Duplicate rows and null
    IDs are processed normally, and empty input returns no rows. Rules are deduplicated, a null rule path
    is treated as empty, and rules with a missing host or an unknown verdict are ignored.
    """
    rules = _normalise_rules(rules)
    url = F.coalesce("url", F.lit(""))
    urls = pages.select(
        "page_id",
        lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )

    domains = rules.selectExpr("domain AS key", "domain AS entry").distinct()
    urls = match_prefixes(urls.withColumn("key", _host_key(F.col("host"))), domains)
    urls = scratch.materialize(
        urls.drop("key").withColumn("row", F.monotonically_increasing_id())
    )

    columns = ["page_id", "host", "path"]
    path_key = F.concat("domain", F.lit("/"), "path").alias("key")
    candidates = urls.select(
        "row", *columns, F.explode("stack").alias("domain")
    ).select("row", *columns, path_key)
    paths = rules.groupBy(path_key).agg(F.max("claim").alias("entry"))
    longest_match = F.try_element_at("stack", F.lit(-1))
    best_matches = (
        match_prefixes(candidates, paths)
        .groupBy("row", *columns)
        .agg(F.max(longest_match).alias("claim"))
    )

    all_urls = best_matches.unionByName(
        urls.filter(F.size("stack") == 0), allowMissingColumns=True
    )
    verdict = F.coalesce("claim.verdict", F.lit(default))
    return all_urls.select(*columns, "claim.rule", verdict.alias("verdict"))


def match_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a `stack` column of the entries whose key is a prefix of the point's `key`, shortest first.

    `prefixes` must have a unique `key` and a non-null `entry`. The key space is range-partitioned and
    swept in parallel, with each interval reopened in every partition it overlaps. Point keys are salted
    with a row hash so that the rows of a single large host spread across many partitions.
    """
    key = F.col("key").cast("binary")
    salt = F.xxhash64(*points.columns).cast("string").cast("binary")
    point_events = points.select(
        F.concat(key, F.lit(_POINT_MARK), salt).alias("spot"),
        F.struct(*points.columns).alias("point"),
    )
    intervals = prefixes.select(
        key.alias("spot"), F.concat(key, F.lit(_CLOSE_MARK)).alias("end"), "entry"
    )

    bounds = _sample_range_bounds(
        point_events.select("spot").union(intervals.select("spot"))
    )
    point_events = point_events.withColumns(
        {"part": _find_range_index("spot", bounds), "step": F.lit(0)}
    )
    intervals = intervals.withColumns(
        {
            "low": _find_range_index("spot", bounds),
            "high": _find_range_index("end", bounds),
        }
    )
    start_events = intervals.selectExpr(
        "explode(sequence(low, high)) AS part", "spot", "1 AS step", "entry"
    )
    end_events = intervals.selectExpr("high AS part", "end AS spot", "-1 AS step")
    interval_events = start_events.unionByName(end_events, allowMissingColumns=True)

    running_window = (
        Window.partitionBy("part")
        .orderBy("spot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("step").over(running_window).cast("int")
    max_depth = (
        interval_events.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 1
    )
    levels = [
        F.last(
            F.expr(f"IF(step = 1 AND depth = {level}, entry, NULL)"), ignorenulls=True
        ).over(running_window)
        for level in range(1, max_depth + 1)
    ]
    events = interval_events.unionByName(
        point_events, allowMissingColumns=True
    ).withColumn("depth", depth)
    events_with_stack = events.withColumn(
        "stack", F.slice(F.array(*levels), 1, F.col("depth"))
    )
    return events_with_stack.filter("step = 0").select("point.*", "stack")


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Return valid rules as domain key, path and `claim`, a priority struct whose highest value wins."""
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    valid_rules = valid_rules.select(
        "verdict", lower_ascii(F.col("host")).alias("host"), null_to_empty("path")
    )
    rule_text = F.concat("host", "path")
    priority = F.struct(
        F.length(rule_text).alias("length"), "verdict", rule_text.alias("rule")
    )
    return valid_rules.select(
        _host_key(F.col("host")).alias("domain"), "path", priority.alias("claim")
    )


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sample_range_bounds(sort_keys: DataFrame) -> list[bytes]:
    """Estimate bounds for evenly sized ranges. They only affect load balancing, so a sample is enough."""
    sample_size = (
        get_shuffle_partition_count(sort_keys.sparkSession)
        * _RANGES_PER_TASK
        * _SAMPLES_PER_RANGE
    )
    sample = sort_keys.sample(min(1.0, sample_size / max(sort_keys.count(), 1)), seed=1)
    sampled_keys = sorted(
        bytes(row[0])
        for row in sample.select(F.substring("spot", 1, _BOUND_BYTES)).collect()
    )
    return sorted({b"", *sampled_keys[::_SAMPLES_PER_RANGE]})


def _find_range_index(key_column: str, bounds: list[bytes]) -> Column:
    """Count the bounds less than or equal to the value of `key_column`, using binary search."""
    bounds_sql = ", ".join(f"X'{bound.hex()}'" for bound in bounds)
    strides_sql = ", ".join(
        str(1 << bit) for bit in reversed(range(len(bounds).bit_length()))
    )
    step_sql = f"IF(get(array({bounds_sql}), passed + stride - 1) <= {key_column}, passed + stride, passed)"
    return F.expr(f"aggregate(array({strides_sql}), 0, (passed, stride) -> {step_sql})")
